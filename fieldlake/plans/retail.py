"""Jobs that sync catalog, stock and contractor data to retail branches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import catalog, feed, stock, stockouts
from fieldlake.operators.changesets import catalog_touches, stock_touches
from fieldlake.operators.publishing import Changesets
from fieldlake.operators.references import StockRecords
from fieldlake.plans.defaults import LAST_BRANCH_SYNC, PREVIOUS_LOAD
from fieldlake.plans.notifications import read_enabled_changes
from fieldlake.sources.clustering import cluster_by_counter
from fieldlake.sources.intake import ClusteredLookupTable, new_rows, up_to_date
from fieldlake.sources.readers import read_changes, read_table, read_tables
from fieldlake.sources.tables import Store


def read_stock_lookups(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the stock location and product variant lookup tables."""
    return read_tables(spark, input_dir, "stock_locations", "product_variants")


def catalog_changesets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Write one signed event per transaction, listing the catalog records it changed.

    Branches therefore receive one call per bulk update. Later runs read only new change feed files
    (all files with ``rescan``) and update existing events with late-arriving changes.
    """
    store = Store(spark, output_dir)
    return _store_changesets(
        store, "catalog_changesets", input_dir, catalog_touches, rescan
    )


def stock_changesets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Write one signed event per transaction, listing products with stock changes by warehouse.

    Events reference catalog products, which branches recognise, and omit quantities. Only internal
    warehouse locations are included.
    """
    store = Store(spark, output_dir)
    stock_records = StockRecords(store, "stock_changesets", input_dir)

    def get_changed_records(changes: DataFrame) -> DataFrame:
        return stock_touches(changes, *stock_records.lookups(changes))

    return _store_changesets(
        store,
        "stock_changesets",
        input_dir,
        get_changed_records,
        rescan,
        *stock_records.copies,
    )


def catalog_dirty_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the catalog event payloads in long format.

    There is one row per transaction and record, so a transaction too large for one message can
    still be processed.
    """
    return catalog.catalog_dirty_set(read_enabled_changes(spark, input_dir))


def stock_dirty_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stock event payloads in long format.

    There is one row per transaction, warehouse and product. ``old_images`` counts the before-images
    of stock rows that moved to another location.
    """
    images = stock.stock_images(read_enabled_changes(spark, input_dir))
    return stock.stock_dirty_set(
        stock.stock_changes(images, *read_stock_lookups(spark, input_dir))
    )


def catalog_delta_pull(
    spark: SparkSession, input_dir: str, since: datetime = LAST_BRANCH_SYNC
) -> DataFrame:
    """Return the net catalog changes since a branch's last sync.

    Each record appears once, marked ``drop`` if its latest reported change is a delete and
    ``fetch`` otherwise.
    """
    return catalog.catalog_delta(read_enabled_changes(spark, input_dir), since)


def catalog_sync_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the records that are stale in branches because some changes emit no event.

    ``gap`` is deleted, variant_changed, contractor_edited, orphan_rule or product_swapped.
    """
    return catalog.sync_gaps(read_enabled_changes(spark, input_dir))


def stale_pricelists(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the pricelists in which branches still apply a rule that has been moved out."""
    return catalog.stale_pricelists(read_enabled_changes(spark, input_dir))


def contractor_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the partners eligible to handle deliveries and cash collection for branches.

    Change feed updates are applied first. ``newly_eligible`` marks partners that were not flagged
    in the exported snapshot.
    """
    partners = read_table(spark, input_dir, "partners")
    return feed.contractor_roster(partners, read_changes(spark, input_dir))


def stock_on_hand_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_ends: Sequence[datetime] = (PREVIOUS_LOAD,),
) -> DataFrame:
    """Merge the change feed into the stock table and aggregate stock on hand per warehouse.

    Each run processes new feed files in batches split at the commit timestamps ``load_ends``. The
    table is clustered by stock row id, so a batch reads and writes only the affected id ranges.
    """
    store = Store(spark, output_dir)
    id_clustering = cluster_by_counter("stock_row_id", "tenant_id")
    table = store.table("stock_rows", stock.STOCK_ROW_KEY, clustering=id_clustering)
    with new_rows(store, "stock_on_hand_merge", input_dir, "record_changes") as changes:
        for batch in feed.split_at_timestamps(changes, "commit_ts", load_ends):
            changed_rows = stock.edited_stock_rows(batch)
            existing_rows = (
                table.read(*table.nearby(changed_rows)) if table.exists() else None
            )
            table.merge(stock.stock_row_updates(batch, existing_rows))
    return stock.stock_on_hand(table.read(), *read_stock_lookups(spark, input_dir))


def stockout_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the start and end of each stockout per warehouse and catalog product.

    The change feed is replayed in sequence order. A stockout with a null end is ongoing, and a
    negative ``lowest_on_hand`` means the product was oversold.
    """
    changes = read_changes(spark, input_dir)
    levels = stockouts.stock_levels(changes, *read_stock_lookups(spark, input_dir))
    return stockouts.stockout_periods(levels)


def _store_changesets(
    store: Store,
    job_name: str,
    input_dir: str,
    get_changed_records: Callable[[DataFrame], DataFrame],
    rescan: bool,
    *lookup_tables: ClusteredLookupTable,
) -> DataFrame:
    tenants = read_table(store.spark, input_dir, "tenants")
    with new_rows(
        store, job_name, input_dir, "record_changes", rescan
    ) as new_changes, up_to_date(*lookup_tables):
        enabled_changes = feed.filter_enabled_changes(new_changes, tenants)
        events_table = Changesets(store, job_name).add(
            get_changed_records(enabled_changes), tenants
        )
    return events_table.read().select("tenant_id", "txn_id", "seq", "body", "signature")
