"""Buffer changes until the payment, product or location they reference has arrived.

An *item* is a unit of work extracted from a change: a ``payment`` posting, or the ``current`` or
``old`` image of a stock row. A *record* is reference data that items depend on or that enriches
their events. All kinds of record use the document schema, keyed by ``kind`` and ``doc_id``.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.concurrency import run_concurrently
from fieldlake.functions.columns import first_matching_label
from fieldlake.operators.arrivals import with_arrival
from fieldlake.operators.attribution import DOCUMENT_KEY, filter_by_kind
from fieldlake.operators.feed import CHANGE_KEY
from fieldlake.operators.notifications import (
    IS_NOTIFIABLE,
    IS_POSTING,
    PAYMENT_COLUMNS,
    PAYMENT_EVENT,
    payment_details,
    settled_invoice_keys,
)
from fieldlake.operators.outbox import payment_events
from fieldlake.operators.publishing import Outbox
from fieldlake.operators.references import customer_copy
from fieldlake.operators.sequences import top_per_key
from fieldlake.operators.skew import lookup_join
from fieldlake.operators.stock import stock_images
from fieldlake.sources.clustering import cluster_by_counter
from fieldlake.sources.intake import ClusteredLookupTable, up_to_date
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store

ITEM_KEY = [*CHANGE_KEY, "item"]
STATUSES = ("held", "released", "skipped")
IS_VARIANT_CREATION = "model = 'product.product' AND op = 'create'"
# Change feed columns required to extract items.
CHANGE_COLUMNS = (
    *(*CHANGE_KEY, "txn_id", "committed", "commit_ts", "model", "op", "record_id"),
    *(
        "written_fields",
        "location_id",
        "product_id",
        "old_location_id",
        "old_product_id",
    ),
)

# Maps each record kind to the item's foreign key column and the fields to look up.
_DEPENDENCIES = {
    "payment": ("payment_id", f"created_at, {IS_NOTIFIABLE} AS notifiable"),
    "location": ("location_id", "warehouse_id"),
    "variant": ("product_id", "template_id"),
}
_REFERENCE_COLUMNS = [column for column, _ in _DEPENDENCIES.values()]
_ITEM_COLUMNS = (*ITEM_KEY, "txn_id", "commit_ts", "arrival", *_REFERENCE_COLUMNS)
_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def union_reference_records(
    documents: DataFrame, variants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Union the three tables or streams. Only locations with sellable stock keep a warehouse."""
    billing_documents = documents.filter("kind IN ('payment', 'invoice')")
    warehouse_expr = "if(usage = 'internal', warehouse_id, NULL) AS warehouse_id"
    parts = (
        billing_documents.select(*DOCUMENT_KEY, "created_at", "name", *PAYMENT_COLUMNS),
        variants.selectExpr(
            "tenant_id", "'variant' kind", "product_id AS doc_id", "template_id"
        ),
        locations.selectExpr(
            "tenant_id", "'location' kind", "location_id AS doc_id", warehouse_expr
        ),
    )
    return reduce(_union, parts)


def extract_items(changes: DataFrame) -> DataFrame:
    """Extract items from enabled changes, including variant creations as ``created`` items."""
    source_columns = (*CHANGE_KEY, "txn_id", "commit_ts")
    stock_key = ["location_id", "product_id"]
    images = stock_images(changes).dropna(subset=stock_key)
    creations = changes.filter(IS_VARIANT_CREATION)
    parts = (
        changes.filter(IS_POSTING).selectExpr(
            *source_columns, "'payment' item", "record_id AS payment_id"
        ),
        images.selectExpr(
            *source_columns, "if(is_old, 'old', 'current') AS item", *stock_key
        ),
        creations.selectExpr(
            *source_columns, "'created' AS item", "record_id AS product_id"
        ),
    )
    return reduce(_union, parts)


def resolve_item_status(items: DataFrame, records: DataFrame) -> DataFrame:
    """Add each item's ``status`` and, if held, the ``kind`` and ``doc_id`` of its missing record.

    Items are joined only to the record kinds they depend on. Each kind is sized separately, so
    the small set of locations is broadcast regardless of the number of payments and variants.
    """

    def build_lookup(kind: str) -> DataFrame:
        foreign_key, fields = _DEPENDENCIES[kind]
        columns = (
            "tenant_id",
            f"doc_id AS {foreign_key}",
            f"struct({fields}) AS {kind}",
        )
        return materialize(filter_by_kind(records, kind).selectExpr(*columns))

    def with_record(df: DataFrame, kind: str) -> DataFrame:
        return lookup_join(
            df, lookups[kind], ["tenant_id", _DEPENDENCIES[kind][0]], ["seq"], "left"
        )

    tasks = (partial(build_lookup, kind) for kind in _DEPENDENCIES)
    lookups = dict(zip(_DEPENDENCIES, run_concurrently(items.sparkSession, *tasks)))
    postings = with_record(items.filter("item = 'payment'"), "payment")
    images = reduce(
        with_record, ("variant", "location"), items.filter("item != 'payment'")
    )
    items, missing_keys = _union(postings, images), []
    for kind, (foreign_key, _) in _DEPENDENCIES.items():
        record_key = F.expr(f"struct('{kind}' AS kind, {foreign_key} AS doc_id)")
        missing_keys.append(
            F.when(F.expr(f"{foreign_key} IS NOT NULL AND {kind} IS NULL"), record_key)
        )
    is_sellable = (
        "location.warehouse_id IS NOT NULL AND variant.template_id IS NOT NULL"
    )
    status_rules = {
        "held": "kind IS NOT NULL",
        "released": f"payment.notifiable OR {is_sellable}",
    }
    return items.select("*", F.inline(F.array(F.coalesce(*missing_keys)))).select(
        *(*_ITEM_COLUMNS, "kind", "doc_id"),
        first_matching_label(status_rules, "skipped").alias("status"),
        F.expr("payment.created_at AS payment_arrival"),
        F.expr(
            f"if(payment.notifiable, '{PAYMENT_EVENT}:' || payment_id, NULL) AS dedupe_key"
        ),
        F.expr(f"if({is_sellable}, location.warehouse_id, NULL) AS warehouse_id"),
        F.expr(f"if({is_sellable}, variant.template_id, NULL) AS template_id"),
    )


class PendingItemBuffer:
    """Tracks reference records and ``held`` items, and publishes released items to ``outbox``.

    Held items are clustered by their missing record, so a new record reprocesses only its own
    dependents, regardless of the backlog's size or age. Items are deleted from that table last,
    which makes replaying an interrupted batch idempotent.
    """

    def __init__(self, store: Store, name: str, input_dir: str):
        by_record = cluster_by_counter("doc_id", "tenant_id", "kind")
        by_seq = cluster_by_counter("seq", "tenant_id")
        self.held = store.table(
            f"{name}_held", [*ITEM_KEY, "kind", "doc_id"], clustering=by_record
        )
        self.settled = store.table(name, ITEM_KEY, clustering=by_seq)
        self.outbox = Outbox(store, f"{name}_outbox")
        self._records = store.table(
            f"{name}_records", DOCUMENT_KEY, clustering=by_record
        )
        self._creations = store.table(f"{name}_variant_creations")
        self._customers = customer_copy(store, name, input_dir)
        self._receipts = ClusteredLookupTable(
            store.table(f"{name}_receipts", clustering=by_seq),
            input_dir,
            "change_receipts",
            lambda receipts: receipts.drop("txn_rows"),
        )

    def apply(self, changes: DataFrame, records: DataFrame, tenants: DataFrame) -> None:
        """Ingest a batch of enabled changes and reference records, and publish released items.

        Both inputs are read once. ``changes`` only needs to contain ``CHANGE_COLUMNS``.
        """
        with up_to_date(self._customers):
            self._apply(changes, records, tenants)

    def items(self) -> DataFrame:
        """Return all items with ``status`` and ``waited_s``, the seconds until their last record.

        A variant's arrival time is that of its first creation in the feed. Variants with no
        creation are treated as pre-existing.
        """
        variant_key = ["tenant_id", "product_id"]
        first_creations = (
            self._creations.read()
            .groupBy(*variant_key)
            .agg(F.expr("min(arrival) AS created"))
        )
        wait_expr = (
            "unix_seconds(coalesce(payment_arrival, created)) - unix_seconds(arrival)"
        )
        resolved = lookup_join(
            self.settled.read(), first_creations, variant_key, ["seq"], "left"
        ).selectExpr(
            *(*ITEM_KEY, "status", f"greatest({wait_expr}, 0) AS waited_s"),
            *("dedupe_key", "warehouse_id", "template_id"),
        )
        return _union(
            resolved, self.held.read().selectExpr(*ITEM_KEY, "'held' AS status")
        )

    def counts(self) -> DataFrame:
        """Count held, released and skipped items per tenant."""
        held = self.held.read().selectExpr("tenant_id", "'held' AS status")
        count_exprs = (
            F.expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES
        )
        return _union(held, self.settled.read()).groupBy("tenant_id").agg(*count_exprs)

    def _apply(
        self, changes: DataFrame, records: DataFrame, tenants: DataFrame
    ) -> None:
        spark = changes.sparkSession
        changes, retry_items, _ = run_concurrently(
            spark,
            lambda: materialize(changes.select(*CHANGE_COLUMNS)),
            lambda: self._take_records(materialize(records)),
            self._receipts.refresh,
        )
        items = self._open_items(changes, retry_items)
        stack_args = ", ".join(
            f"'{kind}', {column}" for kind, (column, _) in _DEPENDENCIES.items()
        )
        required_keys = items.selectExpr(
            "tenant_id", f"stack({len(_DEPENDENCIES)}, {stack_args}) AS (kind, doc_id)"
        )
        matched_records = materialize(
            self._records.lookup(materialize(required_keys.dropna().distinct()))
        )
        classified = materialize(resolve_item_status(items, matched_records))

        resolved = classified.filter("status != 'held'").drop("kind", "doc_id")
        run_concurrently(
            spark,
            lambda: self._publish(
                classified.filter("status = 'released'"), matched_records, tenants
            ),
            lambda: self.settled.insert_new(resolved),
        )
        self._hold(
            classified.filter("status = 'held'").select(
                *_ITEM_COLUMNS, "kind", "doc_id"
            ),
            retry_items,
        )

    def _take_records(self, records: DataFrame) -> DataFrame | None:
        """Store new records and return the held items that are waiting for any of ``records``."""
        retry_items, _ = run_concurrently(
            records.sparkSession,
            lambda: self._items_awaiting(records),
            lambda: self._records.append(self._records.unseen(records).distinct()),
        )
        return retry_items

    def _open_items(
        self, changes: DataFrame, retry_items: DataFrame | None
    ) -> DataFrame:
        """Union and deduplicate new and retried items, keeping the earliest arrival of each.

        Deduplication reuses the shuffle that joins items to their receipts.
        """
        items = extract_items(changes).withColumn(
            "held_since", F.lit(None).cast("timestamp")
        )
        if retry_items is not None:
            retry_items = retry_items.withColumnRenamed("arrival", "held_since")
            items = items.unionByName(retry_items.select(*items.columns))
        items = with_arrival(items, self._receipts.around(changes))
        items = items.withColumn("arrival", F.coalesce("held_since", "arrival"))
        items = materialize(
            top_per_key(items, ITEM_KEY, ["arrival"], 1).select(*_ITEM_COLUMNS)
        )
        creations = items.filter("item = 'created'")
        self._creations.append(creations.select("tenant_id", "product_id", "arrival"))
        return items.filter("item != 'created'")

    def _items_awaiting(self, records: DataFrame) -> DataFrame | None:
        return (
            materialize(self.held.lookup(records, DOCUMENT_KEY))
            if self.held.exists()
            else None
        )

    def _publish(
        self, released: DataFrame, matched_records: DataFrame, tenants: DataFrame
    ) -> None:
        payments = filter_by_kind(matched_records, "payment")
        invoices = self._records.lookup(settled_invoice_keys(payments))
        details = payment_details(payments, invoices, self._customers.around(payments))
        postings = released.filter("item = 'payment'").selectExpr(
            *(*CHANGE_KEY, "txn_id", "commit_ts", "commit_ts AS write_date"),
            *("'account.payment' AS model", "'post' AS op", "payment_id AS record_id"),
        )
        stock_updates = released.filter("item != 'payment'").selectExpr(
            *(*CHANGE_KEY, "txn_id", "'stock' AS kind"),
            *("string(warehouse_id) AS target", "template_id AS record_id"),
        )
        self.outbox.publish(
            tenants, partial(payment_events, postings, details), lambda: stock_updates
        )

    def _hold(self, held: DataFrame, retry_items: DataFrame | None) -> None:
        """Upsert held items and delete the entries keyed by records that have now arrived."""
        changes = held.withColumn("removed", F.lit(False))
        if retry_items is not None:
            changes = changes.unionByName(
                retry_items.withColumn("removed", F.lit(True))
            )
        self.held.merge(changes, "removed")
