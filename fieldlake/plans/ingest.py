"""Jobs that ingest and validate records and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators import arrivals, feed
from fieldlake.operators.attribution import filter_by_kind
from fieldlake.operators.geofence import CHECK_IN_POINT, CHECK_OUT_POINT, VISIT_KEY
from fieldlake.operators.normalization import normalize_records, with_default_company
from fieldlake.operators.validation import (
    DOCUMENT_KINDS,
    get_invalid_records,
    split_valid_invalid,
    validate_records,
)
from fieldlake.sources.exports import FILE_FORMATS, RAW_TEXT_COLUMN, read_entities
from fieldlake.sources.intake import new_rows
from fieldlake.sources.readers import read_table, read_tables
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store

# The (latitude, longitude, timestamp, label) source columns for each entity.
_OVERVIEW_COLUMNS = {
    "visits": ("check_in_latitude", "check_in_longitude", "check_in", "notes"),
    "punches": ("latitude", "longitude", "ts", "NULL"),
    "partners": ("partner_latitude", "partner_longitude", "NULL", "name"),
    "sites": ("latitude", "longitude", "NULL", "name"),
    "attendances": (
        "check_in_latitude",
        "check_in_longitude",
        "check_in",
        "check_in_address",
    ),
    "employee_visits": (
        "check_in_latitude",
        "check_in_longitude",
        "date",
        "location_in",
    ),
}
EXPORTED_ENTITIES = ("visits", "punches", "partners", "sites")


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    entities: Sequence[str] = EXPORTED_ENTITIES,
    file_formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Load the exports in ``<input_dir>/<format>/<entity>`` into one table per entity.

    Corrupt records are quarantined with their raw text. Returns the coordinates, timestamp and
    label of every successfully parsed record.
    """
    store = Store(spark, output_dir)
    overview_dfs, corrupt_dfs = [], []
    for entity in entities:
        format_dfs = [
            read_entities(
                spark, f"{input_dir}/{fmt}/{entity}", entity, fmt
            ).withColumns({"file_format": F.lit(fmt), "entity": F.lit(entity)})
            for fmt in file_formats
        ]
        # Column pruning affects corrupt record detection, so persist one parse for both outputs.
        parsed = reduce(DataFrame.unionByName, format_dfs).persist()
        try:
            valid = parsed.filter(f"{RAW_TEXT_COLUMN} IS NULL").drop(RAW_TEXT_COLUMN)
            stored = store.table(f"exported_{entity}").replace(valid).read()
            corrupt = parsed.filter(f"{RAW_TEXT_COLUMN} IS NOT NULL")
            corrupt_dfs.append(
                materialize(corrupt.select("file_format", "entity", RAW_TEXT_COLUMN))
            )
        finally:
            parsed.unpersist()
        overview_dfs.append(_select_overview_columns(stored, entity))
    store.table("export_quarantine").replace(reduce(DataFrame.unionByName, corrupt_dfs))
    return reduce(DataFrame.unionByName, overview_dfs)


def visit_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply defaults to visits from new files, store the valid ones and quarantine the rest.

    Each visit is validated once and is not reclassified if its customer is later added or removed.
    """
    partners, employees, tenants = read_tables(
        spark, input_dir, "partners", "employees", "tenants"
    )
    store = Store(spark, output_dir)
    valid_table = store.table("valid_visits", VISIT_KEY, dated_by="received_at")
    quarantine = store.table("visit_quarantine", VISIT_KEY, dated_by="received_at")
    parent_keys = {
        "partners": partners.select("tenant_id", "partner_id"),
        "employees": employees.select("tenant_id", "employee_id"),
    }
    with new_rows(store, "visit_ingest", input_dir, "visits") as visits:
        normalized = with_default_company(normalize_records(visits, "visits"), tenants)
        tables = [table for table in (valid_table, quarantine) if table.exists()]
        existing_dfs = [
            table.read(within=table.partitions_of(visits)) for table in tables
        ]
        valid, invalid = split_valid_invalid(
            normalized, "visits", parent_keys, existing_dfs
        )
        quarantine.append(invalid.withColumn("problems", F.array_join("problems", ",")))
        valid_table.append(valid)

    all_visits = (
        valid_table.read()
        .withColumn("problems", F.lit(""))
        .unionByName(quarantine.read())
    )
    return all_visits.select(
        *VISIT_KEY,
        "company_id",
        "check_in",
        *CHECK_IN_POINT,
        *CHECK_OUT_POINT,
        "purpose",
        "state",
        "geofence_radius_m",
        "problems",
    )


def record_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the sites, employees, punches and documents that violate a constraint.

    The quarantine stores each full record in a struct named after its source table. Returns one
    row per record and violation.
    """
    sites, employees, punches, documents, partners = read_tables(
        spark, input_dir, "sites", "employees", "punches", "trade_documents", "partners"
    )
    parent_keys = {
        "sites": sites.select("tenant_id", "site_id"),
        "employees": employees.select("tenant_id", "employee_id"),
        "partners": partners.select("tenant_id", "partner_id"),
        "orders": filter_by_kind(documents, "order").select("tenant_id", "doc_id"),
        "invoices": filter_by_kind(documents, "invoice").select("tenant_id", "doc_id"),
    }

    def find_invalid(records: DataFrame, table: str, entity_expr: str) -> DataFrame:
        violations = validate_records(records, table, parent_keys)
        return get_invalid_records(records, violations, table).selectExpr(
            "tenant_id",
            f"{entity_expr} AS entity",
            f"{records.columns[0]} AS record_id",
            "problems",
            f"struct(* EXCEPT (problems)) AS {table}",
        )

    invalid_dfs = [
        find_invalid(sites, "sites", "'site'"),
        find_invalid(employees, "employees", "'employee'"),
        find_invalid(punches, "punches", "'punch'"),
        find_invalid(
            documents.filter(f"kind IN {DOCUMENT_KINDS}"), "trade_documents", "kind"
        ),
    ]
    quarantine = Store(spark, output_dir).table("record_quarantine")
    quarantine.replace(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), invalid_dfs)
    )
    return quarantine.read().selectExpr(
        "tenant_id", "entity", "record_id", "explode(problems) AS problem"
    )


def change_feed_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the committed changes of tenants with a configured webhook.

    Only these changes can trigger events; ``by_integration`` flags those made by the mobile app.
    Each run reads only new files and appends its load metrics to the ``change_feed_accounting``
    table.
    """
    store = Store(spark, output_dir)
    tenants = read_table(spark, input_dir, "tenants")
    feed_table = store.table(
        "change_feed_ingest", feed.CHANGE_KEY, dated_by="commit_ts"
    )
    with new_rows(store, "change_feed_ingest", input_dir, "record_changes") as changes:
        feed_table.append(
            feed.deduplicate_enabled_changes(feed_table.unseen(changes), tenants)
        )
        metrics = feed.compute_load_metrics(changes, tenants, feed_table.last_written())
        store.table("change_feed_accounting").append(metrics)
    return feed_table.read().select(
        *feed.CHANGE_KEY,
        "txn_id",
        "commit_date",
        "model",
        "op",
        "record_id",
        "integration_uid",
        "by_integration",
    )


def change_feed_accounting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each tenant's feed rows by outcome: duplicate, rolled back, no webhook, or kept.

    The four counts sum to ``rows_read``, which makes silent row loss in a load detectable.
    """
    return feed.compute_feed_metrics(
        *read_tables(spark, input_dir, "record_changes", "tenants")
    )


def incomplete_transactions(
    spark: SparkSession, input_dir: str, grace_s: int = 300
) -> DataFrame:
    """List transactions with fewer changes received by the deadline than the sender declared.

    The deadline is ``grace_s`` seconds after the first receipt. ``still_missing`` counts changes
    that never arrived and should be requested again. If none are missing, ``completed_at`` is when
    the transaction became complete.
    """
    changes, receipts = read_tables(
        spark, input_dir, "record_changes", "change_receipts"
    )
    return arrivals.find_incomplete_transactions(
        changes, receipts, timedelta(seconds=grace_s)
    )


def _select_overview_columns(records: DataFrame, entity: str) -> DataFrame:
    latitude, longitude, event_time, label = _OVERVIEW_COLUMNS[entity]
    return records.selectExpr(
        "file_format",
        "entity",
        "tenant_id",
        f"{records.columns[0]} AS record_id",
        f"{latitude} AS latitude",
        f"{longitude} AS longitude",
        f"timestamp({event_time}) AS happened_at",
        f"string({label}) AS label",
    )
