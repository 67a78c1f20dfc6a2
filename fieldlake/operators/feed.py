"""Filter the change feed, apply it to records, and derive changes from snapshots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import all_matching_labels, first_matching_label
from fieldlake.functions.times import timestamp_literal, utc_date
from fieldlake.operators.sequences import deduplicate_by_key

CHANGE_KEY = ["tenant_id", "seq"]
EDIT_OPS = ("create", "write", "unlink")


def enabled_tenants(tenants: DataFrame) -> DataFrame:
    """Return tenants with a fully configured webhook, and the user their mobile app writes as."""
    is_configured = "tenant_id != '' AND webhook_url != '' AND webhook_secret != ''"
    return tenants.filter(is_configured).select("tenant_id", "integration_uid")


def filter_enabled_changes(changes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the changes that can trigger events: committed changes of webhook-enabled tenants.

    Adds ``integration_uid`` and ``by_integration``. Duplicates are kept because each consumer can
    deduplicate more cheaply after applying its own filter.
    """
    return (
        changes.filter("committed")
        .join(enabled_tenants(tenants), "tenant_id")
        .withColumn(
            "by_integration", F.expr("coalesce(actor_uid = integration_uid, false)")
        )
    )


def deduplicate_enabled_changes(changes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Deduplicate enabled changes, keeping all columns and adding the UTC ``commit_date``."""
    deduplicated = deduplicate_by_key(
        filter_enabled_changes(changes, tenants), CHANGE_KEY
    )
    return deduplicated.withColumn("commit_date", utc_date("commit_ts"))


def compute_feed_metrics(changes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count rows read per tenant, split into duplicate, rolled back, tenant disabled and kept."""
    enabled = enabled_tenants(tenants).selectExpr("tenant_id", "true AS enabled")
    return (
        changes.groupBy(*CHANGE_KEY, "committed")
        .agg(F.count("*").alias("copies"))
        .groupBy("tenant_id")
        .agg(
            F.expr("sum(copies) AS rows_read"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr("count_if(NOT committed) AS rolled_back"),
            F.expr("count_if(committed) AS committed"),
        )
        .join(enabled, "tenant_id", "left")
        .selectExpr(
            "tenant_id",
            "rows_read",
            "repeats",
            "rolled_back",
            "if(enabled, 0, committed) AS tenant_disabled",
            "if(enabled, committed, 0) AS kept",
        )
    )


def compute_load_metrics(
    changes: DataFrame, tenants: DataFrame, inserted_changes: DataFrame
) -> DataFrame:
    """Compute the ``compute_feed_metrics`` counts for a load that added ``inserted_changes``.

    Kept changes were deduplicated on write, so only the few rejected ones are shuffled.
    A change already stored by an earlier load counts as a duplicate.
    """
    enabled = enabled_tenants(tenants).selectExpr("tenant_id", "true AS enabled")
    dropped_seq = F.expr("if(committed AND enabled, NULL, seq) AS dropped")
    inserted_counts = inserted_changes.groupBy("tenant_id").agg(
        F.count("*").alias("kept")
    )
    return (
        changes.join(enabled, "tenant_id", "left")
        .groupBy("tenant_id", "committed", dropped_seq)
        .agg(F.count("*").alias("copies"))
        .groupBy("tenant_id")
        .agg(
            F.expr("sum(copies) AS rows_read"),
            F.expr("count_if(NOT committed) AS rolled_back"),
            F.expr("count_if(committed AND dropped IS NOT NULL) AS tenant_disabled"),
        )
        .join(inserted_counts, "tenant_id", "left")
        .fillna({"kept": 0})
        .selectExpr(
            "tenant_id",
            "rows_read",
            "rows_read - rolled_back - tenant_disabled - kept AS repeats",
            "rolled_back",
            "tenant_disabled",
            "kept",
        )
    )


def split_at_timestamps(
    df: DataFrame, column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield consecutive batches ending at each cutoff (exclusive), then the remaining rows."""
    for cutoff in sorted(cutoffs):
        yield df.filter(F.col(column) < timestamp_literal(cutoff))
        df = df.filter(F.col(column) >= timestamp_literal(cutoff))
    yield df


def filter_model_edits(changes: DataFrame, model: str) -> DataFrame:
    """Return the committed create, write and unlink changes for one model."""
    return changes.filter(F.col("model") == model).filter(
        f"committed AND op IN {EDIT_OPS}"
    )


def get_latest_edits(
    changes: DataFrame, model: str, id_column: str, *columns: str
) -> DataFrame:
    """Return each record's latest edit, with its ``seq``, a ``removed`` flag and ``columns``.

    Every change contains the full record state, so only the one with the highest seq is needed.
    """
    return (
        filter_model_edits(changes, model)
        .groupBy("tenant_id", F.col("record_id").alias(id_column))
        .agg(
            F.expr("max(seq) AS seq"),
            F.expr("max_by(op = 'unlink', seq) AS removed"),
            *(F.max_by(name, "seq").alias(name) for name in columns),
        )
    )


def current_partners(partners: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the feed's edits to partners, keeping the original flag as ``was_service_man``."""
    latest_edits = get_latest_edits(
        changes, "res.partner", "partner_id", "latitude", "longitude", "is_service_man"
    )
    return (
        partners.withColumnRenamed("is_service_man", "was_service_man")
        .join(latest_edits, ["tenant_id", "partner_id"], "full")
        .filter("removed IS NOT TRUE")
        .selectExpr(
            "partner_id",
            "tenant_id",
            "name",
            "if(seq IS NULL, partner_latitude, latitude) AS partner_latitude",
            "if(seq IS NULL, partner_longitude, longitude) AS partner_longitude",
            "if(seq IS NULL, was_service_man, is_service_man) AS is_service_man",
            "was_service_man",
        )
    )


def contractor_roster(partners: DataFrame, changes: DataFrame) -> DataFrame:
    """Return partners eligible for delivery and collection work, flagging newly eligible ones."""
    return (
        current_partners(partners, changes)
        .filter("is_service_man")
        .selectExpr(
            "tenant_id",
            "partner_id",
            "name",
            "was_service_man IS NOT TRUE AS newly_eligible",
        )
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Derive the create, write and unlink changes between two snapshots.

    ``written_fields`` lists the fields that differ. Unlike a real change feed, a snapshot diff
    cannot detect a write that left the value unchanged.
    """
    before = old.select(*key_columns, F.struct(*fields).alias("before"))
    after = new.select(*key_columns, F.struct(*fields).alias("after"))
    change_conditions = {
        name: f"after IS NOT NULL AND before.`{name}` IS DISTINCT FROM after.`{name}`"
        for name in sorted(fields)
    }
    op = first_matching_label(
        {"create": "before IS NULL", "unlink": "after IS NULL"}, "write"
    )
    return (
        before.join(after, list(key_columns), "full")
        .select(
            *key_columns,
            op.alias("op"),
            all_matching_labels(change_conditions).alias("written_fields"),
            F.coalesce("after", "before").alias("state"),
        )
        .filter("op != 'write' OR size(written_fields) > 0")
        .select(*key_columns, "op", "written_fields", "state.*")
    )
