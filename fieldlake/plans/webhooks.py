"""Jobs that process the receiver's webhook request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import webhooks
from fieldlake.plans.outbox import get_expected_notification_keys
from fieldlake.sources.readers import read_tables
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store


def webhook_delivery_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each delivery's signature and age verdict, and quarantine rejected requests in full.

    The verdict is no_secret, bad_signature, no_timestamp, stale (over five minutes old) or
    accepted. Bodies are not parsed.
    """
    store = Store(spark, output_dir)
    audit_columns = ["delivery_id", "tenant_id", "age_s", "verdict"]
    request_expr = "if(verdict = 'accepted', NULL, struct(body, signature, signed_at, received_at))"
    audited_df = materialize(
        _read_audited_deliveries(spark, input_dir).selectExpr(
            *audit_columns, f"{request_expr} AS request"
        )
    )
    rejected_df = audited_df.filter("verdict != 'accepted'").select(
        *audit_columns, "request.*"
    )
    store.table("refused_deliveries", ["delivery_id"]).replace(rejected_df)
    audit_table = store.table("webhook_delivery_audit", ["delivery_id"])
    return audit_table.replace(audited_df.select(*audit_columns)).read()


def webhook_inbox(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated valid events, and quarantine accepted deliveries with an invalid body.

    The inbox holds the events that the receiver should process. ``copies`` is the number of
    deliveries of each event.
    """
    store = Store(spark, output_dir)
    messages = materialize(
        webhooks.extract_messages(_read_decoded_deliveries(spark, input_dir))
    )
    request_columns = ("delivery_id", "tenant_id", "received_at", "body")
    invalid_df = messages.filter("NOT usable").select(*request_columns)
    store.table("unusable_deliveries", ["delivery_id"]).replace(invalid_df)
    inbox_table = store.table("webhook_inbox", ["delivery_id"])
    return inbox_table.replace(webhooks.build_inbox(messages)).read()


def webhook_dirty_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge all received catalog and stock events into a deduplicated list of records to fetch.

    A record referenced by several events is fetched once. ``target`` is a model or a warehouse id.
    """
    return webhooks.dirty_records(_read_decoded_deliveries(spark, input_dir))


def webhook_replay_suspects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find signed bodies that passed the age check again long after their first delivery.

    Only rows marked ``conclusive`` are confirmed replays. Two legitimate edits of the same record
    produce identical catalog or stock bodies, so those rows are only candidates for review.
    """
    return webhooks.find_suspected_replays(_read_audited_deliveries(spark, input_dir))


def outbox_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the notifications expected from the change feed against deliveries, by dedupe key.

    Senders are fire-and-forget, so this is the only way to detect a lost notification. ``status``
    is delivered, refused, missing or unexpected.
    """
    return webhooks.reconcile_deliveries(
        get_expected_notification_keys(spark, input_dir),
        _read_audited_deliveries(spark, input_dir),
    )


def _read_audited_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    deliveries, tenants = read_tables(spark, input_dir, "webhook_deliveries", "tenants")
    return webhooks.audit_deliveries(deliveries, tenants)


def _read_decoded_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    return webhooks.decode_deliveries(_read_audited_deliveries(spark, input_dir))
