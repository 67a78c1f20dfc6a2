"""Receiver-side validation, decoding and reconciliation of logged webhook requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import prevent_inlining, first_matching_label
from fieldlake.functions.json_values import (
    json_id_list,
    json_object,
    json_string,
    json_non_empty_string,
)
from fieldlake.functions.signing import body_signature, hmac_key
from fieldlake.functions.times import seconds_between
from fieldlake.operators.changesets import EVENT_NAMES, LIST_MEMBERS

MAX_DELIVERY_AGE_S = 300


def audit_deliveries(
    deliveries: DataFrame, tenants: DataFrame, max_age_s: int = MAX_DELIVERY_AGE_S
) -> DataFrame:
    """Validate each delivery's signature and timestamp, adding ``age_s`` and ``verdict``.

    The timestamp is not signed, so the age check detects delays but cannot prove freshness.
    """
    signing_keys = tenants.select(
        "tenant_id", hmac_key("webhook_secret").alias("signing_key")
    )
    has_valid_signature = F.col("signature") == body_signature("signing_key", "body")
    rejection_conditions = {
        "no_secret": "signing_key IS NULL",
        "bad_signature": ~has_valid_signature.eqNullSafe(True),
        "no_timestamp": "signed_at IS NULL",
        "stale": F.col("signed_at") < F.unix_seconds("received_at") - max_age_s,
    }
    return deliveries.join(signing_keys, "tenant_id", "left").select(
        *deliveries.columns,
        F.expr("try_subtract(unix_seconds(received_at), signed_at) AS age_s"),
        first_matching_label(rejection_conditions, "accepted").alias("verdict"),
    )


def decode_deliveries(audited_deliveries: DataFrame) -> DataFrame:
    """Return accepted deliveries with the body parsed into ``document`` and a ``usable`` flag.

    A body is usable if it is a single JSON object whose ``tenant_id`` matches the signing tenant.
    """
    tenant_matches = json_string("document", "tenant_id").eqNullSafe(F.col("tenant_id"))
    return (
        audited_deliveries.filter("verdict = 'accepted'")
        .withColumn("document", prevent_inlining(json_object("body")))
        .withColumn("usable", tenant_matches)
    )


def extract_messages(decoded_deliveries: DataFrame) -> DataFrame:
    """Extract the inbox fields from each delivery, keeping the raw body only if it is unusable."""
    event_name = F.coalesce(
        json_non_empty_string("document", "event"),
        json_non_empty_string("document", "msg_key"),
    )
    return decoded_deliveries.select(
        "delivery_id",
        "tenant_id",
        "received_at",
        event_name.alias("event_name"),
        json_non_empty_string("document", "dedupe_key").alias("dedupe_key"),
        json_non_empty_string("document", "employee_id").alias("employee_ref"),
        json_non_empty_string("document", "customer_name").alias("customer_name"),
        "usable",
        F.expr("if(usable, NULL, body) AS body"),
    )


def build_inbox(messages: DataFrame) -> DataFrame:
    """Deduplicate usable messages, keeping the earliest per tenant and dedupe key.

    Messages without a dedupe key are all kept.
    """
    message_struct = F.struct(
        "received_at", "delivery_id", "event_name", "employee_ref", "customer_name"
    )
    return (
        messages.filter("usable")
        .groupBy(
            "tenant_id",
            "dedupe_key",
            F.expr("if(dedupe_key IS NULL, delivery_id, NULL)"),
        )
        .agg(F.min(message_struct).alias("kept"), F.count("*").alias("copies"))
        .select("tenant_id", "dedupe_key", "kept.*", "copies")
        .select(*messages.drop("usable", "body").columns, "copies")
    )


def dirty_records(decoded_deliveries: DataFrame) -> DataFrame:
    """Return the distinct records referenced by received catalog and stock events."""
    id_maps = [
        F.when(
            F.col("event_name") == EVENT_NAMES[kind],
            F.try_variant_get("document", f"$.{field_name}", "map<string, variant>"),
        )
        for kind, field_name in LIST_MEMBERS.items()
    ]
    event_cols = ["tenant_id", "event_name", "received_at"]
    return (
        decoded_deliveries.filter("usable")
        .withColumn("event_name", json_string("document", "event"))
        .select(*event_cols, F.explode(F.coalesce(*id_maps)).alias("target", "ids"))
        .select(
            *event_cols, "target", F.explode(json_id_list("ids")).alias("record_id")
        )
        .groupBy("tenant_id", "event_name", "target", "record_id")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("min(received_at) AS first_received_at"),
            F.expr("max(received_at) AS last_received_at"),
        )
    )


def find_suspected_replays(
    audited_deliveries: DataFrame, max_age_s: int = MAX_DELIVERY_AGE_S
) -> DataFrame:
    """Find bodies accepted again more than ``max_age_s`` after they were first accepted.

    The timestamp is not signed, so an intercepted request can be replayed with a fresh one. A valid
    signature identifies its body, so grouping by signature avoids shuffling the bodies.

    A result is ``conclusive`` only if the body has a dedupe key. Catalog and stock bodies have
    none, and two legitimate updates to the same record produce identical bodies.
    """
    event_name = F.coalesce(
        json_non_empty_string("document", "event"),
        json_non_empty_string("document", "msg_key"),
    )
    has_dedupe_key = json_non_empty_string("document", "dedupe_key").isNotNull()
    return (
        decode_deliveries(audited_deliveries)
        .withColumns({"event_name": event_name, "conclusive": has_dedupe_key})
        .groupBy("tenant_id", "signature", "event_name", "conclusive")
        .agg(
            F.expr(
                "min(struct(received_at, delivery_id)).delivery_id AS first_delivery_id"
            ),
            F.expr("count(*) AS copies"),
            F.expr("min(received_at) AS first_received_at"),
            F.expr("max(received_at) AS last_received_at"),
        )
        .filter(seconds_between("first_received_at", "last_received_at") > max_age_s)
        .drop("signature")
    )


def reconcile_deliveries(
    expected_notifications: DataFrame, audited_deliveries: DataFrame
) -> DataFrame:
    """Reconcile expected notifications with deliveries, returning a status per dedupe key."""
    received_notifications = (
        audited_deliveries.filter("tenant_id IS NOT NULL")
        .withColumn("document", prevent_inlining(json_object("body")))
        .select(
            "tenant_id",
            json_non_empty_string("document", "dedupe_key").alias("dedupe_key"),
            "verdict",
        )
        .filter("dedupe_key IS NOT NULL")
    )
    status_conditions = {
        "unexpected": "first_seq IS NULL",
        "missing": "deliveries = 0",
        "refused": "accepted = 0",
    }
    return (
        expected_notifications.unionByName(
            received_notifications, allowMissingColumns=True
        )
        .groupBy("tenant_id", "dedupe_key")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("count(verdict) AS deliveries"),
            F.expr("count_if(verdict = 'accepted') AS accepted"),
        )
        .withColumn("status", first_matching_label(status_conditions, "delivered"))
    )
