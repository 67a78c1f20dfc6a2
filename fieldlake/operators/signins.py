"""Reports over audited sign-in attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.times import MICROS_PER_SECOND, micros_between, utc_date


def daily_summary(attempt_outcomes: DataFrame) -> DataFrame:
    """Count attempts per tenant, UTC day and result, with each result's share of the day's total."""
    day_total = F.sum("attempts").over(Window.partitionBy("tenant_id", "attempt_date"))
    return (
        attempt_outcomes.groupBy(
            "tenant_id",
            utc_date("ts").alias("attempt_date"),
            F.coalesce("reason", "outcome").alias("result"),
        )
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count(DISTINCT remote_addr) AS addresses"),
        )
        .withColumn("day_share", F.col("attempts") / day_total)
    )


def access_audit_trail(attempt_outcomes: DataFrame) -> DataFrame:
    """Summarize successful sign-ins and ticket replays per operator and account."""
    return (
        attempt_outcomes.filter("outcome != 'rejected'")
        .withColumn("accepted", F.expr("outcome = 'accepted'"))
        .groupBy("tenant_id", "spent.operator", "spent.user_id")
        .agg(
            F.expr("count_if(accepted) AS signins"),
            F.expr("count(DISTINCT spent.remote_addr) AS addresses"),
            F.expr("min(if(accepted, ts, NULL)) AS first_at"),
            F.expr("max(if(accepted, ts, NULL)) AS last_at"),
            F.expr("count_if(NOT accepted) AS replays"),
            F.expr("count_if(remote_addr != spent.remote_addr) AS foreign_replays"),
        )
    )


def detect_failure_bursts(
    audited_attempts: DataFrame, max_gap_s: int, min_attempts: int
) -> DataFrame:
    """Sessionize rejected attempts into bursts per remote address, across tenants.

    A gap longer than ``max_gap_s`` starts a new burst. Attempts in one ``max_gap_s`` time bucket
    always belong to the same burst, so they are pre-aggregated. The window then processes at most
    one row per bucket, regardless of how many attempts an address makes.
    """
    buckets = (
        audited_attempts.filter("verdict != 'valid' AND remote_addr IS NOT NULL")
        .groupBy("remote_addr", F.floor(F.unix_seconds("ts") / max_gap_s).alias("slot"))
        .agg(
            F.expr("min(ts) AS first_at"),
            F.expr("max(ts) AS last_at"),
            F.expr("count(*) AS attempts"),
            F.expr("arrays_zip(collect_set(tenant_id), collect_set(verdict)) AS seen"),
        )
    )
    window = Window.partitionBy("remote_addr").orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(window), "first_at")
    return (
        buckets.withColumn("starts_run", gap_micros > max_gap_s * MICROS_PER_SECOND)
        .withColumn("run", F.count_if("starts_run").over(window))
        .selectExpr("*", "posexplode(seen) AS (place, item)")
        .groupBy("remote_addr", "run")
        .agg(
            F.expr("min(first_at) AS started_at"),
            F.expr("max(last_at) AS ended_at"),
            F.expr("sum(if(place = 0, attempts, 0)) AS attempts"),
            F.expr("count(DISTINCT item.`0`) AS tenant_count"),
            F.expr("count(DISTINCT item.`1`) AS reason_count"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .drop("run")
    )
