"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import seconds_between, utc_date
from fieldlake.operators.normalization import apply_defaults

# 2 ** 14 registers give a standard error below 1%, in at most 16 KiB per sketch.
_HLL_PRECISION = 14
# The rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def daily_customer_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visited customers per tenant and UTC day."""
    return (
        apply_defaults(visits.filter("partner_id IS NOT NULL"), "visits")
        .groupBy("tenant_id", utc_date("check_in").alias("day"))
        .agg(F.hll_sketch_agg("partner_id", _HLL_PRECISION).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame, new_sketches: DataFrame) -> DataFrame:
    """Merge two sets of daily sketches by tenant and day. The merge is idempotent."""
    combined = sketches.unionByName(new_sketches)
    return combined.groupBy("tenant_id", "day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by rolling up daily sketches."""
    periods_expr = """stack(3,
        'day', day, 'month', trunc(day, 'month'), 'all', date(NULL)
    ) AS (grain, period_start)"""
    return (
        sketches.selectExpr("tenant_id", periods_expr, "sketch")
        .groupBy("tenant_id", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def distance_quantiles(scored_visits: DataFrame) -> DataFrame:
    """Estimate check-in distance quantiles per tenant and purpose, for visits with a GPS fix."""
    quantiles = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        scored_visits.filter("has_fix")
        .groupBy("tenant_id", "purpose")
        .agg(F.count("*").alias("visits"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50_m", "q[1] AS p90_m", "q[2] AS p99_m")
    )


def arrival_lag(
    punches: DataFrame, visits: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize arrival lag in seconds per entity type and UTC arrival date."""

    def compute_lags(
        records: DataFrame, entity: str, id_column: str, event_time_column: str
    ) -> DataFrame:
        deduplicated = records.select(
            "tenant_id", id_column, event_time_column, "received_at"
        ).distinct()
        lag = seconds_between(event_time_column, "received_at")
        return deduplicated.select(
            F.lit(entity).alias("entity"), "received_at", lag.alias("lag_s")
        )

    delivery_lags = deliveries.selectExpr(
        "'delivery' AS entity",
        "received_at",
        "try_subtract(unix_seconds(received_at), signed_at) AS lag_s",
    )
    quantiles = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        compute_lags(punches, "punch", "punch_id", "ts")
        .unionByName(compute_lags(visits, "visit", "visit_id", "check_out"))
        .unionByName(delivery_lags)
        .filter("lag_s IS NOT NULL")
        .groupBy("entity", utc_date("received_at").alias("received_date"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("max(lag_s) AS max_s"),
            quantiles.alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50_s", "q[1] AS p95_s", "q[2] AS p99_s")
    )
