"""Approximate aggregation jobs with documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import estimates, stock
from fieldlake.plans.visits import read_scored_visits
from fieldlake.sources.readers import read_changes, read_table, read_tables
from fieldlake.sources.tables import Store


def approx_customer_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge visits into the stored daily sketches and estimate distinct customers per period."""
    table = Store(spark, output_dir).table("customer_sketches", ["tenant_id", "day"])
    sketches = estimates.daily_customer_sketches(read_table(spark, input_dir, "visits"))
    if table.exists():
        sketches = estimates.merge_sketches(table.read(), sketches)
    return estimates.customer_reach(table.replace(sketches).read())


def approx_distance_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the distance from check-in to customer, to help tune geofence radii.

    The median and the 90th and 99th percentiles have a rank error of at most 0.05%. Visits without
    a GPS fix are excluded.
    """
    return estimates.distance_quantiles(read_scored_visits(spark, input_dir, "purpose"))


def approx_hot_products(
    spark: SparkSession, input_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Find products that account for at least ``min_share`` of a tenant's stock changes.

    These generate most of the sync traffic, so they benefit most from batching. Counts are exact.
    """
    return stock.hot_products(read_changes(spark, input_dir), min_share)


def approx_arrival_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the daily arrival lag, in seconds, of punches, visits and webhooks.

    The lag shows how long late-arriving data can still change reports. Percentiles have a rank
    error of at most 0.05%, and the maximum is exact.
    """
    event_tables = read_tables(
        spark, input_dir, "punches", "visits", "webhook_deliveries"
    )
    return estimates.arrival_lag(*event_tables)
