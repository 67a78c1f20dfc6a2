"""Tests that approximate aggregates stay within their stated error bounds."""

import math
import random
from collections import defaultdict

from fieldlake.operators import estimates as operators
from fieldlake.plans import estimates
from fieldlake.plans.shared_sql import build_scored_visits_sql
from tests.helpers import collect_rows, query_duckdb_rows, write_inputs


def assert_quantiles(values, approx_quantiles, rank_error):
    values, n = sorted(values), len(values)
    for quantile, estimate in approx_quantiles.items():
        lower_bound = values[max(1, math.floor((quantile - rank_error) * n)) - 1]
        upper_bound = values[min(n, math.ceil((quantile + rank_error) * n) + 1) - 1]
        assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_customer_reach(spark, awkward_dir, awkward_tables):
    customers = defaultdict(set)
    for visit in awkward_tables["visits"]:
        day = (visit["check_in"] or visit["received_at"]).date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            if visit["partner_id"] is not None:
                customers[visit["tenant_id"], *period].add(visit["partner_id"])
    reach = estimates.approx_customer_reach(spark, awkward_dir)
    actual = {row[:3]: row[3] for row in collect_rows(reach)}
    assert actual.keys() == customers.keys()
    assert all(abs(actual[period] - len(ids)) <= 2 for period, ids in customers.items())


def test_new_visits_are_merged_into_stored_sketches(spark, tmp_path):
    for batch_id, customers in enumerate(([1, 2], [2, 3], [2, 3])):
        visits = [dict(visit_id=n, partner_id=n) for n in customers]
        input_dir = write_inputs(tmp_path / str(batch_id), visits=visits)
        reach = estimates.approx_customer_reach(spark, input_dir, tmp_path / "out")
    assert collect_rows(reach, "grain", "customers") == [
        ("all", 3),
        ("day", 3),
        ("month", 3),
    ]


def test_sketch_error_and_size_are_bounded_at_high_cardinality(spark):
    visits = spark.range(300_000).selectExpr(
        "'t' AS tenant_id",
        "id % 100003 AS partner_id",
        "timestamp_seconds(id % 40 * 86400) AS received_at",
        *(
            f"NULL AS {name}"
            for name in ("check_in", "purpose", "state", "geofence_radius_m")
        ),
    )
    sketches = operators.daily_customer_sketches(visits)
    [(total_reach,)] = collect_rows(
        operators.customer_reach(sketches).filter("grain = 'all'"), "customers"
    )
    assert abs(total_reach - 100_003) < 3_000
    assert sketches.filter("length(sketch) > 17000").isEmpty()


def test_distance_quantiles(spark, awkward_dir):
    reference_sql = f"""SELECT tenant_id, purpose, list(distance_m) FROM ({build_scored_visits_sql()})
                WHERE has_fix GROUP BY ALL"""
    actual = collect_rows(estimates.approx_distance_quantiles(spark, awkward_dir))
    for (*group_key, values), row in zip(
        query_duckdb_rows(awkward_dir, reference_sql), actual, strict=True
    ):
        assert row[:3] == (*group_key, len(values))
        assert_quantiles(values, dict(zip((0.5, 0.9, 0.99), row[3:])), 0.005)


def test_quantiles_of_a_large_skewed_group(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(4, 2) for _ in range(60_000)]
    visits = spark.createDataFrame([(value,) for value in values], "distance_m double")
    group_df = visits.selectExpr(
        "*", "'t' AS tenant_id", "'sales' AS purpose", "true AS has_fix"
    )
    [row] = collect_rows(
        operators.distance_quantiles(group_df), "p50_m", "p90_m", "p99_m"
    )
    assert_quantiles(values, dict(zip((0.5, 0.9, 0.99), row)), 0.002)


def test_arrival_lag(spark, awkward_dir, awkward_tables):
    lags = defaultdict(dict)
    for entity, table, event_time_col in (
        ("punch", "punches", "ts"),
        ("visit", "visits", "check_out"),
        ("delivery", "webhook_deliveries", "signed_at"),
    ):
        for record in awkward_tables[table]:
            event_time = record[event_time_col]
            received_at = record["received_at"]
            if event_time is not None:
                event_time_s = (
                    event_time if entity == "delivery" else int(event_time.timestamp())
                )
                key = record["tenant_id"], record[f"{entity}_id"]
                lags[entity, received_at.date()][key] = (
                    int(received_at.timestamp()) - event_time_s
                )
    actual = collect_rows(estimates.approx_arrival_lag(spark, awkward_dir))
    for group_key, row in zip(sorted(lags), actual, strict=True):
        values = list(lags[group_key].values())
        assert row[:4] == (*group_key, len(values), max(values))
        assert_quantiles(values, dict(zip((0.5, 0.95, 0.99), row[4:])), 0.002)
