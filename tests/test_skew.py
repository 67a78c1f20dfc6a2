"""Tests that splitting hot keys to mitigate data skew does not change results."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fieldlake.operators import sequences
from fieldlake.operators.skew import find_hot_keys, lookup_join, salted_join
from fieldlake.plans.registry import JOBS
from tests.helpers import assert_matches_sql, configured, collect_rows
from tests.test_results_match_sql import REFERENCE_SQL_BY_JOB


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build skewed data: a third of the rows on one key, with tied times and one outlier time."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, None, rng.randrange(150)]),
            rng.randrange(40),
            n,
            rng.randrange(-5, 9),
        )
        for n in range(600)
    ] + [(0, 2**62, 600, 1)]
    return rows, spark.createDataFrame(rows, "key int, time bigint, id int, value int")


def test_only_keys_exceeding_task_size_are_hot(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key")
    assert collect_rows(find_hot_keys(df, ["key"]), "_rows") == [(300_000,)]


def test_hot_key_detection_uses_row_weights(spark):
    df = spark.range(900).selectExpr(
        "id % 3 AS key", "if(id % 3 = 0, 1000, 1) AS copies"
    )
    assert collect_rows(find_hot_keys(df, ["key"], weight="copies"), "_rows") == [
        (300_000,)
    ]


def test_window_measures_on_split_keys_match_sequential_reference(
    lopsided, everything_hot
):
    rows, df = lopsided
    result_df = sequences.with_window_measures(
        df.union(df.filter("id % 5 = 0")),
        ["key"],
        ["time", "id"],
        drop_repeats=True,
        number=sequences.row_number(),
        so_far=sequences.running_sum("value"),
        in_all=sequences.total("value"),
        best=sequences.running_max("value"),
        best_before=sequences.max_before("value"),
        best_of_all=sequences.overall_max("value"),
        before=sequences.lag_struct("id"),
        after=sequences.lead_struct("id"),
    ).withColumns({"before": F.col("before.id"), "after": F.col("after.id")})

    expected = []
    for key in {row[0] for row in rows} - {None}:
        sorted_rows = sorted(row for row in rows if row[0] == key)
        ids = [None, *(row[2] for row in sorted_rows), None]
        values = [row[3] for row in sorted_rows]
        for n, row in enumerate(sorted_rows, 1):
            sums = sum(values[:n]), sum(values)
            maxima = max(values[:n]), max(values[: n - 1], default=None), max(values)
            expected.append((*row, n, *sums, *maxima, ids[n - 1], ids[n + 1]))
    assert collect_rows(result_df) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(2_000_000).selectExpr("0 AS key", "0 AS time", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = sequences.with_window_measures(
            df, ["key"], ["time", "id"], n=sequences.row_number()
        )
        by_partition = numbered_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        partition_counts = collect_rows(
            by_partition.agg(F.expr("count_if(n = id + 1) AS in_place")), "in_place"
        )
    assert sum(count for (count,) in partition_counts) == 2_000_000
    assert len(partition_counts) > 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, everything_hot, how):
    _, facts_df = lopsided
    tags = [(0, "a"), (0, "b"), (None, "c"), (7, "d")]
    lookup_df = spark.createDataFrame(tags, "key int, tag string")
    salted_df = salted_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert collect_rows(salted_df) == collect_rows(facts_df.join(lookup_df, "key", how))


@pytest.fixture
def stored_tags(spark, tmp_path):
    path = str(tmp_path / "50% of tags")
    spark.range(50).selectExpr("id AS key", "-id AS tag").write.parquet(path)
    return spark.read.parquet(path)


def test_small_lookup_join_skips_hot_key_detection(spark, stored_tags, capsys):
    facts_df = spark.range(100).selectExpr("id % 50 AS key", "id")
    lookup_join(facts_df, stored_tags, ["key"], ["id"]).explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_non_broadcast_lookup_join_splits_hot_key_across_partitions(spark, stored_tags):
    facts_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id % 50) AS key", "id")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    with configured(spark, settings):
        joined_df = lookup_join(facts_df, stored_tags, ["key"], ["id"]).filter(
            "tag = -key"
        )
        by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        partition_counts = by_partition.agg(
            F.count("*"), F.expr("count_if(key = 7)")
        ).collect()
    assert sum(row_count for _, row_count, _ in partition_counts) == 30_000
    assert max(hot_row_count for _, _, hot_row_count in partition_counts) < 5_000


def test_jobs_match_reference_sql_with_salted_lookups(
    spark, awkward_dir, everything_hot
):
    def assert_job_matches_sql(job):
        assert_matches_sql(
            JOBS[job](spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job]
        )

    jobs = [
        *("record_validation", "visit_geofence_scoring", "visit_order_conversion"),
        *(
            "punch_site_audit",
            "attendance_sites",
            "attendance_exceptions",
            "site_occupancy",
        ),
        *("stock_dirty_set", "stock_on_hand_merge"),
    ]
    broadcast_disabled = configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_job_matches_sql, jobs))
