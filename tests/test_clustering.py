"""Tests for lookup correctness and data skipping in clustered tables with default Parquet settings."""

import random
import shutil
from pathlib import Path

import pytest

from fieldlake.concurrency import run_concurrently
from fieldlake.sources.clustering import (
    IDS_PER_PARTITION,
    IDS_PER_PARTITION_SETTING,
    MAX_PROBES,
    PAGE_ROWS,
    cluster_by_counter,
    cluster_by_hash,
)
from fieldlake.sources.intake import ClusteredLookupTable, up_to_date
from fieldlake.sources.scratch import materialize, scratch_dir, scratch_scope
from fieldlake.sources.tables import Store, Table
from tests.helpers import configured, append_input_file, collect_rows, rows_read

KEY = ["tenant_id", "id"]
BY_ID = cluster_by_counter("id", "tenant_id")
BY_HASH = cluster_by_hash(*KEY)


def keys(spark, *rows):
    return spark.createDataFrame(list(rows), "tenant_id string, id bigint")


def make_history_df(spark, num_ids):
    return spark.range(num_ids).selectExpr(
        "explode(array('a', 'b')) AS tenant_id", "id"
    )


def get_scanned_partitions(df):
    return {Path(file).parent.name for file in df.inputFiles()}


@pytest.mark.parametrize("clustering", [BY_ID, BY_HASH])
@pytest.mark.parametrize(("ranges", "probes"), [(256, 20_000), (3, 20_000), (8, 256)])
def test_lookup_is_exact_regardless_of_range_and_probe_limits(
    spark, monkeypatch, clustering, ranges, probes
):
    monkeypatch.setattr("fieldlake.sources.clustering.MAX_RANGES", ranges)
    monkeypatch.setattr("fieldlake.sources.clustering.MAX_PROBES", probes)
    ids = [*range(-900, 9_000, 3), 2**40, 2**40 + 3, 2**63 - 1, -(2**63)]
    stored_keys = [
        (tenant, row_id) for tenant in ("a", "it's \\ é", "") for row_id in ids
    ]
    lookup_keys = random.Random(0).sample(stored_keys, 400) + stored_keys[-4:]
    table = (
        Store(spark)
        .table("table", KEY, clustering=clustering)
        .replace(keys(spark, *stored_keys))
    )
    keys_df = keys(spark, *lookup_keys, ("a", 1), ("other", 3), ("a", None), (None, 3))
    assert collect_rows(Table(spark, table.path).lookup(keys_df)) == sorted(
        set(lookup_keys)
    )
    assert table.lookup(keys_df.limit(0)).inputFiles() == []


def test_sequential_id_lookup_prunes_partitions_and_pages(spark):
    table = Store(spark).table("table", KEY, clustering=BY_ID)
    table.replace(make_history_df(spark, 4 * IDS_PER_PARTITION))
    latest_keys = [("a", 4 * IDS_PER_PARTITION - offset) for offset in range(-5, 21)]
    result_df = table.lookup(keys(spark, *latest_keys, ("b", 7)))
    assert get_scanned_partitions(result_df) == {"_from=0", "_from=3"}
    assert (
        result_df.count() == 21 and rows_read(spark, result_df.collect) <= 6 * PAGE_ROWS
    )


def test_hash_lookup_reads_one_page_for_existing_key_and_none_for_missing_keys(spark):
    table = (
        Store(spark)
        .table("table", KEY, clustering=BY_HASH)
        .replace(make_history_df(spark, 30_000))
    )
    hit_df = table.lookup(keys(spark, ("a", 5)))
    assert len(get_scanned_partitions(hit_df)) == 1
    assert 0 < rows_read(spark, hit_df.collect) <= PAGE_ROWS
    miss_df = table.lookup(keys(spark, *(("c", row_id) for row_id in range(2_000))))
    assert rows_read(spark, miss_df.collect) == 0


def test_nearby_scans_large_contiguous_id_batch_once(spark):
    table = (
        Store(spark)
        .table("table", KEY, clustering=BY_ID)
        .replace(make_history_df(spark, 10))
    )
    batch = materialize(make_history_df(spark, MAX_PROBES))
    assert rows_read(spark, lambda: table.nearby(batch)) == 2 * MAX_PROBES


def test_unseen_does_not_shuffle_large_batch_with_few_existing_keys(spark):
    df = make_history_df(spark, 20_000)
    table = (
        Store(spark)
        .table("table", KEY, clustering=BY_ID)
        .replace(df.filter("id % 2 = 0"))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        unseen_df = table.unseen(materialize(df.filter("id % 2 = 1 OR id = 10")))
        assert (
            "hashpartitioning"
            not in unseen_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_rows(unseen_df) == collect_rows(df.filter("id % 2 = 1"))


def test_compaction_rewrites_only_modified_partitions(spark):
    table = Store(spark).table("table", KEY, clustering=BY_ID)
    table.replace(
        keys(spark, *(("a", partition * IDS_PER_PARTITION) for partition in (0, 2, 10)))
    )
    unchanged_dirs = table.folders()[:2]
    changes = keys(spark, ("a", 10 * IDS_PER_PARTITION), ("b", 10 * IDS_PER_PARTITION))
    table.merge(changes.selectExpr("*", "tenant_id = 'a' AS gone"), "gone")
    assert Table(spark, table.path).compact().folders()[:-1] == unchanged_dirs
    assert collect_rows(table.lookup(changes), "tenant_id") == [("b",)]


@pytest.mark.parametrize("clustering", [BY_ID, BY_HASH])
def test_table_preserves_partitioning_when_config_changes(spark, clustering):
    with configured(
        spark, {IDS_PER_PARTITION_SETTING: "6", "spark.sql.shuffle.partitions": "7"}
    ):
        original = (
            Store(spark)
            .table("table", KEY, clustering=clustering)
            .replace(make_history_df(spark, 20))
        )
    reopened = Table(spark, original.path, KEY, clustering=clustering)
    reopened.append(make_history_df(spark, 40).filter("id >= 20"))
    assert reopened.lookup(
        make_history_df(spark, 40)
    ).count() == 80 and reopened.partitions() == set(range(7))


def test_lookup_table_ingests_new_files_and_rebuilds_when_file_is_replaced(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    table = Store(spark).table(
        "copy", clustering=cluster_by_counter("site_id", "tenant_id")
    )
    lookup_table = ClusteredLookupTable(
        table, str(input_dir), "sites", lambda df: df.drop("radius")
    )
    keys_df = spark.range(3).selectExpr("'t1' AS tenant_id", "id AS site_id")

    def ingest_and_get_names(*sites):
        if sites:
            append_input_file(
                input_dir,
                "sites",
                [dict(site_id=site_id, name=name) for site_id, name in sites],
            )
        with up_to_date(lookup_table):
            return [
                name for (name,) in collect_rows(lookup_table.around(keys_df), "name")
            ]

    assert ingest_and_get_names((1, "a")) == ["a"]
    assert (
        ingest_and_get_names((2, "b"), (900_000, "far"))
        == ingest_and_get_names()
        == ["a", "b"]
    )
    assert table.version() == 2
    shutil.rmtree(input_dir)
    assert ingest_and_get_names((2, "renamed")) == ["renamed"]


def test_concurrent_steps_share_scratch_scope_and_finish_before_error_is_raised(spark):
    results = []
    with scratch_scope(spark):
        scratch_paths = [
            scratch_dir(spark, "a"),
            *run_concurrently(spark, lambda: scratch_dir(spark, "b")),
        ]
    assert len({Path(path).parent for path in scratch_paths}) == 1
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
