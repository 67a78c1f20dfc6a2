"""Tests for table storage, incremental ingestion and scratch directories."""

import re
import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fieldlake.sources.intake import new_rows
from fieldlake.sources.scratch import materialize, scratch_scope, shared_dir
from fieldlake.sources.tables import Store, Table
from tests.helpers import at, append_input_file, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ["id"])


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, value string")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(pairs(spark, (1, "a")))
    table.insert_new(pairs(spark, (1, "changed"), (2, "b")))
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]


def test_merge_handles_upserts_deletes_reinserts_and_null_keys(spark, table):
    snapshot_df = table.replace(
        pairs(spark, (None, "n"), (1, "a"), (2, "b"), (3, "c"))
    ).read()
    changes_df = pairs(spark, (None, "N"), (1, None), (2, None), (4, "d"))
    table.merge(changes_df.withColumn("gone", F.isnull("value")), delete_flag="gone")
    table.insert_new(pairs(spark, (2, "back")))

    expected = [(None, "N"), (2, "back"), (3, "c"), (4, "d")]
    assert collect_rows(Table(spark, table.path).read()) == expected
    assert collect_rows(table.compact().read()) == expected
    assert (len(table.folders()), len(table.superseded())) == (1, 3)
    assert collect_rows(snapshot_df) == [(None, "n"), (1, "a"), (2, "b"), (3, "c")]


def test_compaction_runs_only_on_request_for_fragmented_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fieldlake.sources.tables.CROWDED_LOADS", 3)
    store = Store(spark, tmp_path)
    hot_table = store.table("busy", ["id"])
    cold_table = store.table("quiet", ["id"])
    for i, table in enumerate([hot_table] * 4 + [cold_table] * 2):
        table.merge(pairs(spark, (i % 3, str(i))))
    assert len(hot_table.folders()) == 4
    store.compact_crowded()
    assert (len(hot_table.folders()), len(cold_table.folders())) == (1, 2)
    assert collect_rows(hot_table.read()) == [(0, "3"), (1, "1"), (2, "2")]


def test_compaction_preserves_concurrent_write(spark, table, monkeypatch):
    table.replace(pairs(spark, (1, "a"))).merge(pairs(spark, (2, "b")))
    compacting_table = Table(spark, table.path)
    original_write = Table._write

    def write_after_concurrent_merge(*args, **kwargs):
        table.merge(pairs(spark, (1, "meanwhile")))
        return original_write(compacting_table, *args, **kwargs)

    monkeypatch.setattr(compacting_table, "_write", write_after_concurrent_merge)
    assert collect_rows(compacting_table.compact().read()) == [
        (1, "meanwhile"),
        (2, "b"),
    ]


@pytest.fixture
def dated(spark, tmp_path):
    table = Table(spark, str(tmp_path / "dated"), ["id"], dated_by="ts")
    return table.replace(make_dated_df(spark, 0, 1, 7, 8, 14, 21, None))


def make_dated_df(spark, *days):
    rows = [
        (-1 if day is None else day, None if day is None else at(days=day))
        for day in days
    ]
    return spark.createDataFrame(rows, "id bigint, ts timestamp")


def get_week_partitions(paths):
    return sorted({re.search(r"_from=\d+-([\d-]+)", path)[1] for path in paths})


def test_lookup_prunes_partitions_outside_batch(spark, dated):
    batch_df = make_dated_df(spark, 1, 2, 21, None)
    unseen_df = dated.unseen(batch_df)
    assert collect_rows(unseen_df, "id") == [(2,)]
    assert get_week_partitions(unseen_df.inputFiles()) == ["03-03", "03-24", "12-31"]
    partitions = dated.partitions_of(make_dated_df(spark, 7), before=timedelta(hours=1))
    assert get_week_partitions(dated.read(within=partitions).inputFiles()) == [
        "03-03",
        "03-10",
    ]


def test_compaction_rewrites_only_modified_partitions(spark, dated):
    unchanged = [
        folder
        for folder in dated.folders()
        if get_week_partitions([folder]) != ["03-10"]
    ]
    changes_df = make_dated_df(spark, 7, 8, 9).selectExpr("*", "id < 9 AS gone")
    Table(spark, dated.merge(changes_df, delete_flag="gone").path).compact()
    assert dated.folders()[:-1] == unchanged
    assert collect_rows(dated.read(), "id") == [(-1,), (0,), (1,), (9,), (14,), (21,)]


def test_expire_drops_old_partitions_and_rewrites_only_cutoff_partition(dated):
    retained_folders = dated.folders()[2:]
    dated.expire(at(days=8))
    assert get_week_partitions(dated.superseded()) == ["03-03", "03-10"]
    assert dated.folders()[:-1] == retained_folders
    for folder in dated.expire(at(days=8)).superseded():
        shutil.rmtree(folder)
    assert collect_rows(dated.read(), "id") == [(-1,), (8,), (14,), (21,)]


def test_empty_table_preserves_schema(spark, table):
    table.replace(pairs(spark))
    assert Table(spark, table.path).read().dtypes == [
        ("id", "bigint"),
        ("value", "string"),
    ]


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("id", "if(id = 8, raise_error('stopped'), '') v")
        )
    assert collect_rows(table.read()) == [(1, "a")]


def test_files_without_a_success_marker_are_ignored(spark, table):
    table.replace(pairs(spark, (1, "a"))).replace(pairs(spark, (2, "half written")))
    Path(table.folders()[0], "_SUCCESS").unlink()
    assert collect_rows(table.merge(pairs(spark, (3, "c"))).read()) == [
        (1, "a"),
        (3, "c"),
    ]


def test_log_preserves_completed_task_output_after_job_failure(spark, table):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    fail_last_expr = f"if(id = {num_tasks - 1}, raise_error('stopped'), '') AS value"
    with pytest.raises(Exception, match="stopped"):
        table.log(
            spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
                "id", fail_last_expr
            )
        )
    assert num_tasks // 2 <= table.read().count() < num_tasks


def test_compaction_skips_latest_log_load(spark, table):
    for i in range(3):
        table.log(pairs(spark, (i, "a")))
    latest_folder = table.folders()[-1]
    assert table.compact().folders()[1:] == [latest_folder]
    assert table.read().count() == 3


def test_new_rows_redelivers_files_until_successfully_processed(spark, tmp_path):
    input_dir = tmp_path / "in put%20"
    store = Store(spark, tmp_path / "out")

    def consume_ids(**options):
        with new_rows(store, "job", str(input_dir), "sites", **options) as batch_df:
            return [site_id for (site_id,) in collect_rows(batch_df, "site_id")]

    append_input_file(input_dir, "sites", [{"site_id": 1}])
    assert (consume_ids(), consume_ids()) == ([1], [])
    append_input_file(input_dir, "sites", [{"site_id": 2}])
    with pytest.raises(RuntimeError), new_rows(store, "job", str(input_dir), "sites"):
        raise RuntimeError("stopped on purpose")
    assert consume_ids() == [2]
    with new_rows(store, "job", str(input_dir), "sites"):
        append_input_file(input_dir, "sites", [{"site_id": 3}])
    assert (consume_ids(), consume_ids(rescan=True), consume_ids()) == (
        [3],
        [1, 2, 3],
        [],
    )


def test_new_rows_preserves_partition_columns(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    for tenant in ("a", "b"):
        site_df = spark.sql(f"SELECT 1L AS site_id, '{tenant}' AS tenant_id")
        site_df.write.partitionBy("tenant_id").mode("append").parquet(
            f"{tmp_path}/sites.parquet"
        )
        with new_rows(store, "job", str(tmp_path), "sites") as batch_df:
            assert collect_rows(batch_df, "tenant_id") == [(tenant,)]


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_path = materialize_and_get_path(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialize_and_get_path(spark.range(3))
        assert scoped_path.is_relative_to(urlparse(shared_dir(spark)).path)
    assert unscoped_path.exists() and not scoped_path.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
