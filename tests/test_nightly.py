"""Tests for the nightly run and the CLI."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldlake import cli
from fieldlake.plans import attendance_sql, outbox_sql, sales_sql, visits_sql
from fieldlake.plans.defaults import RUN_TIME
from fieldlake.plans.nightly import nightly_run
from fieldlake.plans.registry import JOBS
from fieldlake.sources.readers import InputError
from fieldlake.sources.tables import Store, Table
from tests.awkward import TENANT_PROFILES
from tests.helpers import (
    assert_matches_sql,
    collect_rows,
    query_duckdb_table,
    write_inputs,
)


def test_restart_reruns_only_incomplete_jobs(spark, awkward_dir, tmp_path, monkeypatch):
    store = Store(spark, tmp_path)
    original_write = Table._write

    def fail_during_site_audit(table, *args, **kwargs):
        if table.path.endswith("refused_punches"):
            raise RuntimeError("stopped on purpose")
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", fail_during_site_audit)
        nightly_run(spark, awkward_dir, store.path, RUN_TIME)
    completed_jobs = [
        job for (job,) in collect_rows(store.table("run_manifest").read(), "job")
    ]
    folders_before = [store.table(job).folders() for job in completed_jobs]
    assert completed_jobs and "punch_site_audit" not in completed_jobs

    row_counts = collect_rows(
        nightly_run(spark, awkward_dir, store.path, RUN_TIME), "job", "row_count"
    )
    assert len(row_counts) == 10
    assert all(
        store.table(job).read().count() == row_count for job, row_count in row_counts
    )
    assert [store.table(job).folders() for job in completed_jobs] == folders_before
    assert store.table("refused_punches").exists()
    for job, query in {
        "visit_compliance_report": visits_sql.VISIT_COMPLIANCE_REPORT,
        "punch_site_audit": attendance_sql.PUNCH_SITE_AUDIT,
        "employee_activity_counts": sales_sql.EMPLOYEE_ACTIVITY_COUNTS,
        "outbox_publish": outbox_sql.OUTBOX_PUBLISH,
    }.items():
        stored_df = (
            store.table(job)
            .read()
            .select(query_duckdb_table(awkward_dir, query).column_names)
        )
        assert_matches_sql(stored_df, awkward_dir, query)

    output_text = "".join(
        str(pq.read_table(f).to_pylist()) for f in tmp_path.rglob("*.parquet")
    )
    assert TENANT_PROFILES["pole"][2] not in output_text
    assert "signing_key" not in output_text and "'token'" not in output_text


def test_selected_job_runs_with_upstream_dependency(spark, tmp_path):
    input_dir = write_inputs(tmp_path)
    summary_df = nightly_run(
        spark, input_dir, None, RUN_TIME, only=["visit_compliance_report"]
    )
    assert collect_rows(summary_df) == [
        ("visit_compliance_report", 0, 0),
        ("visit_geofence_scoring", 0, 0),
    ]
    with pytest.raises(ValueError, match="no_such_job"):
        nightly_run(spark, input_dir, None, RUN_TIME, only=["no_such_job"])


def test_invalid_inputs_raise_before_any_write(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    invalid_table = pa.table({"product_id": ["1"], "tenant_id": ["t"]})
    pq.write_table(
        invalid_table, Path(input_dir, "product_variants.parquet", "part-0000.parquet")
    )
    with pytest.raises(
        InputError, match="product_id is string.*template_id is missing"
    ):
        nightly_run(spark, input_dir, tmp_path / "out", RUN_TIME)
    with pytest.raises(InputError, match="visits cannot be read"):
        nightly_run(spark, tmp_path / "nowhere", tmp_path / "out", RUN_TIME)
    assert not (tmp_path / "out").exists()


def test_cli_writes_and_compacts_report(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", visits=[{"visit_id": n} for n in range(5)]
    )
    report = Store(spark, tmp_path).table("latest_visits")
    cli.main(["latest_visits", input_dir, str(tmp_path), "--limit", "2"], spark)
    folders_before = report.append(report.read().limit(0)).folders()
    cli.main(["compact", report.path], spark)
    assert capsys.readouterr().out.split() == folders_before
    assert (len(folders_before), len(report.folders())) == (2, 1)
    assert collect_rows(report.read(), "visit_id") == [(3,), (4,)]


def test_cli_lists_all_jobs_and_requires_timestamp_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit):
        cli.main(["ticket_ledger_retention", "in", "out"])
    assert "--as-of" in capsys.readouterr().err
