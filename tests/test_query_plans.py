"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from fieldlake.plans.registry import JOBS
from fieldlake.sources.readers import read_table
from tests.helpers import configured


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        JOBS[job](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "attendance_exceptions",
        "attendance_visit_nesting",
        "employee_documents",
        "latest_tickets",
        "outbox_build",
        "outbox_reconciliation",
        "overlapping_sites",
        "visit_order_conversion",
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_single_partition(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan_of(job)
    )


def test_unused_columns_are_pruned(plan_of):
    assert not re.search("photo|notes|signature", plan_of("visit_group_counts"))


def test_model_and_time_filters_are_pushed_down(plan_of):
    assert "EqualTo(model,hr.leave)" in plan_of("leave_notifications")
    assert "GreaterThan(commit_ts," in plan_of("catalog_delta_pull")
    assert "GreaterThanOrEqual(check_in," in plan_of("visits_in_period")


@pytest.mark.parametrize(("size_limit", "broadcast"), [(10**6, True), (10, False)])
def test_tenants_are_broadcast_only_if_small(
    spark, plan_of, monkeypatch, size_limit, broadcast
):
    monkeypatch.setattr(
        "fieldlake.sources.readers.MAX_BROADCAST_FILE_BYTES", size_limit
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("BroadcastHashJoin" in plan_of("leave_notifications")) == broadcast


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 50, Partial" in plan_of("latest_visits")


def test_audit_filters_do_not_duplicate_token_parsing(plan_of):
    assert plan_of("signin_failure_bursts").count("parseJson") == 2
