"""Reconstruct leave request history from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.feed import filter_model_edits
from fieldlake.operators.notifications import LEAVE_DECISIONS
from fieldlake.operators.sequences import (
    lead_struct,
    row_number,
    lag_struct,
    with_window_measures,
    total,
)
from fieldlake.sources.scratch import materialize

LEAVE_KEY = ["tenant_id", "leave_id"]


def state_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 leave history, with one version per run of changes in the same state."""
    leave_changes = filter_model_edits(changes, "hr.leave").selectExpr(
        "tenant_id",
        "record_id AS leave_id",
        "seq",
        "if(op = 'unlink', 'deleted', state) AS state",
        "employee_id",
        "commit_ts",
    )
    run_starts = with_window_measures(
        materialize(leave_changes),
        LEAVE_KEY,
        ["seq"],
        drop_repeats=True,
        before=lag_struct("state"),
        step=row_number(),
        steps=total(F.lit(1)),
    ).filter("before IS NULL OR before.state IS DISTINCT FROM state")
    runs = with_window_measures(
        materialize(run_starts.drop("before")),
        LEAVE_KEY,
        ["seq"],
        version=row_number(),
        next_run=lead_struct("step", "commit_ts"),
    )
    return runs.selectExpr(
        *LEAVE_KEY,
        "int(version) AS version",
        "state",
        "employee_id",
        "commit_ts AS valid_from",
        "next_run.commit_ts AS valid_to",
        "coalesce(next_run.step, steps + 1) - step AS change_count",
    )


def find_stale_notifications(leave_events: DataFrame) -> DataFrame:
    """Return leaves whose last delivered notification contradicts their latest decision.

    Only a leave's first approval and first refusal are delivered, so the employee sees the later
    of those two as the current state.
    """
    return (
        leave_events.withColumn(
            "approved", F.col("msg_key") == LEAVE_DECISIONS["validate"]
        )
        .groupBy("tenant_id", F.col("record_id").alias("leave_id"))
        .agg(
            F.expr(
                "min(if(approved, seq, NULL)) > min(if(approved, NULL, seq)) AS told_approved"
            ),
            F.expr("max_by(approved, seq) AS approved"),
            F.expr("max_by(employee_id, seq) AS employee_id"),
            F.expr("max(seq) AS final_seq"),
            F.expr("count(*) AS decisions"),
        )
        .filter("told_approved != approved")
        .selectExpr(
            *LEAVE_KEY,
            "employee_id",
            "if(told_approved, 'validate', 'refuse') AS told_state",
            "if(approved, 'validate', 'refuse') AS final_state",
            "final_seq",
            "decisions",
        )
    )
