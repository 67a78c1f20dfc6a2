"""Pair punches that have no in/out flag into attendances, and link visits to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import first_matching_label
from fieldlake.functions.times import local_date, local_day_start
from fieldlake.operators.normalization import (
    apply_defaults,
    round_coordinates,
    with_time_zone,
)
from fieldlake.operators.sequences import (
    lead_struct,
    row_number,
    running_max,
    running_sum,
    with_window_measures,
)
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Table

EMPLOYEE_KEY = ["tenant_id", "employee_id"]
PUNCH_KEY = ["tenant_id", "punch_id"]
ATTENDANCE_KEY = ["tenant_id", "attendance_id"]
PUNCH_POINT = ("latitude", "longitude")


def pair_punches(punches: DataFrame, with_locations: bool = True) -> DataFrame:
    """Pair each employee's punches in time order: odd rows are check-ins, even rows check-outs.

    The log must start with the employee checked out. An unmatched last punch produces an open
    attendance with null check-out columns.
    """
    location_columns = PUNCH_POINT if with_locations else ()
    ordered = with_window_measures(
        round_coordinates(
            punches.select(*EMPLOYEE_KEY, "punch_id", "ts", *location_columns)
        ),
        EMPLOYEE_KEY,
        ["ts", "punch_id"],
        drop_repeats=True,
        number=row_number(),
        closing=lead_struct("ts", "punch_id", *location_columns),
    )
    return ordered.filter("number % 2 = 1").selectExpr(
        "tenant_id",
        "punch_id AS attendance_id",
        "employee_id",
        "ts AS check_in",
        "closing.ts AS check_out",
        *(f"{axis} AS check_in_{axis}" for axis in location_columns),
        *(f"closing.{axis} AS check_out_{axis}" for axis in location_columns),
        "closing.punch_id AS check_out_punch_id",
    )


def unpair_attendances(attendances: DataFrame) -> DataFrame:
    """Unpivot attendances into their source punches. This is the inverse of ``pair_punches``."""
    return attendances.selectExpr(
        *EMPLOYEE_KEY,
        """stack(2,
            attendance_id, check_in, check_in_latitude, check_in_longitude,
            check_out_punch_id, check_out, check_out_latitude, check_out_longitude
        ) AS (punch_id, ts, latitude, longitude)""",
    ).filter("punch_id IS NOT NULL")


def diff_attendances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each attendance in either table with a ``merge_action``; deletes keep old values."""
    value_columns = [name for name in new.columns if name not in ATTENDANCE_KEY]
    before = old.select(*ATTENDANCE_KEY, F.struct(*value_columns).alias("before"))
    after = new.select(*ATTENDANCE_KEY, F.struct(*value_columns).alias("after"))
    action_conditions = {
        "inserted": "before IS NULL",
        "deleted": "after IS NULL",
        "unchanged": "before.check_out_punch_id <=> after.check_out_punch_id",
    }
    return (
        before.join(after, ATTENDANCE_KEY, "full")
        .withColumn("state", F.coalesce("after", "before"))
        .select(
            *ATTENDANCE_KEY,
            "state.*",
            first_matching_label(action_conditions, "updated").alias("merge_action"),
        )
    )


def merge_punches(attendances: DataFrame, punches: DataFrame) -> DataFrame:
    """Return the attendances that new punches insert, update or delete, with ``merge_action``."""
    diff = diff_attendances(*repair_attendances(attendances, punches))
    return diff.filter("merge_action != 'unchanged'")


def repair_attendances(
    attendances: DataFrame, punches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the attendances affected by new punches, and their recomputed replacements.

    A late-arriving punch swaps check-in and check-out for every later punch. Each employee's
    punches are therefore re-paired from the first attendance that had not ended before their
    earliest new punch. Older attendances are unchanged.
    """
    punches = materialize(punches.select(*EMPLOYEE_KEY, "punch_id", "ts", *PUNCH_POINT))
    earliest_per_employee = punches.groupBy(*EMPLOYEE_KEY).agg(
        F.min("ts").alias("earliest")
    )
    # Use the global minimum as a literal so Parquet predicate pushdown can skip older history.
    min_ts = F.timestamp_micros(
        F.lit(punches.agg(F.expr("unix_micros(min(ts))")).first()[0])
    )
    recent = attendances.filter(
        F.col("check_out").isNull() | (F.col("check_out") >= min_ts)
    )
    affected = materialize(
        salted_join(recent, earliest_per_employee, EMPLOYEE_KEY, ["attendance_id"])
        .filter("check_out IS NULL OR check_out >= earliest")
        .drop("earliest")
    )
    return affected, pair_punches(unpair_attendances(affected).unionByName(punches))


def apply_merge(table: Table, changes: DataFrame) -> Table:
    """Apply the result of ``merge_punches`` to the stored attendances."""
    flagged = changes.withColumn("removed", F.expr("merge_action = 'deleted'"))
    return table.merge(flagged.drop("merge_action"), delete_flag="removed")


def nest_visits(punches: DataFrame, visits: DataFrame) -> DataFrame:
    """Collect the ids of the visits an employee started during each attendance, in time order."""
    return (
        _build_timeline(punches, visits)
        .filter("attendance_id IS NOT NULL")
        .groupBy(*ATTENDANCE_KEY, "employee_id")
        .agg(
            F.expr(
                "sort_array(collect_list(if(is_visit, struct(ts, id), NULL))) AS made"
            )
        )
        .selectExpr(
            *ATTENDANCE_KEY,
            "employee_id",
            "size(made) AS visit_count",
            "made.id AS visit_ids",
        )
    )


def link_visits(punches: DataFrame, visits: DataFrame) -> DataFrame:
    """Link each visit that has a salesperson to their attendance at that time, if any."""
    return (
        _build_timeline(punches, visits)
        .filter("is_visit")
        .selectExpr(
            "tenant_id",
            "id AS visit_id",
            "employee_id",
            "attendance_id",
            "ts AS check_in",
        )
    )


def timesheet(attendances: DataFrame, tenants: DataFrame) -> DataFrame:
    """Sum the whole seconds worked per employee and local day, excluding open attendances."""
    intervals = attendances.selectExpr(
        *EMPLOYEE_KEY,
        "unix_seconds(check_in) AS start_s",
        "unix_seconds(check_out) AS end_s",
    ).filter("end_s > start_s")
    first_day = F.unix_date(local_date(F.expr("timestamp_seconds(start_s)"), "zone"))
    last_day = F.unix_date(local_date(F.expr("timestamp_seconds(end_s - 1)"), "zone"))
    day_start = F.unix_seconds(local_day_start("work_date", "zone"))
    day_end = F.unix_seconds(local_day_start(F.date_add("work_date", 1), "zone"))
    return (
        with_time_zone(intervals, tenants)
        .withColumn("day_number", F.explode(F.sequence(first_day, last_day)))
        .withColumn("work_date", F.date_from_unix_date("day_number"))
        .withColumn(
            "covered_s", F.least("end_s", day_end) - F.greatest("start_s", day_start)
        )
        .groupBy(*EMPLOYEE_KEY, "work_date")
        .agg(
            F.expr("sum(covered_s) AS worked_s"),
            F.expr("count_if(covered_s > 0) AS attendances"),
        )
        .filter("attendances > 0")
    )


def _build_timeline(punches: DataFrame, visits: DataFrame) -> DataFrame:
    """Union punches and visits into a per-employee timeline tagged with the open attendance.

    This avoids a range join: an event that follows an odd number of punches belongs to the
    attendance opened by the most recent punch.
    """
    punch_events = punches.selectExpr(
        *EMPLOYEE_KEY, "ts", "false AS is_visit", "punch_id AS id"
    )
    visit_events = apply_defaults(visits, "visits").selectExpr(
        "tenant_id",
        "salesperson_employee_id AS employee_id",
        "check_in AS ts",
        "true AS is_visit",
        "visit_id AS id",
    )
    return with_window_measures(
        punch_events.unionByName(visit_events),
        EMPLOYEE_KEY,
        ["ts", "is_visit", "id"],
        drop_repeats=True,
        punches=running_sum(F.expr("if(is_visit, 0, 1)")),
        last_punch=running_max(F.expr("if(is_visit, NULL, struct(ts, id))")),
    ).withColumn("attendance_id", F.expr("if(punches % 2 = 1, last_punch.id, NULL)"))
