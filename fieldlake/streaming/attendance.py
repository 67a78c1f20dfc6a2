"""Streaming jobs that process incoming punches."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.concurrency import run_concurrently
from fieldlake.functions.times import utc_date, utc_hour
from fieldlake.operators.attendance import (
    ATTENDANCE_KEY,
    EMPLOYEE_KEY,
    PUNCH_KEY,
    pair_punches,
    repair_attendances,
)
from fieldlake.operators.sites import assigned_sites, check_site_geofence
from fieldlake.sources.clustering import cluster_by_counter, build_key_filter
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import UNDATED, Store, Table
from fieldlake.streaming.runner import StreamJob, needed_by, recount, start

_RESTRICTED_VERDICTS = ("inside", "outside", "no_fix", "no_site")


def stream_attendances(
    punches: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain a table of attendances, including open ones that have no check-out yet.

    A late-arriving punch corrects the stored attendances that follow it. The table is clustered by
    employee and partitioned by check-out date, so open attendances have their own small partition.
    The check-out punch is part of the key, so a changed check-out produces a different row.
    """
    key = [*ATTENDANCE_KEY, "check_out_punch_id"]
    by_employee = cluster_by_counter("employee_id", "tenant_id")
    table = store.table(
        "stream_attendances", key, dated_by="check_out", clustering=by_employee
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        if not table.exists():
            table.replace(pair_punches(batch))
            return
        old, new = repair_attendances(_read_affected_attendances(table, batch), batch)
        table.merge(_diff_rows(old, new), delete_flag="removed")

    return start(
        punches.drop("received_at"), store, table, process_batch, trigger_interval
    )


def stream_site_violations(
    punches: DataFrame,
    employees: DataFrame,
    sites: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain punch verdict counts for site-restricted employees per tenant and UTC hour."""
    group_key = ["tenant_id", "hour_start"]
    counts = store.table("stream_site_violations", group_key, dated_by="hour_start")
    by_hour = cluster_by_counter("unix_seconds(hour_start) div 60", "tenant_id")
    facts = store.table(
        "counted_punches", PUNCH_KEY, dated_by="hour_start", clustering=by_hour
    )
    restricted = materialize(assigned_sites(employees, sites).filter("restricted"))
    aggregations = [
        *(
            F.expr(f"count_if(verdict = '{name}') AS {name}")
            for name in _RESTRICTED_VERDICTS
        ),
        F.expr("count(DISTINCT if(allowed, NULL, employee_id)) AS offenders"),
    ]

    def process_batch(batch: DataFrame, _: int) -> None:
        verdicts = (
            check_site_geofence(batch, needed_by(batch, restricted, EMPLOYEE_KEY))
            .filter("verdict != 'unrestricted'")
            .withColumn("hour_start", utc_hour("ts"))
            .select(*PUNCH_KEY, "employee_id", "hour_start", "verdict", "allowed")
        )
        recount(counts, facts, verdicts, aggregations)

    return start(
        punches.drop("received_at"), store, counts, process_batch, trigger_interval
    )


def _read_affected_attendances(table: Table, punches: DataFrame) -> DataFrame:
    """Read each employee's stored attendances from the week of their earliest new punch onward.

    Each range of weeks is scanned only for employees with a new punch in or before that range. A
    late punch therefore widens the scan for that employee only, not for the whole batch.
    """
    keys = punches.selectExpr(*EMPLOYEE_KEY, "ts AS check_out")
    punch_weeks = sorted(table.partitions_of(keys))

    def get_next_punch_week(week: date) -> date | None:
        return next(
            (punch_week for punch_week in punch_weeks if punch_week > week), None
        )

    def read_weeks(weeks: set[date], end: date | None) -> DataFrame:
        lookup_keys = keys.filter(utc_date("check_out") < F.lit(end)) if end else keys
        return table.read(
            build_key_filter(lookup_keys, EMPLOYEE_KEY, table.nearby(lookup_keys).only),
            weeks,
        )

    first_week = min(punch_weeks, default=UNDATED)
    affected_weeks = sorted(week for week in table.partitions() if week >= first_week)
    tasks = [
        partial(read_weeks, set(group), end)
        for end, group in groupby(affected_weeks, get_next_punch_week)
    ]
    results = run_concurrently(table.spark, *tasks)
    return (
        reduce(DataFrame.unionByName, results) if results else table.read(within=set())
    )


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference, flagging rows found only in ``old`` as ``removed``."""
    return (
        old.withColumn("side", F.lit(-1))
        .unionByName(new.withColumn("side", F.lit(1)))
        .groupBy(*new.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .selectExpr(*new.columns, "side < 0 AS removed")
    )
