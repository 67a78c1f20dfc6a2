"""Jobs that process punches, attendances and work sites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.times import timestamp_literal
from fieldlake.operators import attendance, sites
from fieldlake.operators.attendance import ATTENDANCE_KEY, PUNCH_KEY
from fieldlake.operators.flip_repair import TYPICAL_SHIFT_S, repair_flips
from fieldlake.operators.geofence import CHECK_IN_POINT, CHECK_OUT_POINT
from fieldlake.plans.defaults import PREVIOUS_LOAD
from fieldlake.sources.readers import read_table, read_tables
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store, Table


def attendance_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair all punches into attendances and write them to the attendance table.

    An attendance uses the id of its check-in punch and is closed by the employee's next punch,
    regardless of the time gap. Each run overwrites the table.
    """
    table = _attendance_table(Store(spark, output_dir))
    return (
        table.replace(_build_attendances(spark, input_dir))
        .read()
        .drop("check_out_punch_id")
    )


def attendance_late_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: datetime = PREVIOUS_LOAD,
) -> DataFrame:
    """Incrementally merge punches received at or after ``since`` into the attendance table.

    If the table does not exist, it is first built from the earlier punches. Returns each attendance
    with its ``merge_action``.
    """
    punches = read_table(spark, input_dir, "punches")
    is_new = F.col("received_at") >= timestamp_literal(since)
    table = _attendance_table(Store(spark, output_dir))
    if not table.exists():
        table.replace(attendance.pair_punches(punches.filter(~is_new)))
    existing = table.read()
    changes = materialize(attendance.merge_punches(existing, punches.filter(is_new)))
    attendance.apply_merge(table, changes)
    unchanged = existing.join(changes, ATTENDANCE_KEY, "left_anti")
    merge_result = changes.unionByName(
        unchanged.withColumn("merge_action", F.lit("unchanged"))
    )
    return merge_result.drop(*CHECK_IN_POINT, *CHECK_OUT_POINT)


def attendance_flip_repair(
    spark: SparkSession, input_dir: str, shift_s: int = TYPICAL_SHIFT_S
) -> DataFrame:
    """Suggest a punch pairing that accounts for missing punches.

    After a missed punch, strict alternation swaps check-ins and check-outs, recording every night
    as a shift. The suggested pairing keeps shift durations as close to ``shift_s`` as possible and
    identifies the unpaired punch that caused each flipped pair.
    """
    return repair_flips(read_table(spark, input_dir, "punches"), shift_s)


def attendance_sites(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each attendance with its work site, so labour costs can be allocated by site.

    The check-in determines the site. ``check_out_site_id`` shows who checked out elsewhere.
    """
    attendances_with_sites = sites.attendance_sites(
        _build_attendances(spark, input_dir),
        load_site_assignments(spark, input_dir),
        read_table(spark, input_dir, "sites"),
    )
    table = Store(spark, output_dir).table("attendance_sites", ATTENDANCE_KEY)
    return table.replace(attendances_with_sites).read()


def punch_site_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each punch's site geofence verdict, plus a separate table of rejected punches.

    Verdicts are unrestricted, no_site, no_fix, inside and outside. Any punch within an assigned
    site also gets the nearest matching site and the distance to it.
    """
    store = Store(spark, output_dir)
    punches = read_table(spark, input_dir, "punches")
    audited_punches = sites.check_site_geofence(
        punches, load_site_assignments(spark, input_dir)
    )
    stored_audit = (
        store.table("punch_site_audit", PUNCH_KEY).replace(audited_punches).read()
    )
    store.table("refused_punches", PUNCH_KEY).replace(
        stored_audit.filter("NOT allowed")
    )
    return stored_audit.select(
        *PUNCH_KEY, "employee_id", "verdict", "allowed", "site_id", "distance_m"
    )


def attendance_exceptions(
    spark: SparkSession,
    input_dir: str,
    shortest_s: int = 60,
    longest_s: int = 16 * 3_600,
) -> DataFrame:
    """List the attendances that the back office should correct.

    ``problems`` lists every applicable issue: open, too_short, too_long, check_in_off_site and
    check_out_off_site. Unusual durations typically indicate a double tap or a missed punch.
    """
    return sites.attendance_exceptions(
        _build_attendances(spark, input_dir),
        load_site_assignments(spark, input_dir),
        shortest_s,
        longest_s,
    )


def attendance_timesheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calculate seconds worked per employee and local day for payroll.

    Shifts that span midnight are split across days, accounting for DST transitions. Open
    attendances are excluded.
    """
    punches, tenants = read_tables(spark, input_dir, "punches", "tenants")
    return attendance.timesheet(
        attendance.pair_punches(punches, with_locations=False), tenants
    )


def attendance_visit_nesting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect the visits an employee started during each attendance into an array.

    Each row describes a field worker's whole shift. The check-out bound is exclusive, so a visit
    starting exactly at check-out is not part of that attendance.
    """
    return attendance.nest_visits(*read_tables(spark, input_dir, "punches", "visits"))


def employee_visit_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each visit to its salesperson's attendance to reveal visits made while clocked out."""
    return attendance.link_visits(*read_tables(spark, input_dir, "punches", "visits"))


def site_occupancy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each site's peak occupancy and when it occurred, for capacity planning.

    An attendance counts towards its check-in site. Open attendances are treated as ongoing
    indefinitely.
    """
    return sites.site_occupancy(
        _build_attendances(spark, input_dir),
        load_site_assignments(spark, input_dir),
        read_table(spark, input_dir, "sites"),
    )


def site_nesting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect the sites of each company and each employee into an array for the mobile app.

    Arrays are deduplicated and sorted by site id. An employee without sites gets an empty array.
    """
    return sites.nest_sites(*read_tables(spark, input_dir, "sites", "employees"))


def load_site_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load employees with the geofences of their assigned sites."""
    return sites.assigned_sites(*read_tables(spark, input_dir, "employees", "sites"))


def _attendance_table(store: Store) -> Table:
    return store.table("attendance_build", ATTENDANCE_KEY, order_by=["check_out"])


def _build_attendances(spark: SparkSession, input_dir: str) -> DataFrame:
    return attendance.pair_punches(read_table(spark, input_dir, "punches"))
