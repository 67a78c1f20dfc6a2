"""Tests for punch pairing, site geofence checks and timesheets."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from fieldlake.operators import sites
from fieldlake.operators.attendance import ATTENDANCE_KEY, pair_punches, timesheet
from fieldlake.operators.nesting import nest_related
from fieldlake.plans import attendance
from tests.helpers import START, at, make_df, collect_rows, write_inputs


def punch(punch_id, ts=START, employee_id=1, point=(None, None), **extra_fields):
    return dict(
        punch_id=punch_id,
        ts=ts,
        employee_id=employee_id,
        latitude=point[0],
        longitude=point[1],
        **extra_fields,
    )


def site(site_id, latitude, radius):
    return dict(site_id=site_id, latitude=latitude, longitude=2.0, radius=radius)


def employee(employee_id, site_ids, traceable_type="Company Site"):
    return dict(
        employee_id=employee_id, site_ids=site_ids, traceable_type=traceable_type
    )


def test_pairs_alternating_punches_and_preserves_coordinates(spark):
    first = punch(9, point=(41.3910970, 2.1548569))
    last = punch(1, at(hours=9), point=(0.0, 0.0))
    punches = make_df(spark, "punches", last, first, punch(5, at(hours=8)), first)
    assert collect_rows(pair_punches(punches).drop("tenant_id", "employee_id")) == [
        (1, at(hours=9), None, 0.0, 0.0, None, None, None),
        (9, START, at(hours=8), 41.391097, 2.1548569, None, None, 5),
    ]


def test_pair_punches_accepts_string_coordinates(spark):
    string_coords = {"latitude": F.lit("41.3910970"), "longitude": F.lit("2.1548569")}
    attendances = pair_punches(
        make_df(spark, "punches", punch(1)).withColumns(string_coords)
    )
    actual = collect_rows(
        attendances, "check_in_latitude", "check_in_longitude", "check_out"
    )
    assert actual == [(41.391097, 2.1548569, None)]


def test_late_punch_merge_recomputes_later_attendances_idempotently(spark, tmp_path):
    on_time = [punch(n, at(hours=n)) for n in (1, 2, 3, 5, 6, 7)]
    late = punch(4, at(hours=4), received_at=at(days=30))
    input_dir = write_inputs(tmp_path / "in", punches=[*on_time, late])
    output_dir = tmp_path / "out"
    columns = ("attendance_id", "check_out_punch_id", "merge_action")

    assert collect_rows(
        attendance.attendance_late_merge(spark, input_dir, output_dir), *columns
    ) == [
        (1, 2, "unchanged"),
        (3, 4, "updated"),
        (5, 6, "inserted"),
        (6, 7, "deleted"),
        (7, None, "inserted"),
    ]
    rerun_rows = collect_rows(
        attendance.attendance_late_merge(spark, input_dir, output_dir), *columns
    )
    assert rerun_rows == [
        (n, n + 1 if n < 7 else None, "unchanged") for n in (1, 3, 5, 7)
    ]


def test_site_geofence_verdicts(spark):
    employees = [
        employee(1, [3, 2, 1, 2]),
        employee(2, [99]),
        employee(3, [1], "Traceable"),
    ]
    assignments = sites.assigned_sites(
        make_df(spark, "employees", *employees),
        make_df(
            spark, "sites", site(1, 41.001, 500), site(2, 41.0, 50), site(3, 41.0, 60)
        ),
    )
    on_site, off_site = (41.0, 2.0), (42.0, 2.0)
    cases = [
        (1, on_site, ("inside", True, 2)),
        (1, off_site, ("outside", False, None)),
        (1, (0.0, 2.0), ("no_fix", False, None)),
        (2, (0.0, 0.0), ("no_site", False, None)),
        (3, on_site, ("unrestricted", True, 1)),
        (4, off_site, ("unrestricted", True, None)),
    ]
    punches = make_df(
        spark, "punches", *(punch(n, START, *case[:2]) for n, case in enumerate(cases))
    )
    result_df = sites.check_site_geofence(punches, assignments)
    actual = collect_rows(result_df, "punch_id", "verdict", "allowed", "site_id")
    assert [row[1:] for row in actual] == [case[2] for case in cases]


def test_simultaneous_check_out_and_check_in_do_not_overlap(spark, tmp_path):
    punch_hours = [(1, 0), (1, 4), (2, 4), (2, 8), (3, 6), (4, 7), (4, 7)]
    input_dir = write_inputs(
        tmp_path,
        sites=[site(1, 41.0, 50), site(2, 50.0, 50)],
        employees=[employee(n, [1]) for n in range(1, 5)],
        punches=[
            punch(n, at(hours=h), employee_id, (41.0, 2.0))
            for n, (employee_id, h) in enumerate(punch_hours)
        ],
    )
    occupancy = attendance.site_occupancy(spark, input_dir).drop("tenant_id")
    assert collect_rows(occupancy) == [(1, 4, 4, 2, at(hours=6)), (2, 0, 0, 0, None)]


def test_shift_is_split_at_local_midnight_across_dst_transition(spark):
    punch_times = [
        datetime(2025, 3, 29, 22, tzinfo=UTC),
        datetime(2025, 3, 30, 22, tzinfo=UTC),
    ]
    shift = pair_punches(
        make_df(spark, "punches", *(punch(n, ts) for n, ts in enumerate(punch_times)))
    )
    timesheet_df = timesheet(shift, make_df(spark, "tenants", {"tz": "Europe/Berlin"}))
    assert collect_rows(timesheet_df, "work_date", "worked_s") == [
        (date(2025, 3, 29), 3_600),
        (date(2025, 3, 30), 23 * 3_600),
    ]


def test_exported_employee_visits_nest_under_their_attendance(spark):
    attendances = make_df(
        spark, "attendances", {"attendance_id": 1}, {"attendance_id": 2}
    )
    visit_rows = [
        dict(employee_visit_id=n, attendance_id=a)
        for n, a in ((8, 1), (7, 1), (9, None))
    ]
    visits_df = make_df(spark, "employee_visits", *visit_rows)
    nested_df = nest_related(
        attendances, visits_df, ATTENDANCE_KEY, "stops", ["employee_visit_id"]
    )
    assert collect_rows(nested_df, "attendance_id", "stops.employee_visit_id") == [
        (1, [7, 8]),
        (2, []),
    ]
