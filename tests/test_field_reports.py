"""Test visit, punch and site reports against hand-calculated expected values."""

from datetime import date

import pytest
from pytest import approx

from fieldlake.plans import attendance, geography, learning, visits
from tests.helpers import METRES_PER_DEGREE, START, at, collect_rows, write_inputs

# All points lie on one meridian, and are given in thousandths of a degree north of (1, 1).
STEP_M = METRES_PER_DEGREE / 1_000


@pytest.fixture
def report(spark, tmp_path_factory):
    def run(job, *options, **tables):
        inputs = write_inputs(tmp_path_factory.mktemp("field"), **tables)
        return collect_rows(job(spark, inputs, *options).drop("tenant_id"))

    return run


def point(north, prefix=""):
    has_fix = north is not None
    return {
        f"{prefix}latitude": 1 + north / 1_000 if has_fix else 0.0,
        f"{prefix}longitude": 1.0,
    }


def customer(number, north=0):
    return dict(partner_id=number, **point(north, "partner_"))


def visit(number, north=0, **values):
    defaults = dict(visit_id=number, partner_id=1, salesperson_employee_id=1)
    return defaults | point(north, "check_in_") | values


def punch(number, seconds=0, north=0, employee_id=1):
    return dict(
        punch_id=number, employee_id=employee_id, ts=at(seconds=seconds), **point(north)
    )


SITE_RULE = {
    "sites": [dict(site_id=1, radius=50.0, **point(0))],
    "employees": [
        dict(employee_id=n, traceable_type="Company Site", site_ids=[1]) for n in (1, 2)
    ],
}


def test_coverage_lapses_only_after_thirty_days(report):
    cutoff = at(days=-30)
    before_cutoff = at(days=-30, seconds=-1)
    visit_rows = [
        visit(1, check_in=cutoff),
        visit(2, 9, salesperson_employee_id=5),
        visit(3, 9, salesperson_employee_id=None),
        visit(4, partner_id=2, check_in=before_cutoff),
        visit(5, None, partner_id=3),
        visit(6, partner_id=4, check_in=at(seconds=1)),
    ]
    customers = [customer(n) for n in (1, 2, 3, 4)]
    assert report(
        visits.customer_coverage, START, visits=visit_rows * 2, partners=customers
    ) == [
        (1, 3, START, None, cutoff, "covered"),
        (2, 1, before_cutoff, 1, before_cutoff, "lapsed"),
        (3, 1, START, 1, None, "unproven"),
        (4, 0, None, None, None, "never"),
    ]


def test_radius_sweep_never_matches_visits_without_gps_fix(report):
    visit_rows = [visit(1), visit(2, 1), visit(3, 3), visit(4, None)]
    assert report(
        visits.geofence_radius_sweep, visits=visit_rows, partners=[customer(1)]
    ) == [
        *((radius, 4, 1, 0, 1) for radius in (25, 50, 100)),
        *((radius, 4, 2, 0, 0) for radius in (150, 250)),
        *((radius, 4, 3, 1, 0) for radius in (500, 1000)),
    ]


def test_routes_split_at_local_midnight_with_roc_timezone_alias(report):
    stops = [
        visit(1),
        visit(2, 5),
        visit(3, 3),
        visit(4, None),
        visit(5, 90, check_in=at(hours=8)),
    ]
    assert report(
        geography.daily_route_distance, visits=stops, tenants=[{"tz": "ROC"}]
    ) == [
        (1, date(2025, 3, 3), 3, approx(7 * STEP_M), approx(5 * STEP_M)),
        (1, date(2025, 3, 4), 1, 0, 0),
    ]


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(report):
    punches = [
        punch(9),
        punch(1, 23),
        punch(2, 45, 10),
        punch(3, 45, 18),
        punch(4, 46, None),
    ]
    assert report(
        geography.impossible_travel, visits=[visit(1, 10)], punches=punches
    ) == [
        ("punch", 2, 1, "punch", 1, approx(10 * STEP_M), 22),
        ("visit", 1, 1, "punch", 9, approx(10 * STEP_M), 0),
    ]


def test_coordinate_reuse_requires_three_distinct_customers(report):
    reused = [
        visit(n, n * 1e-5, partner_id=n or None, check_in=at(days=n)) for n in range(4)
    ]
    below_threshold = [visit(10 + n, 1, partner_id=n % 2) for n in range(4)]
    actual = report(
        geography.reused_checkin_coordinates, visits=reused * 2 + below_threshold
    )
    assert actual == [(1, 10**7, 10**7, 3, 4, START, at(days=3))]


def test_location_suggestions_use_lower_median_of_five_or_more_check_ins(report):
    offsets = {
        1: [10, 10, 11, 12, 20, 30],
        2: [0] * 5,
        3: [1] * 5,
        4: [50] * 4 + [None],
    }
    visit_rows = [
        visit(10 * partner_id + n, north, partner_id=partner_id)
        for partner_id in offsets
        for n, north in enumerate(offsets[partner_id])
    ]
    customers = [customer(1), customer(2, None), customer(3), customer(4)]
    actual = report(
        geography.customer_location_suggestions, visits=visit_rows, partners=customers
    )
    assert actual == [
        (1, 6, 1.011, 1.0, approx(11 * STEP_M), 4),
        (2, 5, 1.0, 1.0, None, 5),
    ]


def test_attendance_exceptions_are_flagged_only_outside_limits(report):
    seconds = [0, 60, 100, 159.9, 1_000, 58_600, 60_000, 117_601]
    punches = [punch(n, s) for n, s in enumerate(seconds)] + [punch(8, 200_000, None)]
    punches += [punch(10, employee_id=2), punch(11, 600, 1, employee_id=2)]
    assert report(attendance.attendance_exceptions, punches=punches, **SITE_RULE) == [
        (2, 1, at(seconds=100), 59, "too_short"),
        (6, 1, at(seconds=60_000), 57_601, "too_long"),
        (8, 1, at(seconds=200_000), None, "open,check_in_off_site"),
        (10, 2, START, 600, "check_out_off_site"),
    ]


def test_visits_match_attendance_on_half_open_interval(report):
    check_in_seconds = {5: 0, 4: 9, 3: 9, 6: 10, 7: 500}
    tables = {
        "punches": [punch(n, 10 * n) for n in range(5)],
        "visits": [
            visit(n, check_in=at(seconds=s)) for n, s in check_in_seconds.items()
        ]
        + [visit(8, salesperson_employee_id=None)],
    }
    nested = report(attendance.attendance_visit_nesting, **tables)
    assert nested == [(0, 1, 3, [5, 3, 4]), (2, 1, 0, []), (4, 1, 1, [7])]
    log = report(attendance.employee_visit_log, **tables)
    assert [row[:3:2] for row in log] == [(3, 0), (4, 0), (5, 0), (6, None), (7, 4)]


def test_nested_sites_are_distinct_sorted_and_never_null(report):
    actual = report(
        attendance.site_nesting,
        sites=[dict(site_id=2, company_id=1, name="Depot"), dict(site_id=1)],
        employees=[
            dict(employee_id=1, site_ids=[2, None, 1, 2, 99]),
            dict(employee_id=2),
        ],
    )
    assert [
        (*row[:3], [(s["site_id"], s["name"]) for s in row[3]]) for row in actual
    ] == [
        ("company", 1, 1, [(2, "Depot")]),
        ("employee", 1, 2, [(1, None), (2, "Depot")]),
        ("employee", 2, 0, []),
    ]


def test_adjacent_dense_cells_form_one_candidate_site(report):
    offsets = [0] * 3 + [10.5] * 3 + [11.5] * 3 + [12.5] * 2 + [13.5] * 3
    punches = [
        punch(n, north=north, employee_id=1 + (n == 4))
        for n, north in enumerate(offsets)
    ]
    assert report(
        geography.unlisted_site_discovery, punches=punches * 2, **SITE_RULE
    ) == [
        (1_010, 1_000, 2, 6, 2, approx(1.011), 1.0),
        (1_013, 1_000, 1, 3, 1, approx(1.0135), 1.0),
    ]


def test_fraud_backtest_counts_only_confirmed_or_denied_replies(report):
    replies = ["denied", "confirmed", "confirmed", "confirmed", "unsure", None]
    callbacks = [dict(visit_id=n, reply=reply) for n, reply in enumerate(replies)]
    assert report(
        learning.fraud_score_backtest,
        visits=[visit(n) for n in range(7)],
        partners=[customer(1)],
        visit_callbacks=[*callbacks, dict(visit_id=99, reply="denied")],
    ) == [(0.0, 7, 4, 1, 0.25)]
