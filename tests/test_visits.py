"""Tests for visit geofence scoring, score refresh, search and reporting."""

import math
from datetime import UTC, date, datetime

import pytest

from fieldlake.functions.geo import haversine_m
from fieldlake.operators import visit_reports
from fieldlake.operators.geofence import score_visits
from fieldlake.operators.normalization import normalize_records
from fieldlake.operators.visit_reports import VisitSearch
from fieldlake.plans import visits
from fieldlake.sources.tables import Store
from tests.helpers import START, TENANT, at, make_df, collect_rows, write_inputs

SHOP = (25.1972, 55.2742)


def customer(number, point=SHOP, **values):
    return dict(
        partner_id=number,
        partner_latitude=point[0],
        partner_longitude=point[1],
        **values,
    )


def visit(number, point=SHOP, **values):
    coordinates = {"check_in_latitude": point[0], "check_in_longitude": point[1]}
    return {"visit_id": number, "partner_id": number, **coordinates, **values}


def test_score_visits_computes_distance_and_geofence_flags(spark):
    cases = [
        (SHOP, SHOP, None, (True, 0.0, True)),
        (SHOP, (25.215, 55.2742), None, (True, 1979.27, False)),
        (SHOP, (25.1985, 55.2742), None, (True, 144.553, True)),
        (SHOP, (25.1986, 55.2742), None, (True, 155.673, False)),
        ((10, 179.9995), (10, -179.9995), None, (True, 109.506, True)),
        ((89.9995, 10), (89.9995, -170), None, (True, 111.195, True)),
        ((10, 10), (-10, -170), math.inf, (True, 20_015_086.606, True)),
        (SHOP, SHOP, 0.0, (True, 0.0, True)),
        (SHOP, SHOP, -1.0, (True, 0.0, False)),
        (SHOP, SHOP, math.nan, (True, 0.0, False)),
        (SHOP, (0.00000004, 55.2742), None, (False, 0.0, False)),
        (SHOP, (25.1972, None), None, (False, 0.0, False)),
        ((math.nan, 55.2742), SHOP, None, (False, 0.0, False)),
    ]
    rows = [
        visit(n, case[1], geofence_radius_m=case[2]) for n, case in enumerate(cases)
    ]
    scored_df = score_visits(
        make_df(spark, "visits", *rows),
        make_df(
            spark, "partners", *(customer(n, case[0]) for n, case in enumerate(cases))
        ),
    )
    actual = collect_rows(
        scored_df, "visit_id", "has_fix", "distance_m", "within_geofence"
    )
    assert [(fix, round(m, 3), inside) for _, fix, m, inside in actual] == [
        c[3] for c in cases
    ]


def test_haversine_avoids_nan_for_antipodal_points(spark):
    points_df = spark.range(1, 9_000).selectExpr(
        "id / 100 AS north", "-id / 100 AS south"
    )
    distances_df = points_df.select(haversine_m("north", "10", "south", "-170"))
    assert all(abs(d - math.pi * 6_371_000) < 1 for (d,) in collect_rows(distances_df))


def test_score_visits_ignores_customers_of_other_tenants(spark):
    scored_df = score_visits(
        make_df(spark, "visits", visit(1), visit(1)),
        make_df(spark, "partners", customer(1, tenant_id="other")),
    )
    assert collect_rows(scored_df, "has_fix") == [(False,)]


def test_compliance_report_distinguishes_total_from_null_salesperson(spark, tmp_path):
    rows = [
        visit(1, salesperson_employee_id=7),
        visit(2, salesperson_employee_id=7),
        visit(3),
    ]
    inputs = write_inputs(tmp_path, visits=rows, partners=[customer(1)])
    assert collect_rows(visits.visit_compliance_report(spark, inputs)) == [
        (TENANT, "salesperson", None, 0, 1, 1),
        (TENANT, "salesperson", 7, 1, 1, 2),
        (TENANT, "total", None, 1, 2, 3),
    ]


def test_refresh_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        visits=[visit(1), visit(2), visit(3), visit(4, partner_id=1)],
        partners=[customer(1), customer(2), customer(3)],
        record_changes=[
            dict(
                seq=1,
                model="res.partner",
                record_id=1,
                latitude=25.215,
                longitude=55.2742,
            ),
            dict(seq=2, model="field.visit", record_id=2, op="unlink"),
            dict(seq=3, model="res.partner", record_id=3, op="unlink", committed=False),
        ],
    )
    store = Store(spark, tmp_path / "out")
    for expected_rows_written in (3, 0):
        refreshed_df = visits.visit_geofence_refresh(spark, inputs, store.path)
        assert collect_rows(
            refreshed_df, "visit_id", "within_geofence", "verdict_changed"
        ) == [
            (1, False, True),
            (3, True, False),
            (4, False, True),
        ]
        assert (
            visits.get_score_table(store).last_written().count()
            == expected_rows_written
        )


def test_visit_search_accepts_id_lists(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        visits=[visit(n, salesperson_employee_id=n % 2, user_id=n) for n in (1, 2, 3)],
        partners=[customer(1, name="A KIOSK"), customer(2, name="\N{KELVIN SIGN}iosk")],
    )
    searches = {
        "both": VisitSearch(partner_ids=[1, 2], salesperson_ids=[1]),
        "name": VisitSearch(customer_name_contains="Kiosk"),
        "nothing": VisitSearch(states=[]),
        "users": VisitSearch(user_ids=[2, 3], purposes=["sales"]),
    }
    actual = collect_rows(
        visits.visit_search(spark, inputs, searches), "search_name", "visit_id"
    )
    assert actual == [("both", 1), ("name", 1), ("users", 2), ("users", 3)]


def test_today_filter_starts_at_local_midnight_with_no_upper_bound(spark):
    midnight = datetime(2025, 3, 2, 18, 30, tzinfo=UTC)
    times = [midnight.replace(minute=29), midnight, at(days=40)]
    today_df = visit_reports.visits_in_period(
        make_df(
            spark, "visits", *(visit(n, check_in=time) for n, time in enumerate(times))
        ),
        make_df(spark, "tenants", {"tz": "Asia/Kolkata"}),
        START,
        ["today"],
    )
    assert collect_rows(today_df, "visit_id", "period_start") == [
        (1, midnight),
        (2, midnight),
    ]


def test_visits_can_be_grouped_by_week(spark):
    visits_df = make_df(
        spark, "visits", *(visit(n, check_in=at(days=n)) for n in (0, 6, 7))
    )
    weekly_df = visit_reports.with_visit_period(visits_df, "week")
    counts_df = visit_reports.group_visits(weekly_df, {"week": ["visit_week"]})
    actual = collect_rows(counts_df, "visit_week", "visits")
    assert actual == [(date(2025, 3, 3), 2), (date(2025, 3, 10), 1)]
    with pytest.raises(ValueError, match="grain"):
        visit_reports.with_visit_period(visits_df, "fortnight")


def test_map_links_have_no_exponent_or_trailing_zeros(spark):
    row = {
        "employee_visit_id": 1,
        "date": START,
        "check_in_latitude": 0.0005,
        "check_out_latitude": -3.0,
        "check_out_longitude": 2.15485695,
    }
    visits_df = normalize_records(
        make_df(spark, "employee_visits", row), "employee_visits"
    )
    report_df = visit_reports.location_report(
        visits_df, "stop", "employee_visit_id", "employee_id"
    )
    assert collect_rows(visits_df, "check_in") == [(START,)]
    assert collect_rows(report_df, "check_in_map", "check_out_map") == [
        (
            "http://maps.google.com/maps?q=0.0005,0.0",
            "http://maps.google.com/maps?q=-3.0,2.154857",
        )
    ]
