"""Tests for flip repair and the reversal audit against sequential reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from fieldlake.operators.flip_repair import repair_flips
from fieldlake.operators.sequences import clamped_running_sum
from fieldlake.plans.attendance import attendance_flip_repair
from fieldlake.plans.shared_sql import PARTNERS, PUNCHES, VISITS
from fieldlake.plans.visits import verdict_reversal_audit
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    great_circle_distance_m,
    collect_rows,
    query_duckdb_rows,
    write_inputs,
)

SHIFT_S = 28_800


def find_min_cost_pairing(timestamps_s):
    """Yield (start index, is_pair) for each pair or unpaired punch in the minimum-cost pairing."""
    cost = [0] * (len(timestamps_s) + 2)
    starts_pair = [False] * len(timestamps_s)
    for i in reversed(range(len(timestamps_s))):
        pair_cost = (
            math.inf
            if i == len(timestamps_s) - 1
            else abs(timestamps_s[i + 1] - timestamps_s[i] - SHIFT_S)
        )
        starts_pair[i] = pair_cost + cost[i + 2] <= SHIFT_S + cost[i + 1]
        cost[i] = min(pair_cost + cost[i + 2], SHIFT_S + cost[i + 1])
    i = 0
    while i < len(timestamps_s):
        yield i, starts_pair[i]
        i += 1 + starts_pair[i]


def reference_repairs(input_dir):
    punches_by_employee = defaultdict(list)
    for *employee, ts, punch_id in query_duckdb_rows(
        input_dir, f"SELECT tenant_id, employee_id, ts, punch_id FROM ({PUNCHES})"
    ):
        punches_by_employee[tuple(employee)].append((ts, punch_id))
    for (tenant, employee), punches in punches_by_employee.items():
        last_unpaired_id = None
        for i, is_pair in find_min_cost_pairing(
            [math.floor(ts.timestamp()) for ts, _ in punches]
        ):
            is_unchanged = i % 2 == 0 and (is_pair or i == len(punches) - 1)
            repair = "kept" if is_unchanged else "flipped" if is_pair else "lone"
            closing_punch = punches[i + 1][::-1] if is_pair else (None, None)
            cause_punch_id = last_unpaired_id if repair == "flipped" else None
            yield (
                tenant,
                punches[i][1],
                employee,
                punches[i][0],
                *closing_punch,
                repair,
                cause_punch_id,
            )
            last_unpaired_id = last_unpaired_id if is_pair else punches[i][1]


def reference_reversals(input_dir):
    customers = {
        (t, p): customer_coords
        for t, p, _, *customer_coords in query_duckdb_rows(input_dir, PARTNERS)
    }
    columns = "received_at, partner_id, check_in_latitude, check_in_longitude, geofence_radius_m"
    visit_rows = query_duckdb_rows(
        input_dir, f"SELECT tenant_id, visit_id, {columns} FROM ({VISITS})"
    )
    received_at = {row[:2]: row[2] for row in visit_rows}
    visits = {row[:2]: row[3:] for row in visit_rows}

    def score_visit(key):
        partner_id, *point, radius = visits[key]
        customer_coords = customers.get((key[0], partner_id), [None])
        if not all(
            coord and math.isfinite(coord) for coord in (*point, *customer_coords)
        ):
            return False, 0.0
        return great_circle_distance_m(
            point, customer_coords
        ) <= radius, great_circle_distance_m(point, customer_coords)

    changes_sql = """SELECT DISTINCT tenant_id, seq, model, actor_uid, commit_ts, op, record_id,
                      partner_id, round(latitude, 7), round(longitude, 7), coalesce(radius_m, 150)
               FROM record_changes WHERE committed AND op IN ('create', 'write', 'unlink')
                AND model IN ('res.partner', 'field.visit')"""
    for (
        tenant,
        seq,
        model,
        actor,
        committed_at,
        op,
        record_id,
        *state,
    ) in query_duckdb_rows(input_dir, changes_sql):
        key, is_visit = (tenant, record_id), model == "field.visit"
        if is_visit and key not in received_at:
            continue
        affected_visits = [
            v for v in visits if (v if is_visit else (v[0], visits[v][0])) == key
        ]
        previous_scores = {visit: score_visit(visit) for visit in affected_visits}
        records = visits if is_visit else customers
        records[key] = state if is_visit else state[1:3]
        if op == "unlink":
            del records[key]
        for visit, (verdict, distance) in previous_scores.items():
            if (
                visit in visits
                and committed_at > received_at[visit]
                and score_visit(visit)[0] != verdict
            ):
                yield (
                    *visit,
                    seq,
                    model,
                    actor,
                    committed_at,
                    *score_visit(visit),
                    distance,
                )


def test_clamped_running_sum_across_multiple_block_levels(spark):
    rng, rows, expected = random.Random(1), [], []
    for key, length in enumerate((1, 2, 7, 50)):
        running_sum = 0
        for position in range(-3, length - 3):
            step = rng.randint(-9, 9)
            low = rng.randint(-30, 3)
            high = rng.randint(3, 30)
            rows.append((key, position, step, low, high))
            expected.append((key, position, running_sum))
            running_sum = min(max(running_sum + step, low), high)
    df = spark.createDataFrame(
        rows, "k long, place long, step long, low long, high long"
    )
    result_df = clamped_running_sum(df, ["k"], block_rows=4)
    assert collect_rows(result_df, "k", "place", "sum_before") == expected


def test_missing_check_out_flips_subsequent_punches(spark):
    hours = [0, 8, 24, 48, 56, 72]
    punches = [
        dict(punch_id=n, employee_id=1, ts=at(hours=h)) for n, h in enumerate(hours)
    ]
    repaired_df = repair_flips(make_df(spark, "punches", *punches, punches[0]))
    assert collect_rows(
        repaired_df, "punch_id", "closing_punch_id", "repair", "cause_punch_id"
    ) == [
        (0, 1, "kept", None),
        (2, None, "lone", None),
        (3, 4, "flipped", 2),
        (5, None, "lone", None),
    ]
    assert repair_flips(make_df(spark, "punches")).isEmpty()


def test_reversal_audit_reports_customer_location_and_radius_changes(spark, tmp_path):
    base_visit = dict(partner_id=1, check_in_latitude=1.0, check_in_longitude=1.0)
    base_change = dict(record_id=1, longitude=1.0, commit_ts=at(hours=1))
    input_dir = write_inputs(
        tmp_path,
        visits=[
            dict(base_visit, visit_id=1),
            dict(base_visit, visit_id=2, received_at=at(hours=1)),
        ],
        partners=[dict(partner_id=1, partner_latitude=1.0, partner_longitude=1.0)],
        record_changes=[
            dict(base_change, seq=1, model="res.partner", latitude=1.01, actor_uid=7),
            dict(
                base_change,
                seq=2,
                model="field.visit",
                latitude=1.0,
                partner_id=1,
                radius_m=2_000.0,
            ),
        ],
    )
    columns = ("visit_id", "seq", "actor_uid", "within_geofence", "previous_distance_m")
    assert collect_rows(verdict_reversal_audit(spark, input_dir), *columns) == [
        (1, 1, 7, False, 0),
        (1, 2, None, True, pytest.approx(1_111.95, abs=0.01)),
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def inputs(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("everything_hot")
    return request.getfixturevalue(request.param)


def test_flip_repair_finds_min_cost_pairing(spark, inputs):
    assert_same_rows(
        collect_rows(attendance_flip_repair(spark, inputs)),
        list(reference_repairs(inputs)),
    )


def test_reversal_audit_matches_reference(spark, inputs):
    actual = collect_rows(verdict_reversal_audit(spark, inputs))
    expected = sorted(reference_reversals(inputs))
    assert expected and [row[:7] for row in actual] == [row[:7] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[7:] == pytest.approx(expected_row[7:], rel=1e-7, abs=1e-4)
