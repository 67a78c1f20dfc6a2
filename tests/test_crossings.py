"""Tests that the candidate search finds every geofence crossing without comparing all pairs."""

import math
import random

import pytest

from fieldlake.operators.crossings import find_candidate_crossings
from tests.helpers import (
    TENANT,
    at,
    configured,
    great_circle_distance_m,
    collect_rows,
    rows_read,
)

POINT_TYPE = "struct<latitude: double, longitude: double>"
GEOFENCE_SCHEMA = f"""tenant_id string, partner_id long, visit_id long, point {POINT_TYPE}, radius_m double,
    since long, until long, received timestamp"""
MOVE_SCHEMA = f"""tenant_id string, partner_id long, seq long, left {POINT_TYPE}, place {POINT_TYPE},
    commit_ts timestamp"""


def is_inside(location, center, radius_m):
    has_fix = location and all(
        coord and math.isfinite(coord) for coord in (*location, *center)
    )
    return bool(has_fix) and great_circle_distance_m(center, location) <= radius_m


def reference_crossings(geofences, moves):
    for (
        _,
        partner_id,
        visit_id,
        center,
        radius_m,
        since,
        until,
        received_at,
    ) in geofences:
        for _, move_partner_id, seq, origin, destination, committed_at in moves:
            in_window = since < seq < (until or math.inf) and committed_at > received_at
            inside_before, inside_after = (
                is_inside(endpoint, center, radius_m)
                for endpoint in (origin, destination)
            )
            if (
                move_partner_id == partner_id
                and in_window
                and inside_before != inside_after
            ):
                yield visit_id, seq, inside_after


def candidates(spark, geofences, moves, **options):
    input_dfs = spark.createDataFrame(
        geofences, GEOFENCE_SCHEMA
    ), spark.createDataFrame(moves, MOVE_SCHEMA)
    return collect_rows(
        find_candidate_crossings(*input_dfs, **options), "visit_id", "seq", "enters"
    )


def route(locations):
    return [
        (TENANT, 1, n, *endpoints, at(days=1))
        for n, endpoints in enumerate(zip(locations, locations[1:]))
    ]


def test_finds_all_crossings_despite_invalid_points_and_radii(spark, everything_hot):
    rng = random.Random(3)
    # The last point wraps past the pole to the same location as the first cluster center.
    invalid_points = [(0.0, 0.0), (None, 5.0), (math.nan, 5.0), (170.0, 200.0)]
    radii = [-1.0, 0.0, 150.0, 150.0, 400.0, 9e6, math.inf, math.nan]

    def random_point():
        cluster_center = rng.choice([(10.0, 20.0), (-5.0, 179.999), (89.999, 3.0)])
        nearby = tuple(coord + rng.uniform(-0.003, 0.003) for coord in cluster_center)
        return rng.choice(invalid_points) if rng.random() < 0.1 else nearby

    def random_customer_key():
        return TENANT, rng.choice([1, 1, 1, 2])

    def random_timestamp():
        return at(hours=rng.randrange(9))

    seq_ranges = [(-1, None), (-1, 70), (40, 41), (40, None)]
    geofences = [
        (
            *random_customer_key(),
            n,
            random_point(),
            rng.choice(radii),
            *rng.choice(seq_ranges),
            random_timestamp(),
        )
        for n in range(200)
    ]
    moves = [
        (
            *random_customer_key(),
            n,
            random_point(),
            random_point() if n % 9 else None,
            random_timestamp(),
        )
        for n in range(120)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = candidates(spark, geofences, moves, block_size=6)
    expected = set(reference_crossings(geofences, moves))
    assert (
        len(expected) > 300
        and expected <= set(actual)
        and len(set(actual)) == len(actual)
    )


@pytest.mark.parametrize("spread", [0.0002, 2.0], ids=["jittering", "roaming"])
def test_hot_customer_key_returns_only_crossings_without_quadratic_scan(spark, spread):
    rng, count, actual = random.Random(1), 3_000, []

    def random_point():
        return 25.2 + rng.uniform(0, spread), 55.3 + rng.uniform(0, spread)

    geofences = [
        (TENANT, 1, n, random_point(), 150.0, -1, None, at()) for n in range(count)
    ]
    moves = route([*(random_point() for _ in range(count)), (40.0, 3.0)])
    num_rows_read = rows_read(
        spark, lambda: actual.extend(candidates(spark, geofences, moves))
    )
    assert 0 < len(actual) <= count and num_rows_read < count * count / 100
    for visit_id, seq, enters in actual:
        inside_flags = [
            is_inside(endpoint, *geofences[visit_id][3:5])
            for endpoint in moves[seq][3:5]
        ]
        assert inside_flags == [not enters, enters]


def test_empty_moves_or_geofences_return_no_crossings(spark):
    geofence = (TENANT, 1, 1, (1.0, 1.0), 150.0, -1, None, at())
    assert candidates(spark, [geofence], []) == []
    assert candidates(spark, [], route([(1.0, 1.0), (2.0, 2.0)])) == []
