"""Tests that proximity searches find all matches regardless of location or point density."""

import math
import random
from collections import defaultdict

import pytest

from fieldlake.operators.duplicates import find_duplicate_groups
from fieldlake.operators.neighbourhoods import neighbourhoods
from fieldlake.operators.proximity import overlapping_sites
from tests.helpers import (
    METRES_PER_DEGREE,
    make_df,
    great_circle_distance_m,
    collect_rows,
)

CENTRES = {"town": (48.1, 11.5), "date line": (-16.8, 179.9999), "pole": (89.997, 0.0)}
POINT_SCHEMA = (
    "place string, id bigint, latitude double, longitude double, weight bigint"
)


def moved(centre, north_m, east_m):
    latitude, longitude = centre
    longitude += east_m / METRES_PER_DEGREE / math.cos(math.radians(latitude))
    return round(latitude + north_m / METRES_PER_DEGREE, 7), round(
        (longitude + 180) % 360 - 180, 7
    )


def generate_random_points(rng, count, max_offset_m):
    return [
        (
            place,
            n,
            *moved(centre, *(rng.uniform(-max_offset_m, max_offset_m) for _ in "ne")),
            1 + n % 5 // 4,
        )
        for place, centre in CENTRES.items()
        for n in range(count)
    ]


@pytest.mark.parametrize("tile_rows", [150, 10_000])
def test_neighbourhoods_match_brute_force(spark, tile_rows):
    rng = random.Random(4)
    probes = generate_random_points(rng, 400, 300)
    candidates = generate_random_points(rng, 900, 200)
    probes.append(("empty", 0, 1.0, 1.0, 1))
    input_dfs = [
        spark.createDataFrame(points, POINT_SCHEMA) for points in (probes, candidates)
    ]
    result_df = neighbourhoods(*input_dfs, ["place"], 150, tile_rows=tile_rows)

    weights = defaultdict(int)
    returned_ids = defaultdict(set)
    for place, probe_id, neighbour, nearby_weight in collect_rows(
        result_df, "place", "id", "spot", "nearby"
    ):
        weights[place, probe_id] += nearby_weight
        returned_ids[place, probe_id] |= {neighbour["id"]} if neighbour else set()
    assert len(weights) == len(probes)
    for place, probe_id, *point, _ in probes:
        by_distance = sorted(
            (great_circle_distance_m(point, c[2:4]), c[1], c[4])
            for c in candidates
            if c[0] == place
        )
        in_radius = [candidate for candidate in by_distance if candidate[0] <= 150]
        assert weights[place, probe_id] == sum(weight for *_, weight in in_radius)
        assert (
            {c[1] for c in in_radius[:2]}
            <= returned_ids[place, probe_id]
            <= {c[1] for c in in_radius}
        )


def test_dense_cluster_produces_few_rows_per_probe(spark):
    dense_df = spark.createDataFrame(
        generate_random_points(random.Random(1), 2_000, 60), POINT_SCHEMA
    )
    assert (
        neighbourhoods(dense_df, dense_df, ["place"], 150).count()
        < 10 * dense_df.count()
    )


def test_same_name_clusters_merge_only_if_closest_pair_is_within_radius(spark):
    rng, partners = random.Random(6), []
    for tenant, gap_m in (("touching", 49.9), ("apart", 50.1)):
        offsets = [-rng.uniform(2, 12) for _ in range(40)]
        offsets += [gap_m + rng.uniform(2, 12) for _ in range(40)] + [0, gap_m]
        for partner_id, east_m in enumerate(offsets):
            latitude, longitude = moved(CENTRES["date line"], 0, east_m)
            partners.append(
                {
                    "tenant_id": tenant,
                    "partner_id": partner_id,
                    "name": rng.choice(["Sun Kiosk", " SUNKIOSK"]),
                    "partner_latitude": latitude,
                    "partner_longitude": longitude,
                }
            )
    groups_df = (
        find_duplicate_groups(make_df(spark, "partners", *partners), 50)
        .drop("partner_id")
        .distinct()
    )
    assert collect_rows(groups_df) == [
        ("apart", 0, 41),
        ("apart", 40, 41),
        ("touching", 0, 82),
    ]


def test_detects_overlapping_sites_of_any_radius(spark):
    circles = [
        (0, 0.0),
        (0, 0.0),
        (99, 100.0),
        (260, 60.0),
        (24_000, 23_790.0),
        (0, math.nan),
    ]
    sites = []
    for site_id, (east_m, radius) in enumerate(circles):
        latitude, longitude = moved(CENTRES["date line"], 0, east_m)
        sites.append(
            dict(site_id=site_id, latitude=latitude, longitude=longitude, radius=radius)
        )
    pairs_df = overlapping_sites(make_df(spark, "sites", *sites))
    assert collect_rows(pairs_df, "site_id", "other_site_id", "nested") == [
        (0, 1, True),
        (0, 2, True),
        (1, 2, True),
        (3, 4, False),
    ]
