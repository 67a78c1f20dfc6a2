"""Tests for the ML models: held-out accuracy, data leakage and edge cases."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from fieldlake.models.territories import assign_territories
from fieldlake.plans import learning
from fieldlake.plans.defaults import FORECAST_START, TRAINING_END
from fieldlake.plans.shared_sql import PARTNERS, has_valid_coordinates, utc_date
from fieldlake.sources.tables import Store
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    great_circle_distance_m,
    collect_rows,
    query_duckdb_rows,
    unit_vector,
    write_inputs,
)


def test_order_model_beats_baseline_on_held_out_visits(spark, sample_dir, tmp_path):
    scores = collect_rows(learning.visit_order_model(spark, sample_dir, tmp_path))
    squared_errors = [
        (p - ordered) ** 2 for *_, ordered, p in scores if ordered is not None
    ]
    metrics = Store(spark, tmp_path).table("order_models").read().first()
    assert metrics.held_out_visits == len(squared_errors) > 500
    assert metrics.model_error == pytest.approx(np.mean(squared_errors))
    assert metrics.model_error < metrics.baseline_error


def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, awkward_tables, tmp_path
):
    def is_held_out(visit):
        return (visit["check_in"] or visit["received_at"]) >= TRAINING_END

    altered = [
        dict(v, outcome="no_order") if is_held_out(v) else v
        for v in awkward_tables["visits"]
    ]
    altered_dir = write_inputs(
        tmp_path, visits=altered, partners=awkward_tables["partners"]
    )
    before, after = (
        collect_rows(learning.visit_order_model(spark, input_dir).drop("ordered"))
        for input_dir in (awkward_dir, altered_dir)
    )
    assert_same_rows(before, after)
    assert len(before) == len(
        {(v["tenant_id"], v["visit_id"]) for v in altered if is_held_out(v)}
    )
    assert all(0 <= probability <= 1 for *_, probability in before)


def test_order_model_scores_visits_without_training_data(spark, tmp_path):
    input_dir = write_inputs(tmp_path, visits=[dict(visit_id=1, check_in=TRAINING_END)])
    [(probability,)] = collect_rows(
        learning.visit_order_model(spark, input_dir), "order_probability"
    )
    assert probability == pytest.approx(0.5)


def cost_around_mean(points):
    x, y, z = np.mean([unit_vector(*point) for point in points], axis=0)
    centroid = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
        math.atan2(y, x)
    )
    return sum(great_circle_distance_m(point, centroid) ** 2 for point in points)


def assert_sound_territories(result_df, input_dir):
    customers = query_duckdb_rows(
        input_dir,
        f"SELECT * FROM ({PARTNERS}) WHERE {has_valid_coordinates('lat', 'lon')}",
    )
    clusters_by_tenant = defaultdict(lambda: defaultdict(list))
    for customer, row in zip(customers, collect_rows(result_df), strict=True):
        assert row[:2] == customer[:2]
        assert row[5] == pytest.approx(
            great_circle_distance_m(customer[3:], row[3:5]), abs=1e-3
        )
        clusters_by_tenant[row[0]][row[2:5]].append(customer[3:])

    for clusters in clusters_by_tenant.values():
        points = [
            point for cluster_points in clusters.values() for point in cluster_points
        ]
        assert sorted(n for n, *_ in clusters) == list(
            range(1, min(8, len(set(points))) + 1)
        )
        cost = 0
        for territory, cluster_points in clusters.items():
            for point in cluster_points:
                distance = great_circle_distance_m(point, territory[1:])
                assert (
                    distance
                    <= min(
                        great_circle_distance_m(point, other[1:]) for other in clusters
                    )
                    + 1
                )
                cost += distance**2
        assert sum(map(cost_around_mean, clusters.values())) >= 0.95 * cost - 1
        assert len(clusters) < 8 or cost <= cost_around_mean(points) / 2


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_territories_converge_to_compact_clusters(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    assert_sound_territories(learning.sales_territories(spark, input_dir), input_dir)


def test_territories_handle_skewed_tenant_sizes_and_new_customers(spark, tmp_path):
    rng = random.Random(8)
    points_by_tenant = {
        "large": [(rng.gauss(48, 0.05), rng.gauss(11, 0.05)) for _ in range(6_000)]
        + [(11, 48)],
        "tiny": [
            (10, 179.9999),
            (10, -179.9999),
            (10, -179.9999),
            (10.0000001, 179.9999),
        ],
    }
    partners = [
        dict(
            tenant_id=tenant, partner_id=n, partner_latitude=lat, partner_longitude=lon
        )
        for tenant in points_by_tenant
        for n, (lat, lon) in enumerate(points_by_tenant[tenant])
    ]
    input_dir = write_inputs(tmp_path / "in", partners=partners)
    store = Store(spark, tmp_path / "out")
    assert_sound_territories(
        learning.sales_territories(spark, input_dir, store.path), input_dir
    )

    new_customer_df = make_df(
        spark, "partners", dict(partners[6_000], partner_latitude=11.001)
    )
    assigned_df = assign_territories(
        new_customer_df, store.table("territory_centres").read()
    )
    assert assigned_df.first().distance_m == pytest.approx(111.2, abs=0.1)


def test_forecast_beats_baseline(spark, sample_dir):
    daily_sql = f"""SELECT tenant_id, {utc_date("commit_ts")}, count(DISTINCT txn_id)
                FROM record_changes WHERE committed GROUP BY ALL"""
    volumes = {
        (tenant, day): n for tenant, day, n in query_duckdb_rows(sample_dir, daily_sql)
    }
    rows = collect_rows(learning.transaction_volume_forecast(spark, sample_dir))
    assert len(rows) == 7 * len(
        {tenant for tenant, day in volumes if day < FORECAST_START.date()}
    )
    for tenant, day, actual, baseline, _ in rows:
        lagged_volumes = [
            volumes.get((tenant, day - timedelta(weeks=lag)), 0) for lag in range(5)
        ]
        assert (actual, baseline) == (lagged_volumes[0], sum(lagged_volumes[1:]) / 4)
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_held_out_week_does_not_leak_into_forecast(
    spark, awkward_dir, awkward_tables, tmp_path
):
    training_changes = [
        c for c in awkward_tables["record_changes"] if c["commit_ts"] < FORECAST_START
    ]
    with_holdout, without_holdout = (
        collect_rows(
            learning.transaction_volume_forecast(spark, input_dir).drop("actual")
        )
        for input_dir in (
            awkward_dir,
            write_inputs(tmp_path, record_changes=training_changes),
        )
    )
    assert_same_rows(with_holdout, without_holdout)
    assert with_holdout and all(
        0 <= forecast < math.inf for *_, forecast in with_holdout
    )


def test_injected_fraudulent_visits_get_highest_scores(spark, tmp_path):
    rng = random.Random(9)
    shop_coords = [
        (rng.uniform(48.1, 48.14), rng.uniform(11.5, 11.54)) for _ in range(20)
    ]

    def make_visit(visit_id, day, hour, duration_minutes, point=None):
        lat, lon = point or [
            degrees + rng.gauss(0, 3e-4) for degrees in shop_coords[visit_id % 20]
        ]
        return dict(
            visit_id=visit_id,
            partner_id=visit_id % 20,
            salesperson_employee_id=1,
            check_in=at(days=day, hours=hour),
            check_out=at(days=day, hours=hour, minutes=duration_minutes),
            check_in_latitude=lat,
            check_in_longitude=lon,
        )

    legitimate = [
        make_visit(n, n // 6, n % 6 + rng.random() / 2, rng.uniform(10, 29))
        for n in range(300)
    ]
    fraudulent = [
        make_visit(1_000 + n, n, 5.9, 20, point=(48.16, 11.56)) for n in range(4)
    ]
    fraudulent.append(make_visit(1_010, 10, 18, 0.5))
    fraudulent.append(make_visit(1_011, 11, 2.55, 15, point=(49.5, 11.0)))
    partners = [
        dict(partner_id=n, partner_latitude=lat, partner_longitude=lon)
        for n, (lat, lon) in enumerate(shop_coords)
    ]
    input_dir = write_inputs(
        tmp_path, visits=legitimate + fraudulent, partners=partners
    )
    ranked_df = learning.visit_fraud_scores(spark, input_dir).orderBy(
        "fraud_score", ascending=False
    )
    assert {row.visit_id for row in ranked_df.take(len(fraudulent))} == {
        v["visit_id"] for v in fraudulent
    }


def test_every_visit_gets_one_fraud_score(
    spark, awkward_dir, awkward_tables, everything_hot
):
    scores_df = learning.visit_fraud_scores(spark, awkward_dir)
    actual = collect_rows(scores_df, "tenant_id", "visit_id", "fraud_score")
    visit_keys = {
        (visit["tenant_id"], visit["visit_id"]) for visit in awkward_tables["visits"]
    }
    assert [row[:2] for row in actual] == sorted(visit_keys)
    assert all(0 < row[2] < 1 for row in actual)
