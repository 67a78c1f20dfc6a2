"""Cluster customers into sales territories with spherical k-means, for all tenants at once.

Initial centroids are sampled from all customers by k-means++ (Arthur and Vassilvitskii, 2007), one
pass per centroid. Lloyd iterations then run as joins and aggregations, excluding tenants that have
converged. Every iteration before convergence lowers a tenant's cost by at least a fixed fraction,
so all tenants eventually converge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import EARTH_RADIUS_M, cartesian, haversine_m
from fieldlake.operators.grid import AXES, POINT, located_partners
from fieldlake.sources.scratch import materialize

# Centroids have converged when updating them would lower the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.002
_NEGLIGIBLE_COST = (0.01 / EARTH_RADIUS_M) ** 2


def fit_centroids(partners: DataFrame, k: int) -> DataFrame:
    """Return ``k`` unit-vector ``centres`` per tenant, or fewer if it has fewer distinct points."""
    point_counts = (
        located_partners(partners)
        .groupBy("tenant_id", *POINT)
        .agg(F.count("*").alias("n"))
    )
    points = materialize(_with_unit_vector(point_counts).drop(*POINT))
    centroids = materialize(_init_centroids(points, k))
    converged = []
    while True:
        step = materialize(_lloyd_step(points, centroids))
        converged.append(step.filter("settled").select("tenant_id", "centres"))
        centroids = step.filter("NOT settled").selectExpr(
            "tenant_id", "wanted", "moved AS centres"
        )
        if centroids.isEmpty():
            return reduce(DataFrame.unionByName, converged)


def assign_territories(partners: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each partner with coordinates to the nearest centroid, including unseen partners."""
    centroid_cols = ("centre_latitude", "centre_longitude")
    return (
        _with_nearest_centroid(_with_unit_vector(located_partners(partners)), centroids)
        .withColumn("c", F.expr("centres[nearest.index]"))
        .withColumn("centre_latitude", F.expr("degrees(atan2(c.z, hypot(c.x, c.y)))"))
        .withColumn("centre_longitude", F.expr("degrees(atan2(c.y, c.x))"))
        .select(
            "tenant_id",
            "partner_id",
            F.expr("nearest.index + 1 AS territory"),
            *centroid_cols,
            haversine_m(*POINT, *centroid_cols).alias("distance_m"),
        )
    )


def _with_unit_vector(points: DataFrame) -> DataFrame:
    return points.withColumns(cartesian(*POINT, radius=1))


def _squared_distance_sql(other: str) -> str:
    return " + ".join(
        f"({axis} - {other}.{axis}) * ({axis} - {other}.{axis})" for axis in AXES
    )


def _with_nearest_centroid(points: DataFrame, centroids: DataFrame) -> DataFrame:
    distances_sql = f"transform(centres, (c, i) -> struct({_squared_distance_sql('c')} AS squared_gap, i AS index))"
    return points.join(centroids, "tenant_id").withColumn(
        "nearest", F.expr(f"array_min({distances_sql})")
    )


def _init_centroids(points: DataFrame, k: int) -> DataFrame:
    """Run k-means++, sampling each new centroid in proportion to the points' current cost."""
    point_sql = f"struct({', '.join(AXES)})"

    def weighted_sample_sql(weight: str, seed: int) -> str:
        # The argmax of weight divided by an exponential variate samples in proportion to weight.
        uniform_sql = f"(pmod(xxhash64({seed}, x, y, z), 1L << 52) + 0.5D) / (1L << 52)"
        return f"max_by({point_sql}, nullif({weight}, 0) / -ln({uniform_sql}))"

    centroids = points.groupBy("tenant_id").agg(
        F.expr(f"array({weighted_sample_sql('n', 0)}) AS centres")
    )
    for i in range(1, k):
        append_sql = f"array_append(first(centres), {weighted_sample_sql('n * nearest.squared_gap', i)})"
        assigned = _with_nearest_centroid(points, materialize(centroids))
        centroids = assigned.groupBy("tenant_id").agg(
            F.expr(f"array_compact({append_sql}) AS centres")
        )
    return centroids.withColumn("wanted", F.size("centres"))


def _lloyd_step(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each tenant's updated centroids (``moved``) and convergence flag (``settled``).

    The flag applies to the input centroids. An empty cluster is reinitialized at the customer
    farthest from its centroid.
    """
    clusters = (
        _with_nearest_centroid(points, centroids)
        .groupBy("tenant_id", "nearest.index")
        .agg(
            *(F.expr(f"sum(n * {axis}) AS {axis}") for axis in AXES),
            F.expr("sum(n) AS n"),
            F.expr("sum(n * nearest.squared_gap) AS cost"),
            F.expr("max(nearest.squared_gap) AS remote_gap"),
            *(
                F.expr(f"max_by({axis}, nearest.squared_gap) AS remote_{axis}")
                for axis in AXES
            ),
        )
        .withColumn("norm", F.expr("sqrt(x * x + y * y + z * z)"))
        .withColumns(
            {a: F.expr(f"coalesce(try_divide({a}, norm), remote_{a})") for a in AXES}
        )
        .join(centroids, "tenant_id")
    )
    within_tolerance_sql = (
        f"gain <= {_CONVERGENCE_TOLERANCE} * cost + {_NEGLIGIBLE_COST}"
    )
    farthest_point_sql = (
        "struct(remote_gap, struct(remote_x AS x, remote_y AS y, remote_z AS z) AS at)"
    )
    return (
        clusters.groupBy("tenant_id", "wanted")
        .agg(
            F.expr("first(centres) AS centres"),
            F.expr("sum(cost) AS cost"),
            F.expr(f"sum(n * ({_squared_distance_sql('centres[index]')})) AS gain"),
            F.expr(
                "sort_array(collect_list(struct(index, struct(x, y, z) AS at))).at AS means"
            ),
            F.expr(
                f"sort_array(collect_list({farthest_point_sql}), false).at AS remote"
            ),
        )
        .selectExpr(
            "tenant_id",
            "wanted",
            "centres",
            "slice(concat(means, remote), 1, wanted) AS moved",
            f"size(means) = wanted AND {within_tolerance_sql} AS settled",
        )
    )
