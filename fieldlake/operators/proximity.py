"""Distance joins: customers near a check-in, and sites whose circles overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import EARTH_RADIUS_M, haversine_m, is_located
from fieldlake.operators.geofence import CHECK_IN_POINT, CUSTOMER_POINT, VISIT_KEY
from fieldlake.operators.grid import (
    CELL,
    POINT,
    explode_to_nearby_cells,
    with_grid_cell,
    located_partners,
    with_xyz,
)
from fieldlake.operators.neighbourhoods import neighbourhoods
from fieldlake.operators.normalization import round_coordinates
from fieldlake.operators.sequences import top_per_key
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

# Cells at the coarsest level are 4 ** 13 metres wide, which is larger than the Earth.
_COARSEST_LEVEL = 13


def nearest_other_customer(
    scored_visits: DataFrame, partners: DataFrame, within_m: float
) -> DataFrame:
    """For each off-site visit with coordinates, count other nearby customers and find the nearest."""
    is_own_customer_nearby = is_located(*CUSTOMER_POINT) & (
        F.col("distance_m") <= within_m
    )
    check_ins = materialize(
        scored_visits.filter(is_located(*CHECK_IN_POINT) & ~F.col("within_geofence"))
        .withColumnsRenamed(dict(zip(CHECK_IN_POINT, POINT)))
        .select(
            *VISIT_KEY,
            "partner_id",
            *POINT,
            is_own_customer_nearby.cast("bigint").alias("own_counted"),
        )
    )
    nearest_expr = "min(if(id IS NULL, NULL, struct(distance_m AS nearest_m, id AS nearest_partner_id)))"
    return (
        neighbourhoods(
            check_ins,
            materialize(_group_customers_by_position(partners)),
            ["tenant_id"],
            within_m,
        )
        .withColumn(
            "id",
            F.expr("if(spot.lowest_id = partner_id, spot.second_id, spot.lowest_id)"),
        )
        .groupBy(*VISIT_KEY)
        .agg(
            F.expr("sum(nearby) - max(own_counted) AS candidates"),
            F.expr(nearest_expr).alias("best"),
        )
        .select(*VISIT_KEY, "candidates", "best.nearest_partner_id", "best.nearest_m")
    )


def overlapping_sites(sites: DataFrame) -> DataFrame:
    """Find each tenant's pairs of overlapping sites and flag those where one contains the other.

    Radii range from zero to entire regions, so each size class has its own grid level. A pair is
    matched only at the level of its larger circle, whose radius bounds the distance between them.
    """
    is_valid = is_located(*POINT) & F.expr("radius >= 0 AND radius < double('inf')")
    circles = (
        with_xyz(round_coordinates(sites).filter(is_valid))
        .withColumn("reach_m", F.expr(f"2 * least(radius, {EARTH_RADIUS_M})"))
        .withColumn("level", F.expr("int(ceil(log(4, greatest(2 * reach_m, 1))))"))
        .withColumn("circle", F.struct("radius", "site_id", *POINT))
    )
    join_keys = ["tenant_id", "level", *CELL]
    larger_circles = explode_to_nearby_cells(circles, "reach_m", "pow(4, level)")
    exploded_levels = F.expr(f"explode(sequence(level, {_COARSEST_LEVEL}))")
    smaller_circles = with_grid_cell(
        circles.withColumn("level", exploded_levels), "pow(4, level)"
    )
    distance = haversine_m(
        "small.latitude", "small.longitude", "large.latitude", "large.longitude"
    )
    return (
        salted_join(
            smaller_circles.selectExpr(*join_keys, "circle AS small"),
            larger_circles.selectExpr(*join_keys, "circle AS large"),
            join_keys,
            ["small.site_id"],
        )
        .filter("small < large")
        .withColumn("distance_m", distance)
        .filter("distance_m <= small.radius + large.radius")
        .selectExpr(
            "tenant_id",
            "least(small.site_id, large.site_id) AS site_id",
            "greatest(small.site_id, large.site_id) AS other_site_id",
            "distance_m",
            "distance_m <= large.radius - small.radius AS nested",
        )
    )


def _group_customers_by_position(partners: DataFrame) -> DataFrame:
    """Return the customer count (``weight``) and two lowest customer ids per distinct position.

    Many customers share the coordinates of their town centre. Two ids suffice because a visit
    excludes only its own customer.
    """
    position_key = ["tenant_id", *POINT]
    customers = located_partners(partners).select(*position_key, "partner_id")
    lowest_ids = (
        top_per_key(customers, position_key, ["partner_id"], 2)
        .groupBy(*position_key)
        .agg(
            F.expr("min(partner_id) AS lowest_id"),
            F.expr("max(if(list_rank = 2, partner_id, NULL)) AS second_id"),
        )
    )
    return (
        customers.groupBy(*position_key)
        .agg(F.count("*").alias("weight"))
        .join(lowest_ids, position_key)
    )
