"""Infer customer and work site locations from recorded coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import E7_PER_DEGREE, haversine_m, is_located, to_e7
from fieldlake.operators.geofence import (
    CHECK_IN_POINT,
    CUSTOMER_KEY,
    CUSTOMER_POINT,
    customer_positions,
)
from fieldlake.operators.graph import connected_components, with_component
from fieldlake.operators.grid import POINT
from fieldlake.operators.normalization import deduplicate_visits
from fieldlake.operators.sequences import running_sum, with_window_measures, total
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

# Grid cells are 0.001 degrees wide. Cell ids are in row-major order, with padding between rows.
_CELL_E7 = 10_000
_CELLS_PER_ROW = 1_000_000


def suggest_customer_locations(
    partners: DataFrame, visits: DataFrame, min_check_ins: int, tolerance_m: float
) -> DataFrame:
    """Suggest the median check-in point for customers whose location is missing or far from it."""
    check_ins = deduplicate_visits(
        visits.filter("partner_id IS NOT NULL"), "partner_id", *CHECK_IN_POINT
    ).filter(is_located(*CHECK_IN_POINT))
    suggested_cols = ("suggested_latitude", "suggested_longitude")
    offset = F.when(
        is_located(*CUSTOMER_POINT), haversine_m(*CUSTOMER_POINT, *suggested_cols)
    )
    suggestions = (
        _median_points(check_ins, min_check_ins)
        .join(customer_positions(partners), CUSTOMER_KEY)
        .select(*CUSTOMER_KEY, "checkins", *suggested_cols, offset.alias("offset_m"))
        .filter(f"offset_m IS NULL OR offset_m > {tolerance_m}")
    )
    within_tolerance = haversine_m(*CHECK_IN_POINT, *suggested_cols) <= tolerance_m
    return (
        salted_join(check_ins, suggestions, CUSTOMER_KEY, ["visit_id"])
        .groupBy(*suggestions.columns)
        .agg(F.count_if(within_tolerance).alias("supporting"))
    )


def find_unlisted_sites(audited_punches: DataFrame, min_punches: int) -> DataFrame:
    """Cluster adjacent grid cells with frequent punches outside all assigned sites."""
    off_site_punches = materialize(
        audited_punches.filter(
            (F.col("verdict") == "outside") & is_located(*POINT)
        ).select("tenant_id", "employee_id", *POINT)
    ).withColumns(
        {
            "cell_row": F.floor(to_e7("latitude") / _CELL_E7),
            "cell_column": F.floor(to_e7("longitude") / _CELL_E7),
        }
    )
    cell_key = ["tenant_id", "cell"]
    employee_cell_stats = (
        off_site_punches.withColumn(
            "cell", F.expr(f"cell_row * {_CELLS_PER_ROW} + cell_column")
        )
        .groupBy(*cell_key, "cell_row", "cell_column", "employee_id")
        .agg(
            F.count("*").alias("punches"),
            *(F.sum(axis).alias(f"{axis}_sum") for axis in POINT),
        )
    )
    counts = employee_cell_stats.groupBy(*cell_key).agg(F.sum("punches").alias("n"))
    dense_cells = materialize(
        counts.filter(f"n >= {min_punches}").selectExpr(*cell_key, "cell AS place")
    )
    forward_neighbour_offsets = [
        1,
        _CELLS_PER_ROW - 1,
        _CELLS_PER_ROW,
        _CELLS_PER_ROW + 1,
    ]
    edges = (
        dense_cells.withColumn("step", F.explode(F.lit(forward_neighbour_offsets)))
        .selectExpr("tenant_id", "cell AS node", "cell + step AS other")
        .join(
            dense_cells.selectExpr("tenant_id", "cell AS other"), ["tenant_id", "other"]
        )
    )
    clusters = with_component(dense_cells, connected_components(edges), "place")
    return (
        salted_join(employee_cell_stats, clusters, cell_key, ["employee_id"])
        .groupBy("tenant_id", "place")
        .agg(
            F.expr("min_by(cell_row, cell) AS cell_row"),
            F.expr("min_by(cell_column, cell) AS cell_column"),
            F.expr("count(DISTINCT cell) AS cells"),
            F.expr("sum(punches) AS punches"),
            F.expr("count(DISTINCT employee_id) AS employees"),
            *(F.expr(f"sum({axis}_sum) / sum(punches) AS {axis}") for axis in POINT),
        )
        .drop("place")
    )


def _median_points(check_ins: DataFrame, min_check_ins: int) -> DataFrame:
    """Compute each customer's exact lower median latitude and longitude from cumulative counts."""
    unpivot_expr = "stack(2, true, check_in_latitude, false, check_in_longitude) AS (northward, degrees)"
    value_counts = (
        check_ins.selectExpr(*CUSTOMER_KEY, unpivot_expr)
        .groupBy(*CUSTOMER_KEY, "northward", to_e7("degrees").alias("e7"))
        .agg(F.count("*").alias("n"))
    )
    cumulative_counts = with_window_measures(
        materialize(value_counts),
        [*CUSTOMER_KEY, "northward"],
        ["e7"],
        so_far=running_sum("n"),
        checkins=total("n"),
    )
    return (
        cumulative_counts.filter(f"checkins >= {min_check_ins}")
        .filter("2 * so_far >= checkins AND 2 * (so_far - n) < checkins")
        .withColumn("degrees", F.col("e7") / E7_PER_DEGREE)
        .groupBy(*CUSTOMER_KEY, "checkins")
        .agg(
            F.expr("max(if(northward, degrees, NULL)) AS suggested_latitude"),
            F.expr("max(if(northward, NULL, degrees)) AS suggested_longitude"),
        )
    )
