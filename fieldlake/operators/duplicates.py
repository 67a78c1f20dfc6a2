"""Detect duplicate customer records by name and proximity.

Comparing all same-name records in an area would be quadratic. Records are instead bucketed into
grid cells small enough that all same-name records in a cell match, and only cells are compared.
If a comparison is inconclusive, the points in just those two cells are searched, so there are no
false negatives or false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import haversine_m
from fieldlake.operators.graph import connected_components, with_component
from fieldlake.operators.grid import (
    AXES,
    CELL,
    POINT,
    TOLERANCE_M,
    explode_to_nearby_cells,
    with_grid_cell,
    located_partners,
    with_xyz,
)
from fieldlake.operators.neighbourhoods import neighbourhoods
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

_NAME_KEY = ["tenant_id", "plain_name"]
_EDGE_COLUMNS = ["tenant_id", "node", "other"]
# A cube's diagonal is just under 1.75 times its side.
_CELL_DIAGONAL_FACTOR = 1.75


def find_duplicate_groups(partners: DataFrame, max_distance_m: float) -> DataFrame:
    """Return groups of same-name partners, linked transitively within ``max_distance_m``."""
    points = with_xyz(
        located_partners(partners)
        .selectExpr(
            "tenant_id", "partner_id", *POINT, "replace(lower(name), ' ') AS plain_name"
        )
        .filter("plain_name != ''")
    )
    cell_size_m = max_distance_m / _CELL_DIAGONAL_FACTOR
    cells = materialize(_summarize_cells(points, cell_size_m))
    components = _cell_components(
        with_grid_cell(points, cell_size_m), cells, max_distance_m
    )

    component_key = ["tenant_id", "component"]
    labelled_cells = with_component(
        cells.withColumn("component", F.col("node")), components, "component"
    )
    groups = (
        labelled_cells.groupBy(*component_key)
        .agg(F.expr("min(node) AS group_id"), F.expr("sum(partners) AS group_size"))
        .filter("group_size > 1")
    )
    grouped_cells = salted_join(labelled_cells, groups, component_key, ["node"])
    return (
        with_grid_cell(points, cell_size_m)
        .join(grouped_cells, [*_NAME_KEY, *CELL])
        .select("tenant_id", "partner_id", "group_id", "group_size")
    )


def _summarize_cells(points: DataFrame, cell_size_m: float) -> DataFrame:
    """Compute the lowest partner id (``node``) and bounding-box diagonal per name and cell."""
    squared_diagonal = " + ".join(f"pow(max({axis}) - min({axis}), 2)" for axis in AXES)
    return (
        with_grid_cell(points, cell_size_m)
        .groupBy(*_NAME_KEY, *CELL)
        .agg(
            F.expr("min(partner_id) AS node"),
            F.expr("count(*) AS partners"),
            *(F.expr(f"min_by({axis}, partner_id) AS {axis}") for axis in POINT),
            F.expr(f"sqrt({squared_diagonal}) AS spread_m"),
        )
        .withColumn("summary", F.struct(*CELL, *POINT, "spread_m"))
    )


def _cell_components(
    points: DataFrame, cells: DataFrame, max_distance_m: float
) -> DataFrame:
    """Find connected components of cells linked by any pair of points within ``max_distance_m``.

    Most cells are already linked through their representative nodes. The remaining pairs are
    searched point by point only if they belong to different components.
    """
    candidate_pairs = materialize(_neighbouring_cells(cells, max_distance_m))
    edges = candidate_pairs.filter("nodes_linked").select(*_EDGE_COLUMNS)
    components = connected_components(edges)
    partly_relabelled = with_component(
        candidate_pairs.filter("NOT nodes_linked"), components, "node"
    )
    unresolved_pairs = with_component(partly_relabelled, components, "other").filter(
        "node != other"
    )
    if unresolved_pairs.isEmpty():
        return components

    endpoints = unresolved_pairs.selectExpr(
        *_NAME_KEY, "node", "other", "posexplode(array(a, b)) AS (side, cell)"
    )
    endpoint_cells = endpoints.select(
        *_NAME_KEY, "node", "other", "side", *(f"cell.{name}" for name in CELL)
    )
    cell_points = materialize(
        points.join(endpoint_cells.distinct(), [*_NAME_KEY, *CELL])
        .select(*_EDGE_COLUMNS, "side", *POINT)
        .distinct()
    )
    right_points = cell_points.filter("side = 1").withColumn("weight", F.lit(1))
    neighbour_counts = neighbourhoods(
        cell_points.filter("side = 0"), right_points, _EDGE_COLUMNS, max_distance_m
    )
    return connected_components(
        edges.unionByName(neighbour_counts.filter("nearby > 0").select(*_EDGE_COLUMNS))
    )


def _neighbouring_cells(cells: DataFrame, max_distance_m: float) -> DataFrame:
    """Return cell pairs that could be linked. The number of candidates per cell is bounded."""
    nodes = with_xyz(cells)
    search_radius_m = 3 * max_distance_m
    left = with_grid_cell(nodes, 4 * search_radius_m).selectExpr(
        *_NAME_KEY, *CELL, "node", "summary AS a"
    )
    right = explode_to_nearby_cells(
        nodes, search_radius_m, 4 * search_radius_m
    ).selectExpr(*_NAME_KEY, *CELL, "node AS other", "summary AS b")
    distance = haversine_m("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (
        left.join(right, [*_NAME_KEY, *CELL])
        .withColumn("distance_m", distance)
        .filter(
            f"node < other AND distance_m - a.spread_m - b.spread_m <= {max_distance_m + TOLERANCE_M}"
        )
        .selectExpr(
            *_NAME_KEY,
            "node",
            "other",
            "a",
            "b",
            f"distance_m <= {max_distance_m} AS nodes_linked",
        )
    )
