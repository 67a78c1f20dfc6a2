"""Exact counts and nearest neighbours within a radius, without enumerating all pairs.

Query points (probes) and reference points (spots) are partitioned into grid cells. Cells with few
probes or few spots use a join. Dense cells are split into tiles of bounded size, where spots are
counted in bulk for groups of probes. Individual distances are computed only for a probe's nearest
spots and those on the boundary of its search radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.functions.geo import EARTH_RADIUS_M, haversine_m
from fieldlake.functions.kernels import search_within_radius
from fieldlake.operators.grid import (
    AXES,
    CELL,
    POINT,
    TOLERANCE_M,
    explode_to_nearby_cells,
    with_grid_cell,
    with_xyz,
)
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

TILE_ROWS = 50_000

# With at most this many probes or spots, a cell's pair count is linear in its row count.
_SMALL_GROUP_ROWS = 128


def neighbourhoods(
    probes: DataFrame,
    spots: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Summarize the spots with matching ``keys`` within ``radius_m``, in a few rows per probe.

    Both inputs need ``latitude`` and ``longitude`` and are scanned multiple times. Spots are
    distinct points with a ``weight``. Summing ``nearby`` over a probe's rows gives the total weight
    in range. The ``spot`` and ``distance_m`` values include its two nearest spots in range.
    """
    cell_key = [*keys, *CELL]
    cell_size_m = 4 * radius_m
    probes = with_grid_cell(
        with_xyz(probes.withColumn("probe", F.struct("*"))), cell_size_m
    )
    spots = explode_to_nearby_cells(
        with_xyz(spots.withColumn("spot", F.struct("*"))), radius_m, cell_size_m
    )
    dense_cells = materialize(
        probes.selectExpr(*cell_key, "true AS is_probe")
        .union(spots.selectExpr(*cell_key, "false"))
        .groupBy(*cell_key)
        .agg(
            F.expr("count_if(is_probe) AS probes"),
            F.expr("count_if(NOT is_probe) AS spots"),
        )
        .filter(f"least(probes, spots) > {_SMALL_GROUP_ROWS}")
    )

    sparse_spots = spots.join(dense_cells, cell_key, "left_anti").select(
        *cell_key, "spot"
    )
    pairs = (
        salted_join(probes, sparse_spots, cell_key, ["probe"])
        .selectExpr("probe", "spot", "spot.weight AS uncounted")
        .union(probes.selectExpr("probe", "NULL", "0"))
    )
    if not dense_cells.isEmpty():
        pair_schema = StructType([probes.schema["probe"]]).add(
            "spot", spots.schema["spot"].dataType
        )
        probe_tiles = _group_into_tiles(
            probes.join(dense_cells, cell_key), cell_key, "probe", "spot", tile_rows
        )
        spot_tiles = _group_into_tiles(
            spots.join(dense_cells, cell_key), cell_key, "spot", "probe", tile_rows
        )
        tiles = probe_tiles.cogroup(spot_tiles)
        tile_results = tiles.applyInArrow(
            _make_tile_search(radius_m), pair_schema.add("uncounted", "long")
        )
        pairs = pairs.union(tile_results)

    distance = haversine_m(
        *(f"{side}.{axis}" for side in ("probe", "spot") for axis in POINT)
    )
    return (
        pairs.withColumn("distance_m", distance)
        .filter(f"spot IS NULL OR distance_m <= {radius_m}")
        .selectExpr("probe.*", "spot", "distance_m", "bigint(uncounted) AS nearby")
    )


def _group_into_tiles(
    points: DataFrame, cell_key: list[str], side: str, other_side: str, tile_rows: int
) -> GroupedData:
    """Hash one side of each cell into buckets and replicate it per bucket of the other side."""
    tile_key = [*cell_key, "probe_part", "spot_part"]
    # Re-alias columns so cogroup can disambiguate the sides when they come from the same table.
    return (
        points.withColumn(
            f"{side}_part",
            F.expr(f"pmod(xxhash64({side}), {side}s div {tile_rows} + 1)"),
        )
        .withColumn(
            f"{other_side}_part",
            F.expr(f"explode(sequence(0, {other_side}s div {tile_rows}))"),
        )
        .selectExpr(*(f"{name} AS {name}" for name in (*tile_key, side, *AXES)))
        .groupBy(*tile_key)
    )


def _make_tile_search(radius_m: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)

    def search_tile(probes: pa.Table, spots: pa.Table) -> pa.Table:
        origins, targets = (
            np.column_stack([t[axis] for axis in AXES]) for t in (probes, spots)
        )
        weights = pc.struct_field(spots["spot"], "weight").to_numpy().astype(np.int64)
        bulk_weights, probe_idx, spot_idx, is_counted = search_within_radius(
            origins, targets, weights, chord_m, TOLERANCE_M
        )
        columns = ["probe", "spot", "uncounted"]
        totals = [
            probes["probe"],
            pa.nulls(len(probes), spots["spot"].type),
            bulk_weights,
        ]
        pairs = [
            probes["probe"].take(probe_idx),
            spots["spot"].take(spot_idx),
            weights[spot_idx] * ~is_counted,
        ]
        return pa.concat_tables([pa.table(totals, columns), pa.table(pairs, columns)])

    return search_tile
