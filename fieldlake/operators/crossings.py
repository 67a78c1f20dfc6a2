"""Find customer moves that may cross a visit's geofence, without comparing all pairs.

A move crosses a geofence if one endpoint is inside and the other is outside, so each move is
indexed twice, once with each endpoint as the *inner* one. A customer's entries are sorted by the
Z-order of their inner endpoints and grouped recursively into blocks, forming a bounding-box tree.
Visits traverse the tree with one join per level. A block is pruned unless its inner endpoints can
be inside the geofence, its outer endpoints can be outside, and its moves overlap the visit's time
range.

Moves that are far from a visit or stay inside its geofence therefore add almost no cost. The join
key at each level includes the block, which spreads a single customer's work across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import (
    EARTH_RADIUS_M,
    cartesian,
    has_fix,
    is_located,
    within_radius,
)
from fieldlake.operators.geofence import CUSTOMER_KEY
from fieldlake.operators.grid import AXES, POINT, TOLERANCE_M
from fieldlake.operators.sequences import row_number, with_window_measures
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

BLOCK_SIZE = 16

_BLOCK_KEY = [*CUSTOMER_KEY, "block"]
_BOUNDING_BOX_COLUMNS = [
    f"{endpoint}_{axis}" for endpoint in ("inner", "outer") for axis in AXES
]
_MIN_COLUMNS = [f"min_{name}" for name in (*_BOUNDING_BOX_COLUMNS, "seq")]
_MAX_COLUMNS = [f"max_{name}" for name in (*_BOUNDING_BOX_COLUMNS, "seq", "commit_ts")]
_Z_ORDER_STEPS_PER_DEGREE = 10_000


def find_candidate_crossings(
    geofences: DataFrame, moves: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Join each geofence to its customer's moves that may cross it, with no false negatives.

    A geofence is a ``point`` with a ``radius_m``. It is valid between the sequence numbers
    ``since`` and ``until`` (unbounded if null), for moves committed after ``received``. A move has
    a ``seq``, a ``commit_ts``, an origin ``left`` and a destination ``place``. A point without a
    GPS fix is outside every geofence. ``enters`` gives the direction of the possible crossing; if
    both directions are possible, the pair is returned twice.
    """
    levels = [materialize(_entries(moves, block_size))]
    (max_block,) = levels[0].agg(F.max("block")).first()
    while max_block:
        levels.append(materialize(_aggregate_block_bounds(levels[-1], block_size)))
        max_block //= block_size

    def join_and_prune(frontier: DataFrame, level: DataFrame) -> DataFrame:
        return lookup_join(frontier, level, _BLOCK_KEY, geofences.columns).filter(
            _may_cross()
        )

    valid_geofences = geofences.filter(
        has_fix(*_lat_lon_columns("point")) & within_radius(F.lit(0.0), "radius_m")
    )
    half_angle = F.least(F.col("radius_m") / (2 * EARTH_RADIUS_M), F.pi() / 2)
    chord_m = 2 * EARTH_RADIUS_M * F.sin(half_angle)
    frontier = valid_geofences.withColumns(
        _to_cartesian("point") | {"chord_m": chord_m, "block": F.expr("0L")}
    )
    for level in reversed(levels[1:]):
        child_blocks = join_and_prune(frontier, level).withColumn(
            "block", F.col("member")
        )
        frontier = materialize(child_blocks.select(*frontier.columns))
    return join_and_prune(frontier, levels[0]).drop(
        *AXES, "chord_m", "block", *_MIN_COLUMNS, *_MAX_COLUMNS
    )


def _entries(moves: DataFrame, block_size: int) -> DataFrame:
    """Build leaf entries for both directions of each move. Invalid points get infinite bounds."""
    stack_expr = (
        "stack(2, 1, place, left, 0, left, place) AS (enters, inner_end, outer_end)"
    )
    directed_moves = (
        moves.selectExpr("*", stack_expr)
        .filter(has_fix(*_lat_lon_columns("inner_end")))
        .withColumn("curve", _z_order("inner_end"))
    )
    bounds = {
        "min_seq": F.col("seq"),
        "max_seq": F.col("seq"),
        "max_commit_ts": F.col("commit_ts"),
    }
    for endpoint in ("inner", "outer"):
        for axis, coord in _to_cartesian(f"{endpoint}_end").items():
            bounds[f"min_{endpoint}_{axis}"] = F.coalesce(coord, F.lit(float("-inf")))
            bounds[f"max_{endpoint}_{axis}"] = F.coalesce(coord, F.lit(float("inf")))
    return (
        with_window_measures(
            directed_moves,
            CUSTOMER_KEY,
            ["curve", "seq", "enters"],
            number=row_number(),
        )
        .withColumns(bounds)
        .selectExpr(
            *moves.columns,
            *bounds,
            "boolean(enters) AS enters",
            f"(number - 1) div {block_size} AS block",
        )
    )


def _aggregate_block_bounds(level: DataFrame, block_size: int) -> DataFrame:
    """Aggregate each block's bounds and make it a ``member`` of a parent block one level up."""
    lower_bounds = (F.min(name).alias(name) for name in _MIN_COLUMNS)
    upper_bounds = (F.max(name).alias(name) for name in _MAX_COLUMNS)
    return (
        level.groupBy(*CUSTOMER_KEY, F.col("block").alias("member"))
        .agg(*lower_bounds, *upper_bounds)
        .withColumn("block", F.expr(f"member div {block_size}"))
    )


def _may_cross() -> Column:
    min_distance_terms = (
        f"pow(greatest(min_inner_{a} - {a}, {a} - max_inner_{a}, 0), 2)" for a in AXES
    )
    max_distance_terms = (
        f"pow(greatest({a} - min_outer_{a}, max_outer_{a} - {a}), 2)" for a in AXES
    )
    return F.expr(f"""
        max_seq > since AND (until IS NULL OR min_seq < until) AND max_commit_ts > received
        AND sqrt({" + ".join(min_distance_terms)}) <= chord_m + {TOLERANCE_M}
        AND (x IS NULL OR sqrt({" + ".join(max_distance_terms)}) >= chord_m - {TOLERANCE_M})
    """)


def _z_order(point: str) -> Column:
    """Compute a point's Z-order value. Parsing binary as base 4 spreads bits for interleaving."""
    quantized = (
        f"floor(({column} + 180) * {_Z_ORDER_STEPS_PER_DEGREE})"
        for column in _lat_lon_columns(point)
    )
    lat_bits, lon_bits = (
        F.expr(f"bigint(conv(bin({coord}), 4, 10))") for coord in quantized
    )
    return F.when(
        is_located(*_lat_lon_columns(point)), 2 * lat_bits + lon_bits
    ).otherwise(-1)


def _to_cartesian(point: str) -> dict[str, Column]:
    is_valid = is_located(*_lat_lon_columns(point))
    return {
        axis: F.when(is_valid, coord)
        for axis, coord in cartesian(*_lat_lon_columns(point)).items()
    }


def _lat_lon_columns(point: str) -> list[str]:
    return [f"{point}.{axis}" for axis in POINT]
