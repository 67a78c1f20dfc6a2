"""A 3D Cartesian grid index that turns distance predicates into equi-joins.

A chord is never longer than its arc, so two points at most d metres apart differ by at most d in
each of x, y and z. This also holds at the poles and across the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import cartesian, is_located
from fieldlake.operators.normalization import round_coordinates

POINT = ("latitude", "longitude")
AXES = ("x", "y", "z")
CELL = ["cell_x", "cell_y", "cell_z"]

# Well above the floating-point error of any position or distance.
TOLERANCE_M = 1e-3


def located_partners(partners: DataFrame) -> DataFrame:
    """Return partners that have valid coordinates, with rounded ``latitude`` and ``longitude``."""
    renamed = partners.withColumnsRenamed({f"partner_{axis}": axis for axis in POINT})
    return round_coordinates(renamed).filter(is_located(*POINT))


def with_xyz(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in metres to rows with a ``latitude`` and ``longitude``."""
    return points.withColumns(cartesian(*POINT))


def with_grid_cell(points: DataFrame, cell_size_m: float | str) -> DataFrame:
    """Add each point's grid cell. ``cell_size_m`` can be a number or a SQL expression."""
    cell_columns = {
        f"cell_{axis}": F.expr(f"floor({axis} / ({cell_size_m}))") for axis in AXES
    }
    return points.withColumns(cell_columns)


def explode_to_nearby_cells(
    points: DataFrame, radius_m: float | str, cell_size_m: float | str
) -> DataFrame:
    """Explode each point into one row per grid cell within ``radius_m``.

    This produces at most 8 rows per point if the cell size is more than twice the radius. When
    joined to ``with_grid_cell`` output, each pair within the radius matches exactly once.
    """
    padded_radius = f"({radius_m} + {TOLERANCE_M})"
    for axis in AXES:
        min_cell, max_cell = (
            f"floor(({axis} {sign} {padded_radius}) / ({cell_size_m}))" for sign in "-+"
        )
        points = points.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({min_cell}, {max_cell}))")
        )
    return points
