"""Coordinate, distance and map link expressions. Coordinates are passed by column or field name.

The formulas are SQL strings because Spark parses them much faster than Python can build the same
expressions through individual Column API calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.columns import ColumnOrName, as_column

# Mean Earth radius, stored coordinate precision and map link URL prefix.
EARTH_RADIUS_M = 6_371_000
COORDINATE_DECIMALS = 7
MAP_LINK_PREFIX = "http://maps.google.com/maps?q="

E7_PER_DEGREE = 10**COORDINATE_DECIMALS


def round_coordinate(degrees: str) -> Column:
    """Round a numeric or string coordinate to the stored precision, with ties away from zero."""
    value = f"try_cast({degrees} AS double)"
    # Spark's exact rounding goes through BigDecimal, and most coordinates do not need it.
    is_rounded = f"rint({value} * {E7_PER_DEGREE}) / {E7_PER_DEGREE} = {value}"
    return F.expr(f"if({is_rounded}, {value}, round({value}, {COORDINATE_DECIMALS}))")


def to_e7(rounded_degrees: str) -> Column:
    """Convert a rounded coordinate to an E7 integer (degrees * 10^7)."""
    return F.expr(f"try_cast(rint({rounded_degrees} * {E7_PER_DEGREE}) AS bigint)")


def has_fix(*coordinates: str) -> Column:
    """Check that all coordinates are finite and non-zero. Devices send zeros when GPS fails."""
    is_valid = " AND ".join(
        f"abs({c}) > 0 AND abs({c}) < double('inf')" for c in coordinates
    )
    return F.expr(f"({is_valid}) IS TRUE")


def is_located(lat: str, lon: str) -> Column:
    """Check that a point has a GPS fix and that its latitude and longitude are in range."""
    in_range = f"abs({lat}) <= 90 AND abs({lon}) <= 180"
    return F.expr(f"({lat} != 0 AND {lon} != 0 AND {in_range}) IS TRUE")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the ``haversine_m`` expression as a SQL string, for use inside a SQL lambda."""
    lat1_rad = f"radians({lat1})"
    lat2_rad = f"radians({lat2})"
    lat_term = f"pow(sin(({lat2_rad} - {lat1_rad}) / 2), 2)"
    lon_term = f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    half_chord = (
        f"sqrt(abs({lat_term} + cos({lat1_rad}) * cos({lat2_rad}) * {lon_term}))"
    )
    # Floating-point error can put antipodal points just outside the domain of asin.
    return f"({2 * EARTH_RADIUS_M} * nanvl(asin({half_chord}), pi() / 2))"


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in metres for finite coordinates, or null if any is null."""
    return F.expr(haversine_sql(lat1, lon1, lat2, lon2))


def within_radius(distance_m: ColumnOrName, radius_m: ColumnOrName) -> Column:
    """Check that distance <= radius. A NaN radius never matches, although Spark sorts NaN last."""
    return (as_column(distance_m) <= as_column(radius_m)) & ~F.isnan(radius_m)


def cartesian(lat: str, lon: str, radius: int = EARTH_RADIUS_M) -> dict[str, Column]:
    """Return geocentric x, y and z columns, avoiding edge cases at the poles and antimeridian."""
    xy_radius = f"{radius} * cos(radians({lat}))"
    return {
        "x": F.expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": F.expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": F.expr(f"{radius} * sin(radians({lat}))"),
    }


def build_map_link(lat: str, lon: str) -> Column:
    """Build a map URL from rounded coordinates. Null or non-finite values are formatted as 0.0."""
    return F.concat(
        F.lit(MAP_LINK_PREFIX),
        _format_coordinate(lat),
        F.lit(","),
        _format_coordinate(lon),
    )


def _format_coordinate(degrees: str) -> Column:
    formatted = F.format_string(f"%.{COORDINATE_DECIMALS}f", degrees)
    trimmed = F.regexp_replace(formatted, f"0{{1,{COORDINATE_DECIMALS - 1}}}$", "")
    return F.when(has_fix(degrees), trimmed).otherwise("0.0")
