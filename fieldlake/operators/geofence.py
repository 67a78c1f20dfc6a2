"""Verify customer visits by checking the distance to the customer against a geofence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import has_fix, haversine_m, within_radius
from fieldlake.operators.normalization import deduplicate_visits, round_coordinates
from fieldlake.operators.skew import lookup_join

VISIT_KEY = ["tenant_id", "visit_id"]
CUSTOMER_KEY = ["tenant_id", "partner_id"]
CHECK_IN_POINT = ("check_in_latitude", "check_in_longitude")
CHECK_OUT_POINT = ("check_out_latitude", "check_out_longitude")
CUSTOMER_POINT = ("partner_latitude", "partner_longitude")
SCORING_INPUTS = ("partner_id", *CHECK_IN_POINT, "geofence_radius_m")
SCORES = ("has_fix", "distance_m", "within_geofence")


def customer_positions(partners: DataFrame) -> DataFrame:
    """Return each partner's key, ``customer_name`` and rounded coordinates."""
    customers = partners.select(
        *CUSTOMER_KEY, F.col("name").alias("customer_name"), *CUSTOMER_POINT
    )
    return round_coordinates(customers)


def with_visit_distance(
    visits: DataFrame, partners: DataFrame, salt_column: str = "visit_id"
) -> DataFrame:
    """Join normalized visits to their customers and compute the distance between them.

    To handle skew, rows for a frequently visited customer are spread over tasks by ``salt_column``.
    """
    customers = customer_positions(partners)
    return measure_distance(
        lookup_join(visits, customers, CUSTOMER_KEY, [salt_column], "left")
    )


def measure_distance(visits_with_customer: DataFrame) -> DataFrame:
    """Add ``has_fix`` and ``distance_m``, which is 0.0 unless both points have a GPS fix."""
    distance = F.when(F.col("has_fix"), haversine_m(*CHECK_IN_POINT, *CUSTOMER_POINT))
    flagged = visits_with_customer.withColumn(
        "has_fix", has_fix(*CHECK_IN_POINT, *CUSTOMER_POINT)
    )
    return flagged.withColumn("distance_m", distance.otherwise(0.0))


def with_geofence_flag(visits_with_distance: DataFrame) -> DataFrame:
    """Add ``within_geofence``. It is false without a GPS fix, even though the distance is 0."""
    is_on_site = F.col("has_fix") & within_radius("distance_m", "geofence_radius_m")
    return visits_with_distance.withColumn("within_geofence", is_on_site)


def score_visits(
    visits: DataFrame, partners: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate and score submitted visits, passing ``extra_columns`` through."""
    normalized = deduplicate_visits(visits, *SCORING_INPUTS, *extra_columns)
    return with_geofence_flag(with_visit_distance(normalized, partners))
