"""Geospatial jobs for route analysis, spoofing detection and master data corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import duplicates, movement, places, proximity
from fieldlake.operators.normalization import DEFAULT_GEOFENCE_RADIUS_M
from fieldlake.operators.sites import check_site_geofence
from fieldlake.plans.attendance import load_site_assignments
from fieldlake.plans.visits import read_scored_visits
from fieldlake.sources.readers import read_table, read_tables


def daily_route_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the straight-line distances between consecutive check-ins per salesperson and day.

    The total is a lower bound for validating mileage claims. Days use the tenant's time zone.
    """
    return movement.route_distances(*read_tables(spark, input_dir, "visits", "tenants"))


def impossible_travel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag punches and visits that imply an impossible travel speed.

    A position is flagged if it is more than 1 km from the employee's previous position and implies
    a speed above 180 km/h.
    """
    positions = movement.employee_positions(
        *read_tables(spark, input_dir, "visits", "punches")
    )
    return movement.detect_impossible_travel(positions)


def reused_checkin_coordinates(
    spark: SparkSession, input_dir: str, min_customers: int = 3
) -> DataFrame:
    """Find identical coordinates that one salesperson reported for several customers.

    Real GPS fixes never repeat to the centimetre, so these were probably entered manually or
    replayed.
    """
    return movement.reused_coordinates(
        read_table(spark, input_dir, "visits"), min_customers
    )


def offsite_nearest_customer(
    spark: SparkSession, input_dir: str, within_m: float = DEFAULT_GEOFENCE_RADIUS_M
) -> DataFrame:
    """Find the nearest other customer within ``within_m`` of each off-site check-in.

    A match suggests that the wrong customer was selected, not that the visit was faked.
    """
    partners = read_table(spark, input_dir, "partners")
    return proximity.nearest_other_customer(
        read_scored_visits(spark, input_dir), partners, within_m
    )


def overlapping_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the pairs of a tenant's sites whose geofences touch or overlap.

    A punch in the overlap could belong to either site. ``nested`` marks pairs where one geofence
    fully contains the other.
    """
    return proximity.overlapping_sites(read_table(spark, input_dir, "sites"))


def customer_location_suggestions(
    spark: SparkSession,
    input_dir: str,
    min_check_ins: int = 5,
    tolerance_m: float = DEFAULT_GEOFENCE_RADIUS_M,
) -> DataFrame:
    """Suggest the median check-in location for customers with missing or inaccurate coordinates.

    Incorrect coordinates make legitimate visits appear off site. ``supporting`` counts the
    check-ins near the suggested location.
    """
    partners, visits = read_tables(spark, input_dir, "partners", "visits")
    return places.suggest_customer_locations(
        partners, visits, min_check_ins, tolerance_m
    )


def duplicate_customer_groups(
    spark: SparkSession, input_dir: str, within_m: float = 50.0
) -> DataFrame:
    """Group likely duplicate customer records by name and proximity.

    Name matching ignores case and spaces, and groups are the connected components of the matches.
    ``group_id`` is the lowest id in the group and can serve as the merge target.
    """
    return duplicates.find_duplicate_groups(
        read_table(spark, input_dir, "partners"), within_m
    )


def unlisted_site_discovery(
    spark: SparkSession, input_dir: str, min_punches: int = 3
) -> DataFrame:
    """Find clusters of punches that site-restricted employees made outside their assigned sites.

    A cluster with many employees is probably an unregistered work site.
    """
    punches = read_table(spark, input_dir, "punches")
    audited_punches = check_site_geofence(
        punches, load_site_assignments(spark, input_dir).filter("restricted")
    )
    return places.find_unlisted_sites(audited_punches, min_punches)
