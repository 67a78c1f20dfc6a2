"""Site geofencing: a site-restricted employee must punch inside one of their assigned sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import (
    all_matching_labels,
    prevent_inlining,
    first_matching_label,
)
from fieldlake.functions.geo import has_fix, haversine_sql, within_radius
from fieldlake.functions.times import seconds_between
from fieldlake.operators.attendance import (
    ATTENDANCE_KEY,
    EMPLOYEE_KEY,
    PUNCH_KEY,
    PUNCH_POINT,
)
from fieldlake.operators.geofence import CHECK_IN_POINT, CHECK_OUT_POINT
from fieldlake.operators.nesting import nest_related
from fieldlake.operators.normalization import round_coordinates
from fieldlake.operators.sequences import running_sum, with_window_measures
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

SITE_KEY = ["tenant_id", "site_id"]
SITE_FIELDS = ("site_id", "name", "latitude", "longitude", "radius")
RESTRICTED_MODE = "Company Site"


def assigned_sites(employees: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each employee's ``restricted`` and ``has_site`` flags and geofences (``circles``).

    The array size is bounded by the employee's ``site_ids``. Collecting the geofences into one row
    lets a punch be checked with a single join, without fan-out and re-aggregation.
    """
    assignments = employees.select(
        *EMPLOYEE_KEY,
        F.col("traceable_type").eqNullSafe(RESTRICTED_MODE).alias("restricted"),
        F.explode_outer(F.array_distinct("site_ids")).alias("site_id"),
    )
    geofences = round_coordinates(sites).select(
        *SITE_KEY,
        F.struct("site_id", "latitude", "longitude", "radius").alias("circle"),
        has_fix("latitude", "longitude").alias("has_fix"),
    )
    return (
        assignments.join(geofences, SITE_KEY, "left")
        .groupBy(*EMPLOYEE_KEY, "restricted")
        .agg(
            F.expr("count(circle) > 0 AS has_site"),
            F.expr("collect_list(if(has_fix, circle, NULL)) AS circles"),
        )
    )


def check_site_geofence(punches: DataFrame, assignments: DataFrame) -> DataFrame:
    """Label each punch with a ``verdict`` and the nearest assigned site containing it, if any."""
    verdict_conditions = {
        "unrestricted": "restricted IS NOT TRUE",
        "no_site": "NOT has_site",
        "no_fix": ~has_fix(*PUNCH_POINT),
        "inside": "nearest IS NOT NULL",
    }
    projected = punches.select(*PUNCH_KEY, "employee_id", "ts", *PUNCH_POINT)
    normalized = round_coordinates(projected).distinct()
    return (
        lookup_join(normalized, assignments, EMPLOYEE_KEY, ["punch_id"], "left")
        .withColumn("nearest", prevent_inlining(_nearest_containing_site(*PUNCH_POINT)))
        .select(
            *normalized.columns,
            first_matching_label(verdict_conditions, "outside").alias("verdict"),
            F.expr("restricted IS NOT TRUE OR nearest IS NOT NULL AS allowed"),
            "nearest.site_id",
            "nearest.distance_m",
        )
    )


def attendance_sites(
    attendances: DataFrame, assignments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Match each check-in and check-out to the nearest assigned site that contains it."""
    site_names = sites.selectExpr(*SITE_KEY, "name AS site_name")
    with_sites = (
        lookup_join(attendances, assignments, EMPLOYEE_KEY, ["attendance_id"], "left")
        .withColumn(
            "site_id",
            prevent_inlining(_nearest_containing_site(*CHECK_IN_POINT)["site_id"]),
        )
        .withColumn(
            "check_out_site_id", _nearest_containing_site(*CHECK_OUT_POINT)["site_id"]
        )
    )
    return with_sites.join(site_names, SITE_KEY, "left").select(
        *ATTENDANCE_KEY,
        *(
            "employee_id",
            "check_in",
            "check_out",
            "site_id",
            "site_name",
            "check_out_site_id",
        ),
    )


def attendance_exceptions(
    attendances: DataFrame,
    assignments: DataFrame,
    min_duration_s: int,
    max_duration_s: int,
) -> DataFrame:
    """Return attendances that are open, too short, too long or violate the site geofence."""
    is_restricted = F.col("restricted")
    is_closed = F.col("check_out").isNotNull()
    problem_conditions = {
        "open": ~is_closed,
        "too_short": F.col("duration_s") < min_duration_s,
        "too_long": F.col("duration_s") > max_duration_s,
        "check_in_off_site": is_restricted
        & _nearest_containing_site(*CHECK_IN_POINT).isNull(),
        "check_out_off_site": is_restricted
        & is_closed
        & _nearest_containing_site(*CHECK_OUT_POINT).isNull(),
    }
    return (
        lookup_join(attendances, assignments, EMPLOYEE_KEY, ["attendance_id"], "left")
        .withColumn("duration_s", seconds_between("check_in", "check_out"))
        .withColumn(
            "problems",
            prevent_inlining(
                F.array_join(all_matching_labels(problem_conditions), ",")
            ),
        )
        .filter("problems != ''")
        .select(*ATTENDANCE_KEY, "employee_id", "check_in", "duration_s", "problems")
    )


def site_occupancy(
    attendances: DataFrame, assignments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return attendance counts and peak concurrent occupancy per site.

    Occupancy is a running sum of +1 per check-in and -1 per check-out. Check-outs sort first on
    timestamp ties, so a simultaneous departure and arrival do not count as overlapping.
    """
    occupancy_deltas = (
        lookup_join(attendances, assignments, EMPLOYEE_KEY, ["attendance_id"])
        .withColumn(
            "site_id",
            prevent_inlining(_nearest_containing_site(*CHECK_IN_POINT)["site_id"]),
        )
        .selectExpr(
            *SITE_KEY,
            "employee_id",
            "stack(2, check_in, 1, check_out, -1) AS (ts, step)",
        )
        .filter("site_id IS NOT NULL AND ts IS NOT NULL")
    )
    order = ["ts", "step", "employee_id"]
    occupancy_stats = (
        with_window_measures(
            materialize(occupancy_deltas), SITE_KEY, order, present=running_sum("step")
        )
        .groupBy(*SITE_KEY)
        .agg(
            F.expr("count_if(step = 1) AS attendances"),
            F.expr("count(DISTINCT employee_id) AS employees"),
            F.expr("min(struct(-present AS negated, ts)) AS peak"),
        )
    )
    return sites.join(occupancy_stats, SITE_KEY, "left").selectExpr(
        *SITE_KEY,
        "coalesce(attendances, 0) AS attendances",
        "coalesce(employees, 0) AS employees",
        "coalesce(-peak.negated, 0) AS peak_present",
        "if(peak.negated < 0, peak.ts, NULL) AS peak_at",
    )


def nest_sites(sites: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per company and per employee, with an array of their sites sorted by id."""
    company_exprs = ("'company' AS owner_kind", "company_id AS owner_id")
    employee_exprs = ("'employee' AS owner_kind", "employee_id AS owner_id")
    company_sites = sites.filter("company_id IS NOT NULL").selectExpr(
        "tenant_id", *company_exprs, *SITE_FIELDS
    )
    employee_sites = employees.selectExpr(
        "tenant_id", *employee_exprs, "explode(array_distinct(site_ids)) AS site_id"
    ).join(sites.select("tenant_id", *SITE_FIELDS), SITE_KEY)

    key = ["tenant_id", "owner_kind", "owner_id"]
    owners = (
        company_sites.select(*key)
        .distinct()
        .union(employees.selectExpr("tenant_id", *employee_exprs))
    )
    nested = nest_related(
        owners, company_sites.unionByName(employee_sites), key, "sites", SITE_FIELDS
    )
    return nested.selectExpr(*key, "size(sites) AS site_count", "sites")


def _nearest_containing_site(latitude: str, longitude: str) -> Column:
    """Return the nearest site in ``circles`` containing the point, breaking ties by lowest id."""
    distance = haversine_sql(latitude, longitude, "site.latitude", "site.longitude")
    fields = f"{distance} AS distance_m, site.site_id AS site_id, site.radius AS radius"
    site_distances = F.expr(f"transform(circles, site -> struct({fields}))")
    containing_sites = F.filter(
        site_distances, lambda site: within_radius(site.distance_m, site.radius)
    )
    return F.when(has_fix(latitude, longitude), F.array_min(containing_sites))
