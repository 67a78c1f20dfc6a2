"""Measure employee travel between recorded positions and detect location anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import haversine_m, is_located, to_e7
from fieldlake.functions.times import local_date, seconds_between
from fieldlake.operators.attendance import EMPLOYEE_KEY
from fieldlake.operators.attribution import SALESPERSON
from fieldlake.operators.grid import POINT
from fieldlake.operators.normalization import (
    apply_defaults,
    round_coordinates,
    with_time_zone,
)
from fieldlake.operators.sequences import lag_struct, with_window_measures

POSITION_KEY = ["tenant_id", "entity", "record_id"]

# Travel is flagged as impossible when it exceeds both this distance and 180 km/h.
MIN_JUMP_M = 1_000.0
MAX_SPEED_M_PER_S = 50.0


def visit_positions(visits: DataFrame, *extra_columns: str) -> DataFrame:
    """Return check-ins that have a location and a salesperson. Duplicates are preserved."""
    positions = apply_defaults(
        visits.filter(f"{SALESPERSON} IS NOT NULL"), "visits"
    ).selectExpr(
        "tenant_id",
        "'visit' AS entity",
        "visit_id AS record_id",
        f"{SALESPERSON} AS employee_id",
        "check_in AS ts",
        *(f"check_in_{axis} AS {axis}" for axis in POINT),
        *extra_columns,
    )
    return round_coordinates(positions).filter(is_located(*POINT))


def punch_positions(punches: DataFrame) -> DataFrame:
    """Return punches that have a location, with the same schema as ``visit_positions``."""
    positions = punches.selectExpr(
        "tenant_id",
        "'punch' AS entity",
        "punch_id AS record_id",
        "employee_id",
        "ts",
        *POINT,
    )
    return round_coordinates(positions).filter(is_located(*POINT))


def employee_positions(visits: DataFrame, punches: DataFrame) -> DataFrame:
    """Union the visit and punch positions of all employees. Duplicates are preserved."""
    return visit_positions(visits).unionByName(punch_positions(punches))


def route_distances(visits: DataFrame, tenants: DataFrame) -> DataFrame:
    """Aggregate stop counts and straight-line leg distances per salesperson and local date."""
    route_key = [*EMPLOYEE_KEY, "route_date"]
    order_by = ["ts", "record_id"]
    stops = (
        with_time_zone(visit_positions(visits), tenants)
        .withColumn("route_date", local_date("ts", "zone"))
        .select(*route_key, *order_by, *POINT)
    )
    leg_distance = F.coalesce(
        haversine_m("before.latitude", "before.longitude", *POINT), F.lit(0.0)
    )
    return (
        with_window_measures(
            stops, route_key, order_by, drop_repeats=True, before=lag_struct(*POINT)
        )
        .withColumn("leg_m", leg_distance)
        .groupBy("tenant_id", F.col("employee_id").alias(SALESPERSON), "route_date")
        .agg(
            F.expr("count(*) AS stops"),
            F.expr("sum(leg_m) AS route_m"),
            F.expr("max(leg_m) AS longest_leg_m"),
        )
    )


def detect_impossible_travel(
    positions: DataFrame,
    min_jump_m: float = MIN_JUMP_M,
    max_speed_m_per_s: float = MAX_SPEED_M_PER_S,
) -> DataFrame:
    """Return ``employee_positions`` rows too far from the previous one for the elapsed time."""
    return (
        with_window_measures(
            positions,
            EMPLOYEE_KEY,
            ["ts", "entity", "record_id"],
            drop_repeats=True,
            before=lag_struct("entity", "record_id", "ts", *POINT),
        )
        .select(
            *POSITION_KEY,
            "employee_id",
            F.expr("before.entity AS previous_entity"),
            F.expr("before.record_id AS previous_id"),
            haversine_m("before.latitude", "before.longitude", *POINT).alias(
                "distance_m"
            ),
            seconds_between("before.ts", "ts").alias("gap_s"),
        )
        .filter(
            f"distance_m > greatest({min_jump_m}, {max_speed_m_per_s} * double(gap_s))"
        )
    )


def reused_coordinates(visits: DataFrame, min_customers: int) -> DataFrame:
    """Find exact coordinates a salesperson reported for at least ``min_customers`` customers."""
    return (
        visit_positions(visits, "partner_id")
        .distinct()
        .groupBy(
            "tenant_id",
            F.col("employee_id").alias(SALESPERSON),
            *(to_e7(axis).alias(f"{axis}_e7") for axis in POINT),
        )
        .agg(
            F.expr("count(DISTINCT partner_id) AS customers"),
            F.expr("count(*) AS visits"),
            F.expr("min(ts) AS first_at"),
            F.expr("max(ts) AS last_at"),
        )
        .filter(F.col("customers") >= min_customers)
    )
