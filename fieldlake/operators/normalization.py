"""Apply defaults, round coordinates and deduplicate log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import round_coordinate
from fieldlake.functions.times import zone_or_utc

DEFAULT_GEOFENCE_RADIUS_M = 150.0

# Default and derived column expressions per entity. Defaults replace nulls only.
_FILL_EXPRS = {
    "visits": {
        "check_in": "coalesce(check_in, received_at)",
        "purpose": "coalesce(purpose, 'sales')",
        "state": "coalesce(state, 'draft')",
        "geofence_radius_m": f"coalesce(geofence_radius_m, {DEFAULT_GEOFENCE_RADIUS_M}D)",
    },
    "attendances": {"date": "check_in"},
    "employee_visits": {"check_in": "date"},
}


def round_coordinates(records: DataFrame) -> DataFrame:
    """Round all latitude and longitude columns to the storage precision."""
    columns = [
        name for name in records.columns if name.endswith(("latitude", "longitude"))
    ]
    return records.withColumns({name: round_coordinate(name) for name in columns})


def apply_defaults(records: DataFrame, entity: str) -> DataFrame:
    """Fill in an entity's defaults and add its alias columns."""
    fill_exprs = _FILL_EXPRS.get(entity, {})
    return records.withColumns(
        {name: F.expr(expr) for name, expr in fill_exprs.items()}
    )


def normalize_records(records: DataFrame, entity: str) -> DataFrame:
    """Normalize records for storage by applying defaults and rounding coordinates."""
    return round_coordinates(apply_defaults(records, entity))


def deduplicate_visits(visits: DataFrame, *columns: str) -> DataFrame:
    """Return one normalized row per visit, with only its key and ``columns``.

    Rows that share a key are exact duplicates, so projecting first safely reduces the shuffle.
    """
    projected = apply_defaults(visits, "visits").select(
        "tenant_id", "visit_id", *columns
    )
    return round_coordinates(projected).distinct()


def with_default_company(records: DataFrame, tenants: DataFrame) -> DataFrame:
    """Fill a null ``company_id`` with the tenant's default company, if it has one."""
    return (
        records.join(
            tenants.select("tenant_id", "default_company_id"), "tenant_id", "left"
        )
        .withColumn("company_id", F.coalesce("company_id", "default_company_id"))
        .select(*records.columns)
    )


def with_time_zone(records: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the tenant's time ``zone``, defaulting to UTC for unknown tenants and invalid zones."""
    zones = tenants.select("tenant_id", zone_or_utc("tz").alias("zone"))
    return records.join(zones, "tenant_id", "left").fillna({"zone": "UTC"})
