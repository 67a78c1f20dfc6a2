"""Search, listing and aggregation reports for visits."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import all_matching_labels, first_matching_label
from fieldlake.functions.geo import build_map_link
from fieldlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    timestamp_literal,
    local_date,
    local_day_start,
    micros_between,
    utc_date,
)
from fieldlake.operators.geofence import (
    CHECK_IN_POINT,
    CHECK_OUT_POINT,
    CUSTOMER_KEY,
    SCORING_INPUTS,
    customer_positions,
    measure_distance,
    with_visit_distance,
    with_geofence_flag,
)
from fieldlake.operators.normalization import (
    apply_defaults,
    deduplicate_visits,
    with_time_zone,
)
from fieldlake.operators.sequences import top_per_key
from fieldlake.operators.skew import salted_join

PERIODS = ("today", "this_month")
DATE_GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class VisitSearch:
    """Visit filters combined with AND. A list matches any listed value; ``None`` skips a filter."""

    partner_ids: Sequence[int] | None = None
    salesperson_ids: Sequence[int] | None = None
    user_ids: Sequence[int] | None = None
    purposes: Sequence[str] | None = None
    outcomes: Sequence[str] | None = None
    states: Sequence[str] | None = None
    on_site: bool | None = None
    has_user: bool | None = None
    customer_name_contains: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate for scored visits. Name matching ignores ASCII case."""
        allowed_values = {
            "partner_id": self.partner_ids,
            "salesperson_employee_id": self.salesperson_ids,
            "user_id": self.user_ids,
            "purpose": self.purposes,
            "outcome": self.outcomes,
            "state": self.states,
        }
        predicates = [
            F.col(column).isin(list(values))
            for column, values in allowed_values.items()
            if values is not None
        ]
        if self.on_site is not None:
            predicates.append(F.col("within_geofence") == self.on_site)
        if self.has_user is not None:
            predicates.append(F.col("user_id").isNotNull() == self.has_user)
        if self.customer_name_contains is not None:
            substring = _ascii_lower(F.lit(self.customer_name_contains))
            predicates.append(_ascii_lower(F.col("customer_name")).contains(substring))
        return reduce(and_, predicates, F.lit(True))


def search_visits(
    scored_visits: DataFrame, searches: Mapping[str, VisitSearch]
) -> DataFrame:
    """Run all searches in one pass, returning a row per ``search_name`` and matching visit."""
    matches = all_matching_labels(
        {name: search.condition() for name, search in searches.items()}
    )
    return scored_visits.select(F.explode(matches).alias("search_name"), "*")


def visits_in_period(
    visits: DataFrame,
    tenants: DataFrame,
    as_of: datetime,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return visits since the start of the tenant's local day or month, including future visits."""
    today = local_date(timestamp_literal(as_of), "zone")
    start_dates = {"today": today, "this_month": F.trunc(today, "month")}
    period_starts = [
        F.struct(
            F.lit(period).alias("period_name"),
            local_day_start(start_dates[period], "zone").alias("period_start"),
        )
        for period in periods
    ]
    # 33 days covers any local month, and a constant bound can be pushed down to the Parquet scan.
    lower_bound = timestamp_literal(as_of) - F.expr("INTERVAL 33 DAYS")
    recent_visits = visits.filter(
        (F.col("check_in") >= lower_bound) | F.col("check_in").isNull()
    )
    return (
        with_time_zone(apply_defaults(recent_visits, "visits"), tenants)
        .select("tenant_id", "visit_id", "check_in", F.inline(F.array(*period_starts)))
        .filter("check_in >= period_start")
        .select("period_name", "tenant_id", "visit_id", "check_in", "period_start")
        .distinct()
    )


def visit_compliance_pivot(
    scored_visits: DataFrame, include_totals: bool = True
) -> DataFrame:
    """Count on-site and off-site visits per salesperson, with an optional total row per tenant."""
    salesperson_key = ["tenant_id", "salesperson_employee_id"]
    grouping_sets = (
        [salesperson_key, ["tenant_id"]] if include_totals else [salesperson_key]
    )
    return (
        scored_visits.groupingSets(grouping_sets, *salesperson_key)
        .agg(
            F.expr("if(grouping_id() = 0, 'salesperson', 'total') AS row_level"),
            F.expr("count_if(within_geofence) AS on_site"),
            F.expr("count_if(NOT within_geofence) AS off_site"),
            F.expr("count(*) AS visits"),
        )
        .select(
            "tenant_id",
            "row_level",
            "salesperson_employee_id",
            "on_site",
            "off_site",
            "visits",
        )
    )


def with_visit_period(visits: DataFrame, grain: str = "month") -> DataFrame:
    """Add ``visit_<grain>``: the start date of the UTC day, week, month, quarter or year."""
    if grain not in DATE_GRAINS:
        raise ValueError(f"grain must be one of {DATE_GRAINS}, not {grain!r}")
    day = utc_date("check_in")
    return visits.withColumn(
        f"visit_{grain}", day if grain == "day" else F.trunc(day, grain)
    )


def group_visits(
    visits: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each tenant's visits by several named grouping sets in one aggregation."""
    columns = list(
        dict.fromkeys(name for names in groupings.values() for name in names)
    )
    # A set bit in grouping_id() marks a column excluded from the grouping set.
    label_conditions = {
        label: F.grouping_id()
        == int("".join("0" if c in names else "1" for c in columns), 2)
        for label, names in groupings.items()
    }
    grouping_sets = [["tenant_id", *names] for names in groupings.values()]
    return (
        visits.groupingSets(grouping_sets, "tenant_id", *columns)
        .agg(
            first_matching_label(label_conditions).alias("grouped_by"),
            F.count("*").alias("visits"),
        )
        .select("tenant_id", "grouped_by", *columns, "visits")
    )


def latest_visits(visits: DataFrame, partners: DataFrame, limit: int) -> DataFrame:
    """Return each tenant's latest visits, ranked. The limit applies before joining and scoring."""
    top_visits = top_per_key(
        deduplicate_visits(visits, "check_in", *SCORING_INPUTS),
        ["tenant_id"],
        [F.desc("check_in"), F.desc("visit_id")],
        limit,
    )
    return with_geofence_flag(with_visit_distance(top_visits, partners))


def location_report(
    records: DataFrame, entity: str, id_col: str, employee_col: str
) -> DataFrame:
    """List check-in/check-out map links for normalized visits, attendances or employee visits."""
    return records.select(
        "tenant_id",
        F.lit(entity).alias("entity"),
        F.col(id_col).alias("record_id"),
        F.col(employee_col).alias("employee_id"),
        build_map_link(*CHECK_IN_POINT).alias("check_in_map"),
        build_map_link(*CHECK_OUT_POINT).alias("check_out_map"),
    )


def radius_sweep(scored_visits: DataFrame, radii_m: Sequence[int]) -> DataFrame:
    """Count on-site visits per tenant and candidate radius, including those gained and lost."""
    min_matching_radius = F.coalesce(
        *(
            F.expr(f"if(has_fix AND distance_m <= {r}, {r}, NULL)")
            for r in sorted(radii_m)
        )
    )
    return (
        scored_visits.groupBy(
            "tenant_id", "within_geofence", min_matching_radius.alias("tightest_m")
        )
        .agg(F.count("*").alias("n"))
        .withColumn("radius_m", F.explode(F.lit(sorted(set(radii_m)))))
        .withColumn("inside", F.expr("coalesce(tightest_m <= radius_m, false)"))
        .groupBy("tenant_id", "radius_m")
        .agg(
            F.expr("sum(n) AS visits"),
            F.expr("sum(if(inside, n, 0)) AS on_site"),
            F.expr("sum(if(inside AND NOT within_geofence, n, 0)) AS gained"),
            F.expr("sum(if(within_geofence AND NOT inside, n, 0)) AS lost"),
        )
    )


def customer_coverage(
    partners: DataFrame, visits: DataFrame, as_of: datetime, covered_days: int
) -> DataFrame:
    """Return each customer's latest visit, latest on-site visit and coverage status."""
    past_visits = deduplicate_visits(
        visits, "check_in", "salesperson_employee_id", *SCORING_INPUTS
    ).filter(F.col("check_in") <= timestamp_literal(as_of))
    customer_visits = salted_join(
        past_visits, customer_positions(partners), CUSTOMER_KEY, ["visit_id"]
    )
    visit_stats = (
        with_geofence_flag(measure_distance(customer_visits))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.expr("count(*) AS visits"),
            F.expr(
                "max(struct(check_in, visit_id, salesperson_employee_id)) AS latest"
            ),
            F.expr("max(if(within_geofence, check_in, NULL)) AS last_on_site_at"),
        )
    )
    age_micros = micros_between("last_on_site_at", timestamp_literal(as_of))
    coverage_conditions = {
        "never": "visits IS NULL",
        "unproven": "last_on_site_at IS NULL",
        "covered": age_micros <= covered_days * SECONDS_PER_DAY * MICROS_PER_SECOND,
    }
    return partners.join(visit_stats, CUSTOMER_KEY, "left").select(
        *CUSTOMER_KEY,
        F.expr("coalesce(visits, 0) AS visits"),
        F.expr("latest.check_in AS last_visit_at"),
        F.expr("latest.salesperson_employee_id AS last_salesperson_id"),
        "last_on_site_at",
        first_matching_label(coverage_conditions, "lapsed").alias("coverage"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
