"""Jobs that score customer visits and report on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators import visit_reports
from fieldlake.operators.attendance import EMPLOYEE_KEY, pair_punches
from fieldlake.operators.attribution import SALESPERSON
from fieldlake.operators.geofence import (
    CHECK_IN_POINT,
    CHECK_OUT_POINT,
    VISIT_KEY,
    score_visits,
)
from fieldlake.operators.hierarchy import team_totals
from fieldlake.operators.normalization import deduplicate_visits
from fieldlake.operators.rescoring import VisitScoreStore
from fieldlake.operators.reversals import find_verdict_reversals
from fieldlake.operators.visit_reports import VisitSearch
from fieldlake.plans.defaults import AS_OF
from fieldlake.sources.intake import get_processed_files_table, new_rows
from fieldlake.sources.readers import read_table, read_tables
from fieldlake.sources.tables import Store, Table

SAVED_SEARCHES = {
    "offsite_done": VisitSearch(
        purposes=["sales", "collection"], states=["done"], on_site=False
    ),
    "won_on_site": VisitSearch(outcomes=["order_placed", "follow_up"], on_site=True),
    "pending_with_user": VisitSearch(states=["draft", "open"], has_user=True),
    "kiosks": VisitSearch(customer_name_contains="kiosk"),
}
TRIAL_RADII_M = (25, 50, 100, 150, 250, 500, 1000)

_REFRESH_JOB_NAME = "visit_geofence_refresh"
_SCORE_COLUMNS = (
    *VISIT_KEY,
    "partner_id",
    "has_fix",
    "distance_m",
    "geofence_radius_m",
    "within_geofence",
)


def read_scored_visits(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the input visits with their distance, geofence verdict and ``extra_columns``."""
    return score_visits(
        *read_tables(spark, input_dir, "visits", "partners"), *extra_columns
    )


def get_score_table(store: Store) -> Table:
    """Return the stored table of scored visits."""
    return VisitScoreStore(store).table


def visit_geofence_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each visit's distance to its customer and its on-site verdict.

    The verdict is computed here because a device-reported one could be spoofed. A visit is on site
    only if both the check-in and the customer have a GPS fix and the distance is within the visit's
    radius. Each run overwrites the table.
    """
    store = Store(spark, output_dir)
    # A full rescore discards all applied edits, so the next refresh must replay the whole feed.
    if (
        processed_files := get_processed_files_table(store, _REFRESH_JOB_NAME)
    ).exists():
        processed_files.replace(processed_files.read().limit(0))
    score_table = VisitScoreStore(store).replace(
        read_scored_visits(spark, input_dir, SALESPERSON)
    )
    return score_table.read().select(*_SCORE_COLUMNS)


def visit_geofence_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored scores from the change feed, building them first if missing.

    Only visits whose position, radius or customer changed, or whose customer moved or was deleted,
    are read and written. Each run processes the feed's new files and tracks the latest change per
    record, so late-arriving older changes are ignored. ``verdict_changed`` is relative to the
    initial scoring.
    """
    store = Store(spark, output_dir)
    score_store = VisitScoreStore(store)
    if not score_store.table.exists():
        visit_geofence_scoring(spark, input_dir, store.path)
    with new_rows(store, _REFRESH_JOB_NAME, input_dir, "record_changes") as changes:
        score_table = score_store.refresh(
            changes, read_table(spark, input_dir, "partners")
        )
    return score_table.read().selectExpr(
        *_SCORE_COLUMNS, "within_geofence != first_verdict AS verdict_changed"
    )


def verdict_reversal_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each later edit that flipped a visit's on-site verdict, along with its author.

    Verdicts reflect the current data, so they can be manipulated by editing the customer location,
    check-in position or radius. Edits committed before the server received the visit are not
    reported.
    """
    return find_verdict_reversals(
        *read_tables(spark, input_dir, "visits", "partners", "record_changes")
    )


def store_compliance_report(store: Store, scored_visits: DataFrame) -> DataFrame:
    """Write and return the compliance report for already scored visits."""
    report = visit_reports.visit_compliance_pivot(scored_visits)
    return store.table("visit_compliance_report").replace(report).read()


def visit_compliance_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each salesperson's on-site and off-site visits, with a total per tenant.

    All visits are included, and those that cannot be verified as on site count as off site.
    ``row_level`` distinguishes the total row from the row for visits without a salesperson.
    """
    scored_visits = read_scored_visits(spark, input_dir, SALESPERSON)
    return store_compliance_report(Store(spark, output_dir), scored_visits)


def visit_search(
    spark: SparkSession,
    input_dir: str,
    searches: Mapping[str, VisitSearch] = SAVED_SEARCHES,
) -> DataFrame:
    """List the visits that match each named search.

    All searches share one pass over the scored visits, and a visit appears once for each search
    that it matches.
    """
    display_columns = (SALESPERSON, "purpose", "outcome", "state")
    scored_visits = read_scored_visits(spark, input_dir, *display_columns, "user_id")
    return visit_reports.search_visits(scored_visits, searches).select(
        "search_name", *VISIT_KEY, "partner_id", *display_columns, "within_geofence"
    )


def visits_in_period(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the visits since the start of the day and of the month in each tenant's time zone.

    These are the visit list's quick filters. They have no upper bound, so planned visits are
    included. Tenants without a valid time zone default to UTC.
    """
    visits, tenants = read_tables(spark, input_dir, "visits", "tenants")
    return visit_reports.visits_in_period(visits, tenants, as_of)


def visit_group_counts(
    spark: SparkSession, input_dir: str, grain: str = "month"
) -> DataFrame:
    """Count visits by salesperson, customer, purpose, verdict and period.

    One table feeds all charts on a dashboard: ``grouped_by`` identifies the grouping set, and
    columns outside that set are null. Periods are in UTC.
    """
    grouping_sets = {
        "salesperson": [SALESPERSON],
        "customer": ["partner_id"],
        "purpose": ["purpose"],
        "verdict": ["within_geofence"],
        grain: [f"visit_{grain}"],
        "salesperson_verdict": [SALESPERSON, "within_geofence"],
    }
    scored_visits = read_scored_visits(
        spark, input_dir, SALESPERSON, "purpose", "check_in"
    )
    return visit_reports.group_visits(
        visit_reports.with_visit_period(scored_visits, grain), grouping_sets
    )


def latest_visits(spark: SparkSession, input_dir: str, limit: int = 50) -> DataFrame:
    """List each tenant's latest visits with customer, distance and verdict.

    This is the first page of the visit list, ordered by check-in and then id, both descending.
    """
    visits, partners = read_tables(spark, input_dir, "visits", "partners")
    return visit_reports.latest_visits(visits, partners, limit).select(
        "tenant_id",
        "list_rank",
        "visit_id",
        "check_in",
        "customer_name",
        "distance_m",
        "within_geofence",
    )


def location_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build check-in and check-out map links for every visit and attendance record.

    The links let a supervisor inspect a suspicious position directly. Missing coordinates are
    formatted as 0.0, so links are never null.
    """
    visits, punches = read_tables(spark, input_dir, "visits", "punches")
    deduplicated_visits = deduplicate_visits(
        visits, SALESPERSON, *CHECK_IN_POINT, *CHECK_OUT_POINT
    )
    attendances = pair_punches(punches)
    return visit_reports.location_report(
        deduplicated_visits, "visit", "visit_id", SALESPERSON
    ).unionByName(
        visit_reports.location_report(
            attendances, "attendance", "attendance_id", "employee_id"
        )
    )


def geofence_radius_sweep(
    spark: SparkSession, input_dir: str, radii_m: Sequence[int] = TRIAL_RADII_M
) -> DataFrame:
    """Evaluate candidate geofence radii against all of a tenant's visits to help choose one.

    Per tenant and radius, ``gained`` and ``lost`` count the visits whose verdict would differ from
    the verdict under their configured radius.
    """
    return visit_reports.radius_sweep(read_scored_visits(spark, input_dir), radii_m)


def customer_coverage(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF, covered_days: int = 30
) -> DataFrame:
    """Classify each customer by whether they have had a recent verified on-site visit.

    ``coverage`` is never (no visit), unproven (none on site), lapsed (none on site within
    ``covered_days``) or covered. Visits after ``as_of`` are ignored.
    """
    partners, visits = read_tables(spark, input_dir, "partners", "visits")
    return visit_reports.customer_coverage(partners, visits, as_of, covered_days)


def team_compliance_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up visit and on-site visit counts over each employee's reporting hierarchy.

    A team includes the manager and all direct and indirect reports. Each member is counted once,
    even if the hierarchy contains a cycle.
    """
    employee_counts = (
        read_scored_visits(spark, input_dir, SALESPERSON)
        .groupBy("tenant_id", F.col(SALESPERSON).alias("employee_id"))
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count_if(within_geofence) AS on_site_visits"),
        )
    )
    measures = ["visits", "on_site_visits"]
    employees = read_table(spark, input_dir, "employees")
    return team_totals(
        employees.join(employee_counts, EMPLOYEE_KEY, "left").fillna(0, measures),
        measures,
    )
