"""Streaming jobs that process incoming visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import utc_date
from fieldlake.operators.attribution import SALESPERSON
from fieldlake.operators.geofence import (
    CUSTOMER_KEY,
    SCORES,
    SCORING_INPUTS,
    VISIT_KEY,
    with_visit_distance,
    with_geofence_flag,
)
from fieldlake.operators.normalization import normalize_records
from fieldlake.operators.order_claims import (
    CLAIM_WINDOW,
    ClaimChecks,
    claims_and_orders,
)
from fieldlake.sources.clustering import cluster_by_counter
from fieldlake.sources.intake import ClusteredLookupTable, up_to_date
from fieldlake.sources.tables import Store
from fieldlake.streaming.runner import StreamJob, needed_by, recount, start, store_facts


def stream_visit_geofence(
    visits: DataFrame,
    partners: DataFrame | ClusteredLookupTable,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Score incoming visits against current customer locations and store each visit once."""
    layout = {
        "dated_by": "received_at",
        "clustering": cluster_by_counter("visit_id", "tenant_id"),
    }
    table = store.table("stream_visit_geofence", VISIT_KEY, **layout)

    def process_batch(batch: DataFrame, _: int) -> None:
        store_facts(
            table,
            _score_batch(batch, partners).select(*VISIT_KEY, *SCORES, "received_at"),
        )

    return start(
        _select_scoring_columns(visits, "received_at"),
        store,
        table,
        process_batch,
        trigger_interval,
    )


def stream_visit_compliance(
    visits: DataFrame,
    partners: DataFrame | ClusteredLookupTable,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain on-site and off-site visit counts per salesperson and UTC check-in date."""
    group_key = ["tenant_id", SALESPERSON, "visit_date"]
    counts = store.table("stream_visit_compliance", group_key, dated_by="visit_date")
    by_group = cluster_by_counter(SALESPERSON, "tenant_id", "visit_date")
    facts = store.table(
        "counted_visits", VISIT_KEY, dated_by="visit_date", clustering=by_group
    )
    visits_with_date = _select_scoring_columns(
        visits, SALESPERSON, utc_date("check_in").alias("visit_date")
    )
    aggregations = [
        F.expr("count_if(within_geofence) AS on_site"),
        F.expr("count_if(NOT within_geofence) AS off_site"),
    ]

    def process_batch(batch: DataFrame, _: int) -> None:
        verdicts = _score_batch(batch, partners).select(
            *VISIT_KEY, SALESPERSON, "visit_date", "within_geofence"
        )
        recount(counts, facts, verdicts, aggregations)

    return start(visits_with_date, store, counts, process_batch, trigger_interval)


def stream_order_claims(
    visits: DataFrame,
    documents: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    window: timedelta = CLAIM_WINDOW,
) -> StreamJob:
    """Match claims to orders across two streams, regardless of arrival order or lateness."""
    checks = ClaimChecks(store, "stream_order_claim_check", window)
    events = claims_and_orders(visits, documents)
    return start(
        events,
        store,
        checks.results,
        lambda batch, _: checks.add(batch),
        trigger_interval,
    )


def _select_scoring_columns(
    visits: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Normalize visits and select the columns needed for scoring.

    Column pruning is done on the stream because a batch handler cannot prune the source scan.
    """
    return normalize_records(visits, "visits").select(
        *VISIT_KEY, *SCORING_INPUTS, *extra_columns
    )


def _score_batch(
    batch: DataFrame, partners: DataFrame | ClusteredLookupTable
) -> DataFrame:
    if isinstance(partners, ClusteredLookupTable):
        with up_to_date(partners):
            partners = partners.around(batch)
    customers = needed_by(batch, partners, CUSTOMER_KEY)
    return with_geofence_flag(with_visit_distance(batch.distinct(), customers))
