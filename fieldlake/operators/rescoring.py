"""Incrementally update stored geofence scores, at a cost that scales only with the edits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.concurrency import meanwhile, run_concurrently
from fieldlake.functions.columns import prevent_inlining
from fieldlake.operators.attribution import SALESPERSON
from fieldlake.operators.feed import EDIT_OPS
from fieldlake.operators.geofence import (
    CUSTOMER_KEY,
    SCORES,
    SCORING_INPUTS,
    VISIT_KEY,
    with_visit_distance,
    with_geofence_flag,
)
from fieldlake.operators.normalization import (
    DEFAULT_GEOFENCE_RADIUS_M,
    round_coordinates,
)
from fieldlake.operators.sequences import top_per_key
from fieldlake.sources.clustering import (
    cluster_by_counter,
    cluster_by_hash,
    build_key_filter,
)
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store, Table

VISIT_MODEL = "field.visit"
CUSTOMER_MODEL = "res.partner"
RECORD_KEY = ["tenant_id", "model", "record_id"]

_EDIT_COLUMNS = ("seq", "op", "partner_id", "latitude", "longitude", "radius_m")
# Visit columns that are preserved across edits.
_PRESERVED_COLUMNS = (SALESPERSON, "first_verdict")
_SCORE_KEY = [*VISIT_KEY, "partner_id"]
_SCORE_COLUMNS = (*VISIT_KEY, *SCORING_INPUTS, *SCORES, *_PRESERVED_COLUMNS)

_Lookup = Callable[[DataFrame], DataFrame]


class VisitScoreStore:
    """Stores scored visits and a narrow table of each visit's and customer's latest state.

    Scores are hash-bucketed and sorted by customer, so a customer location change reads only a few
    pages of one bucket. Reassigning a visit to another customer changes its bucket, so the customer
    is part of the table key. A visit edit contains all of the visit's scoring inputs, so applying
    it reads no stored scores.
    """

    def __init__(self, store: Store):
        by_customer = cluster_by_hash(*CUSTOMER_KEY)
        by_id = cluster_by_counter("record_id", "tenant_id", "model")
        self.table = store.table(
            "visit_geofence_scoring", _SCORE_KEY, clustering=by_customer
        )
        self._states = store.table(
            "geofence_record_states", RECORD_KEY, clustering=by_id
        )

    def replace(self, scored_visits: DataFrame) -> Table:
        """Overwrite the table with these scored visits and clear all edit state."""
        if self._states.exists():
            self._states.replace(self._states.read().limit(0))
        initial_scores = scored_visits.withColumn(
            "first_verdict", F.col("within_geofence")
        )
        return self.table.replace(initial_scores.select(*_SCORE_COLUMNS))

    def refresh(self, changes: DataFrame, partners: DataFrame) -> Table:
        """Apply the edits in ``changes`` that are newer than those already applied.

        ``partners`` is the initial customer snapshot and is read only on the first refresh. States
        are written last, so retrying a failed run with the same changes produces the same scores.
        """
        spark = changes.sparkSession
        models = (VISIT_MODEL, CUSTOMER_MODEL)
        edits = changes.filter(f"committed AND op IN {EDIT_OPS} AND model IN {models}")
        if self._states.partitions():
            newer_edits, score_changes = _rescore(
                edits, self._states.lookup, self._visits_of
            )
        else:
            stored_scores = self.table.read()
            initial_states = build_initial_states(stored_scores, partners)
            with meanwhile(spark, lambda: self._states.replace(initial_states)):
                newer_edits, score_changes = _rescore(
                    edits,
                    lambda _: initial_states,
                    lambda keys: build_key_filter(keys, CUSTOMER_KEY)(stored_scores),
                )
        self.table.merge(score_changes, "removed")
        self._states.merge(newer_edits.drop("former_partner_id"))
        return self.table

    def _visits_of(self, customers: DataFrame) -> DataFrame:
        return self.table.lookup(customers, CUSTOMER_KEY)


def build_initial_states(scores: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the state rows for visits and customers before any edit is applied."""
    visits = scores.selectExpr(
        "tenant_id",
        f"'{VISIT_MODEL}' AS model",
        "visit_id AS record_id",
        "partner_id",
        *_PRESERVED_COLUMNS,
    )
    customers = partners.selectExpr(
        *("tenant_id", f"'{CUSTOMER_MODEL}' AS model", "partner_id AS record_id"),
        *("partner_latitude AS latitude", "partner_longitude AS longitude"),
    )
    return visits.unionByName(customers, allowMissingColumns=True).selectExpr(
        "*", "bigint(NULL) AS seq", "'create' AS op", "double(NULL) AS radius_m"
    )


def get_newer_edits(edits: DataFrame, states: DataFrame) -> DataFrame:
    """Return each record's latest edit if it is newer than the record's stored state.

    Edits may insert customers, but not visits. The result includes a visit's ``former_partner_id``.
    """
    previous_states = states.selectExpr(
        *RECORD_KEY,
        "seq AS former_seq",
        "partner_id AS former_partner_id",
        *_PRESERVED_COLUMNS,
    )
    return (
        _get_latest_records(edits)
        .join(previous_states, RECORD_KEY, "left")
        .filter("former_seq IS NULL OR seq > former_seq")
        .filter(f"model = '{CUSTOMER_MODEL}' OR first_verdict IS NOT NULL")
        .drop("former_seq")
    )


def current_customers(states: DataFrame, newer_edits: DataFrame) -> DataFrame:
    """Return the current location of each non-deleted customer in the states and edits."""
    records = states.unionByName(newer_edits.select(*states.columns))
    return (
        _get_latest_records(_filter_by_model(records, CUSTOMER_MODEL))
        .filter("op != 'unlink'")
        .selectExpr(
            *("tenant_id", "record_id AS partner_id", "string(NULL) AS name"),
            *("latitude AS partner_latitude", "longitude AS partner_longitude"),
        )
    )


def refresh_visit_geofence(
    stored_scores: DataFrame, newer_edits: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return scores for edited visits and for stored visits whose score a customer move changes.

    Distances use the customer's current location, so a move rescores all their past visits.
    """
    edited = round_coordinates(_filter_by_model(newer_edits, VISIT_MODEL)).selectExpr(
        *(
            "tenant_id",
            "record_id AS visit_id",
            "op",
            "partner_id",
            *_PRESERVED_COLUMNS,
        ),
        *("latitude AS check_in_latitude", "longitude AS check_in_longitude"),
        f"coalesce(radius_m, {DEFAULT_GEOFENCE_RADIUS_M}D) AS geofence_radius_m",
    )
    unedited = stored_scores.join(edited, VISIT_KEY, "left_anti").withColumn(
        "before", F.struct(*SCORES)
    )
    visits = unedited.unionByName(
        edited.filter("op != 'unlink'"), allowMissingColumns=True
    )
    return (
        with_geofence_flag(with_visit_distance(visits, customers))
        .withColumn("after", prevent_inlining(F.struct(*SCORES)))
        .filter("after IS DISTINCT FROM before")
        .select(*_SCORE_COLUMNS)
    )


def find_stale_score_keys(newer_edits: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the stale keys under which edited visits may still be stored.

    Besides its previous customer, a visit may be stored under the customer in any of its ``edits``,
    because a failed run may have applied that edit as the latest.
    """
    latest_visit_edits = _filter_by_model(newer_edits, VISIT_MODEL).selectExpr(
        *RECORD_KEY,
        "former_partner_id",
        "partner_id AS current_id",
        "op = 'unlink' AS gone",
    )
    candidate_ids_expr = (
        "array(former_partner_id, if(removes, former_partner_id, named_id))"
    )
    return (
        edits.selectExpr(
            *RECORD_KEY, "partner_id AS named_id", "op = 'unlink' AS removes"
        )
        .distinct()
        .join(latest_visit_edits, RECORD_KEY)
        .withColumn(
            "partner_id", F.explode(F.array_distinct(F.expr(candidate_ids_expr)))
        )
        .filter("gone OR partner_id IS DISTINCT FROM current_id")
        .selectExpr("tenant_id", "record_id AS visit_id", "partner_id")
    )


def _rescore(
    edits: DataFrame, lookup_states: _Lookup, lookup_visits: _Lookup
) -> tuple[DataFrame, ...]:
    """Return the edits to apply, and the scores to upsert or delete (flagged ``removed``)."""
    edits = materialize(edits.select(*RECORD_KEY, *_EDIT_COLUMNS))
    newer_edits = materialize(get_newer_edits(edits, lookup_states(edits)))
    edited_customers = _filter_by_model(newer_edits, CUSTOMER_MODEL).selectExpr(
        "tenant_id", "record_id AS partner_id"
    )
    visited_customers = _filter_by_model(newer_edits, VISIT_MODEL).selectExpr(
        "tenant_id", f"'{CUSTOMER_MODEL}' AS model", "partner_id AS record_id"
    )
    lookups = partial(lookup_visits, edited_customers), partial(
        lookup_states, visited_customers
    )
    stored_scores, customer_states = run_concurrently(edits.sparkSession, *lookups)
    rescored = refresh_visit_geofence(
        stored_scores, newer_edits, current_customers(customer_states, newer_edits)
    )
    deletes = find_stale_score_keys(newer_edits, edits).withColumn(
        "removed", F.lit(True)
    )
    upserts = rescored.withColumn("removed", F.lit(False))
    return newer_edits, upserts.unionByName(deletes, allowMissingColumns=True)


def _filter_by_model(records: DataFrame, model: str) -> DataFrame:
    return records.filter(F.col("model") == model)


def _get_latest_records(records: DataFrame) -> DataFrame:
    return top_per_key(records, RECORD_KEY, [F.desc_nulls_last("seq")], 1).drop(
        "list_rank"
    )
