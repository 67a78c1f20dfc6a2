"""Replay visit and customer edits to find those that reversed an on-site verdict.

Each visit has a version history and each customer a location history, with entries valid from the
``seq`` of the edit that created them. A visit edit is scored against the customer locations at that
time, using an as-of join over one timeline per customer. A customer move is scored against the
visit versions that referenced the customer at that time and whose geofence it may have crossed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import has_fix, haversine_m, within_radius
from fieldlake.operators.crossings import find_candidate_crossings
from fieldlake.operators.feed import filter_model_edits
from fieldlake.operators.geofence import (
    CHECK_IN_POINT,
    CUSTOMER_KEY,
    CUSTOMER_POINT,
    SCORING_INPUTS,
    VISIT_KEY,
)
from fieldlake.operators.grid import POINT
from fieldlake.operators.normalization import (
    DEFAULT_GEOFENCE_RADIUS_M,
    deduplicate_visits,
    round_coordinates,
)
from fieldlake.operators.sequences import (
    lead_struct,
    lag_struct,
    running_max,
    with_window_measures,
)
from fieldlake.sources.scratch import materialize

_SNAPSHOT_SEQ_EXPR = f"{-(2**63)}L AS seq"
_AUDIT_COLUMNS = ("seq", "model", "actor_uid", "commit_ts")
_LOCATION_TEMPLATE = "struct({} AS latitude, {} AS longitude)"


def find_verdict_reversals(
    visits: DataFrame, partners: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per committed edit and already-received visit whose verdict it reversed.

    The visit must exist both before and after the edit.
    """
    versions = materialize(_visit_versions(visits, changes))
    location_history = materialize(_customer_location_history(partners, changes))
    return (
        _score_visit_edits(versions, location_history)
        .unionByName(_score_customer_moves(versions, location_history))
        .filter("before.on_site != after.on_site")
        .selectExpr(
            *VISIT_KEY,
            *_AUDIT_COLUMNS,
            "after.on_site AS within_geofence",
            "after.distance_m",
            "before.distance_m AS previous_distance_m",
        )
    )


def _visit_versions(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ``version`` of known visits with its ``former`` version and end seq ``until``."""
    version_template = "struct(partner_id, {} AS point, {} AS radius_m)"
    snapshot = deduplicate_visits(visits, *SCORING_INPUTS, "received_at").selectExpr(
        *VISIT_KEY,
        _SNAPSHOT_SEQ_EXPR,
        "received_at",
        f"{version_template.format(_LOCATION_TEMPLATE.format(*CHECK_IN_POINT), 'geofence_radius_m')} AS version",
    )
    radius_expr = f"coalesce(radius_m, {DEFAULT_GEOFENCE_RADIUS_M}D)"
    edited_version_expr = version_template.format(
        _LOCATION_TEMPLATE.format(*POINT), radius_expr
    )
    edits = round_coordinates(filter_model_edits(changes, "field.visit")).selectExpr(
        "tenant_id",
        "record_id AS visit_id",
        *_AUDIT_COLUMNS,
        f"if(op = 'unlink', NULL, {edited_version_expr}) AS version",
    )
    return (
        with_window_measures(
            materialize(snapshot.unionByName(edits, allowMissingColumns=True)),
            VISIT_KEY,
            ["seq"],
            drop_repeats=True,
            received=running_max("received_at"),
            earlier=lag_struct("version"),
            later=lead_struct("seq"),
        )
        .filter("received IS NOT NULL AND version IS NOT NULL")
        .selectExpr(
            *VISIT_KEY,
            *_AUDIT_COLUMNS,
            "received",
            "version",
            "earlier.version AS former",
            "later.seq AS until",
        )
    )


def _customer_location_history(partners: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each customer's location changes, from ``left`` to ``place`` (null once deleted)."""
    snapshot = round_coordinates(partners).selectExpr(
        *CUSTOMER_KEY,
        _SNAPSHOT_SEQ_EXPR,
        f"{_LOCATION_TEMPLATE.format(*CUSTOMER_POINT)} AS place",
    )
    edits = round_coordinates(filter_model_edits(changes, "res.partner")).selectExpr(
        "tenant_id",
        "record_id AS partner_id",
        *_AUDIT_COLUMNS,
        f"if(op = 'unlink', NULL, {_LOCATION_TEMPLATE.format(*POINT)}) AS place",
    )
    history = snapshot.unionByName(edits, allowMissingColumns=True)
    return (
        with_window_measures(
            history,
            CUSTOMER_KEY,
            ["seq"],
            drop_repeats=True,
            earlier=lag_struct("place"),
        )
        .selectExpr(*history.columns, "earlier.place AS left")
        .filter("place IS DISTINCT FROM left")
    )


def _score_visit_edits(versions: DataFrame, location_history: DataFrame) -> DataFrame:
    before_after_rows = versions.filter(
        "former IS NOT NULL AND commit_ts > received"
    ).selectExpr(
        *VISIT_KEY,
        *_AUDIT_COLUMNS,
        "stack(2, false, former, true, version) AS (is_after, version)",
    )
    before_after_rows = before_after_rows.withColumn(
        "partner_id", F.col("version.partner_id")
    )
    moves = location_history.selectExpr(
        *CUSTOMER_KEY, "seq", "struct(seq, place) AS move"
    )
    timeline = before_after_rows.unionByName(moves, allowMissingColumns=True)
    filled_timeline = with_window_measures(
        timeline, CUSTOMER_KEY, ["seq"], last_move=running_max("move")
    )
    return (
        filled_timeline.filter("move IS NULL")
        .unionByName(
            before_after_rows.filter("partner_id IS NULL"), allowMissingColumns=True
        )
        .withColumn("score", _score("last_move.place"))
        .groupBy(*VISIT_KEY, *_AUDIT_COLUMNS)
        .agg(
            F.min_by("score", "is_after").alias("before"),
            F.expr("max_by(score, is_after) after"),
        )
    )


def _score_customer_moves(
    versions: DataFrame, location_history: DataFrame
) -> DataFrame:
    geofences = versions.selectExpr(
        *VISIT_KEY, "version.*", "received", "seq AS since", "until"
    )
    return (
        find_candidate_crossings(
            geofences, location_history.filter("model IS NOT NULL")
        )
        .withColumn("version", F.struct("point", "radius_m"))
        .withColumns({"before": _score("left"), "after": _score("place")})
        .filter("after.on_site = enters")
        .select(*VISIT_KEY, *_AUDIT_COLUMNS, "before", "after")
    )


def _score(location_col: str) -> Column:
    """Compute the distance and verdict of ``version`` with its customer at ``location_col``."""
    coord_cols = [
        f"{point}.{axis}" for point in ("version.point", location_col) for axis in POINT
    ]
    distance = F.when(has_fix(*coord_cols), haversine_m(*coord_cols)).otherwise(0.0)
    on_site = has_fix(*coord_cols) & within_radius(distance, "version.radius_m")
    return F.struct(distance.alias("distance_m"), on_site.alias("on_site"))
