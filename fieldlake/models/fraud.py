"""Unsupervised fraud scoring for visits.

Each salesperson's behaviour profile has histograms of location, time of day and visit duration. A
visit is more anomalous the fewer of their records fall in bins as rare as its own. That evidence is
added to three location signals: distance from the customer, impossible travel, and identical
coordinates reported for different customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from fieldlake.operators.attendance import EMPLOYEE_KEY
from fieldlake.operators.attribution import SALESPERSON
from fieldlake.operators.geofence import VISIT_KEY, score_visits
from fieldlake.operators.grid import POINT
from fieldlake.operators.movement import (
    detect_impossible_travel,
    punch_positions,
    visit_positions,
)
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

# Weight per unit of evidence for each signal.
EVIDENCE_WEIGHTS = {
    "unusual_place": 1.0,
    "unusual_time": 1.0,
    "unusual_stay": 1.0,
    "far_from_customer": 1.0,
    "impossible_travel": 3.0,
    "reused_coordinates": 4.0,
}
# The weighted evidence at which the score is 0.5, and the increase that adds 1 to the log-odds.
_SIGMOID_MIDPOINT = 9.0
_SIGMOID_SCALE = 2.0
_LOCATION_BIN_DEGREES = 0.05
_TIME_BIN_S = 2 * SECONDS_PER_HOUR

_PROFILE_KEY = [*EMPLOYEE_KEY, "sign"]


def prepare_fraud_inputs(
    visits: DataFrame, partners: DataFrame, punches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return geofence-scored visits and all employee positions, both materialized for reuse."""
    scored_visits = score_visits(
        visits, partners, SALESPERSON, "check_in", "check_out"
    ).selectExpr(
        *VISIT_KEY,
        f"{SALESPERSON} AS employee_id",
        "check_in",
        "check_out",
        "if(has_fix AND NOT within_geofence, distance_m, 0) AS off_site_m",
    )
    positions = visit_positions(visits, "partner_id").unionByName(
        punch_positions(punches), allowMissingColumns=True
    )
    return materialize(scored_visits), materialize(positions.distinct())


def build_behaviour_profiles(
    scored_visits: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the record count and ``surprise`` per employee, signal (``sign``) and ``bin``.

    ``surprise`` is the negative log of the fraction of records in bins with an equal or lower
    count. It is 0 for the most frequent bin, and stays low for employees with little history.
    """
    record_count = F.col("records")
    window = Window.partitionBy(*_PROFILE_KEY)
    tail_probability = F.sum(record_count).over(window.orderBy(record_count)) / F.sum(
        record_count
    ).over(window)
    return (
        _bin_observations(scored_visits, positions)
        .groupBy(*_PROFILE_KEY, "bin")
        .agg(F.count("*").alias("records"))
        .withColumn("surprise", F.abs(F.ln(tail_probability)))
    )


def score_fraud(
    scored_visits: DataFrame,
    positions: DataFrame,
    profiles: DataFrame,
    max_distance_evidence: float = 4,
) -> DataFrame:
    """Return each visit's ``fraud_score`` (0 to 1), ``main_reason`` and weighted evidence.

    The score ranks visits for review; it is not a calibrated probability. Distance evidence is
    log-scaled and capped at ``max_distance_evidence``. The default of 4 is reached at 8 km, beyond
    which an incorrect customer location is the more likely cause.
    """
    check_ins = positions.filter("entity = 'visit'").withColumnRenamed(
        "record_id", "visit_id"
    )
    location_key = [*EMPLOYEE_KEY, *POINT]
    shared_locations = (
        check_ins.groupBy(*location_key)
        .agg(F.expr("count(DISTINCT partner_id) AS n"))
        .filter("n > 1")
    )
    distance_evidence = scored_visits.selectExpr(
        *VISIT_KEY,
        "employee_id",
        "'far_from_customer' AS sign",
        f"least(log1p(off_site_m / 150), {max_distance_evidence}) AS evidence",
    )
    anomaly_evidence = (
        _bin_observations(scored_visits, positions.filter("entity = 'visit'"))
        .join(profiles, [*_PROFILE_KEY, "bin"])
        .selectExpr(*VISIT_KEY, "employee_id", "sign", "surprise")
    )
    travel_evidence = (
        detect_impossible_travel(positions)
        .filter("entity = 'visit'")
        .selectExpr(
            "tenant_id", "record_id", "employee_id", "'impossible_travel'", "1D"
        )
    )
    reuse_evidence = salted_join(
        check_ins, shared_locations, location_key, ["visit_id"]
    ).selectExpr(*VISIT_KEY, "employee_id", "'reused_coordinates'", "least(ln(n), 2)")

    weighted_evidence = [
        F.expr(f"{weight} * max(if(sign = '{signal}', evidence, 0)) AS {signal}")
        for signal, weight in EVIDENCE_WEIGHTS.items()
    ]
    log_odds_sql = (
        f"({' + '.join(EVIDENCE_WEIGHTS)} - {_SIGMOID_MIDPOINT}) / {_SIGMOID_SCALE}"
    )
    reasons_sql = ", ".join(
        f"struct({signal} AS weight, '{signal}' AS sign)" for signal in EVIDENCE_WEIGHTS
    )
    return (
        distance_evidence.union(anomaly_evidence)
        .union(travel_evidence)
        .union(reuse_evidence)
        .groupBy(*VISIT_KEY, "employee_id")
        .agg(*weighted_evidence)
        .withColumn("strongest", F.expr(f"greatest({reasons_sql})"))
        .selectExpr(
            *VISIT_KEY,
            f"employee_id AS {SALESPERSON}",
            f"1 / (1 + exp(-{log_odds_sql})) AS fraud_score",
            "if(strongest.weight > 0, strongest.sign, NULL) AS main_reason",
            *EVIDENCE_WEIGHTS,
        )
    )


def denials_by_score(
    scores: DataFrame, callbacks: DataFrame, num_bins: int
) -> DataFrame:
    """Count visits, conclusive replies and denials per ``fraud_score`` bin, with the denial rate."""
    replies = callbacks.filter("reply IN ('confirmed', 'denied')").select(
        *VISIT_KEY, "reply"
    )
    return (
        scores.join(replies, VISIT_KEY, "left")
        .groupBy(
            F.expr(
                f"least(floor(fraud_score * {num_bins}), {num_bins - 1}) / {num_bins} AS min_score"
            )
        )
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count(reply) AS replies"),
            F.expr("count_if(reply = 'denied') AS denials"),
        )
        .withColumn("denial_rate", F.try_divide("denials", "replies"))
    )


def _bin_observations(scored_visits: DataFrame, positions: DataFrame) -> DataFrame:
    """Bin records by location, time of day and duration. Punches contribute only to location."""
    lat_bin, lon_bin = (f"floor({axis} / {_LOCATION_BIN_DEGREES})" for axis in POINT)
    location_bins = positions.selectExpr(
        *EMPLOYEE_KEY,
        "if(entity = 'visit', record_id, NULL) AS visit_id",
        "'unusual_place' AS sign",
        f"{lat_bin} * 100000 + {lon_bin} AS bin",
    )
    duration_minutes = (
        "greatest(unix_seconds(check_out) - unix_seconds(check_in), 0) / 60"
    )
    temporal_bins = scored_visits.filter("employee_id IS NOT NULL").selectExpr(
        *EMPLOYEE_KEY,
        "visit_id",
        f"""stack(2,
            'unusual_time', pmod(unix_seconds(check_in), {SECONDS_PER_DAY}) div {_TIME_BIN_S},
            'unusual_stay', if(check_out IS NULL, NULL, floor(log2(1 + {duration_minutes})))
        ) AS (sign, bin)""",
    )
    return location_bins.unionByName(temporal_bins).filter("bin IS NOT NULL")
