"""Streaming replay detection for sign-in attempts, with a one-week TTL on used tickets.

The state table stores the latest acceptance of each recently used ticket, which is enough to
classify in-order attempts. A late-arriving attempt can invalidate stored outcomes, so its ticket is
reprocessed from the outcome table.

Both tables are clustered by ticket hash, so a batch reads only the pages for its own tickets, and
none for a previously unused ticket. The state table is partitioned by day and expires one partition
at a time.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.skew import salted_join
from fieldlake.operators.tickets import (
    ATTEMPT_KEY,
    LEDGER_RETENTION,
    TICKET_KEY,
    deduplicate_uses_with_ttl,
    audit_tickets,
)
from fieldlake.sources.clustering import cluster_by_hash, build_key_filter
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import UNDATED, Store, Table
from fieldlake.streaming.runner import StreamJob, start

_TICKET_USE_COLUMNS = [*TICKET_KEY, "micros", "attempt_id"]
_MICROSECOND = timedelta(microseconds=1)
_RETENTION_MICROS = LEDGER_RETENTION // _MICROSECOND
# Attempts that lag the newest one by up to this much can still be classified from the state table.
_GRACE_PERIOD = timedelta(days=1)


def stream_ticket_replays(
    attempts: DataFrame,
    tenants: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain a table that classifies each attempt as accepted, replay or rejected."""
    layout = {"dated_by": "ts", "clustering": cluster_by_hash(*TICKET_KEY)}
    outcomes = store.table("stream_ticket_replays", ATTEMPT_KEY, **layout)
    state = store.table("live_tickets", ATTEMPT_KEY, days=1, **layout)

    def process_batch(batch: DataFrame, _: int) -> None:
        audited = materialize(
            audit_tickets(batch, tenants).selectExpr(
                *ATTEMPT_KEY,
                "nullif(verdict, 'valid') AS reason",
                "jti",
                "unix_micros(ts) AS micros",
            )
        )
        uses = audited.filter("reason IS NULL").select(*_TICKET_USE_COLUMNS)
        previous = uses.limit(0)
        if state.exists():
            ticket_states = materialize(_get_ticket_states(uses, state))
            previous = ticket_states.filter("micros IS NOT NULL").select(
                *_TICKET_USE_COLUMNS
            )
            uses = materialize(
                uses.unionByName(_read_related_uses(ticket_states, outcomes)).distinct()
            )

        accepted = deduplicate_uses_with_ttl(uses)
        classified = uses.join(
            accepted.selectExpr(*ATTEMPT_KEY, "'accepted' AS outcome"),
            ATTEMPT_KEY,
            "left",
        ).fillna({"outcome": "replay"})
        rejected = audited.filter("reason IS NOT NULL").withColumn(
            "outcome", F.lit("rejected")
        )
        outcomes.merge(
            _dated(rejected.unionByName(classified, allowMissingColumns=True))
        )
        _update_live_state(state, accepted, previous)

    return start(attempts, store, outcomes, process_batch, trigger_interval)


def _get_ticket_states(uses: DataFrame, state: Table) -> DataFrame:
    """Return each ticket's ``earliest`` new use, latest stored acceptance and ``is_late`` flag."""
    stored = state.read(
        build_key_filter(uses, TICKET_KEY, state.nearby(_dated(uses)).only)
    )
    # At or after the watermark, a use cannot be a replay of an acceptance evicted from the state.
    watermark = (
        _to_epoch_micros(_get_retention_start_date(state.partitions()))
        + _RETENTION_MICROS
    )
    return (
        uses.groupBy(*TICKET_KEY)
        .agg(F.min("micros").alias("earliest"))
        .join(
            stored.filter("is_latest").select(*_TICKET_USE_COLUMNS), TICKET_KEY, "left"
        )
        .withColumn(
            "is_late", F.expr(f"coalesce(earliest <= micros, earliest < {watermark})")
        )
    )


def _read_related_uses(ticket_states: DataFrame, outcomes: Table) -> DataFrame:
    """Read the stored ticket uses that the new uses depend on or may reclassify."""
    state_uses = ticket_states.filter("micros IS NOT NULL AND NOT is_late").select(
        *_TICKET_USE_COLUMNS
    )
    late_tickets = ticket_states.filter("is_late").select(*TICKET_KEY, "earliest")
    start_micros = late_tickets.agg(F.min("earliest") - _RETENTION_MICROS).first()[0]
    if start_micros is None:
        return state_uses

    key_filter, (first_week,) = outcomes.nearby(
        _dated(late_tickets.withColumn("micros", F.lit(start_micros)))
    )
    weeks = {
        partition for partition in outcomes.partitions() if partition >= first_week
    }
    history = outcomes.read(
        lambda df: key_filter(df).filter(f"micros >= {start_micros}"), weeks
    )
    uses_to_reprocess = salted_join(
        history, late_tickets, TICKET_KEY, ["attempt_id"]
    ).filter("micros >= earliest OR outcome = 'accepted'")
    return state_uses.unionByName(uses_to_reprocess.select(*_TICKET_USE_COLUMNS))


def _update_live_state(state: Table, accepted: DataFrame, previous: DataFrame) -> None:
    """Replace each ticket's ``previous`` acceptance with its latest one and expire old partitions.

    Replaced acceptances are soft-deleted, so the newest partition never becomes empty and can
    always be used to derive the retention cutoff.
    """
    latest = accepted.groupBy(*TICKET_KEY).agg(
        F.expr("max(micros) AS micros"),
        F.expr("max_by(attempt_id, micros) AS attempt_id"),
    )
    changes = materialize(
        _dated(
            latest.selectExpr("*", "1 AS side").unionByName(
                previous.selectExpr("*", "-1 AS side")
            )
        )
        .groupBy(*_TICKET_USE_COLUMNS, "ts")
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .selectExpr(*_TICKET_USE_COLUMNS, "ts", "side > 0 AS is_latest")
    )
    cutoff_date = _get_retention_start_date(
        state.partitions() | state.partitions_of(changes)
    )
    state.merge(
        changes.filter(f"micros >= {_to_epoch_micros(cutoff_date)} OR NOT is_latest")
    )
    if any(day < cutoff_date for day in state.partitions()):
        state.expire(datetime.combine(cutoff_date, time(), UTC))


def _get_retention_start_date(partitions: set[date]) -> date:
    """Return the earliest date to retain in the state table, given its daily partitions."""
    return max(
        (day - _GRACE_PERIOD - LEDGER_RETENTION for day in partitions - {UNDATED}),
        default=date.min,
    )


def _to_epoch_micros(day: date) -> int:
    return (day - date(1970, 1, 1)) // _MICROSECOND


def _dated(uses: DataFrame) -> DataFrame:
    return uses.withColumn("ts", F.timestamp_micros("micros"))
