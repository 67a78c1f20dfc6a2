"""Enforce single use of tickets across runs, even when attempts arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.concurrency import meanwhile, run_concurrently
from fieldlake.operators.tickets import (
    ATTEMPT_KEY,
    TICKET_KEY,
    detect_ticket_replays,
    spent_tickets,
)
from fieldlake.sources.clustering import cluster_by_counter, cluster_by_hash
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store


class RedemptionStore:
    """Stores the ``outcomes`` of all attempts, the ``ledger`` of first uses, and spent tickets.

    The ledger is purged, so the narrow ``spent_tickets`` table retains every accepted attempt.
    Ticket ids are random, so that table is clustered by their hash and has Bloom filters: looking
    up an unused ticket reads no rows. The ``ticket_uses`` table has the same layout and holds all
    valid uses. It is queried only when a late-arriving attempt supersedes a ticket's first use.

    An attempt is recorded as spent before it is written to the ledger, so any entry can be
    retracted later. Outcomes are written last, so retrying a failed run produces the same changes.
    """

    def __init__(self, store: Store):
        by_time = cluster_by_counter("unix_seconds(ts)", "tenant_id")
        self.outcomes = store.table(
            "ticket_redemption", ATTEMPT_KEY, dated_by="ts", clustering=by_time
        )
        self.ledger = store.table(
            "ticket_ledger", ATTEMPT_KEY, dated_by="create_date", days=1
        )
        self._spent = store.table(
            "spent_tickets", ATTEMPT_KEY, clustering=cluster_by_hash(*TICKET_KEY)
        )
        self._uses = store.table(
            "ticket_uses", ATTEMPT_KEY, clustering=cluster_by_hash(*TICKET_KEY)
        )

    def redeem(self, attempts: DataFrame) -> None:
        """Record the outcomes of new audited attempts and add each first use to the ledger."""
        attempts = materialize(attempts)
        if self.outcomes.exists():
            self._redeem_against_history(attempts)
            return
        with meanwhile(
            attempts.sparkSession, lambda: self._uses.replace(_valid_uses(attempts))
        ):
            first_uses = materialize(spent_tickets(attempts))
            run_concurrently(
                attempts.sparkSession,
                lambda: self._spent.replace(_ledger_to_uses(first_uses)),
                lambda: self.ledger.replace(_repartition_by_time(first_uses)),
            )
        self.outcomes.replace(_label_outcomes(attempts, first_uses))

    def _redeem_against_history(self, attempts: DataFrame) -> None:
        spark = attempts.sparkSession
        valid_attempts = attempts.filter("verdict = 'valid'")
        with meanwhile(spark, lambda: self._uses.append(_valid_uses(attempts))):
            prior_first_uses = materialize(
                _with_valid_verdict(self._spent.lookup(valid_attempts, TICKET_KEY))
            )
            first_uses = materialize(
                spent_tickets(_union_stored_uses(valid_attempts, prior_first_uses))
            )
        new_first_uses = first_uses.join(valid_attempts, ATTEMPT_KEY, "left_semi")
        superseded = prior_first_uses.join(new_first_uses, TICKET_KEY, "left_semi")
        superseded = superseded.join(new_first_uses, ATTEMPT_KEY, "left_anti")

        deletes = superseded.selectExpr(
            *ATTEMPT_KEY, "ts AS create_date", "true AS removed"
        )
        ledger_changes = new_first_uses.withColumn("removed", F.lit(False))
        ledger_changes = ledger_changes.unionByName(deletes, allowMissingColumns=True)

        def write_first_uses() -> None:
            self._spent.append(
                _ledger_to_uses(new_first_uses).join(
                    prior_first_uses, ATTEMPT_KEY, "left_anti"
                )
            )
            self.ledger.merge(_repartition_by_time(ledger_changes), "removed")

        with meanwhile(spark, write_first_uses):
            # Deduplicate, because a retried run may have appended its uses twice.
            uses_to_relabel = _with_valid_verdict(
                self._uses.lookup(superseded, TICKET_KEY)
            ).distinct()
        self.outcomes.merge(
            _label_outcomes(_union_stored_uses(attempts, uses_to_relabel), first_uses)
        )


def _valid_uses(attempts: DataFrame) -> DataFrame:
    return attempts.filter("verdict = 'valid'").select(*ATTEMPT_KEY, "jti", "ts")


def _ledger_to_uses(first_uses: DataFrame) -> DataFrame:
    return first_uses.selectExpr(*ATTEMPT_KEY, "jti", "create_date AS ts")


def _with_valid_verdict(uses: DataFrame) -> DataFrame:
    return uses.selectExpr(*ATTEMPT_KEY, "jti", "ts", "'valid' AS verdict")


def _union_stored_uses(attempts: DataFrame, stored_uses: DataFrame) -> DataFrame:
    """Union attempts with stored uses, excluding copies of these attempts left by a failed run."""
    other_uses = stored_uses.join(attempts, ATTEMPT_KEY, "left_anti")
    return attempts.unionByName(other_uses, allowMissingColumns=True)


def _label_outcomes(attempts: DataFrame, first_uses: DataFrame) -> DataFrame:
    return detect_ticket_replays(attempts, first_uses).selectExpr(
        *ATTEMPT_KEY,
        "outcome",
        "reason",
        "jti",
        "spent.attempt_id AS accepted_attempt_id",
        "ts",
    )


def _repartition_by_time(entries: DataFrame) -> DataFrame:
    """Range-partition by time so that each task writes to only a few daily partitions."""
    num_partitions = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartitionByRange(num_partitions, "create_date", "attempt_id")
