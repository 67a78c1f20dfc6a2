"""Reconcile visits that claim an order with the orders actually placed afterwards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import utc_date
from fieldlake.operators.attribution import SALESPERSON, filter_by_kind
from fieldlake.operators.geofence import VISIT_KEY
from fieldlake.operators.normalization import apply_defaults
from fieldlake.operators.sequences import running_max, running_sum, with_window_measures
from fieldlake.sources.clustering import cluster_by_counter, cluster_by_hash
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store, Table

CLAIM_WINDOW = timedelta(hours=72)
DEAL_KEY = ["tenant_id", "partner_id", SALESPERSON]
ENTRY_KEY = ["tenant_id", "is_order", "id"]


class ClaimChecks:
    """Incrementally maintains ``results`` for all claims as claims and orders arrive in any order.

    A second table stores the entries, partitioned by week and clustered by deal. Each batch reads
    the pages for its deals once and re-evaluates only the claims that its orders could match.
    """

    def __init__(self, store: Store, name: str, window: timedelta = CLAIM_WINDOW):
        by_visit = cluster_by_counter("visit_id", "tenant_id")
        by_deal = cluster_by_hash(*DEAL_KEY)
        self.results = store.table(name, VISIT_KEY, clustering=by_visit)
        self._entries = store.table(
            "claims_and_orders", ENTRY_KEY, dated_by="ts", clustering=by_deal
        )
        self._window = window

    def add(self, entries: DataFrame) -> Table:
        """Ingest entries idempotently and return the results table."""
        new_entries = affected = batch = materialize(entries.distinct())
        if self._entries.exists():
            stored = materialize(self._stored_around(batch))
            new_entries = batch.join(stored, ENTRY_KEY, "left_anti").select(
                *batch.columns
            )
            combined = stored.unionByName(new_entries)
            claims = _filter_affected_claims(
                combined.filter("NOT is_order"), batch, self._window
            )
            affected = materialize(combined.filter("is_order").unionByName(claims))
        self._entries.append(new_entries)
        return self.results.merge(match_claims_to_orders(affected, self._window))

    def _stored_around(self, batch: DataFrame) -> DataFrame:
        # New orders can match claims up to one window earlier, and claims can match orders up to
        # one window later.
        partitions = self._entries.partitions_of(batch, self._window, self._window)
        candidates = self._entries.read(self._entries.nearby(batch).only, partitions)
        return _null_safe_semi_join(candidates, batch, DEAL_KEY)


def claims_and_orders(visits: DataFrame, documents: DataFrame) -> DataFrame:
    """Union claims and orders into one schema: ``DEAL_KEY``, ``is_order``, ``id`` and ``ts``."""
    claims = apply_defaults(
        visits.filter("outcome = 'order_placed'"), "visits"
    ).selectExpr(*DEAL_KEY, "false AS is_order", "visit_id AS id", "check_in AS ts")
    orders = filter_by_kind(documents, "order").selectExpr(
        *DEAL_KEY, "true AS is_order", "doc_id AS id", "created_at AS ts"
    )
    return claims.unionByName(orders.dropna(subset=DEAL_KEY))


def match_claims_to_orders(
    entries: DataFrame, window: timedelta = CLAIM_WINDOW
) -> DataFrame:
    """For each claim, count its deal's orders within the window and identify the first one.

    A range join would pair every claim with every order on a hot deal key. Instead, sweep each deal
    in reverse time order with a running order count, and take the difference at the window bounds.
    """
    window_micros = window // timedelta(microseconds=1)
    # On timestamp ties, the window end sorts first and its start last, so both are inclusive.
    sweep_events_expr = f"""inline(if(
        is_order,
        array(struct(-unix_micros(ts) AS countdown, 1 AS turn)),
        array(struct(-unix_micros(ts) - {window_micros} AS countdown, 0 AS turn),
              struct(-unix_micros(ts) AS countdown, 2 AS turn))
    ))"""
    running_totals = with_window_measures(
        entries.selectExpr("*", sweep_events_expr, "~id AS id_reversed"),
        DEAL_KEY,
        ["countdown", "turn", "id_reversed"],
        passed=running_sum(F.expr("int(is_order)")),
        next_order=running_max(
            F.expr("if(is_order, struct(countdown, id_reversed, id), NULL)")
        ),
    )
    matched = (
        running_totals.filter("NOT is_order")
        .groupBy("tenant_id", "id")
        .agg(
            F.expr("max(passed) - min(passed) AS orders"),
            F.expr("max_by(next_order.id, turn) AS next_id"),
        )
    )
    null_key_claims = entries.filter(f"partner_id IS NULL OR {SALESPERSON} IS NULL")
    return matched.unionByName(null_key_claims, allowMissingColumns=True).selectExpr(
        "tenant_id",
        "id AS visit_id",
        "coalesce(orders, 0) AS orders",
        "if(orders > 0, next_id, NULL) AS first_order_id",
    )


def _filter_affected_claims(
    claims: DataFrame, batch: DataFrame, window: timedelta
) -> DataFrame:
    """Keep claims on deals and days where the batch has a claim or its orders could match one."""
    day_offsets = F.expr(f"explode(sequence(if(is_order, {(-window).days}, 0), 0))")
    affected_days = batch.withColumn("shift", day_offsets)
    affected_days = affected_days.withColumn("day", F.date_add(utc_date("ts"), "shift"))
    return _null_safe_semi_join(
        claims.withColumn("day", utc_date("ts")), affected_days, [*DEAL_KEY, "day"]
    ).drop("day")


def _null_safe_semi_join(
    left: DataFrame, right: DataFrame, join_key: list[str]
) -> DataFrame:
    """Return rows of ``left`` whose join key exists in ``right``, treating nulls as equal."""
    right_keys = right.select(F.struct(*join_key).alias("shared")).distinct()
    return left.join(right_keys, F.struct(*join_key) == F.col("shared"), "left_semi")
