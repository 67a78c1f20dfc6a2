"""Arrival times of change feed records and detection of incomplete transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import order_string_keys_last
from fieldlake.operators.feed import CHANGE_KEY
from fieldlake.operators.sequences import row_number, with_window_measures
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

TRANSACTION_KEY = ["tenant_id", "txn_id"]


def with_arrival(changes: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``first_receipt`` and ``arrival`` (the first receipt, falling back to commit time)."""
    join_key = order_string_keys_last(changes, CHANGE_KEY)
    first_receipts = receipts.groupBy(*join_key).agg(
        F.min("received_at").alias("first_receipt")
    )
    joined = changes.join(first_receipts, join_key, "left").select(
        *changes.columns, "first_receipt"
    )
    return joined.withColumn("arrival", F.coalesce("first_receipt", "commit_ts"))


def find_incomplete_transactions(
    changes: DataFrame, receipts: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Return transactions still missing changes ``grace_period`` after their first receipt.

    A per-transaction aggregate rules out nearly all transactions. Only the remaining candidates
    have their changes sorted by arrival, to find when the expected row count was reached.
    """
    deduplicated = changes.select(
        *CHANGE_KEY, "txn_id", "committed", "commit_ts"
    ).distinct()
    expected_counts = receipts.groupBy(*CHANGE_KEY).agg(
        F.max("txn_rows").alias("txn_rows")
    )
    arrivals = materialize(
        with_arrival(deduplicated, receipts).join(expected_counts, CHANGE_KEY, "left")
    )
    deadline_micros = (
        f"unix_micros(min(first_receipt)) + {grace_period // timedelta(microseconds=1)}"
    )
    candidates = materialize(
        arrivals.groupBy(*TRANSACTION_KEY)
        .agg(
            F.expr("any(committed) AS committed"),
            F.expr("max(txn_rows) AS announced"),
            F.expr(f"timestamp_micros({deadline_micros}) AS due_at"),
            F.expr("count(*) AS changes"),
            F.expr("max(arrival) AS last_arrival"),
        )
        .filter("announced > 0 AND (changes < announced OR last_arrival > due_at)")
    )
    timeline = arrivals.select(*TRANSACTION_KEY, "seq", "arrival")
    timeline = materialize(lookup_join(timeline, candidates, TRANSACTION_KEY, ["seq"]))
    return (
        with_window_measures(
            timeline, TRANSACTION_KEY, ["arrival", "seq"], number=row_number()
        )
        .groupBy(*TRANSACTION_KEY, "committed", "announced", "due_at")
        .agg(
            F.expr("count_if(arrival <= due_at) AS arrived"),
            F.expr("greatest(announced - count(*), 0) AS still_missing"),
            F.expr("max(if(number = announced, arrival, NULL)) AS completed_at"),
        )
        .filter("arrived < announced")
    )
