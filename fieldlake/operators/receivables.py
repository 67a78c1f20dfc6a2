"""Allocate customer payments to their listed invoices, in order, to compute open balances.

A *claim* is a (payment, invoice) pair with the payment's ``funds`` and the amount ``owed``. Its
allocation depends on all earlier claims on the same payment or invoice. Running sums resolve most
claims in bulk, including those of hot invoices listed by a large share of all payments. The rest
are split into connected components that share no document, and each is processed sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.times import timestamp_literal
from fieldlake.operators.attribution import (
    IS_COLLECTION,
    SALESPERSON,
    get_attributed_invoices,
)
from fieldlake.operators.graph import connected_components, with_component
from fieldlake.operators.sequences import running_sum, with_window_measures
from fieldlake.operators.skew import get_hot_key_threshold, lookup_join
from fieldlake.sources.scratch import materialize

INVOICE_KEY = ["tenant_id", "invoice_id"]
PAYMENT_KEY = ["tenant_id", "payment_id"]

_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)
_MONEY = "decimal(18, 3)"
_PAYMENT_ORDER = ["paid_at", "payment_id"]
_ALLOCATION = [*INVOICE_KEY, *_PAYMENT_ORDER, "paid"]
# Repeat the running-sum pass while it resolves at least this fraction of the remaining claims.
_WORTHWHILE_SHARE = 0.1


def open_receivables(documents: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer invoice's open balance at ``as_of``, and its age or settlement time."""
    is_eligible = (F.col("created_at") <= timestamp_literal(as_of)) & (
        F.col("amount") > 0
    )
    invoice_cols = ["partner_id", SALESPERSON, "currency", "amount"]
    invoices = materialize(
        get_attributed_invoices(documents)
        .filter(is_eligible & (F.col("move_type") == "out_invoice"))
        .selectExpr("tenant_id", "doc_id AS invoice_id", "created_at", *invoice_cols)
    )
    paid_totals = (
        allocate_payments(documents.filter(IS_COLLECTION).filter(is_eligible), invoices)
        .groupBy(*INVOICE_KEY)
        .agg(
            *map(
                F.expr,
                ("sum(paid) AS paid", "count(*) AS payments", "max(paid_at) AS last"),
            )
        )
    )
    age_micros = F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("created_at")
    return (
        invoices.join(paid_totals, INVOICE_KEY, "left")
        .withColumns(
            {
                "rest": F.expr("amount - coalesce(paid, 0)").cast(_MONEY),
                "age": age_micros,
            }
        )
        .selectExpr(
            *INVOICE_KEY,
            *invoice_cols,
            "rest AS open_amount",
            "coalesce(payments, 0) AS payments",
            "if(rest = 0, last, NULL) AS settled_at",
            f"if(rest = 0, NULL, age div {_MICROS_PER_DAY}) AS age_days",
        )
    )


def allocate_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate payments to invoices in the same currency, returning the positive ``paid`` amounts.

    Payments are applied by time, then id. Each pays its invoices in list order until exhausted.
    """
    invoice_refs = payments.selectExpr(
        *(
            "tenant_id",
            "doc_id AS payment_id",
            "created_at AS paid_at",
            "amount AS funds",
        ),
        "currency AS paid_in",
        "posexplode(array_distinct(invoice_ids)) AS (place, invoice_id)",
    )
    balances = invoices.selectExpr(*INVOICE_KEY, "currency", "amount AS owed")
    claims = lookup_join(invoice_refs, balances, INVOICE_KEY, ["payment_id"])
    claims = materialize(
        claims.filter("paid_in <=> currency").drop("paid_in", "currency")
    )

    allocation_dfs = []
    previous_count = float("inf")
    pending_count = claims.count()
    while (
        get_hot_key_threshold(claims)
        < pending_count
        <= (1 - _WORTHWHILE_SHARE) * previous_count
    ):
        allocations, claims = _allocate_leading_claims(claims)
        allocation_dfs.append(allocations)
        previous_count = pending_count
        pending_count = claims.count()
    return reduce(DataFrame.unionByName, allocation_dfs, _walk_groups(claims)).filter(
        "paid > 0"
    )


def _allocate_leading_claims(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Allocate each invoice's claims, stopping at one whose payment must pay another invoice first.

    Return the allocations and the remaining payable claims with their updated balances.
    """
    payment_window = Window.partitionBy(*PAYMENT_KEY)
    is_blocked = (F.col("place") > F.min("place").over(payment_window)).cast("int")
    paid_amount = F.expr("greatest(least(funds, owed - (offered - funds)), 0)").cast(
        _MONEY
    )
    running_sums = {"waiting": running_sum("waits"), "offered": running_sum("funds")}
    flagged_claims = materialize(claims.withColumn("waits", is_blocked))
    cumulative = with_window_measures(
        flagged_claims, INVOICE_KEY, _PAYMENT_ORDER, **running_sums
    )
    cumulative = materialize(
        cumulative.withColumn("paid", F.when(F.col("waiting") == 0, paid_amount))
    )

    paid_totals = cumulative.groupBy(*INVOICE_KEY).agg(F.sum("paid").alias("received"))
    pending = cumulative.withColumn("spent", F.sum("paid").over(payment_window)).filter(
        "waiting > 0"
    )
    updated_claims = lookup_join(
        pending, paid_totals, INVOICE_KEY, ["payment_id"]
    ).withColumns(
        {
            "funds": F.expr("funds - coalesce(spent, 0)").cast(_MONEY),
            "owed": F.expr("owed - coalesce(received, 0)").cast(_MONEY),
        }
    )
    payable_claims = updated_claims.filter("funds > 0 AND owed > 0").select(
        *claims.columns
    )
    return cumulative.filter("waiting = 0").select(*_ALLOCATION), materialize(
        payable_claims
    )


def _walk_groups(claims: DataFrame) -> DataFrame:
    """Allocate claims sequentially per group. Tasks track only invoices with pending claims."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_balances = {}
        current_payment_key = None
        remaining_funds = 0
        for batch in batches:
            paid_amounts = []
            for claim in batch.drop_columns("paid_at").to_pylist():
                invoice_key = claim["tenant_id"], claim["invoice_id"]
                if (
                    payment_key := (claim["tenant_id"], claim["payment_id"])
                ) != current_payment_key:
                    current_payment_key = payment_key
                    remaining_funds = claim["funds"]
                owed = open_balances.pop(invoice_key, claim["owed"])
                paid_amounts.append(min(remaining_funds, owed))
                remaining_funds -= paid_amounts[-1]
                if claim["payment_id"] != claim["last_payment_id"]:
                    open_balances[invoice_key] = owed - paid_amounts[-1]
            yield batch.append_column(
                "paid", pa.array(paid_amounts, batch["owed"].type)
            )

    last_payment = F.max_by("payment_id", F.struct(*_PAYMENT_ORDER)).alias(
        "last_payment_id"
    )
    last_payments = claims.groupBy(*INVOICE_KEY).agg(last_payment)
    claims = materialize(
        lookup_join(claims, last_payments, INVOICE_KEY, ["payment_id"])
    )
    edges = claims.selectExpr(
        "tenant_id", "payment_id AS node", "last_payment_id AS other"
    )
    grouped_claims = claims.withColumn("group_id", F.col("payment_id"))
    sorted_claims = (
        with_component(grouped_claims, connected_components(edges), "group_id")
        .repartition("tenant_id", "group_id")
        .sortWithinPartitions("group_id", "tenant_id", *_PAYMENT_ORDER, "place")
    )
    allocations = sorted_claims.mapInArrow(
        allocate_partition, sorted_claims.withColumn("paid", F.col("owed")).schema
    )
    return allocations.select(*_ALLOCATION)
