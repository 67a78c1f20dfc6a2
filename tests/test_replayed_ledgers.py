"""Tests for receivables, stockouts and incomplete transactions against hand-computed values."""

import random
from decimal import Decimal

import pytest

from fieldlake.operators import receivables
from fieldlake.plans import ingest, retail, sales
from tests.helpers import TENANT, at, make_df, collect_rows, write_inputs

SALE = dict(kind="invoice", move_type="out_invoice")
COLLECTION = dict(kind="payment", payment_type="inbound", partner_type="customer")


def invoice(doc_id, amount, **fields):
    return dict(SALE, doc_id=doc_id, amount=Decimal(amount), **fields)


def payment(doc_id, amount, invoice_ids, **fields):
    return dict(
        COLLECTION,
        doc_id=doc_id,
        amount=Decimal(amount),
        invoice_ids=invoice_ids,
        **fields
    )


def reference_open_amounts(documents):
    balances = {
        row["doc_id"]: row["amount"] for row in documents if row["kind"] == "invoice"
    }
    for payment_row in (row for row in documents if row["kind"] == "payment"):
        remaining = payment_row["amount"]
        for invoice_id in payment_row["invoice_ids"]:
            allocated = min(remaining, balances[invoice_id])
            remaining, balances[invoice_id] = (
                remaining - allocated,
                balances[invoice_id] - allocated,
            )
    return sorted(balances.items())


def test_payments_are_allocated_in_order_to_same_currency_invoices(spark, tmp_path):
    documents = [
        dict(kind="order", doc_id=1, salesperson_employee_id=9),
        invoice(1, 100, order_id=1),
        invoice(2, "50.005", salesperson_employee_id=4),
        invoice(3, 10, currency="EUR"),
        invoice(4, 0),
        invoice(5, 10, created_at=at(days=11)),
        payment(1, 90, [3, None, 1, 1, 77, 2], created_at=at(days=2)),
        payment(2, 30, [1], created_at=at(days=1)),
        payment(3, 500, [1], created_at=at(days=3)),
        payment(4, 500, [2], created_at=at(days=11)),
    ]
    input_dir = write_inputs(tmp_path, trade_documents=documents)
    result_df = sales.open_receivables(spark, input_dir, as_of=at(days=10, hours=23))
    assert collect_rows(result_df.drop("tenant_id", "partner_id", "amount")) == [
        (1, 9, None, 0, 2, at(days=2), None),
        (2, 4, None, Decimal("30.005"), 1, None, 10),
        (3, None, "EUR", 10, 0, None, 10),
    ]


@pytest.mark.parametrize("seed", range(2))
def test_overlapping_and_chained_payments_match_reference(spark, everything_hot, seed):
    rng = random.Random(seed)
    invoice_id_lists = [rng.choices(range(60), k=rng.randint(1, 4)) for _ in range(150)]
    invoice_id_lists += [[invoice_id, invoice_id + 1] for invoice_id in range(60, 299)]
    documents = [invoice(invoice_id, rng.randint(1, 99)) for invoice_id in range(300)]
    documents += [
        payment(n, rng.randint(1, 70), ids) for n, ids in enumerate(invoice_id_lists)
    ]
    result_df = receivables.open_receivables(
        make_df(spark, "trade_documents", *documents), at()
    )
    assert collect_rows(
        result_df, "invoice_id", "open_amount"
    ) == reference_open_amounts(documents)


def test_invoice_shared_by_all_payments_skips_sequential_allocation(
    spark, everything_hot, monkeypatch
):
    documents = [
        invoice(0, 700),
        *(invoice(invoice_id, 6) for invoice_id in range(1, 200)),
    ]
    documents += [payment(n, 10, [0, n] if n < 50 else [n, 0]) for n in range(1, 200)]
    original = receivables._walk_groups
    captured_dfs = []
    monkeypatch.setattr(
        receivables, "_walk_groups", lambda df: captured_dfs.append(df) or original(df)
    )
    result_df = receivables.open_receivables(
        make_df(spark, "trade_documents", *documents), at()
    )
    assert collect_rows(
        result_df, "invoice_id", "open_amount"
    ) == reference_open_amounts(documents)
    assert captured_dfs[0].isEmpty()


def test_stockouts_reflect_transfers_sales_and_deletions(spark, tmp_path):
    def make_change(seq, record_id, location_id, quantity, op="write"):
        fields = dict(
            record_id=record_id,
            location_id=location_id,
            product_id=1,
            quantity=Decimal(quantity),
        )
        return dict(
            seq=seq, model="stock.quant", op=op, commit_ts=at(hours=seq), **fields
        )

    changes = [
        make_change(1, 1, 1, -2),
        make_change(2, 1, 1, 5),
        make_change(3, 1, 2, 5),
        make_change(4, 1, 3, 5),
        make_change(5, 2, 1, -3),
        make_change(6, 2, 1, 1),
        make_change(7, 1, 3, 5, "unlink"),
        dict(make_change(8, 3, 3, 9), committed=False),
    ]
    warehouse_by_location = {1: 10, 2: 10, 3: 20}
    input_dir = write_inputs(
        tmp_path,
        record_changes=changes[::-1] + changes,
        product_variants=[dict(product_id=1, template_id=7)],
        stock_locations=[
            dict(location_id=n, usage="internal", warehouse_id=w)
            for n, w in warehouse_by_location.items()
        ],
    )
    assert collect_rows(retail.stockout_periods(spark, input_dir)) == [
        (TENANT, 10, 7, 4, at(hours=4), 6, at(hours=6), -3),
        (TENANT, 20, 7, 7, at(hours=7), None, None, 0),
    ]


def test_duplicate_change_does_not_complete_transaction(spark, tmp_path):
    txn_by_seq = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 4}
    changes = [
        dict(seq=n, txn_id=txn, model="any", record_id=1)
        for n, txn in txn_by_seq.items()
    ]
    receipts = [
        dict(
            seq=seq,
            received_at=at(seconds=delay),
            txn_rows=None if seq in (4, 6) else 2,
        )
        for seq, delay in ((1, 0), (2, 300), (3, 0), (4, 301), (5, 0), (5, 9), (6, 0))
    ]
    input_dir = write_inputs(
        tmp_path, record_changes=changes * 2, change_receipts=receipts
    )
    assert collect_rows(ingest.incomplete_transactions(spark, input_dir)) == [
        (TENANT, 2, True, 2, at(seconds=300), 1, 0, at(seconds=301)),
        (TENANT, 3, True, 2, at(seconds=300), 1, 1, None),
    ]
