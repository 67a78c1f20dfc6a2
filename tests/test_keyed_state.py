"""Test that a small batch reads and correctly updates only its own keys in a high-volume week."""

from datetime import timedelta

import pytest

from fieldlake.operators.order_claims import ClaimChecks, claims_and_orders
from fieldlake.sources.tables import Store
from tests.awkward import ACCOUNTS
from tests.helpers import (
    at,
    make_df,
    collect_rows,
    rows_read,
    make_ticket_attempt,
)

BUSY_WEEK_ROWS = 20_000
SETTINGS = {
    "tenants": [dict(accounts=ACCOUNTS)],
    "stock_locations": [dict(location_id=1, usage="internal", warehouse_id=1)],
    "product_variants": [dict(product_id=1, template_id=1)],
}


def claim(visit_id, timestamp, customer=1):
    join_keys = dict(partner_id=customer, salesperson_employee_id=1)
    return dict(
        join_keys, visit_id=visit_id, check_in=timestamp, outcome="order_placed"
    )


def order(doc_id, timestamp, customer=1):
    join_keys = dict(partner_id=customer, salesperson_employee_id=1)
    return dict(join_keys, doc_id=doc_id, created_at=timestamp, kind="order")


def make_sign_in_batches():
    history = [
        make_ticket_attempt(n, at(seconds=30 * n), jti=f"ticket {n}")
        for n in range(BUSY_WEEK_ROWS)
    ]
    late_attempt = make_ticket_attempt(-1, at(), jti="ticket 5")
    replay = make_ticket_attempt(-2, at(days=7), jti="ticket 9")
    batch = [late_attempt, replay, make_ticket_attempt(-3, at(days=7), jti="unused")]
    return {"ticket_attempts": history}, {"ticket_attempts": batch}


def make_trade_document_batches():
    history = {
        "visits": [claim(n, at(seconds=n), customer=n) for n in range(BUSY_WEEK_ROWS)]
    }
    return history, {"trade_documents": [order(1, at(days=1), customer=5)]}


def deliveries():
    history = [
        dict(
            delivery_id=n, tenant_id=f"t{n % 40}", received_at=at(minutes=n // 40 * 15)
        )
        for n in range(BUSY_WEEK_ROWS)
    ]
    batch = [
        dict(delivery_id=-1, received_at=at(days=2)),
        dict(delivery_id=-2, tenant_id=None),
    ]
    return {"webhook_deliveries": history}, {"webhook_deliveries": batch}


def make_stock_change_batches():
    change = dict(model="stock.quant", location_id=1, product_id=1, quantity=1)
    history = [dict(change, seq=n, record_id=n) for n in range(BUSY_WEEK_ROWS)]
    batch = [
        dict(change, seq=seq, record_id=n, quantity=9)
        for seq, n in ((-1, 5), (10**6, 900))
    ]
    return {"record_changes": history}, {"record_changes": batch}


def test_new_order_recomputes_only_claims_matching_key_and_window(spark):
    checks = ClaimChecks(Store(spark), "checks", timedelta(hours=36))

    def add_batch(visits, documents):
        tables = make_df(spark, "visits", *visits), make_df(
            spark, "trade_documents", *documents
        )
        return checks.add(claims_and_orders(*tables))

    # The first claim's window starts on a Saturday and crosses the week boundary.
    claims = [claim(1, at(hours=-36)), claim(2, at(days=-5)), claim(3, at(days=6))]
    add_batch(
        [*claims, claim(4, at(), customer=2)],
        [order(1, at(days=-1)), order(2, at(days=7))],
    )
    results = add_batch(
        [claim(5, at(), customer=None)], [order(3, at()), order(1, at(days=-1))]
    )
    assert collect_rows(results.last_written(), "visit_id") == [(1,), (5,)]
    actual = collect_rows(results.read(), "visit_id", "orders", "first_order_id")
    assert actual == [(1, 2, 1), (2, 0, None), (3, 1, 2), (4, 0, None), (5, 0, None)]
