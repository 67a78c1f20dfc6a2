"""Tests for the sales reports against hand-computed values on a small shared dataset."""

from datetime import date
from decimal import Decimal

import pytest

from fieldlake.plans import sales
from tests.helpers import START, at, collect_rows, write_inputs

CHECK_IN_LOCATION = {"check_in_latitude": 1.0, "check_in_longitude": 1.0}
INBOUND_CUSTOMER_PAYMENT = {"payment_type": "inbound", "partner_type": "customer"}


def document(kind, doc_id, salesperson=None, **values):
    return dict(kind=kind, doc_id=doc_id, salesperson_employee_id=salesperson, **values)


def visit(visit_id, salesperson, partner_id, **values):
    return dict(
        visit_id=visit_id,
        salesperson_employee_id=salesperson,
        partner_id=partner_id,
        **values,
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    small_amount = Decimal("2.001")
    large_amount = Decimal(5)
    input_dir = write_inputs(
        tmp_path_factory.mktemp("sales"),
        employees=[
            dict(employee_id=1, name="Ann", traceable_type="Traceable"),
            dict(employee_id=2, name="Bo", traceable_type="traceable"),
            dict(
                tenant_id="other", employee_id=3, name="Cy", traceable_type="Traceable"
            ),
        ],
        partners=[dict(partner_id=1, partner_latitude=1.0, partner_longitude=1.0)],
        visits=[
            *[visit(1, 1, 1, **CHECK_IN_LOCATION)] * 2,
            visit(2, 2, 1, check_in=START, **CHECK_IN_LOCATION),
            visit(3, 1, 2, check_in=at(days=-7)),
            visit(4, None, None),
        ],
        trade_documents=[
            document("order", 1, 1, partner_id=1, created_at=at(seconds=1.9)),
            document("order", 2, partner_id=2),
            document("order", 3, 3, partner_id=2, created_at=at(seconds=0.001)),
            document("order", 4, 2, partner_id=1),
            document("delivery", 1, order_id=1),
            document("delivery", 2, 2, order_id=3),
            document("delivery", 3, 3, order_id=3, created_at=at(days=1)),
            document(
                "invoice",
                1,
                2,
                order_id=1,
                move_type="out_invoice",
                amount=large_amount,
            ),
            document("invoice", 2, 2, order_id=2, move_type="out_invoice"),
            document(
                "invoice", 3, order_id=1, move_type="out_refund", amount=small_amount
            ),
            document("invoice", 4, 1, move_type="in_invoice"),
            document(
                "payment",
                1,
                invoice_ids=[1, 1, 3],
                amount=small_amount,
                currency="EUR",
                **INBOUND_CUSTOMER_PAYMENT,
            ),
            document(
                "payment",
                2,
                invoice_ids=[1],
                collector_employee_id=2,
                **INBOUND_CUSTOMER_PAYMENT,
            ),
            document(
                "payment",
                3,
                3,
                invoice_ids=[99, 4],
                amount=large_amount,
                **INBOUND_CUSTOMER_PAYMENT,
            ),
            document(
                "payment",
                4,
                invoice_ids=[2, 3],
                payment_type="outbound",
                amount=large_amount,
            ),
        ],
    )
    return lambda job: collect_rows(job(spark, input_dir).drop("tenant_id"))


def test_employee_documents_use_attribution_and_exclude_supplier_invoices(report):
    assert report(sales.employee_documents) == [
        ("invoice", 1, 1, None, START),
        ("invoice", 3, 1, None, START),
        ("order", 1, 1, 1, at(seconds=1.9)),
        ("payment", 1, 1, None, START),
        ("visit", 1, 1, 1, START),
        ("visit", 3, 1, 2, at(days=-7)),
    ]


def test_documents_by_salesperson_include_null_and_unmatched_employees(report):
    assert report(sales.documents_by_salesperson) == [
        ("delivery", None, None, 1),
        ("delivery", 2, "Bo", 1),
        ("delivery", 3, None, 1),
        ("invoice", 1, "Ann", 3),
        ("invoice", 2, "Bo", 1),
        ("order", None, None, 1),
        ("order", 1, "Ann", 1),
        ("order", 2, "Bo", 1),
        ("order", 3, None, 1),
    ]


def test_order_to_cash_excludes_refunds_and_outbound_payments(report):
    assert report(sales.order_to_cash) == [
        (1, 1, 1, 1, 2, START, START, START, -1, "paid"),
        (2, None, 0, 1, 0, None, START, None, None, "invoiced"),
        (3, 3, 2, 0, 0, START, None, None, None, "delivered"),
        (4, 2, 0, 0, 0, None, None, None, None, "ordered"),
    ]


def test_scorecard_ties_share_a_rank(report):
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    assert report(sales.salesperson_scorecard) == [
        (1, february, 1, 0, 1, 0, 0, 0.0, 1),
        (1, march, 1, 1, 1, 1, 1, 1.0, 1),
        (2, march, 1, 1, 1, 1, 1, 1.0, 1),
        (3, march, 0, 0, 0, 1, 1, None, 3),
    ]


def test_order_matches_latest_visit_in_inclusive_seven_day_lookback(report):
    assert report(sales.visit_order_conversion) == [
        (1, 2, 1, True, False),
        (2, 3, 604_800, False, False),
        (3, None, None, None, None),
        (4, 2, 0, True, True),
    ]


def test_collections_use_only_first_invoice_for_attribution(report):
    assert report(sales.collections_by_seller_and_collector) == [
        (None, 3, None, 1, Decimal(5)),
        (1, 1, "EUR", 1, Decimal("2.001")),
        (1, 2, None, 1, Decimal(0)),
    ]


def test_settlement_groups_are_transitive_and_count_each_document_once(report):
    assert report(sales.settlement_groups) == [
        (1, 3, 3, Decimal("7.001"), Decimal("7.001"), 2),
        (3, 1, 1, Decimal(5), Decimal(0), 1),
    ]


def test_delivery_gaps_distinguish_unassigned_from_mismatched_salesperson(report):
    gaps = report(sales.delivery_attribution_gaps)
    assert gaps == [(1, 1, 1, None, "unassigned"), (2, 3, 3, 2, "different")]
