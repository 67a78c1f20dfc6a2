"""Tests for sales attribution and the activity counts derived from it."""

from fieldlake.operators.attribution import attribute_documents
from fieldlake.plans import sales
from tests.helpers import make_df, collect_rows, write_inputs

ATTRIBUTION_COLUMNS = ("kind", "doc_id", "salesperson_employee_id", "attributed_by")


def document(kind, number, salesperson=None, **values):
    return dict(kind=kind, doc_id=number, salesperson_employee_id=salesperson, **values)


def test_salesperson_propagates_from_order_to_invoice_to_payment(spark):
    cases = [
        (document("delivery", 1, order_id=1), None, "none"),
        (document("invoice", 1, 8, order_id=1), 7, "order"),
        (document("invoice", 2, 8, order_id=2), 8, "own"),
        (document("invoice", 3), None, "none"),
        (
            document("payment", 1, 5, invoice_ids=[1], collector_employee_id=9),
            9,
            "collector",
        ),
        (document("payment", 2, 5, invoice_ids=[1, 2]), 7, "invoice"),
        (document("payment", 3, invoice_ids=[3, 1]), None, "none"),
        (document("payment", 4, 5, invoice_ids=[None, 1]), 5, "own"),
    ]
    orders = [document("order", 1, 7), document("order", 2)]
    documents_df = make_df(
        spark, "trade_documents", *orders, *(case[0] for case in cases)
    )
    actual = collect_rows(
        attribute_documents(documents_df).filter("kind != 'order'"),
        *ATTRIBUTION_COLUMNS
    )
    assert [row[2:] for row in actual] == [case[1:] for case in cases]


def test_incremental_run_inherits_and_preserves_stored_attributions(spark, tmp_path):
    invoice = document("invoice", 1, order_id=1)
    output_dir = tmp_path / "out"
    first_input_dir = write_inputs(
        tmp_path / "monday", trade_documents=[document("order", 1, 7), invoice]
    )
    second_input_dir = write_inputs(
        tmp_path / "tuesday",
        trade_documents=[
            document("order", 1, 8),
            invoice,
            document("payment", 1, invoice_ids=[1]),
        ],
    )
    sales.sales_attribution(spark, first_input_dir, output_dir)
    assert collect_rows(
        sales.sales_attribution(spark, second_input_dir, output_dir),
        *ATTRIBUTION_COLUMNS
    ) == [
        ("invoice", 1, 7, "order"),
        ("order", 1, 7, "own"),
        ("payment", 1, 7, "invoice"),
    ]


def test_refunds_count_as_invoices_and_employees_without_activity_get_zeros(
    spark, tmp_path
):
    move_types = ["out_invoice", "out_refund", "in_invoice"]
    input_dir = write_inputs(
        tmp_path,
        employees=[{"employee_id": 1}, {"employee_id": 2}],
        trade_documents=[
            document("invoice", n, 1, move_type=t) for n, t in enumerate(move_types)
        ],
        visits=[{"visit_id": 1, "salesperson_employee_id": 1}] * 2,
    )
    counts_df = sales.employee_activity_counts(spark, input_dir).drop("tenant_id")
    assert collect_rows(counts_df) == [(1, 1, 0, 0, 2, 0), (2, 0, 0, 0, 0, 0)]
