"""Propagate field salesperson attribution from orders to invoices to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import first_matching_label

DOCUMENT_KEY = ["tenant_id", "kind", "doc_id"]
SALESPERSON = "salesperson_employee_id"

# Documents that count as an employee's own work. Excludes vendor bills and journal entries.
IS_SALES_DOCUMENT = """
    kind IN ('order', 'delivery', 'payment')
    OR kind = 'invoice' AND move_type IN ('out_invoice', 'out_refund')
"""
IS_COLLECTION = (
    "kind = 'payment' AND payment_type = 'inbound' AND partner_type = 'customer'"
)


def filter_by_kind(documents: DataFrame, kind: str) -> DataFrame:
    """Return the documents of one kind. ``doc_id`` is unique within a kind."""
    return documents.filter(F.col("kind") == kind)


def attribute_invoices(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each invoice to its order's salesperson, if the order has one."""
    sellers = orders.selectExpr(
        "tenant_id", "doc_id AS order_id", f"{SALESPERSON} AS seller_id"
    )
    with_seller = invoices.join(sellers, ["tenant_id", "order_id"], "left")
    return _assign_salesperson(with_seller, order="seller_id").drop("seller_id")


def attribute_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Attribute each payment to its collector, falling back to its first invoice's salesperson.

    Later invoices are ignored. ``invoices`` must already be attributed. The first invoice's
    salesperson is returned as ``seller_id``.
    """
    sellers = invoices.selectExpr(
        "tenant_id", "doc_id AS first_id", f"{SALESPERSON} AS seller_id"
    )
    with_seller = (
        payments.withColumn("first_id", F.get("invoice_ids", 0))
        .join(sellers, ["tenant_id", "first_id"], "left")
        .drop("first_id")
    )
    return _assign_salesperson(
        with_seller, collector="collector_employee_id", invoice="seller_id"
    )


def get_attributed_invoices(documents: DataFrame) -> DataFrame:
    """Return the invoices in ``documents``, attributed using the orders in the same DataFrame."""
    return attribute_invoices(
        filter_by_kind(documents, "invoice"), filter_by_kind(documents, "order")
    )


def attribute_documents(
    documents: DataFrame, already_attributed: DataFrame | None = None
) -> DataFrame:
    """Assign each document its final salesperson and record the source in ``attributed_by``.

    A salesperson is propagated once, when a document is prepared. New documents can inherit from
    those in ``already_attributed``, which are not reprocessed.
    """

    def build_salesperson_lookup(new_documents: DataFrame, kind: str) -> DataFrame:
        lookup = new_documents.select(*DOCUMENT_KEY, SALESPERSON)
        if already_attributed is not None:
            lookup = lookup.unionByName(
                already_attributed.select(*DOCUMENT_KEY, SALESPERSON)
            )
        return filter_by_kind(lookup, kind)

    other_documents = _assign_salesperson(
        documents.filter("kind NOT IN ('invoice', 'payment')")
    )
    invoices = attribute_invoices(
        filter_by_kind(documents, "invoice"),
        build_salesperson_lookup(documents, "order"),
    )
    payments = attribute_payments(
        filter_by_kind(documents, "payment"),
        build_salesperson_lookup(invoices, "invoice"),
    )
    return other_documents.unionByName(invoices).unionByName(payments.drop("seller_id"))


def find_misattributed_deliveries(documents: DataFrame) -> DataFrame:
    """Return deliveries that lack their order's salesperson, which is never propagated to them."""
    sellers = filter_by_kind(documents, "order").selectExpr(
        "tenant_id", "doc_id AS order_id", f"{SALESPERSON} AS seller_id"
    )
    return (
        filter_by_kind(documents, "delivery")
        .join(sellers.filter("seller_id IS NOT NULL"), ["tenant_id", "order_id"])
        .filter(f"{SALESPERSON} IS DISTINCT FROM seller_id")
        .selectExpr(
            "tenant_id",
            "doc_id AS delivery_id",
            "order_id",
            "seller_id",
            SALESPERSON,
            f"if({SALESPERSON} IS NULL, 'unassigned', 'different') AS gap",
        )
    )


def _assign_salesperson(documents: DataFrame, **candidates: str) -> DataFrame:
    """Assign the first non-null candidate column, falling back to the document's salesperson."""
    candidates = {**candidates, "own": SALESPERSON}
    source_conditions = {
        label: f"{column} IS NOT NULL" for label, column in candidates.items()
    }
    return documents.withColumns(
        {
            SALESPERSON: F.coalesce(*candidates.values()),
            "attributed_by": first_matching_label(source_conditions, "none"),
        }
    )
