"""Jobs for salesperson attribution and sales reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators import attribution, receivables, sales_reports, settlements
from fieldlake.operators.attendance import EMPLOYEE_KEY
from fieldlake.operators.attribution import (
    DOCUMENT_KEY,
    SALESPERSON,
    attribute_documents,
)
from fieldlake.plans.defaults import RUN_TIME
from fieldlake.plans.visits import read_scored_visits
from fieldlake.sources.readers import read_table, read_tables
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store, Table


def get_attribution_table(store: Store) -> Table:
    """Return the table of attributed sales documents."""
    return store.table("sales_attribution", DOCUMENT_KEY)


def sales_attribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute new documents to salespeople and append them. Existing attributions are immutable.

    Invoices and payments are usually entered without a salesperson, so they inherit one: an invoice
    from its order, a payment from its collector, falling back to its first invoice.
    ``attributed_by`` records the source.
    """
    documents = _read_documents(spark, input_dir)
    table = get_attribution_table(Store(spark, output_dir))
    if table.exists():
        table.append(
            attribute_documents(materialize(table.unseen(documents)), table.read())
        )
    else:
        table.replace(attribute_documents(documents))
    return table.read().select(*DOCUMENT_KEY, SALESPERSON, "attributed_by")


def store_activity_counts(
    store: Store, input_dir: str, attributed_documents: DataFrame
) -> DataFrame:
    """Write and return per-employee activity counts, using already attributed documents."""
    employees, visits = read_tables(store.spark, input_dir, "employees", "visits")
    visit_counts = sales_reports.employee_visit_counts(
        employees.select(*EMPLOYEE_KEY), visits
    )
    activity_counts = sales_reports.employee_document_counts(
        visit_counts, attributed_documents
    )
    return (
        store.table("employee_activity_counts", EMPLOYEE_KEY)
        .replace(activity_counts)
        .read()
    )


def employee_activity_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the five activity metrics shown on each employee's record.

    They count visits, orders, deliveries, customer invoices (including refunds) and payments, in
    any state and after attribution. Employees with no activity get zero counts.
    """
    return store_activity_counts(
        Store(spark, output_dir),
        input_dir,
        _read_attributed_documents(spark, input_dir),
    )


def employee_documents(
    spark: SparkSession, input_dir: str, tracking_modes: Sequence[str] = ("Traceable",)
) -> DataFrame:
    """List the sales documents and visits of employees with the given tracking modes.

    These are the detail rows that ``employee_activity_counts`` aggregates.
    """
    employees, visits = read_tables(spark, input_dir, "employees", "visits")
    filtered_employees = employees.filter(
        F.col("traceable_type").isin(list(tracking_modes))
    )
    return sales_reports.employee_documents(
        filtered_employees, _read_attributed_documents(spark, input_dir), visits
    )


def documents_by_salesperson(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders, deliveries and invoices per salesperson.

    Documents with a null salesperson are grouped separately to show the unattributed volume.
    """
    employees = read_table(spark, input_dir, "employees")
    return sales_reports.documents_by_salesperson(
        _read_attributed_documents(spark, input_dir), employees
    )


def collections_by_seller_and_collector(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Sum customer payments by seller and by the employee credited with the collection.

    The two differ when a colleague collects the payment, which affects commissions. Each currency
    is aggregated separately.
    """
    return sales_reports.collections_by_seller(_read_documents(spark, input_dir))


def salesperson_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a monthly scorecard of visits, customers, orders and collections per salesperson.

    ``month_rank`` ranks salespeople within each tenant and month by on-site visits, since only
    those are verified. Ties share a rank.
    """
    scored_visits = read_scored_visits(spark, input_dir, SALESPERSON, "check_in")
    return sales_reports.scorecard(
        scored_visits, _read_attributed_documents(spark, input_dir)
    )


def visit_order_conversion(
    spark: SparkSession, input_dir: str, lookback_hours: int = 168
) -> DataFrame:
    """Match each order to a visit using last-touch attribution.

    The match is the latest visit to the same customer within ``lookback_hours`` before the order.
    Unmatched orders are retained with null visit columns.
    """
    inputs = read_tables(spark, input_dir, "trade_documents", "visits", "partners")
    return sales_reports.visit_order_conversion(*inputs, lookback_hours)


def order_to_cash(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's order-to-cash stage and time to first payment.

    ``stage`` is ordered, delivered, invoiced or paid. A payment that settles several orders counts
    for each of them.
    """
    return sales_reports.order_to_cash(_read_documents(spark, input_dir))


def delivery_attribution_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the deliveries that are not attributed to their order's salesperson."""
    return attribution.find_misattributed_deliveries(_read_documents(spark, input_dir))


def settlement_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group payments and the invoices they settle into connected components.

    Amounts can only be reconciled across a whole group. When a group has multiple ``sellers``,
    attribution by first invoice alone misallocates credit.
    """
    return settlements.settlement_groups(_read_documents(spark, input_dir))


def open_receivables(
    spark: SparkSession, input_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the outstanding balance, responsible salesperson and age of each customer invoice.

    Payments are allocated chronologically, each to the invoices it references that share its
    currency. Any overpayment is left unallocated.
    """
    return receivables.open_receivables(_read_documents(spark, input_dir), as_of)


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "trade_documents")


def _read_attributed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return attribute_documents(_read_documents(spark, input_dir))
