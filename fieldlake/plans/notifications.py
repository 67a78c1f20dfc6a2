"""Jobs that derive notifications and leave histories from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import leaves, notifications
from fieldlake.operators.attribution import filter_by_kind
from fieldlake.operators.feed import CHANGE_KEY, filter_enabled_changes
from fieldlake.sources.readers import read_changes, read_table, read_tables

_MESSAGE_COLUMNS = (*CHANGE_KEY, "employee_id", "category", "msg_key")


def read_enabled_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the committed changes of tenants with a configured webhook."""
    return filter_enabled_changes(
        *read_tables(spark, input_dir, "record_changes", "tenants")
    )


def read_payment_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the event payload fields for each customer payment."""
    documents, partners = read_tables(spark, input_dir, "trade_documents", "partners")
    return notifications.payment_details(documents, documents, partners)


def leave_notifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an employee notification for each leave approval or refusal.

    Repeated decisions are retained here; publishing deduplicates them by ``dedupe_key``.
    """
    events = notifications.leave_notifications(read_enabled_changes(spark, input_dir))
    return events.select(*_MESSAGE_COLUMNS, "leave_type", "route", "dedupe_key")


def employee_notifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a notification per back-office edit of an employee's assignment or contact details.

    An edit to both yields only the assignment notification. Edits by the mobile app are ignored.
    """
    events = notifications.employee_notifications(
        read_enabled_changes(spark, input_dir)
    )
    return events.select(*_MESSAGE_COLUMNS, "route", "dedupe_key")


def attendance_notifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a notification for each back-office correction of check-in or check-out times.

    Tenants with no known integration user are skipped, because ordinary punches would be
    indistinguishable from corrections.
    """
    events = notifications.attendance_notifications(
        read_enabled_changes(spark, input_dir)
    )
    return events.select(*_MESSAGE_COLUMNS, "route", "dedupe_key")


def payment_notifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a notification per posted customer payment, with its customer, method and invoices.

    This informs the customer's salesperson of the payment. Missing text is empty, never null.
    """
    events = notifications.payment_notifications(
        read_enabled_changes(spark, input_dir), read_payment_details(spark, input_dir)
    )
    return events.select(
        *CHANGE_KEY,
        "partner_id",
        "customer_name",
        "amount",
        "currency",
        "method",
        "invoice_ref",
        "payment_date",
        "dedupe_key",
    )


def payment_invoice_refs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the names of the invoices that each payment settles, as printed on a receipt.

    A payment that settles no named invoice gets an empty string.
    """
    documents = read_table(spark, input_dir, "trade_documents")
    return notifications.payment_invoice_refs(
        filter_by_kind(documents, "payment"), filter_by_kind(documents, "invoice")
    ).select("tenant_id", "doc_id", "invoice_names")


def leave_state_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the SCD Type 2 state history of each leave.

    The ERP keeps only the current state, so this is the source for approval times. The latest
    version of a leave has a null ``valid_to``.
    """
    return leaves.state_history(read_changes(spark, input_dir))


def misleading_leave_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find employees whose last leave notification does not match the final decision.

    When a decision is reversed and then restored, the last notification is dropped as a duplicate.
    These employees must be notified through another channel.
    """
    events = notifications.leave_notifications(read_enabled_changes(spark, input_dir))
    return leaves.find_stale_notifications(events)
