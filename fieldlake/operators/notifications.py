"""Build notification events for HR edits and received payments.

All ``changes`` arguments must come from ``filter_enabled_changes``. The HR rules check whether a
field was written, not whether its value changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import first_non_empty, first_matching_label
from fieldlake.functions.times import format_utc_timestamp
from fieldlake.operators.attribution import IS_COLLECTION, filter_by_kind
from fieldlake.operators.skew import lookup_join

HR_KINDS = ("leave", "employee", "attendance")
NOTIFYING_MODELS = ("hr.leave", "hr.employee", "hr.attendance", "account.payment")
PAYMENT_EVENT = "payment.received"

# Leave decision states, and the fields that trigger each notification when written.
LEAVE_DECISIONS = {"validate": "hr_leave.approved", "refuse": "hr_leave.refused"}
ASSIGNMENT_FIELDS = ("department_id", "job_id", "parent_id", "work_location_id")
PROFILE_FIELDS = ("job_title", "work_email", "mobile_phone", "work_phone")
PUNCH_TIME_FIELDS = ("check_in", "check_out")

# Columns required to build a payment event.
PAYMENT_COLUMNS = (
    *(
        "payment_type",
        "partner_type",
        "partner_id",
        "amount",
        "currency",
        "invoice_ids",
    ),
    *("journal_name", "method_line_name", "memo", "ref", "payment_date", "move_date"),
)
IS_NOTIFIABLE = f"{IS_COLLECTION} AND partner_id IS NOT NULL"
IS_POSTING = "model = 'account.payment' AND op = 'post'"

_SOURCE_COLUMNS = ("tenant_id", "seq", "txn_id", "commit_ts", "write_date", "record_id")


def leave_notifications(changes: DataFrame) -> DataFrame:
    """Emit an event whenever any user writes a leave's state as approved or refused."""
    return hr_notifications(changes, ["leave"])


def employee_notifications(changes: DataFrame) -> DataFrame:
    """Emit an event for non-app writes to assignment or profile fields, preferring assignment."""
    return hr_notifications(changes, ["employee"])


def attendance_notifications(changes: DataFrame) -> DataFrame:
    """Emit an event for non-app writes to punch times."""
    return hr_notifications(changes, ["attendance"])


def hr_notifications(changes: DataFrame, kinds: Sequence[str] = HR_KINDS) -> DataFrame:
    """Build leave, employee and attendance events in a single pass over the change feed."""
    builders = {
        "leave": _leave_event,
        "employee": _employee,
        "attendance": _attendance_event,
    }
    event = F.coalesce(
        *(F.when(F.col("model") == f"hr.{k}", builders[k]()) for k in kinds)
    )
    return (
        changes.filter(F.col("model").isin([f"hr.{kind}" for kind in kinds]))
        .filter("op = 'write'")
        .select(*_SOURCE_COLUMNS, F.inline(F.array(event)))
        .filter("employee_id IS NOT NULL AND msg_key IS NOT NULL")
        .distinct()
    )


def payment_invoice_refs(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``invoice_names``: non-empty names in ``invoice_ids`` order, or an empty string."""
    named_invoices = invoices.filter("name != ''").selectExpr(
        "tenant_id", "doc_id AS invoice_id", "name"
    )
    explode_expr = "posexplode(array_distinct(invoice_ids)) AS (place, invoice_id)"
    sorted_invoices = F.sort_array(F.collect_set(F.struct("place", "name")))
    invoice_names = (
        payments.selectExpr("tenant_id", "doc_id", explode_expr)
        .join(named_invoices, ["tenant_id", "invoice_id"])
        .groupBy("tenant_id", "doc_id")
        .agg(F.array_join(sorted_invoices["name"], ", ").alias("invoice_names"))
    )
    return payments.join(invoice_names, ["tenant_id", "doc_id"], "left").fillna(
        {"invoice_names": ""}
    )


def notifiable_payments(documents: DataFrame) -> DataFrame:
    """Filter to payments that notify on posting: inbound, from an identified customer."""
    return documents.filter(IS_NOTIFIABLE)


def posted_payment_keys(changes: DataFrame) -> DataFrame:
    """Return the payment's document key for each posting."""
    postings = changes.filter(IS_POSTING)
    return postings.selectExpr("tenant_id", "'payment' AS kind", "record_id AS doc_id")


def settled_invoice_keys(payments: DataFrame) -> DataFrame:
    """Return the document key of each invoice referenced by ``payments``."""
    return payments.selectExpr(
        "tenant_id", "'invoice' AS kind", "explode(invoice_ids) AS doc_id"
    )


def payment_details(
    payments: DataFrame, invoices: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build the event payload for each notifiable payment. Missing strings are empty, never null.

    ``payments`` and ``invoices`` may also contain other document kinds.
    """
    customers = partners.selectExpr("tenant_id", "partner_id", "name AS customer_name")
    enriched = payment_invoice_refs(
        notifiable_payments(payments), filter_by_kind(invoices, "invoice")
    )
    return lookup_join(
        enriched, customers, ["tenant_id", "partner_id"], ["doc_id"], "left"
    ).select(
        "tenant_id",
        F.col("doc_id").alias("record_id"),
        "partner_id",
        first_non_empty("customer_name").alias("customer_name"),
        F.expr("coalesce(amount, 0) AS amount"),
        first_non_empty("currency").alias("currency"),
        first_non_empty("journal_name", "method_line_name").alias("method"),
        first_non_empty("invoice_names", "memo", "ref").alias("invoice_ref"),
        first_non_empty(F.expr("string(coalesce(payment_date, move_date))")).alias(
            "payment_date"
        ),
    )


def payment_postings(changes: DataFrame) -> DataFrame:
    """Return deduplicated payment postings."""
    return changes.filter(IS_POSTING).select(*_SOURCE_COLUMNS).distinct()


def payment_notifications(changes: DataFrame, details: DataFrame) -> DataFrame:
    """Emit an event for each posting of a payment returned by ``payment_details``."""
    return (
        payment_postings(changes)
        .join(details, ["tenant_id", "record_id"])
        .withColumns(
            {"kind": F.lit("payment"), "dedupe_key": _dedupe_key(PAYMENT_EVENT)}
        )
    )


def _leave_event() -> Column:
    decision = first_matching_label(
        {key: f"state = '{state}'" for state, key in LEAVE_DECISIONS.items()}
    )
    event = _hr_event(
        kind="leave",
        recipient="employee_id",
        category="hr_leave",
        msg_key=decision,
        screen="leave",
        dedupe_key=_dedupe_key("hr_leave", F.col("state")),
        leave_type=first_non_empty("leave_type"),
    )
    return F.when(_any_field_written("state"), event)


def _employee() -> Column:
    msg_key = first_matching_label(
        {
            "back_office.assignment_changed": _any_field_written(*ASSIGNMENT_FIELDS),
            "back_office.profile_updated": _any_field_written(*PROFILE_FIELDS),
        }
    )
    event = _hr_event(
        kind="employee",
        recipient="record_id",
        category="back_office",
        msg_key=msg_key,
        screen="profile",
        dedupe_key=_dedupe_key(
            "back_office:employee", msg_key, format_utc_timestamp("write_date")
        ),
    )
    return F.when(~F.col("by_integration"), event)


def _attendance_event() -> Column:
    event = _hr_event(
        kind="attendance",
        recipient="employee_id",
        category="back_office",
        msg_key=F.lit("back_office.attendance_edited"),
        screen="attendance",
        dedupe_key=_dedupe_key(
            "back_office:attendance", format_utc_timestamp("write_date")
        ),
    )
    # Require a known integration user, or the app's own punches would look like corrections.
    is_back_office_edit = F.expr("integration_uid IS NOT NULL AND NOT by_integration")
    return F.when(is_back_office_edit & _any_field_written(*PUNCH_TIME_FIELDS), event)


def _hr_event(
    kind: str,
    recipient: str,
    category: str,
    msg_key: Column,
    screen: str,
    dedupe_key: Column,
    leave_type: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(recipient).alias("employee_id"),
        F.lit(category).alias("category"),
        msg_key.alias("msg_key"),
        F.lit(leave_type).cast("string").alias("leave_type"),
        F.expr(f"concat('/notifications/{screen}/', string(record_id)) AS route"),
        dedupe_key.alias("dedupe_key"),
    )


def _any_field_written(*fields: str) -> Column:
    return F.arrays_overlap("written_fields", F.lit(list(fields)))


def _dedupe_key(prefix: str, *key_parts: Column) -> Column:
    return F.concat_ws(":", F.lit(prefix), F.expr("string(record_id)"), *key_parts)
