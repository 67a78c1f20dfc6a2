"""Jobs that validate, audit and report on support sign-in attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import signins, tickets
from fieldlake.operators.redemption import RedemptionStore
from fieldlake.operators.tickets import ATTEMPT_KEY, LEDGER_COLUMNS, LEDGER_RETENTION
from fieldlake.plans.defaults import AS_OF
from fieldlake.sources.intake import new_rows
from fieldlake.sources.readers import read_table, read_tables
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store


def ticket_signature_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each attempt's token is well formed and was signed with the tenant's secret.

    ``claims`` are decoded only for verified tokens. Malformed tokens never fail the job.
    """
    return tickets.check_signatures(
        *read_tables(spark, input_dir, "ticket_attempts", "tenants")
    )


def ticket_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new attempts to the audit table, each labelled valid or with its first failed check.

    A valid ticket is correctly signed, targets this database, expires within two minutes, and
    identifies an active internal user other than the superuser. The audit table stores no tokens.
    """
    store = Store(spark, output_dir)
    audit_table = store.table("ticket_audit", ATTEMPT_KEY, dated_by="ts")
    with new_rows(store, "ticket_audit", input_dir, "ticket_attempts") as attempts:
        tenants = read_table(spark, input_dir, "tenants")
        audit_table.append(tickets.audit_tickets(audit_table.unseen(attempts), tenants))
    return audit_table.read().drop("ts", "remote_addr")


def ticket_redemption(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enforce single-use tickets: record first uses in the ledger and flag later uses as replays.

    Outcomes match a single run over the full log, regardless of batching or arrival order: a
    late-arriving earlier use becomes the accepted one, and a purged ticket remains redeemed. Each
    run looks up only the tickets referenced by its new attempts.
    """
    store = Store(spark, output_dir)
    redemptions = RedemptionStore(store)
    with new_rows(store, "ticket_redemption", input_dir, "ticket_attempts") as attempts:
        tenants = read_table(spark, input_dir, "tenants")
        redemptions.redeem(
            tickets.audit_tickets(redemptions.outcomes.unseen(attempts), tenants)
        )
    return redemptions.outcomes.read().drop("ts")


def ticket_ledger_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Record new redemptions in the ledger, then purge entries older than seven days.

    The ledger is partitioned by day, and only the partition at the retention cutoff is rewritten.
    Expired partition directories are marked as superseded, for the storage owner to delete.
    """
    store = Store(spark, output_dir)
    ticket_redemption(spark, input_dir, store.path)
    ledger = RedemptionStore(store).ledger
    return ledger.expire(as_of - LEDGER_RETENTION).read().select(*LEDGER_COLUMNS)


def latest_tickets(spark: SparkSession, input_dir: str, limit: int = 20) -> DataFrame:
    """Return the latest ticket ledger entries for each tenant.

    They show an administrator who signed in recently, as which user and from which address.
    """
    ledger = tickets.spent_tickets(_read_audited_attempts(spark, input_dir))
    return tickets.latest_tickets(ledger, limit).select(
        "tenant_id",
        "list_rank",
        "jti",
        "user_id",
        "operator",
        "remote_addr",
        "create_date",
    )


def signin_daily_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sign-in attempts by tenant, day and result.

    A spike in one rejection reason suggests a misconfigured secret, clock skew or an attack.
    """
    return signins.daily_summary(_read_redeemed_attempts(spark, input_dir))


def operator_access_trail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise sign-ins and subsequent replays per support operator and account.

    ``foreign_replays`` counts replays from a different address than the original sign-in, which
    suggests a leaked link.
    """
    return signins.access_audit_trail(_read_redeemed_attempts(spark, input_dir))


def signin_failure_bursts(
    spark: SparkSession, input_dir: str, max_gap_s: int = 300, min_attempts: int = 5
) -> DataFrame:
    """Detect bursts of rejected tickets from the same address, across all tenants.

    A burst spanning many tenants or rejection reasons indicates probing rather than one user
    retrying an invalid link.
    """
    return signins.detect_failure_bursts(
        _read_audited_attempts(spark, input_dir), max_gap_s, min_attempts
    )


def _read_audited_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    return tickets.audit_tickets(
        *read_tables(spark, input_dir, "ticket_attempts", "tenants")
    )


def _read_redeemed_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    audited_attempts = materialize(_read_audited_attempts(spark, input_dir))
    return tickets.detect_ticket_replays(
        audited_attempts, tickets.spent_tickets(audited_attempts)
    )
