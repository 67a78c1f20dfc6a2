"""Jobs that build, publish and deliver outbound events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import outbox
from fieldlake.operators.changesets import (
    CHANGESET_KEY,
    all_touches,
    build_changesets,
    with_arrival_hour,
)
from fieldlake.operators.feed import split_at_timestamps
from fieldlake.operators.outbox import EVENT_KEY, OUTBOX_COLUMNS, Clock, Sender
from fieldlake.operators.publishing import Outbox, dispatch_log, dispatch_outbox
from fieldlake.operators.references import PaymentRecords, StockRecords
from fieldlake.plans.defaults import PREVIOUS_LOAD, RUN_TIME
from fieldlake.plans.notifications import read_enabled_changes, read_payment_details
from fieldlake.plans.retail import read_stock_lookups
from fieldlake.sources.intake import new_rows, up_to_date
from fieldlake.sources.readers import read_table, read_tables
from fieldlake.sources.scratch import materialize
from fieldlake.sources.tables import Store


def outbox_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build events of every kind with their JSON bodies from the change feed, duplicates included.

    This shows what the rules produce before anything is signed or stored.
    """
    changes = read_enabled_changes(spark, input_dir)
    notifications = outbox.notification_events(
        changes, read_payment_details(spark, input_dir)
    )
    changed_records = all_touches(changes, *read_stock_lookups(spark, input_dir))
    return outbox.build_outbox(notifications, build_changesets(changed_records))


def outbox_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    rescan: bool = False,
) -> DataFrame:
    """Append signed, deduplicated events from new change feed files to the outbox table.

    The first event for each dedupe key is kept. IDs that arrive after their transaction was
    published go into a supplementary event. Payments, invoices, customers, products and earlier
    events are all looked up by key, so the cost of a run scales with its new files.

    ``rescan`` reprocesses all files without creating duplicates; use it when payments, products or
    locations arrived later than the changes that reference them.
    """
    store = Store(spark, output_dir)
    tenants = read_table(spark, input_dir, "tenants")
    job = "outbox_publish"
    publisher = Outbox(store, job)
    payments = PaymentRecords(store, job, input_dir)
    stock = StockRecords(store, job, input_dir)
    with (
        new_rows(store, job, input_dir, "record_changes", rescan) as new_changes,
        up_to_date(*payments.copies, *stock.copies),
    ):
        changes = outbox.eventful_changes(new_changes, tenants)
        event_sources = partial(payments.notifications, changes), partial(
            stock.touches, changes
        )
        publisher.publish(tenants, *event_sources, run_time=run_time)
    return publisher.events.read().select(*OUTBOX_COLUMNS, "signature", "signed_at")


def changeset_supplements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ends: Sequence[datetime] = (PREVIOUS_LOAD,),
    rescan: bool = False,
) -> DataFrame:
    """Publish changesets by arrival hour, as if the job had run hourly.

    A transaction whose changes arrived across several hours gets an initial event and numbered
    supplements, which together list each ID exactly once. The hours are processed in batches split
    at ``run_ends``, so an interruption loses at most one batch of work.
    """
    store = Store(spark, output_dir)
    tenants, receipts = read_tables(spark, input_dir, "tenants", "change_receipts")
    publisher = Outbox(store, "changeset_supplements")
    with new_rows(
        store, "changeset_supplements", input_dir, "record_changes", rescan
    ) as new_changes:
        changes = outbox.eventful_changes(new_changes, tenants)
        changed_records = all_touches(changes, *read_stock_lookups(spark, input_dir))
        hourly_records = materialize(with_arrival_hour(changed_records, receipts))
        for batch in split_at_timestamps(hourly_records, "load_start", run_ends):
            publisher.publish(
                tenants, touches=lambda batch=batch: batch, loads=("load_start",)
            )
    return publisher.events.read().select(
        *CHANGESET_KEY,
        "supplement_no",
        "load_start",
        "seq",
        "pairs",
        "body",
        "signature",
    )


def outbox_dispatch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    send: Sender,
    source: str = "outbox_publish",
    clock: Clock | None = None,
) -> DataFrame:
    """Dispatch each new event stored in ``output_dir`` once via ``send`` and log the outcomes.

    ``source`` may name any job that stores signed events. A changeset repaired since it was sent
    is resent. With a ``clock``, events are timestamped at send time instead of publish time, so
    that a long dispatch does not make them stale.
    """
    store = Store(spark, output_dir)
    tenants = read_table(spark, input_dir, "tenants")
    log_table = dispatch_log(store, "outbox_dispatch")
    outcomes = dispatch_outbox(
        store.table(source), log_table, tenants, send, clock
    ).read()
    return outcomes.select(*EVENT_KEY, "url", "status", "error", "attempts")


def tenant_event_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each tenant's daily changes and the webhook calls that they trigger.

    Events are counted before deduplication, because the receiver has to handle them all.
    """
    feed, tenants, documents = read_tables(
        spark, input_dir, "record_changes", "tenants", "trade_documents"
    )
    changes = materialize(outbox.eventful_changes(feed, tenants))
    changed_records = all_touches(changes, *read_stock_lookups(spark, input_dir))
    return outbox.event_volume(
        feed, outbox.notification_keys(changes, documents), changed_records
    )


def get_expected_notification_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the keys of the notifications that the change feed should produce."""
    documents = read_table(spark, input_dir, "trade_documents")
    return outbox.notification_keys(read_enabled_changes(spark, input_dir), documents)
