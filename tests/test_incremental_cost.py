"""Test that incremental runs scan only data relevant to new rows, with default Parquet settings."""

from pathlib import Path

import pytest
from fieldlake.plans import outbox, tickets, visits
from fieldlake.sources.clustering import PAGE_ROWS
from fieldlake.sources.tables import Store, Table
from tests.awkward import ACCOUNTS
from tests.helpers import (
    at,
    append_input_file,
    collect_rows,
    rows_read,
    make_ticket_attempt,
    write_inputs,
)

ROWS_PER_WEEK = 300
SHOP = {"latitude": 25.2, "longitude": 55.3}
SHOP_POSITION = {f"partner_{axis}": degrees for axis, degrees in SHOP.items()}
# The tenants' ID ranges are far apart so that a single range filter cannot prune the scan.
FIRST_IDS = {"t1": 0, "t2": 10**6}
SETTINGS = {
    "tenants": [dict(tenant_id=tenant, accounts=ACCOUNTS) for tenant in FIRST_IDS],
    "stock_locations": [
        dict(tenant_id=tenant, location_id=1, usage="internal", warehouse_id=1)
        for tenant in FIRST_IDS
    ],
}
CHANGES = (
    dict(model="account.tax"),
    dict(model="hr.leave", employee_id=7, written_fields=["state"], state="refuse"),
    dict(model="account.payment", op="post"),
    dict(model="stock.quant", location_id=1),
    dict(model="field.visit", **SHOP),
)


def make_records_with_id(n, timestamp):
    """Build rows for each incrementally loaded table, all with the same ID."""
    payment = dict(
        kind="payment", payment_type="inbound", partner_type="customer", invoice_ids=[n]
    )
    ids = dict(seq=n, txn_id=n, record_id=n, product_id=n, partner_id=n)
    return {
        "record_changes": [dict(CHANGES[n % len(CHANGES)], commit_ts=timestamp, **ids)],
        "trade_documents": [
            dict(payment, doc_id=n, partner_id=n),
            dict(kind="invoice", doc_id=n, name=f"INV/{n}"),
        ],
        "partners": [dict(partner_id=n, name="shop", **SHOP_POSITION)],
        "product_variants": [dict(product_id=n, template_id=n)],
        "change_receipts": [dict(seq=n, received_at=timestamp)],
        "punches": [dict(punch_id=n, employee_id=n % 50, ts=timestamp)],
        "visits": [dict(visit_id=n, partner_id=n, received_at=timestamp)],
        "ticket_attempts": [make_ticket_attempt(n, timestamp, jti=f"ticket {n}")],
    }


def generate_weekly_rows(weeks, rows_per_week=ROWS_PER_WEEK):
    tables = {}
    for week in weeks:
        for tenant, base in FIRST_IDS.items():
            for n in range(
                base + week * ROWS_PER_WEEK, base + week * ROWS_PER_WEEK + rows_per_week
            ):
                for table, rows in make_records_with_id(n, at(weeks=week)).items():
                    tables.setdefault(table, []).extend(
                        dict(r, tenant_id=tenant) for r in rows
                    )
    return tables


def count_second_run_rows_read(spark, base_dir, job, history, new_batch):
    inputs = write_inputs(base_dir / "in", **SETTINGS, **history)
    job(spark, inputs, base_dir / "out")
    for table, rows in new_batch.items():
        append_input_file(base_dir / "in", table, rows)
    return rows_read(spark, lambda: job(spark, inputs, base_dir / "out"))


@pytest.fixture(scope="module")
def histories():
    return {weeks: generate_weekly_rows(range(weeks)) for weeks in (3, 30)}


def test_customer_location_update_scans_one_bucket_once(
    spark, tmp_path, histories, monkeypatch
):
    inputs = write_inputs(tmp_path / "in", **histories[30])
    visits.visit_geofence_refresh(spark, inputs, tmp_path / "out")
    update = dict(
        seq=10**7, model="res.partner", record_id=4, latitude=26.0, longitude=55.3
    )
    append_input_file(tmp_path / "in", "record_changes", [update])
    original_merge, input_files = Table.merge, []

    def spy_merge(table, df, *args):
        input_files.extend(
            Path(file) for file in df.inputFiles() if "visit_geofence_scoring" in file
        )
        return original_merge(table, df, *args)

    monkeypatch.setattr(Table, "merge", spy_merge)
    rows_scanned = rows_read(
        spark, lambda: visits.visit_geofence_refresh(spark, inputs, tmp_path / "out")
    )
    assert (
        len({file.parent.name for file in input_files}) == 1
        and rows_scanned <= 8 * PAGE_ROWS
    )
    written_df = visits.get_score_table(Store(spark, tmp_path / "out")).last_written()
    assert collect_rows(written_df, "visit_id", "within_geofence") == [(4, False)]


def test_late_arriving_first_attempt_scans_only_attempts_for_same_ticket(
    spark, tmp_path
):
    replays = [make_ticket_attempt(-n, at(hours=n), jti="ticket 5") for n in (2, 3)]
    history = [
        *(
            make_ticket_attempt(n, at(seconds=n), jti=f"ticket {n}")
            for n in range(20_000)
        ),
        *replays,
    ]
    batches = [
        {"ticket_attempts": rows}
        for rows in (history, [make_ticket_attempt(-1, at(hours=-1), jti="ticket 5")])
    ]
    rows_scanned = count_second_run_rows_read(
        spark, tmp_path, tickets.ticket_redemption, *batches
    )
    assert rows_scanned <= 8 * PAGE_ROWS
    outcomes_df = Store(spark, tmp_path / "out").table("ticket_redemption").read()
    columns = ("attempt_id", "outcome", "accepted_attempt_id")
    updated_rows = collect_rows(
        outcomes_df.filter("jti = 'ticket 5' AND attempt_id != -1"), *columns
    )
    assert updated_rows == [(-3, "replay", -1), (-2, "replay", -1), (5, "replay", -1)]


def test_dispatch_scans_only_newly_published_events(spark, tmp_path, histories):
    def publish_and_dispatch(*job_args):
        outbox.outbox_publish(*job_args)
        return rows_read(
            spark, lambda: outbox.outbox_dispatch(*job_args, lambda **request: None)
        )

    inputs = write_inputs(tmp_path / "in", **SETTINGS, **histories[30])
    initial_rows_scanned = publish_and_dispatch(spark, inputs, tmp_path / "out")
    append_input_file(
        tmp_path / "in",
        "record_changes",
        generate_weekly_rows([30], 20)["record_changes"],
    )
    assert (
        publish_and_dispatch(spark, inputs, tmp_path / "out")
        < initial_rows_scanned / 10
    )
