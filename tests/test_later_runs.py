"""Test that incremental runs match a single full run without rescanning all history."""

import json
from uuid import uuid4

import pytest
from fieldlake.plans import ingest, ingest_sql, outbox, retail, retail_sql
from fieldlake.plans.visits import visit_geofence_refresh, visit_geofence_scoring
from fieldlake.plans.visits_sql import VISIT_GEOFENCE_REFRESH
from fieldlake.sources.tables import Store, Table
from tests.helpers import (
    assert_matches_sql,
    at,
    append_input_file,
    collect_rows,
    rows_read,
    stopping_before,
    write_inputs,
)

SHOP = {"latitude": 25.2, "longitude": 55.3}


class RecordingSender:
    """Fake sender that records each call to a file and can exit its process to simulate a crash."""

    def __init__(self, calls_dir):
        calls_dir.mkdir()
        self.folder = calls_dir

    def sender(self, stop_after=None):
        calls_dir = self.folder

        def send(**request):
            if stop_after and len(list(calls_dir.glob("*.json"))) >= stop_after:
                raise SystemExit("stopped on purpose")
            temp_file = calls_dir / uuid4().hex
            temp_file.write_text(json.dumps(request))
            temp_file.rename(temp_file.with_suffix(".json"))

        return send

    def calls(self):
        return [json.loads(path.read_text()) for path in self.folder.glob("*.json")]


def run_incrementally(spark, tables, base_dir, job, table, num_batches=3):
    inputs = write_inputs(base_dir / "in", **{**tables, table: []})
    for batch_idx in range(num_batches):
        append_input_file(base_dir / "in", table, tables[table][batch_idx::num_batches])
        result_df = job(spark, inputs, base_dir / "out")
    return inputs, result_df


def tax(seq, **values):
    return {"seq": seq, "model": "account.tax", "record_id": seq, **values}


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (ingest.visit_ingest, "visits", ingest_sql.VISIT_INGEST),
        (ingest.change_feed_ingest, "record_changes", ingest_sql.CHANGE_FEED_INGEST),
        (retail.catalog_changesets, "record_changes", retail_sql.CATALOG_CHANGESETS),
        (retail.stock_changesets, "record_changes", retail_sql.STOCK_CHANGESETS),
        (visit_geofence_refresh, "record_changes", VISIT_GEOFENCE_REFRESH),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_batches_match_full_run(
    spark, awkward_tables, tmp_path, job, table, statement
):
    inputs, result_df = run_incrementally(spark, awkward_tables, tmp_path, job, table)
    assert_matches_sql(result_df, inputs, statement)


def test_pending_pairs_are_published_and_dispatched_after_crash(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    recorder = RecordingSender(tmp_path / "calls")
    inputs = write_inputs(input_dir, tenants=[{}], record_changes=[tax(9)])
    original_write = Table._write
    outbox.changeset_supplements(spark, inputs, output_dir, [])

    def fail_before_event_write(table, *args, **kwargs):
        if table.path.endswith("changeset_supplements"):
            raise RuntimeError("stopped on purpose")
        return original_write(table, *args, **kwargs)

    append_input_file(
        input_dir,
        "record_changes",
        [tax(10), tax(2, record_id=9), tax(3, commit_ts=at(hours=5))],
    )
    append_input_file(
        input_dir,
        "change_receipts",
        [dict(seq=n, received_at=at(minutes=61)) for n in (2, 10)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", fail_before_event_write)
        outbox.changeset_supplements(spark, inputs, output_dir, [])
    events_df = outbox.changeset_supplements(spark, inputs, output_dir, [])
    assert collect_rows(events_df, "supplement_no", "load_start", "seq", "pairs") == [
        (0, at(), 9, 1),
        (1, at(hours=1), 10, 1),
        (2, at(hours=5), 3, 1),
    ]

    for _ in range(2):
        source = "changeset_supplements"
        outbox.outbox_dispatch(
            spark, inputs, output_dir, recorder.sender(), source, lambda: 77.9
        )
    sent = [
        (json.loads(call["body"])["models"], call["signed_at"])
        for call in recorder.calls()
    ]
    assert sorted(sent, key=str) == [({"account.tax": [n]}, 77) for n in (10, 3, 9)]


def test_rebuilt_changeset_is_redispatched(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    recorder = RecordingSender(tmp_path / "calls")
    inputs = write_inputs(input_dir, tenants=[{}])
    for changes in ([tax(1), tax(5, txn_id=2)], [tax(2), tax(5, txn_id=2)]):
        append_input_file(input_dir, "record_changes", changes)
        retail.catalog_changesets(spark, inputs, output_dir)
        outbox.outbox_dispatch(
            spark, inputs, output_dir, recorder.sender(), "catalog_changesets"
        )
    sent = sorted(
        json.loads(call["body"])["models"]["account.tax"] for call in recorder.calls()
    )
    assert sent == [[1], [1, 2], [5]]
    rebuilt_df = Store(spark, output_dir).table("catalog_changesets").last_written()
    assert collect_rows(rebuilt_df, "txn_id") == [(1,)]


def test_stale_update_is_ignored_and_newer_update_restores_deleted_visit(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    inputs = write_inputs(
        input_dir,
        visits=[
            dict(
                visit_id=1,
                partner_id=1,
                **{f"check_in_{k}": v for k, v in SHOP.items()},
            )
        ],
        partners=[dict(partner_id=1, **{f"partner_{k}": v for k, v in SHOP.items()})],
    )

    def refresh_with_change(**change):
        append_input_file(
            input_dir, "record_changes", [{"record_id": 1, **SHOP, **change}]
        )
        return collect_rows(
            visit_geofence_refresh(spark, inputs, output_dir), "within_geofence"
        )

    assert refresh_with_change(seq=9, model="res.partner", latitude=25.3) == [(False,)]
    assert refresh_with_change(seq=3, model="res.partner") == [(False,)]
    assert refresh_with_change(seq=11, model="field.visit", op="unlink") == []
    assert refresh_with_change(seq=12, model="field.visit", partner_id=1) == [(False,)]
    visit_geofence_scoring(spark, inputs, output_dir)
    assert refresh_with_change(seq=4, model="res.partner") == [(False,)]


def test_customer_reassignment_does_not_duplicate_visit_after_crash(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    inputs = write_inputs(input_dir, visits=[dict(visit_id=1, partner_id=1)])
    append_input_file(
        input_dir,
        "record_changes",
        [dict(seq=1, model="field.visit", record_id=1, partner_id=2)],
    )
    with stopping_before("geofence_record_states"):
        visit_geofence_refresh(spark, inputs, output_dir)
    assert collect_rows(
        visit_geofence_refresh(spark, inputs, output_dir), "partner_id"
    ) == [(2,)]

    append_input_file(
        input_dir,
        "record_changes",
        [dict(seq=2, model="field.visit", record_id=1, partner_id=3)],
    )
    with stopping_before("geofence_record_states"):
        visit_geofence_refresh(spark, inputs, output_dir)
    append_input_file(
        input_dir,
        "record_changes",
        [dict(seq=3, model="field.visit", record_id=1, partner_id=None)],
    )
    assert collect_rows(
        visit_geofence_refresh(spark, inputs, output_dir), "partner_id"
    ) == [(None,)]


def generate_rows_for_week(week):
    """Generate a week of rows for two tenants, with IDs too far apart to prune by a single range."""
    offsets = range(100 * week, 100 * week + 20)
    keys = [
        (tenant, base + n)
        for tenant, base in (("t1", 0), ("t2", 10**6))
        for n in offsets
    ]
    timestamp = at(weeks=week)
    leave = dict(
        model="hr.leave", employee_id=7, written_fields=["state"], state="refuse"
    )
    return {
        "record_changes": [
            tax(
                n,
                tenant_id=tenant,
                txn_id=n,
                commit_ts=timestamp,
                **(leave if n % 2 else {}),
            )
            for tenant, n in keys
        ],
        "punches": [
            dict(tenant_id=t, punch_id=n, employee_id=1, ts=timestamp) for t, n in keys
        ],
        "visits": [
            dict(tenant_id=t, visit_id=n, received_at=timestamp) for t, n in keys
        ],
    }
