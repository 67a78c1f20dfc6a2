"""Tests for notifications, changesets, signatures, publishing and dispatch."""

import json
from decimal import Decimal

from fieldlake.operators import notifications
from fieldlake.operators.feed import diff_snapshots, filter_enabled_changes
from fieldlake.operators.webhooks import audit_deliveries
from fieldlake.plans import outbox, retail, webhooks
from fieldlake.plans.notifications import payment_invoice_refs
from fieldlake.sources.tables import Store
from tests.helpers import (
    START,
    at,
    make_df,
    collect_rows,
    compute_signature,
    write_inputs,
)


def add_sequence_numbers(*changes):
    return [
        {"seq": seq, "record_id": 1, **change} for seq, change in enumerate(changes, 1)
    ]


def make_change_feed(spark, *changes, **tenant_fields):
    changes_df = make_df(spark, "record_changes", *add_sequence_numbers(*changes))
    return filter_enabled_changes(changes_df, make_df(spark, "tenants", tenant_fields))


def make_leave_decision(state, **values):
    leave = dict(
        model="hr.leave", record_id=42, employee_id=7, leave_type="Paid Time Off"
    )
    return {**leave, "written_fields": ["state"], "state": state, **values}


def test_duplicate_leave_decision_is_built_but_not_published(spark, tmp_path):
    changes = add_sequence_numbers(
        make_leave_decision("validate"),
        make_leave_decision("refuse"),
        make_leave_decision("validate"),
    )
    input_dir = write_inputs(tmp_path, tenants=[{}], record_changes=changes)
    assert outbox.outbox_build(spark, input_dir).count() == 3

    published = collect_rows(
        outbox.outbox_publish(spark, input_dir), "seq", "body", "signature"
    )
    assert [seq for seq, *_ in published] == [1, 2]
    _, body, signature = published[0]
    assert signature == compute_signature(body)
    assert body == (
        '{"tenant_id":"t1","employee_id":"7","category":"hr_leave","msg_key":"hr_leave.approved",'
        '"args":{"type":"Paid Time Off"},"data":{"route":"/notifications/leave/42"},'
        '"dedupe_key":"hr_leave:42:validate"}'
    )


def test_integration_user_filtering_varies_by_notification_rule(spark):
    edits = [
        make_leave_decision("refuse", actor_uid=2),
        dict(model="hr.employee", written_fields=["work_email", "job_id"], actor_uid=2),
        dict(
            model="hr.attendance",
            written_fields=["check_out"],
            employee_id=7,
            actor_uid=2,
        ),
    ]
    msg_keys = [
        "hr_leave.refused",
        "back_office.assignment_changed",
        "back_office.attendance_edited",
    ]
    for integration_uid, expected in (
        (2, msg_keys[:1]),
        (None, msg_keys[:2]),
        (3, msg_keys),
    ):
        changes = make_change_feed(spark, *edits, integration_uid=integration_uid)
        events = notifications.hr_notifications(changes)
        assert [key for _, key in collect_rows(events, "seq", "msg_key")] == expected


def test_payment_payloads_fall_back_on_empty_strings_and_round_trip(spark, tmp_path):
    name = 'Café "É"\n\\\x1f𝒵'
    payment = dict(
        kind="payment", payment_type="inbound", partner_type="customer", partner_id=5
    )
    payment["journal_name"] = ""
    posting = dict(model="account.payment", op="post")
    invoices = [
        dict(kind="invoice", doc_id=n, name=t)
        for n, t in enumerate(["", None, "B", "A"])
    ]
    input_dir = write_inputs(
        tmp_path,
        tenants=[{}],
        partners=[dict(partner_id=5, name=name)],
        trade_documents=[
            *invoices,
            dict(
                payment,
                doc_id=1,
                invoice_ids=[0, 1],
                memo="",
                ref="REF",
                amount=Decimal("1e7"),
            ),
            dict(payment, doc_id=2, invoice_ids=[2, 0, 3, 2], method_line_name="Till"),
        ],
        record_changes=add_sequence_numbers(posting, dict(posting, record_id=2)),
    )
    events = collect_rows(outbox.outbox_build(spark, input_dir), "seq", "body")
    first, second = (json.loads(body) for _, body in events)
    assert list(first.items()) == [
        ("event", "payment.received"),
        ("partner_id", 5),
        ("customer_name", name),
        ("amount", 10_000_000),
        ("currency", ""),
        ("method", ""),
        ("invoice_ref", "REF"),
        ("payment_date", ""),
        ("dedupe_key", "payment.received:1"),
        ("tenant_id", "t1"),
    ]
    assert (second["invoice_ref"], second["method"], second["amount"]) == (
        "B, A",
        "Till",
        0,
    )


def test_payment_invoice_names_default_to_empty_string(spark, tmp_path):
    invoice_id_lists = [None, [], [9], [1], [2, 1, 2]]
    documents = [
        dict(kind="payment", doc_id=n, invoice_ids=ids)
        for n, ids in enumerate(invoice_id_lists)
    ]
    documents += [
        dict(kind="invoice", doc_id=1, name=""),
        dict(kind="invoice", doc_id=2, name="B"),
    ]
    result_df = payment_invoice_refs(
        spark, write_inputs(tmp_path, trade_documents=documents)
    )
    assert collect_rows(result_df, "doc_id", "invoice_names") == list(
        enumerate(["", "", "", "", "B"])
    )


def test_late_stock_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    lookups = {
        "stock_locations": [dict(location_id=1, usage="internal", warehouse_id=1)],
        "product_variants": [dict(product_id=1, template_id=1)],
    }
    row = dict(model="stock.quant", location_id=1, product_id=1, quantity=Decimal(4))
    newer = [dict(row, seq=8, record_id=1), dict(row, seq=9, record_id=2, op="unlink")]
    older = [dict(row, seq=n, record_id=n, quantity=Decimal(100)) for n in (1, 2)]
    for batch_name, changes in (("first", newer), ("late", older + newer)):
        input_dir = write_inputs(
            tmp_path / batch_name, record_changes=changes, **lookups
        )
        totals = retail.stock_on_hand_merge(spark, input_dir, tmp_path / "out")
        assert collect_rows(totals, "stock_rows", "on_hand", "last_seq") == [(1, 4, 8)]


def test_outbox_publish_skips_already_published_events(spark, tmp_path):
    tax_change = dict(model="account.tax")
    first_batch = add_sequence_numbers(make_leave_decision("validate"), tax_change)
    second_batch = add_sequence_numbers(
        *first_batch,
        make_leave_decision("validate"),
        make_leave_decision("refuse"),
        dict(tax_change, txn_id=2),
    )[1:]
    for day, changes in enumerate((first_batch, second_batch)):
        input_dir = write_inputs(
            tmp_path / str(day), tenants=[{}], record_changes=changes
        )
        published_df = outbox.outbox_publish(
            spark, input_dir, tmp_path / "out", at(days=day)
        )
    first_ts = START.timestamp()
    second_ts = at(days=1).timestamp()
    assert collect_rows(published_df, "seq", "signed_at") == [
        (1, first_ts),
        (2, first_ts),
        (4, second_ts),
        (5, second_ts),
    ]


def delivery(number, age_s=0, body="{}", received_at=START, **values):
    signed_at = int(received_at.timestamp()) - age_s
    request = dict(body=body, signature=compute_signature(body), signed_at=signed_at)
    return {"delivery_id": number, "received_at": received_at, **request, **values}


def test_delivery_verdicts(spark):
    cases = [
        ({"age_s": 300}, "accepted"),
        ({"age_s": -9, "body": ""}, "accepted"),
        ({"age_s": 301}, "stale"),
        ({"signed_at": -(2**63)}, "stale"),
        ({"signed_at": None}, "no_timestamp"),
        ({"age_s": 301, "signature": compute_signature("{}").upper()}, "bad_signature"),
        ({"tenant_id": None}, "no_secret"),
    ]
    deliveries = make_df(
        spark, "webhook_deliveries", *(delivery(n, **c[0]) for n, c in enumerate(cases))
    )
    actual = collect_rows(
        audit_deliveries(deliveries, make_df(spark, "tenants", {})),
        "delivery_id",
        "verdict",
    )
    assert [verdict for _, verdict in actual] == [verdict for _, verdict in cases]


def test_refused_and_unusable_deliveries_are_quarantined_with_their_bodies(
    spark, tmp_path
):
    event = '{"tenant_id":"t1","dedupe_key":"k"}'
    deliveries = [
        delivery(1, 301, event),
        delivery(2, 0, event),
        delivery(3, 0, event),
        delivery(4),
    ]
    input_dir = write_inputs(
        tmp_path / "in", tenants=[{}], webhook_deliveries=deliveries
    )
    store = Store(spark, tmp_path / "out")
    webhooks.webhook_delivery_audit(spark, input_dir, store.path)
    for _ in range(2):
        inbox = webhooks.webhook_inbox(spark, input_dir, store.path)
        assert collect_rows(inbox, "delivery_id", "copies") == [(2, 2)]
    refused_df, unusable_df = (
        store.table(f"{reason}_deliveries").read() for reason in ("refused", "unusable")
    )
    assert collect_rows(refused_df, "verdict", "body") == [("stale", event)]
    assert collect_rows(unusable_df, "delivery_id", "body") == [(4, "{}")]


def test_duplicate_body_with_new_timestamp_is_flagged_as_suspected_replay(
    spark, tmp_path
):
    keyed_body = '{"msg_key":"hello","dedupe_key":"k"}'
    keyless_body = '{"event":"stock.changed"}'
    arrivals = [("retried", 0), ("retried", 300), (keyed_body, 0), (keyed_body, 301)]
    arrivals += [(keyless_body, 0), (keyless_body, 900)]
    deliveries = [
        delivery(n, 0, body, at(seconds=s)) for n, (body, s) in enumerate(arrivals)
    ]
    input_dir = write_inputs(tmp_path, tenants=[{}], webhook_deliveries=deliveries)
    suspects = webhooks.webhook_replay_suspects(spark, input_dir)
    assert collect_rows(suspects) == [
        ("t1", "hello", True, 2, 2, START, at(seconds=301)),
        ("t1", "stock.changed", False, 4, 2, START, at(seconds=900)),
    ]


def test_diff_snapshots_detects_inserts_updates_and_deletes(spark):
    schema = "id int, name string, size double"
    nan = float("nan")
    old_df = spark.createDataFrame(
        [(1, "a", nan), (2, "b", 1.0), (3, "c", 1.0)], schema
    )
    new_df = spark.createDataFrame(
        [(1, "a", nan), (2, None, 2.0), (4, None, 3.0)], schema
    )
    assert collect_rows(diff_snapshots(old_df, new_df, ["id"], ["size", "name"])) == [
        (2, "write", ["name", "size"], 2.0, None),
        (3, "unlink", [], 1.0, "c"),
        (4, "create", ["size"], 3.0, None),
    ]
