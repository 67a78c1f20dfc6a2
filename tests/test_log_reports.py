"""Test sign-in and request log reports against hand-calculated expected values.

All tickets, IP addresses and requests are synthetic test data.
"""

import json
from datetime import date

import pytest

from fieldlake.plans import tickets, webhooks
from tests.awkward import ACCOUNTS
from tests.helpers import (
    START,
    at,
    collect_rows,
    compute_signature,
    make_ticket_attempt,
    write_inputs,
)

HOME, AWAY = "192.0.2.1", "192.0.2.2"


@pytest.fixture(scope="module")
def signins(spark, tmp_path_factory):
    attempts = [
        make_ticket_attempt(2, START, AWAY, op="eve"),
        *[make_ticket_attempt(1, START, HOME, op="ann")] * 2,
        make_ticket_attempt(3, at(hours=1)),
        make_ticket_attempt(4, START, HOME, jti="B", op="ann"),
        make_ticket_attempt(5, at(hours=16), jti="c"),
        make_ticket_attempt(6, START, AWAY, jti="d", uid=99),
    ]
    input_dir = tmp_path_factory.mktemp("signins")
    inputs = write_inputs(
        input_dir, tenants=[{"accounts": ACCOUNTS}], ticket_attempts=attempts
    )
    return lambda job, **options: collect_rows(
        job(spark, inputs, **options).drop("tenant_id")
    )


def request(delivery_id, body, hours=0, **overrides):
    payload = json.dumps({"tenant_id": "t1", **body})
    received_at = at(hours=hours)
    signed_fields = dict(
        body=payload,
        signature=compute_signature(payload),
        signed_at=int(received_at.timestamp()),
    )
    return (
        dict(delivery_id=delivery_id, received_at=received_at)
        | signed_fields
        | overrides
    )


def test_latest_tickets_break_ties_by_code_point(signins):
    assert signins(tickets.latest_tickets, limit=2) == [
        (1, "c", 2, "unknown", None, at(hours=16)),
        (2, "B", 2, "ann", HOME, START),
    ]


def test_daily_summary_computes_outcome_share_per_utc_day(signins):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    assert signins(tickets.signin_daily_summary) == [
        (monday, "accepted", 2, 1, 0.4),
        (monday, "replay", 2, 1, 0.4),
        (monday, "unknown user", 1, 1, 0.2),
        (tuesday, "accepted", 1, 0, 1.0),
    ]


def test_replays_are_attributed_to_accepted_operator_and_foreign_only_if_known_ips_differ(
    signins,
):
    assert signins(tickets.operator_access_trail) == [
        ("ann", 2, 2, 1, START, START, 2, 1),
        ("unknown", 2, 1, 0, at(hours=16), at(hours=16), 0, 0),
    ]


def test_dirty_records_include_only_integer_ids_from_accepted_payloads(spark, tmp_path):
    catalog = {
        "event": "catalog.changed",
        "models": {"account.tax": [1, 1, "2", 3.5], "x": 4},
    }
    log = [
        request(1, catalog),
        request(2, catalog, hours=3),
        request(3, catalog, hours=5, signature="forged"),
        request(4, catalog | {"tenant_id": "other"}, hours=6),
        request(5, catalog | {"event": "stock.changed", "warehouses": {"7": [9]}}),
    ]
    inputs = write_inputs(tmp_path, tenants=[{}], webhook_deliveries=log)
    assert collect_rows(
        webhooks.webhook_dirty_records(spark, inputs).drop("tenant_id")
    ) == [
        ("catalog.changed", "account.tax", 1, 2, START, at(hours=3)),
        ("stock.changed", "7", 9, 1, START, START),
    ]


def test_outbox_reconciliation_reports_each_status(spark, tmp_path):
    refusal = dict(
        model="hr.leave", written_fields=["state"], state="refuse", employee_id=7
    )
    changes = [
        dict(refusal, seq=seq, record_id=n) for seq, n in enumerate([1, 2, 3, 1], 1)
    ]
    payloads = [{"dedupe_key": f"hr_leave:{n}:refuse"} for n in range(5)]
    log = [
        request(1, payloads[1]),
        request(2, payloads[1], signed_at=0),
        request(3, payloads[2], signature=None),
        request(4, payloads[4]),
        request(5, {"dedupe_key": ""}),
    ]
    inputs = write_inputs(
        tmp_path, tenants=[{}], record_changes=changes, webhook_deliveries=log
    )
    assert collect_rows(
        webhooks.outbox_reconciliation(spark, inputs).drop("tenant_id")
    ) == [
        ("hr_leave:1:refuse", 1, 2, 1, "delivered"),
        ("hr_leave:2:refuse", 2, 1, 0, "refused"),
        ("hr_leave:3:refuse", 3, 0, 0, "missing"),
        ("hr_leave:4:refuse", None, 1, 1, "unexpected"),
    ]
