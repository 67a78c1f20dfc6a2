"""Tests for sign-in tickets. Accounts and tokens are synthetic; invalid ones are intentional."""

import json
import random
from datetime import timedelta

import pytest

from fieldlake.operators.tickets import deduplicate_uses_with_ttl, audit_tickets
from fieldlake.plans import tickets, tickets_sql
from fieldlake.sources.tables import Store
from tests.awkward import ACCOUNTS
from tests.helpers import (
    START,
    assert_matches_sql,
    at,
    encode_base64url,
    make_claims,
    make_df,
    append_input_file,
    collect_rows,
    stopping_before,
    token_of,
    make_ticket_attempt,
    write_inputs,
)

NOW = int(START.timestamp())
TENANTS = [{"accounts": ACCOUNTS}, {"tenant_id": "closed", "ticket_secret": ""}]


def test_audit_reports_every_rejection_reason(spark):
    valid = token_of(make_claims())
    payload = json.dumps(make_claims()).encode()
    bad_payloads = [b"", b"[1]", b"\xff", payload[:-1], payload[:-1] + b',"uid":2}']
    bad_payloads += [
        payload + suffix for suffix in (b"]", b"}", b",1", b',"a":1', payload, b" x")
    ]
    tokens = {
        "no token": [None, ""],
        "malformed token": ["v1.a", "v2" + valid[2:], valid + "."],
        "undecodable signature": [
            valid + "\n",
            valid + "AA",
            valid + "=A",
            valid[:-1] + "+",
        ],
        "bad signature": [
            "v1..",
            token_of(make_claims(exp=0), "another made-up secret"),
        ],
        "undecodable payload": [token_of("A"), *map(token_of, bad_payloads)],
        "valid": [
            valid + "===",
            token_of(b"\n" + payload + b" "),
            token_of(encode_base64url(payload) + "=="),
        ],
    }
    claim_overrides = {
        "database mismatch": [("db", "Main"), ("db", None)],
        "no expiry": [("exp", str(NOW)), ("exp", float(NOW)), ("exp", 2**63)],
        "expired": [("exp", NOW - 1), ("exp", True), ("exp", -(2**63))],
        "expiry too far out": [("exp", NOW + 121), ("exp", 2**63 - 1)],
        "no jti": [("jti", ""), ("jti", 5)],
        "no uid": [("uid", 0), ("uid", "2"), ("uid", 2.0), ("uid", False)],
        "superuser refused": [("uid", 1), ("uid", True)],
        "unknown user": [("uid", 99)],
        "inactive user": [("uid", 4)],
        "non-internal user refused": [("uid", 5)],
        "login/uid mismatch": [("login", "U2"), ("uid", 6)],
        "valid": [("exp", NOW), ("exp", NOW + 120)],
    }
    cases = [({"tenant_id": "closed", "token": valid}, "connect secret not configured")]
    cases += [
        ({"token": token}, verdict) for verdict in tokens for token in tokens[verdict]
    ]
    cases += [
        ({"token": token_of(make_claims(**{claim: value}))}, verdict)
        for verdict in claim_overrides
        for claim, value in claim_overrides[verdict]
    ]
    attempts = [dict(attempt, attempt_id=n) for n, (attempt, _) in enumerate(cases)]
    attempts_df = make_df(spark, "ticket_attempts", *attempts)
    tenants_df = make_df(spark, "tenants", *TENANTS)
    audited_df = audit_tickets(attempts_df, tenants_df)
    assert collect_rows(audited_df, "attempt_id", "verdict") == list(
        enumerate(v for _, v in cases)
    )
    assert len({verdict for _, verdict in cases}) == 18


def test_late_arriving_earlier_attempt_supersedes_accepted_attempt(spark, tmp_path):
    initial = [
        make_ticket_attempt(1, uid=99),
        make_ticket_attempt(3, at(seconds=1)),
        make_ticket_attempt(3, at(seconds=1)),
        make_ticket_attempt(2, at(seconds=2)),
    ]
    updated = [
        *initial,
        make_ticket_attempt(4, at(seconds=-5)),
        make_ticket_attempt(5, jti="b"),
    ]
    for run_name, attempts in (("first", initial), ("later", updated)):
        inputs = write_inputs(
            tmp_path / run_name, tenants=TENANTS, ticket_attempts=attempts
        )
        outcomes_df = tickets.ticket_redemption(spark, inputs, tmp_path / "out")
    assert collect_rows(
        outcomes_df, "attempt_id", "outcome", "accepted_attempt_id"
    ) == [
        (1, "rejected", None),
        (2, "replay", 4),
        (3, "replay", 4),
        (4, "accepted", 4),
        (5, "accepted", 5),
    ]
    ledger_df = Store(spark, tmp_path / "out").table("ticket_ledger").read()
    assert collect_rows(ledger_df, "jti", "create_date") == [
        ("a", at(seconds=-5)),
        ("b", START),
    ]


def test_replay_is_detected_after_ledger_entry_is_purged(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = Store(spark, tmp_path / "out")
    inputs = write_inputs(
        input_dir, tenants=TENANTS, ticket_attempts=[make_ticket_attempt(1)]
    )
    assert tickets.ticket_ledger_retention(
        spark, inputs, store.path, at(days=8)
    ).isEmpty()
    assert store.table("ticket_ledger").folders() == []
    assert len(store.table("ticket_ledger").superseded()) == 1

    append_input_file(
        input_dir,
        "ticket_attempts",
        [
            make_ticket_attempt(2, at(days=9)),
            make_ticket_attempt(3, at(days=9), jti="b"),
        ],
    )
    ledger_df = tickets.ticket_ledger_retention(spark, inputs, store.path, at(days=9))
    assert collect_rows(ledger_df, "jti") == [("b",)]
    outcomes_df = tickets.ticket_redemption(spark, inputs, store.path)
    actual = collect_rows(outcomes_df, "attempt_id", "outcome")
    assert actual == [(1, "accepted"), (2, "replay"), (3, "accepted")]


def test_out_of_order_batches_with_purges_match_full_run(
    spark, awkward_tables, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    inputs = write_inputs(input_dir, tenants=awkward_tables["tenants"])
    for batch in range(3):
        append_input_file(
            input_dir, "ticket_attempts", awkward_tables["ticket_attempts"][batch::3]
        )
        ledger_df = tickets.ticket_ledger_retention(spark, inputs, output_dir)
    assert_matches_sql(ledger_df, inputs, tickets_sql.TICKET_LEDGER_RETENTION)
    outcomes_df = tickets.ticket_redemption(spark, inputs, output_dir)
    assert_matches_sql(outcomes_df, inputs, tickets_sql.TICKET_REDEMPTION)


@pytest.mark.parametrize(
    "unwritten_table", ["spent_tickets", "ticket_ledger", "ticket_redemption"]
)
def test_rerun_completes_interrupted_update_of_accepted_attempt(
    spark, tmp_path, unwritten_table
):
    input_dir = tmp_path / "in"
    store = Store(spark, tmp_path / "out")
    inputs = write_inputs(
        input_dir,
        tenants=TENANTS,
        ticket_attempts=[make_ticket_attempt(1), make_ticket_attempt(2, at(days=30))],
    )
    tickets.ticket_redemption(spark, inputs, store.path)
    append_input_file(
        input_dir,
        "ticket_attempts",
        [make_ticket_attempt(3, at(days=-10)), make_ticket_attempt(4, jti="b")],
    )
    with stopping_before(unwritten_table):
        tickets.ticket_redemption(spark, inputs, store.path)

    append_input_file(
        input_dir, "ticket_attempts", [make_ticket_attempt(5, at(days=-20))]
    )
    outcomes_df = tickets.ticket_redemption(spark, inputs, store.path)
    accepted_ids = dict(collect_rows(outcomes_df, "attempt_id", "accepted_attempt_id"))
    assert accepted_ids == {1: 5, 2: 5, 3: 5, 4: 4, 5: 5} and outcomes_df.count() == 5
    ledger_rows = collect_rows(
        store.table("ticket_ledger").read(), "jti", "user_id", "create_date"
    )
    assert ledger_rows == [("a", 2, at(days=-20)), ("b", 2, START)]


def test_repeated_purges_retain_entry_exactly_one_week_old(spark, tmp_path):
    attempts = [
        make_ticket_attempt(1, jti="kept"),
        make_ticket_attempt(2, at(seconds=-1)),
        make_ticket_attempt(3, at(days=1)),
    ]
    inputs = write_inputs(tmp_path / "in", tenants=TENANTS, ticket_attempts=attempts)
    for _ in range(2):
        ledger_df = tickets.ticket_ledger_retention(
            spark, inputs, tmp_path / "out", at(days=7)
        )
        assert collect_rows(ledger_df, "jti", "operator") == [("kept", "unknown")]


def test_deduplication_accepts_each_ticket_once_per_ttl(spark):
    rng = random.Random(1)
    times = {
        "steady": [n // 2 for n in range(-2_000, 6_000)],
        "bursts": [rng.randrange(20) * 250 + rng.randrange(30) for _ in range(6_000)],
        "rare": [0, 600, 601, 1_201, 9_000],
    }
    uses = sorted(
        ("t", jti, micros, n) for jti in times for n, micros in enumerate(times[jti])
    )
    expected = []
    for current in uses:
        if (
            not expected
            or expected[-1][1] != current[1]
            or current[2] > expected[-1][2] + 600
        ):
            expected.append(current)
    uses_df = spark.createDataFrame(uses, ["tenant_id", "jti", "micros", "attempt_id"])
    assert (
        collect_rows(deduplicate_uses_with_ttl(uses_df, timedelta(microseconds=600)))
        == expected
    )


def test_gap_over_five_minutes_ends_failure_burst(spark, tmp_path):
    seconds = [0, 0, 299, 599, 899, 1199.5, 1200, 1201, 1202]
    attempts = [
        make_ticket_attempt(n, at(seconds=s), "192.0.2.1", uid=n % 2)
        for n, s in enumerate(seconds)
    ]
    attempts.append(make_ticket_attempt(99, at(seconds=1000), "192.0.2.1"))
    inputs = write_inputs(tmp_path, tenants=TENANTS, ticket_attempts=attempts)
    bursts_df = tickets.signin_failure_bursts(spark, inputs)
    assert collect_rows(bursts_df) == [("192.0.2.1", START, at(seconds=899), 5, 1, 2)]
