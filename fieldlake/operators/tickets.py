"""Audit logged support sign-ins: signatures, claims, single use and retention.

Tokens have the form ``v1.<payload>.<signature>``. These operators only analyze logs; they do not
grant access.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import (
    prevent_inlining,
    first_non_empty,
    first_matching_label,
)
from fieldlake.functions.json_values import (
    json_integer,
    json_object,
    json_string,
    json_non_empty_string,
)
from fieldlake.functions.signing import decode_base64url, hmac_hex, hmac_key
from fieldlake.operators.sequences import deduplicate_by_key, top_per_key
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

# Supported token version, maximum remaining ticket lifetime, the account blocked from sign-in,
# and the retention period for redeemed tickets.
TOKEN_VERSION = "v1"
MAX_TICKET_LIFE_S = 120
SUPERUSER_ID = 1
LEDGER_RETENTION = timedelta(days=7)

ATTEMPT_KEY = ["tenant_id", "attempt_id"]
TICKET_KEY = ["tenant_id", "jti"]
LEDGER_COLUMNS = [*TICKET_KEY, "user_id", "operator", "remote_addr", "create_date"]

# Rejection reasons for correctly signed tickets; the first matching condition applies.
_CLAIM_REJECTIONS = {
    "database mismatch": "(claimed_db = db) IS NOT TRUE",
    "no expiry": "expiry IS NULL",
    "expired": "expiry < unix_seconds(ts)",
    "expiry too far out": f"expiry > unix_seconds(ts) + {MAX_TICKET_LIFE_S}",
    "no jti": "jti IS NULL",
    "no uid": "(uid > 0) IS NOT TRUE",
    "superuser refused": f"uid = {SUPERUSER_ID}",
    "unknown user": "account IS NULL",
    "inactive user": "account.active IS NOT TRUE",
    "non-internal user refused": "account.share",
    "login/uid mismatch": "(claimed_login = account.login) IS NOT TRUE",
}
_USES_PER_PERIOD = 200


def check_signatures(attempts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Verify each attempt's token signature and return the raw ``claims`` of verified tokens."""
    verdicts = _authenticate(attempts, tenants).selectExpr(
        *ATTEMPT_KEY,
        "coalesce(rejection, 'signed') AS verdict",
        "if(rejection IS NULL, payload, NULL) AS claims",
    )
    return deduplicate_by_key(verdicts, ATTEMPT_KEY)


def audit_tickets(attempts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return each attempt's ``verdict``, plus its ``uid``, ``jti`` and ``operator`` if valid.

    Deduplication runs last so that tokens are never shuffled.
    """
    claims = {
        "claimed_db": json_string("document", "db"),
        "expiry": json_integer("document", "exp"),
        "jti": json_non_empty_string("document", "jti"),
        "uid": json_integer("document", "uid"),
        "claimed_login": json_string("document", "login"),
        "operator": first_non_empty(json_string("document", "op"), default="unknown"),
    }
    valid_claim_exprs = [
        f"if(verdict = 'valid', {c}, NULL) AS {c}" for c in ("uid", "jti", "operator")
    ]
    audited_attempts = (
        _authenticate(attempts, tenants)
        .withColumns(claims)
        .join(tenant_accounts(tenants), ["tenant_id", "uid"], "left")
        .withColumn(
            "verdict",
            F.coalesce("rejection", first_matching_label(_CLAIM_REJECTIONS, "valid")),
        )
        .selectExpr(*ATTEMPT_KEY, "verdict", *valid_claim_exprs, "ts", "remote_addr")
    )
    return deduplicate_by_key(audited_attempts, ATTEMPT_KEY)


def tenant_accounts(tenants: DataFrame) -> DataFrame:
    """Return one ``account`` per tenant and ``uid``, keeping the first of any duplicates."""
    return (
        tenants.selectExpr("tenant_id", "posexplode(accounts) AS (place, account)")
        .groupBy("tenant_id", F.expr("account.user_id AS uid"))
        .agg(F.expr("min_by(account, place) AS account"))
    )


def spent_tickets(audited_attempts: DataFrame) -> DataFrame:
    """Build the ledger of each ticket's first valid use, including its ``attempt_id``."""
    first_use = "min(struct(ts AS create_date, attempt_id, uid AS user_id, operator, remote_addr))"
    return (
        audited_attempts.filter("verdict = 'valid'")
        .groupBy(*TICKET_KEY)
        .agg(F.expr(first_use).alias("first_use"))
        .select(*TICKET_KEY, "first_use.*")
        .select(*LEDGER_COLUMNS, "attempt_id")
    )


def detect_ticket_replays(audited_attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each attempt's ``outcome`` and ``reason``, and its ticket's ledger entry as ``spent``.

    The ledger must cover every valid attempt. ``audited_attempts`` is read several times.
    """
    ledger_entry = F.struct("attempt_id", "user_id", "operator", "remote_addr").alias(
        "spent"
    )
    valid_attempts = audited_attempts.filter("verdict = 'valid'")
    outcome_conditions = {
        "rejected": "verdict != 'valid'",
        "accepted": "attempt_id = spent.attempt_id",
    }
    return (
        salted_join(
            valid_attempts,
            ledger.select(*TICKET_KEY, ledger_entry),
            TICKET_KEY,
            ["attempt_id"],
            "left",
        )
        .unionByName(
            audited_attempts.filter("verdict != 'valid'"), allowMissingColumns=True
        )
        .withColumn("outcome", first_matching_label(outcome_conditions, "replay"))
        .withColumn("reason", F.expr("nullif(verdict, 'valid')"))
    )


def deduplicate_uses_with_ttl(
    uses: DataFrame, ttl: timedelta = LEDGER_RETENTION
) -> DataFrame:
    """Return the ticket uses that are accepted when ledger entries expire after ``ttl``.

    A use is a valid attempt: its ticket key, ``attempt_id`` and Unix timestamp in ``micros``.

    Each accepted use determines the next eligible one, so a ticket's uses must be scanned in order.
    A period of length ``ttl`` has at most one accepted use, and only its earliest uses are scanned.
    If a period is truncated and none of its scanned uses is accepted, the scan resumes in another
    iteration, with periods realigned to the last accepted use. Typical tickets need one iteration
    and hot tickets usually two.
    """
    ttl_micros = ttl // timedelta(microseconds=1)
    scan_results = []
    pending = uses.withColumn("origin", F.lit(0))
    while True:
        scan_results.append(materialize(_scan_ticket_uses(pending, ttl_micros)))
        incomplete = scan_results[-1].filter("stalled_in IS NOT NULL")
        if incomplete.isEmpty():
            combined = reduce(DataFrame.unionByName, scan_results)
            return combined.select(*TICKET_KEY, F.inline("accepted")).drop("period")
        next_origin_sql = (
            f"element_at(accepted, -1).micros + {ttl_micros + 1} AS origin"
        )
        origins = incomplete.selectExpr(*TICKET_KEY, next_origin_sql)
        pending = salted_join(uses, origins, TICKET_KEY, ["attempt_id"]).filter(
            "micros >= origin"
        )


def latest_tickets(ledger: DataFrame, limit: int) -> DataFrame:
    """Return each tenant's ``limit`` most recently redeemed tickets, ranked."""
    return top_per_key(ledger, ["tenant_id"], [F.desc("create_date"), "jti"], limit)


def _scan_ticket_uses(uses: DataFrame, ttl_micros: int) -> DataFrame:
    """Return confirmed ``accepted`` uses and the first unresolved period (``stalled_in``) per ticket."""
    period = F.expr(f"micros - pmod(micros - origin, {ttl_micros})")
    earliest_uses = top_per_key(
        uses.withColumn("period", period),
        [*TICKET_KEY, "period"],
        ["micros", "attempt_id"],
        _USES_PER_PERIOD,
    )
    accepted_uses_sql = f"""aggregate(uses, slice(uses, 1, 1), (accepted, use) -> if(
        use.micros > element_at(accepted, -1).micros + {ttl_micros},
        array_append(accepted, use), accepted
    ))"""
    confirmed_uses_sql = (
        "filter(accepted, use -> stalled_in IS NULL OR use.period < stalled_in)"
    )
    return (
        earliest_uses.groupBy(*TICKET_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(micros, attempt_id, period))) AS uses"
            ),
            F.expr(
                f"collect_list(if(list_rank = {_USES_PER_PERIOD}, period, NULL)) AS cut_short"
            ),
        )
        .withColumn("accepted", F.expr(accepted_uses_sql))
        .withColumn(
            "stalled_in", F.expr("array_min(array_except(cut_short, accepted.period))")
        )
        .selectExpr(*TICKET_KEY, f"{confirmed_uses_sql} AS accepted", "stalled_in")
    )


def _authenticate(attempts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``rejection`` (null for verified tokens), the raw ``payload`` and parsed ``document``."""
    signing_keys = tenants.select(
        "tenant_id", hmac_key("ticket_secret").alias("signing_key")
    )
    expected_signature = F.unhex(
        hmac_hex("signing_key", F.substring_index("token", ".", 2))
    )
    rejection_conditions = {
        "no token": "token IS NULL OR token = ''",
        "malformed token": f"size(pieces) != 3 OR get(pieces, 0) != '{TOKEN_VERSION}'",
        "connect secret not configured": "signing_key IS NULL",
        "undecodable signature": "offered IS NULL",
        "bad signature": F.col("offered") != expected_signature,
    }
    payload = decode_base64url(F.get("pieces", 1)).cast("string")
    parse_error_sql = "if(document IS NULL, 'undecodable payload', NULL)"
    return (
        attempts.join(signing_keys, "tenant_id", "left")
        .withColumn("pieces", F.split("token", r"\.", 4))
        .withColumn("offered", decode_base64url(F.get("pieces", 2)))
        .withColumn("rejection", first_matching_label(rejection_conditions))
        .withColumn("payload", F.when(F.col("rejection").isNull(), payload))
        .withColumn("document", prevent_inlining(json_object("payload")))
        .withColumn("rejection", F.expr(f"coalesce(rejection, {parse_error_sql})"))
        .drop("signing_key", "token", "pieces", "offered")
    )
