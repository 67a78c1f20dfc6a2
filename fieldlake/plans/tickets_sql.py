"""DuckDB SQL reference queries for the sign-in jobs."""

from fieldlake.plans.shared_sql import (
    hmac_hex,
    json_object,
    json_string,
    unix_seconds,
    utc_date,
)


def _decode_base64url(segment: str) -> str:
    unpadded = f"rtrim({segment}, '=')"
    return f"""CASE WHEN regexp_full_match({unpadded}, '[A-Za-z0-9_-]*') AND len({unpadded}) % 4 <> 1
        THEN from_base64(translate({unpadded}, '-_', '+/') || repeat('=', (4 - len({unpadded}) % 4) % 4))
        END"""


def _json_integer(field_name: str) -> str:
    return f"""CASE WHEN json_type(doc, '{field_name}') IN ('BIGINT', 'UBIGINT', 'BOOLEAN')
        THEN try_cast(doc -> '{field_name}' AS BIGINT) END"""


_SIGNATURE_CHECKED_ATTEMPTS = f"""
WITH cut AS (
    SELECT a.*, ticket_secret, string_split(token, '.') AS pieces
    FROM (SELECT DISTINCT * FROM ticket_attempts) a LEFT JOIN tenants USING (tenant_id)
), decoded AS (
    SELECT *, {_decode_base64url("pieces[3]")} AS offered, try(decode({_decode_base64url("pieces[2]")})) payload
    FROM cut
)
SELECT *, {json_object("payload")} AS doc,
       CASE WHEN coalesce(token, '') = '' THEN 'no token'
            WHEN len(pieces) <> 3 OR pieces[1] <> 'v1' THEN 'malformed token'
            WHEN coalesce(ticket_secret, '') = '' THEN 'connect secret not configured'
            WHEN offered IS NULL THEN 'undecodable signature'
            WHEN offered <> unhex({hmac_hex("ticket_secret", "'v1.' || pieces[2]")})
                THEN 'bad signature'
            WHEN doc IS NULL THEN 'undecodable payload' ELSE 'signed' END AS soundness
FROM decoded
"""

_AUDITED_ATTEMPTS = f"""
WITH claimed AS (
    SELECT *, {unix_seconds("ts")} AS now_s, {_json_integer("exp")} AS expiry, {_json_integer("uid")} AS uid,
           {json_string("doc", "jti")} AS jti,
           coalesce(nullif({json_string("doc", "op")}, ''), 'unknown') AS operator
    FROM ({_SIGNATURE_CHECKED_ATTEMPTS})
), with_account AS (
    SELECT c.*, list_filter(accounts, lambda a: a.user_id = c.uid)[1] AS account
    FROM claimed c LEFT JOIN tenants USING (tenant_id)
)
SELECT tenant_id, attempt_id, ts, remote_addr, uid, jti, operator, CASE
    WHEN soundness <> 'signed' THEN soundness
    WHEN {json_string("doc", "db")} IS DISTINCT FROM db THEN 'database mismatch'
    WHEN expiry IS NULL THEN 'no expiry'
    WHEN expiry < now_s THEN 'expired'
    WHEN expiry > now_s + 120 THEN 'expiry too far out'
    WHEN coalesce(jti, '') = '' THEN 'no jti'
    WHEN coalesce(uid, 0) <= 0 THEN 'no uid'
    WHEN uid = 1 THEN 'superuser refused'
    WHEN account IS NULL THEN 'unknown user'
    WHEN NOT coalesce(account.active, false) THEN 'inactive user'
    WHEN account.share THEN 'non-internal user refused'
    WHEN coalesce({json_string("doc", "login")} <> account.login, true) THEN 'login/uid mismatch'
    ELSE 'valid' END AS verdict
FROM with_account
"""

REDEEMED_ATTEMPTS = f"""
SELECT * REPLACE (if(verdict = 'valid', jti, NULL) AS jti),
       if(verdict = 'valid', first(attempt_id) OVER uses, NULL) AS accepted_attempt_id,
       CASE WHEN verdict <> 'valid' THEN 'rejected'
            WHEN row_number() OVER uses = 1 THEN 'accepted' ELSE 'replay' END AS outcome,
       nullif(verdict, 'valid') AS reason
FROM ({_AUDITED_ATTEMPTS})
WINDOW uses AS (PARTITION BY tenant_id, jti, verdict ORDER BY ts, attempt_id)
"""

_LEDGER = f"""
SELECT tenant_id, jti, uid AS user_id, operator, remote_addr, ts AS create_date
FROM ({REDEEMED_ATTEMPTS}) WHERE outcome = 'accepted'
"""

TICKET_SIGNATURE_CHECK = f"""
SELECT tenant_id, attempt_id, soundness AS verdict, if(soundness = 'signed', payload, NULL) claims
FROM ({_SIGNATURE_CHECKED_ATTEMPTS})
"""

TICKET_AUDIT = f"""
SELECT tenant_id, attempt_id, verdict, if(verdict = 'valid', uid, NULL) AS uid,
       if(verdict = 'valid', jti, NULL) AS jti, if(verdict = 'valid', a.operator, NULL) AS operator
FROM ({_AUDITED_ATTEMPTS}) a
"""

TICKET_REDEMPTION = f"""
SELECT tenant_id, attempt_id, outcome, reason, jti, accepted_attempt_id FROM ({REDEEMED_ATTEMPTS})
"""

TICKET_LEDGER_RETENTION = f"{_LEDGER} AND ts >= TIMESTAMPTZ '2025-04-03 12:00:00+00'"

LATEST_TICKETS = f"""
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY create_date DESC, jti)::INTEGER list_rank,
       * EXCLUDE (tenant_id)
FROM ({_LEDGER}) QUALIFY list_rank <= 20
"""

SIGNIN_DAILY_SUMMARY = f"""
SELECT *, attempts / sum(attempts) OVER (PARTITION BY tenant_id, attempt_date) AS day_share
FROM (SELECT tenant_id, {utc_date("ts")} AS attempt_date, coalesce(reason, outcome) AS result,
             count(*) AS attempts, count(DISTINCT remote_addr) AS addresses
      FROM ({REDEEMED_ATTEMPTS}) GROUP BY ALL)
"""

OPERATOR_ACCESS_TRAIL = f"""
WITH redeemed AS ({REDEEMED_ATTEMPTS})
SELECT a.tenant_id, a.operator, a.uid AS user_id, count(DISTINCT a.attempt_id) AS signins,
       count(DISTINCT a.remote_addr) AS addresses, min(a.ts) AS first_at, max(a.ts) AS last_at,
       count(r.attempt_id) AS replays,
       count(*) FILTER (r.remote_addr <> a.remote_addr) AS foreign_replays
FROM redeemed a LEFT JOIN redeemed r
  ON r.tenant_id = a.tenant_id AND r.accepted_attempt_id = a.attempt_id AND r.outcome = 'replay'
WHERE a.outcome = 'accepted' GROUP BY ALL
"""

SIGNIN_FAILURE_BURSTS = f"""
WITH failures AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY remote_addr ORDER BY ts) AS pause
    FROM ({_AUDITED_ATTEMPTS}) WHERE verdict <> 'valid' AND remote_addr IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY remote_addr ORDER BY ts) AS run
    FROM failures
)
SELECT remote_addr, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts,
       count(DISTINCT tenant_id) AS tenant_count, count(DISTINCT verdict) AS reason_count
FROM runs GROUP BY remote_addr, run HAVING count(*) >= 5
"""
