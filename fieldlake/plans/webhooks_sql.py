"""DuckDB SQL reference queries for the webhook jobs."""

from fieldlake.plans.outbox_sql import OUTBOX_BUILD
from fieldlake.plans.shared_sql import hmac_hex, json_object, json_string, unix_seconds

AUDITED_DELIVERIES = f"""
SELECT d.*, {unix_seconds("received_at")} - signed_at AS age_s,
       CASE WHEN coalesce(webhook_secret, '') = '' THEN 'no_secret'
            WHEN coalesce(signature <> 'sha256=' || {hmac_hex("webhook_secret", "body")}, true)
                THEN 'bad_signature'
            WHEN signed_at IS NULL THEN 'no_timestamp'
            WHEN age_s > 300 THEN 'stale' ELSE 'accepted' END AS verdict,
       {json_object("body")} AS doc
FROM webhook_deliveries d LEFT JOIN tenants USING (tenant_id)
"""

_VALID_DELIVERIES = f"""
SELECT * FROM ({AUDITED_DELIVERIES})
WHERE verdict = 'accepted' AND {json_string("doc", "tenant_id")} = tenant_id
"""


def _payload_field(field_name: str) -> str:
    return f"nullif({json_string('doc', field_name)}, '')"


WEBHOOK_DELIVERY_AUDIT = f"""
SELECT delivery_id, tenant_id, age_s, verdict FROM ({AUDITED_DELIVERIES})
"""

WEBHOOK_INBOX = f"""
SELECT *, if(dedupe_key IS NULL, 1, count(*) OVER (PARTITION BY tenant_id, dedupe_key)) AS copies
FROM (SELECT delivery_id, tenant_id, received_at,
             coalesce({_payload_field("event")}, {_payload_field("msg_key")}) AS event_name,
             {_payload_field("dedupe_key")} AS dedupe_key, {_payload_field("employee_id")} AS employee_ref,
             {_payload_field("customer_name")} AS customer_name
      FROM ({_VALID_DELIVERIES}))
QUALIFY dedupe_key IS NULL
     OR row_number() OVER (PARTITION BY tenant_id, dedupe_key ORDER BY received_at, delivery_id) = 1
"""

WEBHOOK_DIRTY_RECORDS = f"""
WITH changesets AS (
    SELECT *, {_payload_field("event")} AS event_name,
           CASE event_name WHEN 'catalog.changed' THEN doc -> 'models'
                           WHEN 'stock.changed' THEN doc -> 'warehouses' END AS lists
    FROM ({_VALID_DELIVERIES})
)
SELECT tenant_id, event_name, listed.key AS target, item.value::BIGINT AS record_id,
       count(DISTINCT delivery_id) AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM changesets, LATERAL json_each(lists) listed, LATERAL json_each(listed.value) item
WHERE json_type(lists) = 'OBJECT' AND listed.type = 'ARRAY' AND item.type IN ('BIGINT', 'UBIGINT')
GROUP BY ALL
"""

WEBHOOK_REPLAY_SUSPECTS = f"""
SELECT tenant_id, first(coalesce({_payload_field("event")}, {_payload_field("msg_key")})) AS event_name,
       first({_payload_field("dedupe_key")} IS NOT NULL) AS conclusive,
       first(delivery_id ORDER BY received_at, delivery_id) AS first_delivery_id,
       count(*) AS copies, min(received_at) AS first_received_at, max(received_at) last_received_at
FROM ({AUDITED_DELIVERIES}) WHERE verdict = 'accepted' GROUP BY tenant_id, body
HAVING {unix_seconds("last_received_at")} - {unix_seconds("first_received_at")} > 300
"""

OUTBOX_RECONCILIATION = f"""
WITH owed AS (
    SELECT tenant_id, dedupe_key, min(seq) AS first_seq FROM ({OUTBOX_BUILD}) GROUP BY ALL
), carried AS (
    SELECT tenant_id, {_payload_field("dedupe_key")} AS dedupe_key, count(*) AS logged,
           count(*) FILTER (verdict = 'accepted') AS sound
    FROM ({AUDITED_DELIVERIES}) GROUP BY ALL
)
SELECT tenant_id, dedupe_key, first_seq, coalesce(logged, 0) AS deliveries,
       coalesce(sound, 0) AS accepted,
       CASE WHEN first_seq IS NULL THEN 'unexpected' WHEN logged IS NULL THEN 'missing'
            WHEN sound = 0 THEN 'refused' ELSE 'delivered' END AS status
FROM owed FULL JOIN carried USING (tenant_id, dedupe_key)
WHERE tenant_id IS NOT NULL AND dedupe_key IS NOT NULL
"""
