"""DuckDB SQL reference queries for the outbox jobs."""

from fieldlake.plans.notifications_sql import (
    ATTENDANCE_NOTIFICATIONS,
    EMPLOYEE_NOTIFICATIONS,
    LEAVE_NOTIFICATIONS,
    PAYMENT_NOTIFICATIONS,
)
from fieldlake.plans.retail_sql import (
    CATALOG_CHANGESETS,
    STOCK_CHANGESETS,
    CHANGED_RECORDS,
)
from fieldlake.plans.shared_sql import build_signed_events_sql, utc_date


def _build_hr_events_sql(
    kind: str, notifications_sql: str, args_sql: str = "json_object()"
) -> str:
    return f"""
    SELECT tenant_id, seq, '{kind}' AS kind, dedupe_key, json_object(
        'tenant_id', tenant_id, 'employee_id', employee_id::VARCHAR, 'category', category,
        'msg_key', msg_key, 'args', {args_sql}, 'data', json_object('route', route),
        'dedupe_key', dedupe_key)::VARCHAR AS body
    FROM ({notifications_sql})
    """


OUTBOX_BUILD = f"""
WITH outbound AS (
    {_build_hr_events_sql("leave", LEAVE_NOTIFICATIONS, "json_object('type', leave_type)")}
    UNION ALL {_build_hr_events_sql("employee", EMPLOYEE_NOTIFICATIONS)}
    UNION ALL {_build_hr_events_sql("attendance", ATTENDANCE_NOTIFICATIONS)}
    UNION ALL
    SELECT tenant_id, seq, 'payment', dedupe_key,
           rtrim(json_object('event', 'payment.received', 'partner_id', partner_id,
                             'customer_name', customer_name)::VARCHAR, '}}')
           || ',"amount":' || amount || ','
           || ltrim(json_object('currency', currency, 'method', method, 'invoice_ref', invoice_ref,
                                'payment_date', payment_date, 'dedupe_key', dedupe_key,
                                'tenant_id', tenant_id)::VARCHAR, '{{')
    FROM ({PAYMENT_NOTIFICATIONS})
    UNION ALL SELECT tenant_id, seq, 'catalog', NULL, body FROM ({CATALOG_CHANGESETS})
    UNION ALL SELECT tenant_id, seq, 'stock', NULL, body FROM ({STOCK_CHANGESETS})
)
SELECT tenant_id, seq, kind, txn_id, dedupe_key, body
FROM outbound JOIN (SELECT DISTINCT tenant_id, seq, txn_id FROM record_changes)
    USING (tenant_id, seq)
"""

_DEDUPLICATED_EVENTS = f"""
SELECT * FROM ({OUTBOX_BUILD})
QUALIFY dedupe_key IS NULL OR seq = min(seq) OVER (PARTITION BY tenant_id, dedupe_key)
"""

OUTBOX_PUBLISH = f"SELECT *, 1745107200::BIGINT AS signed_at FROM ({build_signed_events_sql(_DEDUPLICATED_EVENTS)})"

CHANGESET_SUPPLEMENTS = build_signed_events_sql(f"""
WITH arrivals AS (
    SELECT tenant_id, seq, date_trunc('hour', coalesce(min(received_at), min(commit_ts))) load_start
    FROM record_changes LEFT JOIN change_receipts USING (tenant_id, seq) GROUP BY ALL
), first_loads AS (
    FROM ({CHANGED_RECORDS}) JOIN arrivals USING (tenant_id, seq)
    QUALIFY load_start
        = min(load_start) OVER (PARTITION BY tenant_id, txn_id, kind, target, record_id)
), lists AS (
    SELECT tenant_id, txn_id, kind, load_start, target, min(seq) AS seq,
           list_sort(list(DISTINCT record_id)) AS ids
    FROM first_loads GROUP BY ALL
)
SELECT tenant_id, txn_id, kind,
       (row_number() OVER (PARTITION BY tenant_id, txn_id, kind ORDER BY load_start) - 1)::INT
           AS supplement_no,
       load_start, min(seq) AS seq, sum(len(ids))::BIGINT AS pairs,
       '{{"tenant_id":' || to_json(tenant_id)::VARCHAR || ',"event":"' || kind || '.changed","'
       || if(kind = 'stock', 'warehouses', 'models') || '":{{'
       || string_agg('"' || target || '":[' || array_to_string(ids, ',') || ']', ','
                     ORDER BY try_cast(target AS BIGINT), target) || '}}}}' AS body
FROM lists GROUP BY tenant_id, txn_id, kind, load_start
""")

EXPECTED_WEBHOOK_CALLS = f"""
SELECT owed.*, webhook_url AS url
FROM (
    SELECT tenant_id, kind, dedupe_key, NULL::BIGINT AS txn_id, NULL::VARCHAR AS target, record_id
    FROM ({OUTBOX_BUILD}) JOIN record_changes USING (tenant_id, seq) WHERE dedupe_key IS NOT NULL
    UNION SELECT tenant_id, kind, NULL, txn_id, target, record_id FROM ({CHANGED_RECORDS})
) owed JOIN tenants USING (tenant_id)
"""

TENANT_EVENT_VOLUME = f"""
SELECT tenant_id, {utc_date("commit_ts")} AS commit_date,
       count(*) FILTER (committed) AS committed_changes,
       count(*) FILTER (NOT committed) AS rolled_back_changes,
       count(DISTINCT c.txn_id) FILTER (committed) AS transactions,
       count(*) FILTER (kind IN ('leave', 'employee', 'attendance')) AS hr_events,
       count(*) FILTER (kind = 'payment') AS payment_events,
       count(*) FILTER (kind = 'catalog') AS catalog_events,
       count(*) FILTER (kind = 'stock') AS stock_events
FROM (SELECT DISTINCT * FROM record_changes) c LEFT JOIN ({OUTBOX_BUILD}) USING (tenant_id, seq)
GROUP BY ALL
"""
