"""DuckDB reference queries for the expected final results of the streaming jobs."""

from fieldlake.plans.attendance_sql import ATTENDANCE_BUILD, PUNCH_SITE_AUDIT
from fieldlake.plans.retail_sql import CATALOG_CHANGESETS, STOCK_CHANGESETS
from fieldlake.plans.shared_sql import (
    ENABLED_CHANGES,
    PUNCHES,
    VISITS,
    build_scored_visits_sql,
    unix_seconds,
    utc_date,
)
from fieldlake.plans.tickets_sql import REDEEMED_ATTEMPTS
from fieldlake.plans.webhooks_sql import AUDITED_DELIVERIES

STREAM_VISIT_GEOFENCE = f"""
SELECT tenant_id, visit_id, has_fix, distance_m, within_geofence FROM ({build_scored_visits_sql()})
"""

STREAM_VISIT_COMPLIANCE = f"""
SELECT tenant_id, salesperson_employee_id, {utc_date("check_in")} AS visit_date,
       count(*) FILTER (within_geofence) AS on_site, count(*) FILTER (NOT within_geofence) off_site
FROM ({build_scored_visits_sql()}) GROUP BY ALL
"""

STREAM_ORDER_CLAIM_CHECK = f"""
SELECT v.tenant_id, visit_id, count(doc_id) AS orders,
       first(doc_id ORDER BY created_at, doc_id) AS first_order_id
FROM ({VISITS}) v LEFT JOIN trade_documents o
  ON o.tenant_id = v.tenant_id AND o.kind = 'order' AND o.partner_id = v.partner_id
 AND o.salesperson_employee_id = v.salesperson_employee_id
 AND o.created_at BETWEEN check_in AND check_in + INTERVAL 72 HOUR
WHERE outcome = 'order_placed' GROUP BY v.tenant_id, visit_id
"""

STREAM_ATTENDANCES = f"SELECT * FROM ({ATTENDANCE_BUILD}) WHERE check_out IS NOT NULL"

STREAM_SITE_VIOLATIONS = f"""
SELECT tenant_id, to_timestamp(floor({unix_seconds("ts")} / 3600) * 3600) AS hour_start,
       count(*) FILTER (verdict = 'inside') AS inside,
       count(*) FILTER (verdict = 'outside') AS outside,
       count(*) FILTER (verdict = 'no_fix') AS no_fix,
       count(*) FILTER (verdict = 'no_site') AS no_site,
       count(DISTINCT employee_id) FILTER (verdict <> 'inside') AS offenders
FROM ({PUNCH_SITE_AUDIT}) JOIN ({PUNCHES}) USING (tenant_id, punch_id, employee_id)
WHERE verdict <> 'unrestricted' GROUP BY ALL
"""

STREAM_CHANGESETS = f"""
SELECT tenant_id, txn_id, 'catalog.changed' AS event_name, seq, body, signature
FROM ({CATALOG_CHANGESETS})
UNION ALL
SELECT tenant_id, txn_id, 'stock.changed', seq, body, signature FROM ({STOCK_CHANGESETS})
"""

STREAM_DELIVERY_HEALTH = f"""
SELECT tenant_id, to_timestamp((floor({unix_seconds("received_at")} / 900) - back) * 900) window_start,
       count(*) AS deliveries, count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'stale') AS stale,
       count(*) FILTER (verdict = 'bad_signature') AS bad_signature, max(age_s) AS max_age_s
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ({AUDITED_DELIVERIES})) GROUP BY ALL
"""

STREAM_TICKET_REPLAYS = f"""
WITH RECURSIVE attempts AS ({REDEEMED_ATTEMPTS}), uses AS (
    SELECT tenant_id, jti, attempt_id, epoch_us(ts) AS micros,
           row_number() OVER (PARTITION BY tenant_id, jti ORDER BY ts, attempt_id) AS n
    FROM attempts WHERE verdict = 'valid'
), walk AS (
    SELECT *, true AS accepted, micros AS spent_at FROM uses WHERE n = 1
    UNION ALL
    SELECT u.*, u.micros - spent_at > 604800e6 AS anew, if(anew, u.micros, spent_at)
    FROM walk w JOIN uses u ON u.tenant_id = w.tenant_id AND u.jti = w.jti AND u.n = w.n + 1
)
SELECT tenant_id, attempt_id,
       CASE accepted WHEN true THEN 'accepted' WHEN false THEN 'replay' ELSE 'rejected' END outcome,
       reason, attempts.jti
FROM attempts LEFT JOIN walk USING (tenant_id, attempt_id)
"""

STREAM_LATE_REFERENCES = f"""
WITH changes AS (
    SELECT c.*, {unix_seconds("coalesce(first_receipt, commit_ts)")} AS arrived
    FROM ({ENABLED_CHANGES}) c LEFT JOIN (
        SELECT tenant_id, seq, min(received_at) AS first_receipt FROM change_receipts GROUP BY ALL
    ) USING (tenant_id, seq)
), creations AS (
    SELECT tenant_id, record_id AS product_id, min(arrived) AS created FROM changes
    WHERE model = 'product.product' AND op = 'create' GROUP BY ALL
), images AS (
    SELECT tenant_id, seq, 'current' AS item, arrived, location_id, product_id FROM changes
    WHERE model = 'stock.quant' AND op IN ('create', 'write', 'unlink')
    UNION ALL
    SELECT tenant_id, seq, 'old', arrived, old_location_id, old_product_id FROM changes
    WHERE model = 'stock.quant' AND op = 'write' AND list_contains(written_fields, 'location_id')
), items AS (
    SELECT c.tenant_id, seq, 'payment' AS item, p.doc_id IS NULL AS held,
           payment_type = 'inbound' AND partner_type = 'customer' AND p.partner_id IS NOT NULL
               AS released,
           {unix_seconds("created_at")} - arrived AS wait, 'payment.received:' || record_id AS event_key
    FROM changes c LEFT JOIN trade_documents p
      ON p.tenant_id = c.tenant_id AND p.kind = 'payment' AND p.doc_id = c.record_id
    WHERE model = 'account.payment' AND op = 'post'
    UNION ALL BY NAME
    SELECT i.tenant_id, seq, item, l.location_id IS NULL OR v.product_id IS NULL AS held,
           usage = 'internal' AND warehouse_id IS NOT NULL AND template_id IS NOT NULL AS released,
           created - arrived AS wait, warehouse_id, template_id
    FROM images i
    LEFT JOIN stock_locations l USING (tenant_id, location_id)
    LEFT JOIN product_variants v USING (tenant_id, product_id)
    LEFT JOIN creations USING (tenant_id, product_id)
    WHERE i.location_id IS NOT NULL AND i.product_id IS NOT NULL
)
SELECT tenant_id, seq, item,
       CASE WHEN held THEN 'held' WHEN released THEN 'released' ELSE 'skipped' END AS status,
       if(held, NULL, greatest(wait, 0)) AS waited_s, if(released, event_key, NULL) AS dedupe_key,
       if(released, warehouse_id, NULL) AS warehouse_id,
       if(released, template_id, NULL) AS template_id
FROM items
"""
