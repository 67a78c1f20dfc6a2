"""DuckDB SQL reference queries for the ingest jobs."""

from fieldlake.plans.shared_sql import ENABLED_CHANGES, VISITS, utc_date

VISIT_INGEST = f"""
SELECT v.tenant_id, visit_id, coalesce(v.company_id, t.default_company_id) AS company_id, check_in,
       check_in_latitude, check_in_longitude, check_out_latitude, check_out_longitude,
       purpose, state, geofence_radius_m,
       concat_ws(',',
           CASE WHEN outcome NOT IN ('order_placed', 'no_order', 'follow_up', 'no_contact')
                THEN 'bad_outcome' END,
           CASE WHEN purpose NOT IN ('sales', 'collection', 'survey', 'delivery', 'other')
                THEN 'bad_purpose' END,
           CASE WHEN state NOT IN ('draft', 'open', 'done') THEN 'bad_state' END,
           CASE WHEN coalesce(v.company_id, t.default_company_id) IS NULL THEN 'no_company' END,
           CASE WHEN v.partner_id IS NULL THEN 'no_partner'
                WHEN p.partner_id IS NULL THEN 'unknown_partner' END,
           CASE WHEN salesperson_employee_id IS NOT NULL AND e.employee_id IS NULL
                THEN 'unknown_salesperson' END) AS problems
FROM ({VISITS}) v
LEFT JOIN tenants t ON t.tenant_id = v.tenant_id
LEFT JOIN partners p ON p.tenant_id = v.tenant_id AND p.partner_id = v.partner_id
LEFT JOIN employees e ON e.tenant_id = v.tenant_id AND e.employee_id = v.salesperson_employee_id
"""

CHANGE_FEED_INGEST = f"""
SELECT tenant_id, seq, txn_id, {utc_date("commit_ts")} AS commit_date, model, op, record_id,
       integration_uid, coalesce(actor_uid = integration_uid, false) AS by_integration
FROM ({ENABLED_CHANGES})
"""

CHANGE_FEED_ACCOUNTING = f"""
SELECT tenant_id, count(*) AS rows_read, count(*) - count(DISTINCT seq) AS repeats,
       count(DISTINCT seq) FILTER (NOT c.committed) AS rolled_back,
       count(DISTINCT seq) FILTER (c.committed AND e.committed IS NULL) AS tenant_disabled,
       count(DISTINCT seq) FILTER (e.committed) AS kept
FROM record_changes c LEFT JOIN ({ENABLED_CHANGES}) e USING (tenant_id, seq) GROUP BY tenant_id
"""

RECORD_VALIDATION = """
WITH docs AS (
    SELECT * FROM trade_documents WHERE kind IN ('order', 'delivery', 'invoice', 'payment')
), existing(tenant_id, target, id) AS (
    SELECT tenant_id, 'site', site_id FROM sites
    UNION ALL SELECT tenant_id, 'employee', employee_id FROM employees
    UNION ALL SELECT tenant_id, 'partner', partner_id FROM partners
    UNION ALL SELECT tenant_id, kind, doc_id FROM docs
), used(tenant_id, entity, record_id, problem, target, id) AS (
    SELECT tenant_id, 'employee', employee_id, 'unknown_manager', 'employee', parent_id
    FROM employees UNION ALL
    SELECT tenant_id, 'employee', employee_id, 'unknown_site', 'site', unnest(site_ids)
    FROM employees UNION ALL
    SELECT tenant_id, 'punch', punch_id, 'unknown_employee', 'employee', employee_id
    FROM punches UNION ALL
    SELECT tenant_id, kind, doc_id, 'unknown_partner', 'partner', partner_id
    FROM docs UNION ALL
    SELECT tenant_id, kind, doc_id, 'unknown_salesperson', 'employee', salesperson_employee_id
    FROM docs UNION ALL
    SELECT tenant_id, kind, doc_id, 'unknown_collector', 'employee', collector_employee_id
    FROM docs UNION ALL
    SELECT tenant_id, kind, doc_id, 'unknown_order', 'order', order_id
    FROM docs UNION ALL
    SELECT tenant_id, kind, doc_id, 'unknown_invoice', 'invoice', unnest(invoice_ids)
    FROM docs
)
SELECT tenant_id, entity, record_id, problem
FROM used ANTI JOIN existing USING (tenant_id, target, id) WHERE id IS NOT NULL
UNION SELECT tenant_id, 'site', site_id, 'missing_name' FROM sites WHERE coalesce(name, '') = ''
UNION SELECT tenant_id, 'site', site_id, 'missing_latitude' FROM sites WHERE latitude IS NULL
UNION SELECT tenant_id, 'site', site_id, 'missing_longitude' FROM sites WHERE longitude IS NULL
UNION SELECT tenant_id, 'site', site_id, 'missing_radius' FROM sites WHERE radius IS NULL
UNION SELECT tenant_id, 'employee', employee_id, 'bad_traceable_type' FROM employees
      WHERE traceable_type NOT IN ('Traceable', 'Company Site')
"""

INCOMPLETE_TRANSACTIONS = """
WITH changes AS (
    SELECT tenant_id, txn_id, committed, min(received_at) AS receipt, max(txn_rows) AS txn_rows,
           coalesce(min(received_at), commit_ts) AS arrival
    FROM record_changes LEFT JOIN change_receipts USING (tenant_id, seq)
    GROUP BY tenant_id, seq, txn_id, committed, commit_ts
), transactions AS (
    SELECT tenant_id, txn_id, bool_or(committed) AS committed, max(txn_rows) AS announced,
           min(receipt) + INTERVAL 300 SECOND AS due_at, list(arrival ORDER BY arrival) AS arrivals
    FROM changes GROUP BY ALL
)
SELECT * EXCLUDE (arrivals), len([t FOR t IN arrivals IF t <= due_at]) AS arrived,
       greatest(announced - len(arrivals), 0) AS still_missing, arrivals[announced] AS completed_at
FROM transactions WHERE arrived < announced
"""
