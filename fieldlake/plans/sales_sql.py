"""DuckDB reference queries for the expected results of the sales jobs."""

from fieldlake.plans.shared_sql import (
    VISITS,
    build_scored_visits_sql,
    unix_seconds,
    utc_date,
)

_INVOICES = """
SELECT i.*, o.salesperson_employee_id AS order_seller,
       coalesce(o.salesperson_employee_id, i.salesperson_employee_id) AS seller
FROM trade_documents i LEFT JOIN trade_documents o
  ON o.tenant_id = i.tenant_id AND o.kind = 'order' AND o.doc_id = i.order_id
WHERE i.kind = 'invoice'
"""

_ATTRIBUTED_DOCUMENTS = f"""
WITH invoices AS ({_INVOICES})
SELECT d.*, own.order_seller, settled.seller AS invoice_seller,
       if(d.kind = 'payment', d.collector_employee_id, NULL) AS collector,
       coalesce(own.order_seller, collector, settled.seller, d.salesperson_employee_id) AS credited
FROM trade_documents d
LEFT JOIN invoices own
  ON own.tenant_id = d.tenant_id AND own.kind = d.kind AND own.doc_id = d.doc_id
LEFT JOIN invoices settled
  ON settled.tenant_id = d.tenant_id
 AND settled.doc_id = if(d.kind = 'payment', d.invoice_ids[1], NULL)
"""

_IS_COLLECTION = (
    "kind = 'payment' AND payment_type = 'inbound' AND partner_type = 'customer'"
)

_ACTIVITY = f"""
SELECT tenant_id, kind, doc_id AS record_id, credited AS employee_id, partner_id,
       created_at AS happened_at
FROM ({_ATTRIBUTED_DOCUMENTS})
WHERE kind IN ('order', 'delivery', 'payment')
   OR kind = 'invoice' AND move_type IN ('out_invoice', 'out_refund')
UNION ALL
SELECT tenant_id, 'visit', visit_id, salesperson_employee_id, partner_id, check_in FROM ({VISITS})
"""

SALES_ATTRIBUTION = f"""
SELECT tenant_id, kind, doc_id, credited AS salesperson_employee_id,
       CASE WHEN order_seller IS NOT NULL THEN 'order' WHEN collector IS NOT NULL THEN 'collector'
            WHEN invoice_seller IS NOT NULL THEN 'invoice' WHEN credited IS NOT NULL THEN 'own'
            ELSE 'none' END AS attributed_by
FROM ({_ATTRIBUTED_DOCUMENTS})
"""

EMPLOYEE_ACTIVITY_COUNTS = f"""
SELECT tenant_id, employee_id, count(*) FILTER (kind = 'visit') AS visits,
       count(*) FILTER (kind = 'order') AS orders,
       count(*) FILTER (kind = 'delivery') AS deliveries,
       count(*) FILTER (kind = 'invoice') AS invoices,
       count(*) FILTER (kind = 'payment') AS payments
FROM employees LEFT JOIN ({_ACTIVITY}) USING (tenant_id, employee_id) GROUP BY ALL
"""

EMPLOYEE_DOCUMENTS = f"""
SELECT a.* FROM ({_ACTIVITY}) a JOIN employees USING (tenant_id, employee_id)
WHERE traceable_type = 'Traceable'
"""

DOCUMENTS_BY_SALESPERSON = f"""
SELECT d.tenant_id, kind, credited AS salesperson_employee_id, e.name AS salesperson_name,
       count(*) AS documents
FROM ({_ATTRIBUTED_DOCUMENTS}) d
LEFT JOIN employees e ON e.tenant_id = d.tenant_id AND e.employee_id = d.credited
WHERE kind IN ('order', 'delivery', 'invoice') GROUP BY ALL
"""

COLLECTIONS_BY_SELLER_AND_COLLECTOR = f"""
SELECT tenant_id, invoice_seller AS seller_id, credited AS credited_id, currency,
       count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(28, 3) AS amount
FROM ({_ATTRIBUTED_DOCUMENTS}) WHERE {_IS_COLLECTION} GROUP BY ALL
"""

SALESPERSON_SCORECARD = f"""
WITH activity AS (
    SELECT tenant_id, salesperson_employee_id AS employee_id, check_in AS ts, 'visit' AS kind,
           partner_id, within_geofence
    FROM ({build_scored_visits_sql()})
    UNION ALL
    SELECT tenant_id, credited, created_at, kind, NULL, NULL
    FROM ({_ATTRIBUTED_DOCUMENTS}) WHERE kind = 'order' OR {_IS_COLLECTION}
), cards AS (
    SELECT tenant_id, employee_id, date_trunc('month', {utc_date("ts")})::DATE AS report_month,
           count(*) FILTER (kind = 'visit') AS visits,
           count(*) FILTER (within_geofence) AS on_site_visits,
           count(DISTINCT partner_id) AS customers, count(*) FILTER (kind = 'order') AS orders,
           count(*) FILTER (kind = 'payment') AS collections
    FROM activity WHERE employee_id IS NOT NULL GROUP BY ALL
)
SELECT *, on_site_visits / nullif(visits, 0) AS on_site_share,
       rank() OVER (PARTITION BY tenant_id, report_month ORDER BY on_site_visits DESC)::INTEGER
           AS month_rank
FROM cards
"""

VISIT_ORDER_CONVERSION = f"""
SELECT o.tenant_id, doc_id AS order_id, visit_id,
       (epoch_us(created_at) - epoch_us(check_in)) // 1000000 AS lag_s, within_geofence,
       CASE WHEN visit_id IS NOT NULL
            THEN coalesce(o.salesperson_employee_id = v.salesperson_employee_id, false)
       END AS same_salesperson
FROM trade_documents o LEFT JOIN ({build_scored_visits_sql()}) v
  ON v.tenant_id = o.tenant_id AND v.partner_id = o.partner_id
 AND check_in BETWEEN created_at - INTERVAL 168 HOUR AND created_at
WHERE kind = 'order'
QUALIFY row_number() OVER (
    PARTITION BY o.tenant_id, doc_id ORDER BY check_in DESC, visit_id DESC) = 1
"""

ORDER_TO_CASH = f"""
WITH invoices AS (
    SELECT * FROM trade_documents WHERE kind = 'invoice' AND move_type = 'out_invoice'
), steps AS (
    SELECT tenant_id, order_id, kind, doc_id, created_at FROM trade_documents
    WHERE kind = 'delivery'
    UNION SELECT tenant_id, order_id, kind, doc_id, created_at FROM invoices
    UNION SELECT p.tenant_id, i.order_id, p.kind, p.doc_id, p.created_at
    FROM trade_documents p JOIN invoices i
      ON i.tenant_id = p.tenant_id AND list_contains(p.invoice_ids, i.doc_id)
    WHERE p.kind = 'payment' AND p.payment_type = 'inbound'
), progress AS (
    SELECT o.tenant_id, o.doc_id AS order_id, o.salesperson_employee_id, o.created_at AS ordered_at,
           count(*) FILTER (s.kind = 'delivery') AS deliveries,
           count(*) FILTER (s.kind = 'invoice') AS invoices,
           count(*) FILTER (s.kind = 'payment') AS payments,
           min(s.created_at) FILTER (s.kind = 'delivery') AS first_delivered_at,
           min(s.created_at) FILTER (s.kind = 'invoice') AS first_invoiced_at,
           min(s.created_at) FILTER (s.kind = 'payment') AS first_paid_at
    FROM trade_documents o LEFT JOIN steps s ON s.tenant_id = o.tenant_id AND s.order_id = o.doc_id
    WHERE o.kind = 'order' GROUP BY ALL
)
SELECT * EXCLUDE (ordered_at), {unix_seconds("first_paid_at")} - {unix_seconds("ordered_at")} seconds_to_cash,
       CASE WHEN payments > 0 THEN 'paid' WHEN invoices > 0 THEN 'invoiced'
            WHEN deliveries > 0 THEN 'delivered' ELSE 'ordered' END AS stage
FROM progress
"""

DELIVERY_ATTRIBUTION_GAPS = """
SELECT d.tenant_id, d.doc_id AS delivery_id, d.order_id, o.salesperson_employee_id AS seller_id,
       d.salesperson_employee_id,
       CASE WHEN d.salesperson_employee_id IS NULL THEN 'unassigned'
            WHEN d.salesperson_employee_id <> seller_id THEN 'different' END AS gap
FROM trade_documents d JOIN trade_documents o ON o.tenant_id = d.tenant_id AND o.doc_id = d.order_id
WHERE d.kind = 'delivery' AND o.kind = 'order' AND seller_id IS NOT NULL AND gap IS NOT NULL
"""

SETTLEMENT_GROUPS = f"""
WITH RECURSIVE invoices AS ({_INVOICES}), links AS (
    SELECT p.tenant_id, p.doc_id AS payment, i.doc_id AS invoice
    FROM trade_documents p JOIN invoices i
      ON i.tenant_id = p.tenant_id AND list_contains(p.invoice_ids, i.doc_id)
    WHERE p.kind = 'payment'
), reach AS (
    SELECT tenant_id, payment, payment AS other FROM links
    UNION
    SELECT r.tenant_id, r.payment, b.payment
    FROM reach r JOIN links a ON a.tenant_id = r.tenant_id AND a.payment = r.other
    JOIN links b ON b.tenant_id = a.tenant_id AND b.invoice = a.invoice
), grouped AS (
    SELECT tenant_id, payment, min(other) AS group_id FROM reach GROUP BY ALL
), members AS (
    SELECT g.tenant_id, group_id, kind, doc_id, amount, NULL::BIGINT AS seller
    FROM grouped g JOIN trade_documents d
      ON d.tenant_id = g.tenant_id AND d.kind = 'payment' AND d.doc_id = g.payment
    UNION
    SELECT g.tenant_id, group_id, kind, doc_id, amount, seller
    FROM grouped g JOIN links l USING (tenant_id, payment)
    JOIN invoices i ON i.tenant_id = g.tenant_id AND i.doc_id = l.invoice
)
SELECT tenant_id, group_id, count(*) FILTER (kind = 'payment') AS payments,
       count(*) FILTER (kind = 'invoice') AS invoices,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(28, 3) AS paid,
       coalesce(sum(amount) FILTER (kind = 'invoice'), 0)::DECIMAL(28, 3) AS invoiced,
       count(DISTINCT seller) AS sellers
FROM members GROUP BY tenant_id, group_id
"""

_RECEIVABLES_AS_OF = "TIMESTAMPTZ '2025-04-20 00:00:00+00'"

OPEN_RECEIVABLES = f"""
WITH RECURSIVE invoices AS (
    FROM ({_INVOICES})
    WHERE move_type = 'out_invoice' AND amount > 0 AND created_at <= {_RECEIVABLES_AS_OF}
), payments AS (
    FROM trade_documents
    WHERE {_IS_COLLECTION} AND amount > 0 AND created_at <= {_RECEIVABLES_AS_OF}
), claims AS MATERIALIZED (
    SELECT tenant_id, p.doc_id AS payment_id, i.doc_id AS invoice_id, p.created_at AS paid_at,
           p.amount AS funds, i.amount AS owed,
           row_number() OVER (
               PARTITION BY tenant_id
               ORDER BY p.created_at, p.doc_id, list_position(p.invoice_ids, i.doc_id)
           ) AS turn
    FROM payments p JOIN invoices i USING (tenant_id)
    WHERE list_contains(p.invoice_ids, i.doc_id) AND p.currency IS NOT DISTINCT FROM i.currency
), books (tenant_id, turn, entries) AS (
    SELECT DISTINCT tenant_id, 0::BIGINT,
           []::STRUCT(payment BIGINT, invoice BIGINT, paid DECIMAL(38, 3))[]
    FROM claims
    UNION ALL
    SELECT c.tenant_id, c.turn, list_append(entries, {{
        'payment': payment_id, 'invoice': invoice_id, 'paid': least(
            funds - coalesce(list_sum([e.paid FOR e IN entries IF e.payment = payment_id]), 0),
            owed - coalesce(list_sum([e.paid FOR e IN entries IF e.invoice = invoice_id]), 0))
    }})
    FROM books b JOIN claims c ON c.tenant_id = b.tenant_id AND c.turn = b.turn + 1
), received AS (
    SELECT tenant_id, invoice_id AS doc_id, sum(entries[-1].paid) AS paid, count(*) AS instalments,
           max(paid_at) AS last_paid_at
    FROM books JOIN claims USING (tenant_id, turn) WHERE entries[-1].paid > 0 GROUP BY ALL
)
SELECT tenant_id, doc_id AS invoice_id, partner_id, seller AS salesperson_employee_id, currency,
       amount, (amount - coalesce(paid, 0))::DECIMAL(18, 3) AS open_amount,
       coalesce(instalments, 0) AS payments, if(open_amount = 0, last_paid_at, NULL) AS settled_at,
       if(open_amount = 0, NULL,
          (epoch_us({_RECEIVABLES_AS_OF}) - epoch_us(created_at)) // 86400000000) AS age_days
FROM invoices LEFT JOIN received USING (tenant_id, doc_id)
"""
