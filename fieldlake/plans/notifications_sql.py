"""DuckDB SQL reference queries for the notification and leave jobs."""

from fieldlake.plans.shared_sql import ENABLED_CHANGES

_WRITTEN_AT = "strftime(timezone('UTC', write_date), '%Y-%m-%d %H:%M:%S.%f')"

_LEAVE_DECISIONS = f"""
SELECT * FROM ({ENABLED_CHANGES})
WHERE model = 'hr.leave' AND op = 'write' AND list_contains(written_fields, 'state')
  AND state IN ('validate', 'refuse') AND employee_id IS NOT NULL
"""

LEAVE_NOTIFICATIONS = f"""
SELECT tenant_id, seq, employee_id, 'hr_leave' AS category,
       if(state = 'validate', 'hr_leave.approved', 'hr_leave.refused') AS msg_key,
       coalesce(leave_type, '') AS leave_type, '/notifications/leave/' || record_id AS route,
       'hr_leave:' || record_id || ':' || state AS dedupe_key
FROM ({_LEAVE_DECISIONS})
"""

EMPLOYEE_NOTIFICATIONS = f"""
SELECT tenant_id, seq, record_id AS employee_id, 'back_office' AS category,
       CASE WHEN written_fields && ['department_id', 'job_id', 'parent_id', 'work_location_id']
                THEN 'back_office.assignment_changed'
            WHEN written_fields && ['job_title', 'work_email', 'mobile_phone', 'work_phone']
                THEN 'back_office.profile_updated' END AS msg_key,
       '/notifications/profile/' || record_id AS route,
       concat_ws(':', 'back_office:employee', record_id, msg_key, {_WRITTEN_AT}) AS dedupe_key
FROM ({ENABLED_CHANGES})
WHERE model = 'hr.employee' AND op = 'write' AND msg_key IS NOT NULL
  AND coalesce(actor_uid <> integration_uid, true)
"""

ATTENDANCE_NOTIFICATIONS = f"""
SELECT tenant_id, seq, employee_id, 'back_office' AS category,
       'back_office.attendance_edited' AS msg_key,
       '/notifications/attendance/' || record_id AS route,
       concat_ws(':', 'back_office:attendance', record_id, {_WRITTEN_AT}) AS dedupe_key
FROM ({ENABLED_CHANGES})
WHERE model = 'hr.attendance' AND op = 'write' AND written_fields && ['check_in', 'check_out']
  AND employee_id IS NOT NULL
  AND integration_uid IS NOT NULL AND actor_uid IS DISTINCT FROM integration_uid
"""

PAYMENT_INVOICE_REFS = """
SELECT p.tenant_id, p.doc_id,
       coalesce(string_agg(i.name, ', ' ORDER BY list_position(p.invoice_ids, i.doc_id)), '')
           AS invoice_names
FROM trade_documents p LEFT JOIN (FROM trade_documents WHERE kind = 'invoice' AND name <> '') i
  ON i.tenant_id = p.tenant_id AND list_contains(p.invoice_ids, i.doc_id)
WHERE p.kind = 'payment'
GROUP BY p.tenant_id, p.doc_id
"""

PAYMENT_NOTIFICATIONS = f"""
WITH settled AS ({PAYMENT_INVOICE_REFS})
SELECT c.tenant_id, seq, p.partner_id, coalesce(customer.name, '') AS customer_name,
       coalesce(amount, 0) AS amount, coalesce(currency, '') AS currency,
       coalesce(nullif(journal_name, ''), method_line_name, '') AS method,
       coalesce(nullif(invoice_names, ''), nullif(memo, ''), ref, '') AS invoice_ref,
       coalesce(p.payment_date::VARCHAR, move_date::VARCHAR, '') AS payment_date,
       'payment.received:' || record_id AS dedupe_key
FROM ({ENABLED_CHANGES}) c
JOIN trade_documents p ON p.tenant_id = c.tenant_id AND p.kind = 'payment' AND p.doc_id = record_id
LEFT JOIN settled s ON s.tenant_id = p.tenant_id AND s.doc_id = p.doc_id
LEFT JOIN partners customer
  ON customer.tenant_id = p.tenant_id AND customer.partner_id = p.partner_id
WHERE model = 'account.payment' AND op = 'post'
  AND payment_type = 'inbound' AND partner_type = 'customer' AND p.partner_id IS NOT NULL
"""

LEAVE_STATE_HISTORY = """
WITH steps AS (
    SELECT DISTINCT tenant_id, record_id AS leave_id, seq, commit_ts, employee_id,
           if(op = 'unlink', 'deleted', state) AS state
    FROM record_changes
    WHERE committed AND model = 'hr.leave' AND op IN ('create', 'write', 'unlink')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, leave_id ORDER BY seq)
            - row_number() OVER (PARTITION BY tenant_id, leave_id, state ORDER BY seq) AS island
    FROM steps
), runs AS (
    SELECT tenant_id, leave_id, state, min(seq) AS first_seq, count(*) AS change_count,
           first(employee_id ORDER BY seq) AS employee_id, first(commit_ts ORDER BY seq) valid_from
    FROM islands GROUP BY tenant_id, leave_id, state, island
)
SELECT tenant_id, leave_id, (row_number() OVER history)::INTEGER AS version, state, employee_id,
       valid_from, lead(valid_from) OVER history AS valid_to, change_count
FROM runs WINDOW history AS (PARTITION BY tenant_id, leave_id ORDER BY first_seq)
"""

MISLEADING_LEAVE_NOTICES = f"""
SELECT tenant_id, record_id AS leave_id, arg_max(employee_id, seq) AS employee_id,
       arg_max(state, seq) FILTER (told) AS told_state, arg_max(state, seq) AS final_state,
       max(seq) AS final_seq, count(*) AS decisions
FROM (SELECT *, seq = min(seq) OVER (PARTITION BY tenant_id, record_id, state) AS told
      FROM ({_LEAVE_DECISIONS}))
GROUP BY tenant_id, record_id HAVING told_state <> final_state
"""
