"""DuckDB reference queries for the attendance and site jobs."""

from fieldlake.plans.shared_sql import (
    PUNCHES,
    SITES,
    VISITS,
    TENANT_TIMEZONES,
    has_fix,
    haversine,
    unix_seconds,
)


def _paired_punches_sql(condition: str = "true") -> str:
    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, employee_id ORDER BY ts, punch_id) AS n
        FROM ({PUNCHES}) WHERE {condition}
    )
    SELECT i.tenant_id, i.punch_id AS attendance_id, i.employee_id,
           i.ts AS check_in, o.ts AS check_out,
           i.lat AS check_in_latitude, i.lon AS check_in_longitude,
           o.lat AS check_out_latitude, o.lon AS check_out_longitude,
           o.punch_id AS check_out_punch_id
    FROM numbered i LEFT JOIN numbered o
      ON o.tenant_id = i.tenant_id AND o.employee_id = i.employee_id AND o.n = i.n + 1
    WHERE i.n % 2 = 1
    """


ATTENDANCE_BUILD = (
    f"SELECT * EXCLUDE (check_out_punch_id) FROM ({_paired_punches_sql()})"
)

ATTENDANCE_LATE_MERGE = f"""
WITH earlier AS ({_paired_punches_sql("received_at < TIMESTAMPTZ '2025-03-20 00:00:00+00'")}),
     merged AS ({_paired_punches_sql()})
SELECT tenant_id, attendance_id, m.employee_id, m.check_in, m.check_out, m.check_out_punch_id,
       CASE WHEN e.employee_id IS NULL THEN 'inserted'
            WHEN e.check_out_punch_id IS DISTINCT FROM m.check_out_punch_id THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged m LEFT JOIN earlier e USING (tenant_id, attendance_id)
UNION ALL
SELECT tenant_id, attendance_id, employee_id, check_in, check_out, check_out_punch_id, 'deleted'
FROM earlier ANTI JOIN merged USING (tenant_id, attendance_id)
"""

_PUNCH_SITE_COORDINATES = ("p.lat", "p.lon", "s.lat", "s.lon")

PUNCH_SITE_AUDIT = f"""
WITH p AS ({PUNCHES}), assigned AS (
    SELECT e.employee_id, s.* FROM employees e JOIN ({SITES}) s
      ON s.tenant_id = e.tenant_id AND list_contains(e.site_ids, s.site_id)
), measured AS (
    SELECT tenant_id, punch_id, site_id, radius,
           if({has_fix(*_PUNCH_SITE_COORDINATES)}, {haversine(*_PUNCH_SITE_COORDINATES)}, NULL) AS distance_m
    FROM p JOIN assigned s USING (tenant_id, employee_id)
), nearest AS (
    SELECT * FROM measured WHERE distance_m <= radius AND NOT isnan(radius)
    QUALIFY row_number() OVER (PARTITION BY tenant_id, punch_id ORDER BY distance_m, site_id) = 1
)
SELECT tenant_id, punch_id, employee_id,
       CASE WHEN e.traceable_type IS DISTINCT FROM 'Company Site' THEN 'unrestricted'
            WHEN a.has_site IS NULL THEN 'no_site'
            WHEN NOT {has_fix("p.lat", "p.lon")} THEN 'no_fix'
            WHEN n.site_id IS NOT NULL THEN 'inside' ELSE 'outside' END AS verdict,
       verdict IN ('unrestricted', 'inside') AS allowed, n.site_id, n.distance_m
FROM p LEFT JOIN employees e USING (tenant_id, employee_id)
LEFT JOIN (SELECT DISTINCT tenant_id, employee_id, true AS has_site FROM assigned) a
    USING (tenant_id, employee_id)
LEFT JOIN nearest n USING (tenant_id, punch_id)
"""

ATTENDANCE_EXCEPTIONS = f"""
WITH audit AS ({PUNCH_SITE_AUDIT}), timed AS (
    SELECT *, {unix_seconds("check_out")} - {unix_seconds("check_in")} AS duration_s FROM ({_paired_punches_sql()})
)
SELECT a.tenant_id, attendance_id, a.employee_id, check_in, duration_s,
       concat_ws(',', CASE WHEN check_out IS NULL THEN 'open' END,
                      CASE WHEN duration_s < 60 THEN 'too_short' END,
                      CASE WHEN duration_s > 57600 THEN 'too_long' END,
                      CASE WHEN NOT i.allowed THEN 'check_in_off_site' END,
                      CASE WHEN NOT o.allowed THEN 'check_out_off_site' END) AS problems
FROM timed a JOIN audit i ON i.tenant_id = a.tenant_id AND i.punch_id = attendance_id
LEFT JOIN audit o ON o.tenant_id = a.tenant_id AND o.punch_id = check_out_punch_id
WHERE problems <> ''
"""

ATTENDANCE_TIMESHEET = f"""
WITH closed AS (
    SELECT a.*, coalesce(z.tz, 'UTC') AS tz
    FROM ({_paired_punches_sql()}) a LEFT JOIN ({TENANT_TIMEZONES}) z USING (tenant_id) WHERE check_out IS NOT NULL
), spread AS (
    SELECT *, unnest(generate_series(
        date_trunc('day', timezone(tz, check_in)), timezone(tz, check_out), INTERVAL 1 DAY
    )) AS midnight FROM closed
), covered AS (
    SELECT *, {unix_seconds("least(check_out, timezone(tz, midnight + INTERVAL 1 DAY))")}
              - {unix_seconds("greatest(check_in, timezone(tz, midnight))")} AS covered_s
    FROM spread
)
SELECT tenant_id, employee_id, midnight::DATE AS work_date,
       sum(covered_s)::BIGINT AS worked_s, count(*) AS attendances
FROM covered WHERE covered_s > 0 GROUP BY ALL
"""

ATTENDANCE_VISIT_NESTING = f"""
SELECT a.tenant_id, attendance_id, employee_id, count(visit_id)::INTEGER AS visit_count,
       coalesce(list(visit_id ORDER BY v.check_in, visit_id) FILTER (visit_id IS NOT NULL), [])
           AS visit_ids
FROM ({_paired_punches_sql()}) a LEFT JOIN ({VISITS}) v
  ON v.tenant_id = a.tenant_id AND v.salesperson_employee_id = a.employee_id
 AND v.check_in >= a.check_in AND v.check_in < coalesce(a.check_out, 'infinity')
GROUP BY a.tenant_id, attendance_id, employee_id
"""

EMPLOYEE_VISIT_LOG = f"""
SELECT tenant_id, visit_id, salesperson_employee_id AS employee_id, attendance_id, check_in
FROM ({VISITS}) LEFT JOIN (
    SELECT tenant_id, attendance_id, unnest(visit_ids) AS visit_id FROM ({ATTENDANCE_VISIT_NESTING})
) USING (tenant_id, visit_id)
WHERE salesperson_employee_id IS NOT NULL
"""

SITE_OCCUPANCY = f"""
WITH stays AS (
    SELECT a.*, p.site_id FROM ({_paired_punches_sql()}) a JOIN ({PUNCH_SITE_AUDIT}) p
      ON p.tenant_id = a.tenant_id AND p.punch_id = a.attendance_id
), peaks AS (
    SELECT tenant_id, site_id, moment, count(*) AS present
    FROM (SELECT DISTINCT tenant_id, site_id, check_in AS moment FROM stays)
    JOIN stays USING (tenant_id, site_id)
    WHERE check_in <= moment AND moment < coalesce(check_out, 'infinity')
    GROUP BY tenant_id, site_id, moment
    QUALIFY row_number() OVER (PARTITION BY tenant_id, site_id ORDER BY present DESC, moment) = 1
)
SELECT tenant_id, site_id, count(attendance_id) AS attendances,
       count(DISTINCT employee_id) AS employees,
       coalesce(max(present), 0) AS peak_present, max(moment) AS peak_at
FROM sites LEFT JOIN stays USING (tenant_id, site_id) LEFT JOIN peaks USING (tenant_id, site_id)
GROUP BY tenant_id, site_id
"""

SITE_NESTING = """
WITH owned AS (
    SELECT 'company' AS owner_kind, company_id AS owner_id, * FROM sites
    WHERE company_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'employee' AS owner_kind, employee_id AS owner_id, e.tenant_id, s.* EXCLUDE (tenant_id)
    FROM employees e LEFT JOIN sites s
      ON s.tenant_id = e.tenant_id AND list_contains(e.site_ids, s.site_id)
)
SELECT tenant_id, owner_kind, owner_id, count(site_id)::INTEGER AS site_count,
       coalesce(list(struct_pack(site_id, name, latitude, longitude, radius) ORDER BY site_id)
                FILTER (site_id IS NOT NULL), []) AS sites
FROM owned GROUP BY tenant_id, owner_kind, owner_id
"""

ATTENDANCE_SITES = f"""
WITH audited AS ({PUNCH_SITE_AUDIT})
SELECT a.tenant_id, attendance_id, a.employee_id, check_in, check_out, i.site_id,
       s.name AS site_name, o.site_id AS check_out_site_id
FROM ({_paired_punches_sql()}) a
JOIN audited i ON i.tenant_id = a.tenant_id AND i.punch_id = attendance_id
LEFT JOIN audited o ON o.tenant_id = a.tenant_id AND o.punch_id = check_out_punch_id
LEFT JOIN sites s ON s.tenant_id = a.tenant_id AND s.site_id = i.site_id
"""
