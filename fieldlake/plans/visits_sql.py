"""DuckDB SQL reference queries for the visit jobs."""

from fieldlake.plans.attendance_sql import ATTENDANCE_BUILD
from fieldlake.plans.shared_sql import (
    EDITED_PARTNERS,
    VISITS,
    TENANT_TIMEZONES,
    build_latest_changes_sql,
    build_scored_visits_sql,
    utc_date,
)

_AS_OF = "TIMESTAMPTZ '2025-04-10 12:00:00+00'"

VISIT_GEOFENCE_SCORING = f"""
SELECT tenant_id, visit_id, partner_id, has_fix, distance_m, geofence_radius_m, within_geofence
FROM ({build_scored_visits_sql()})
"""

_EDITED_VISITS = f"""
SELECT v.tenant_id, visit_id,
       if(e.seq IS NULL, v.partner_id, e.partner_id) AS partner_id,
       if(e.seq IS NULL, check_in_latitude, round(e.latitude, 7)) AS check_in_latitude,
       if(e.seq IS NULL, check_in_longitude, round(e.longitude, 7)) AS check_in_longitude,
       if(e.seq IS NULL, geofence_radius_m, coalesce(e.radius_m, 150)) AS geofence_radius_m
FROM ({VISITS}) v LEFT JOIN ({build_latest_changes_sql("field.visit")}) e
  ON e.tenant_id = v.tenant_id AND e.record_id = v.visit_id
WHERE e.op IS DISTINCT FROM 'unlink'
"""
_EDITED_CUSTOMERS = f"""
SELECT tenant_id, partner_id, NULL AS name,
       round(partner_latitude, 7) AS lat, round(partner_longitude, 7) AS lon
FROM ({EDITED_PARTNERS})
"""

VISIT_GEOFENCE_REFRESH = f"""
SELECT tenant_id, visit_id, n.partner_id, n.has_fix, n.distance_m, n.geofence_radius_m,
       n.within_geofence, n.within_geofence <> o.within_geofence AS verdict_changed
FROM ({build_scored_visits_sql(_EDITED_VISITS, _EDITED_CUSTOMERS)}) n JOIN ({build_scored_visits_sql()}) o USING (tenant_id, visit_id)
"""

VISIT_COMPLIANCE_REPORT = f"""
SELECT tenant_id, row_level,
       if(row_level = 'total', NULL, s.salesperson_employee_id) AS salesperson_employee_id,
       count(*) FILTER (within_geofence) AS on_site,
       count(*) FILTER (NOT within_geofence) AS off_site, count(*) AS visits
FROM (SELECT *, unnest(['salesperson', 'total']) AS row_level FROM ({build_scored_visits_sql()})) s
GROUP BY ALL
"""

VISIT_SEARCH = f"""
SELECT search_name, tenant_id, visit_id, partner_id, salesperson_employee_id, purpose, outcome,
       state, within_geofence
FROM (SELECT *, unnest(['offsite_done', 'won_on_site', 'pending_with_user', 'kiosks']) search_name
      FROM ({build_scored_visits_sql()}))
WHERE CASE search_name
    WHEN 'offsite_done'
        THEN purpose IN ('sales', 'collection') AND state = 'done' AND NOT within_geofence
    WHEN 'won_on_site' THEN outcome IN ('order_placed', 'follow_up') AND within_geofence
    WHEN 'pending_with_user' THEN state IN ('draft', 'open') AND user_id IS NOT NULL
    WHEN 'kiosks' THEN regexp_matches(customer_name, '[kK][iI][oO][sS][kK]') END
"""

VISITS_IN_PERIOD = f"""
SELECT if(unit = 'day', 'today', 'this_month') AS period_name, tenant_id, visit_id, check_in,
       timezone(tz, date_trunc(unit, timezone(tz, {_AS_OF}))::TIMESTAMP) AS period_start
FROM (SELECT v.*, coalesce(z.tz, 'UTC') AS tz, unnest(['day', 'month']) AS unit
      FROM ({VISITS}) v LEFT JOIN ({TENANT_TIMEZONES}) z USING (tenant_id))
WHERE check_in >= period_start
"""

VISIT_GROUP_COUNTS = f"""
SELECT tenant_id, grouped_by,
       if(grouped_by LIKE 'salesperson%', s.salesperson_employee_id, NULL) salesperson_employee_id,
       if(grouped_by = 'customer', s.partner_id, NULL) AS partner_id,
       if(grouped_by = 'purpose', s.purpose, NULL) AS purpose,
       if(grouped_by LIKE '%verdict', s.within_geofence, NULL) AS within_geofence,
       if(grouped_by = 'month', date_trunc('month', {utc_date("check_in")})::DATE, NULL)
           AS visit_month,
       count(*) AS visits
FROM (SELECT *, unnest(['salesperson', 'customer', 'purpose', 'verdict', 'month',
                        'salesperson_verdict']) AS grouped_by FROM ({build_scored_visits_sql()})) s
GROUP BY ALL
"""

LATEST_VISITS = f"""
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY check_in DESC, visit_id DESC)::INTEGER
           AS list_rank,
       visit_id, check_in, customer_name, distance_m, within_geofence
FROM ({build_scored_visits_sql()}) QUALIFY list_rank <= 50
"""


def _map_link(prefix: str) -> str:
    latitude, longitude = (
        f"""CASE WHEN isfinite({column}) AND {column} <> 0
            THEN regexp_replace(rtrim(printf('%.7f', {column}), '0'), '[.]$', '.0') ELSE '0.0' END"""
        for column in (f"{prefix}_latitude", f"{prefix}_longitude")
    )
    return f"'http://maps.google.com/maps?q=' || {latitude} || ',' || {longitude} AS {prefix}_map"


LOCATION_REPORT = f"""
SELECT tenant_id, 'visit' AS entity, visit_id AS record_id, salesperson_employee_id AS employee_id,
       {_map_link("check_in")}, {_map_link("check_out")}
FROM ({VISITS})
UNION ALL
SELECT tenant_id, 'attendance', attendance_id, employee_id,
       {_map_link("check_in")}, {_map_link("check_out")}
FROM ({ATTENDANCE_BUILD})
"""

GEOFENCE_RADIUS_SWEEP = f"""
WITH trials AS (SELECT *, unnest([25, 50, 100, 150, 250, 500, 1000]) AS radius_m FROM ({build_scored_visits_sql()}))
SELECT tenant_id, radius_m, count(*) AS visits, count(*) FILTER (inside) AS on_site,
       count(*) FILTER (inside AND NOT within_geofence) AS gained,
       count(*) FILTER (within_geofence AND NOT inside) AS lost
FROM (SELECT *, has_fix AND distance_m <= radius_m AS inside FROM trials) GROUP BY ALL
"""

CUSTOMER_COVERAGE = f"""
SELECT *, CASE WHEN visits = 0 THEN 'never' WHEN last_on_site_at IS NULL THEN 'unproven'
               WHEN last_on_site_at >= {_AS_OF} - INTERVAL 720 HOUR THEN 'covered'
               ELSE 'lapsed' END AS coverage
FROM (SELECT tenant_id, partner_id, count(visit_id) AS visits, max(check_in) AS last_visit_at,
             last(salesperson_employee_id ORDER BY check_in, visit_id) AS last_salesperson_id,
             max(check_in) FILTER (within_geofence) AS last_on_site_at
      FROM partners LEFT JOIN (SELECT * FROM ({build_scored_visits_sql()}) WHERE check_in <= {_AS_OF})
          USING (tenant_id, partner_id)
      GROUP BY tenant_id, partner_id)
"""

TEAM_COMPLIANCE_ROLLUP = f"""
WITH RECURSIVE lines AS (
    SELECT tenant_id, employee_id AS member, employee_id, parent_id, [employee_id] AS path
    FROM employees
    UNION ALL
    SELECT l.tenant_id, member, e.employee_id, e.parent_id, list_append(path, e.employee_id)
    FROM lines l JOIN employees e ON e.tenant_id = l.tenant_id AND e.employee_id = l.parent_id
    WHERE NOT list_contains(path, e.employee_id)
)
SELECT l.tenant_id, employee_id, count(DISTINCT member) AS team_size,
       max(len(path) - 1)::INTEGER AS depth, count(visit_id) AS visits,
       count(*) FILTER (within_geofence) AS on_site_visits
FROM lines l LEFT JOIN ({build_scored_visits_sql()}) s
  ON s.tenant_id = l.tenant_id AND s.salesperson_employee_id = l.member
GROUP BY l.tenant_id, employee_id
"""
