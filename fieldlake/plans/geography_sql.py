"""Brute-force DuckDB reference queries for the geography jobs."""

from fieldlake.plans.attendance_sql import PUNCH_SITE_AUDIT
from fieldlake.plans.shared_sql import (
    PARTNERS,
    PUNCHES,
    SITES,
    TENANT_TIMEZONES,
    haversine,
    has_valid_coordinates,
    build_scored_visits_sql,
    unix_seconds,
)

_IS_LOCATED = has_valid_coordinates("lat", "lon")
_A_TO_B_DISTANCE = haversine("a.lat", "a.lon", "b.lat", "b.lon")

_CHECK_INS = f"""
SELECT *, check_in_latitude AS lat, check_in_longitude AS lon FROM ({build_scored_visits_sql()}) WHERE {_IS_LOCATED}
"""

DAILY_ROUTE_DISTANCE = f"""
WITH stops AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant_id, salesperson_employee_id, route_date ORDER BY check_in, visit_id) n
    FROM (SELECT v.*, timezone(coalesce(tz, 'UTC'), check_in)::DATE AS route_date
          FROM ({_CHECK_INS}) v LEFT JOIN ({TENANT_TIMEZONES}) USING (tenant_id))
    WHERE salesperson_employee_id IS NOT NULL
), legs AS (
    SELECT b.*, if(a.lat IS NULL, 0, {_A_TO_B_DISTANCE}) AS leg_m
    FROM stops b LEFT JOIN (SELECT * REPLACE (n + 1 AS n) FROM stops) a
        USING (tenant_id, salesperson_employee_id, route_date, n)
)
SELECT tenant_id, salesperson_employee_id, route_date, count(*) AS stops,
       sum(leg_m) AS route_m, max(leg_m) AS longest_leg_m
FROM legs GROUP BY ALL
"""

IMPOSSIBLE_TRAVEL = f"""
WITH positions AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant_id, employee_id ORDER BY ts, entity, record_id) AS n
    FROM (SELECT tenant_id, 'punch' AS entity, punch_id AS record_id, employee_id, ts, lat, lon
          FROM ({PUNCHES}) WHERE {_IS_LOCATED}
          UNION ALL
          SELECT tenant_id, 'visit', visit_id, salesperson_employee_id, check_in, lat, lon
          FROM ({_CHECK_INS}))
)
SELECT b.tenant_id, b.entity, b.record_id, b.employee_id,
       a.entity AS previous_entity, a.record_id AS previous_id,
       {_A_TO_B_DISTANCE} AS distance_m, {unix_seconds("b.ts")} - {unix_seconds("a.ts")} AS gap_s
FROM positions a JOIN positions b
  ON b.tenant_id = a.tenant_id AND b.employee_id = a.employee_id AND b.n = a.n + 1
WHERE distance_m > 1000 AND distance_m > 50 * gap_s
"""

REUSED_CHECKIN_COORDINATES = f"""
SELECT tenant_id, salesperson_employee_id,
       round(lat * 1e7)::BIGINT AS latitude_e7, round(lon * 1e7)::BIGINT AS longitude_e7,
       count(DISTINCT partner_id) AS customers, count(*) AS visits,
       min(check_in) AS first_at, max(check_in) AS last_at
FROM ({_CHECK_INS}) WHERE salesperson_employee_id IS NOT NULL GROUP BY ALL HAVING customers >= 3
"""

OFFSITE_NEAREST_CUSTOMER = f"""
WITH a AS (SELECT * FROM ({_CHECK_INS}) WHERE NOT within_geofence), near AS (
    SELECT tenant_id, visit_id, b.partner_id AS candidate, {_A_TO_B_DISTANCE} AS metres
    FROM a JOIN (SELECT * FROM ({PARTNERS}) WHERE {_IS_LOCATED}) b USING (tenant_id)
    WHERE b.partner_id IS DISTINCT FROM a.partner_id AND metres <= 150
)
SELECT tenant_id, visit_id, count(candidate) AS candidates,
       first(candidate ORDER BY metres, candidate) AS nearest_partner_id, min(metres) AS nearest_m
FROM a LEFT JOIN near USING (tenant_id, visit_id) GROUP BY tenant_id, visit_id
"""

OVERLAPPING_SITES = f"""
WITH circles AS (SELECT * FROM ({SITES}) WHERE {_IS_LOCATED} AND isfinite(radius) AND radius >= 0)
SELECT tenant_id, a.site_id, b.site_id AS other_site_id, {_A_TO_B_DISTANCE} AS distance_m,
       distance_m <= abs(a.radius - b.radius) AS nested
FROM circles a JOIN circles b USING (tenant_id)
WHERE a.site_id < b.site_id AND distance_m <= a.radius + b.radius
"""

CUSTOMER_LOCATION_SUGGESTIONS = f"""
WITH check_ins AS ({_CHECK_INS}), medians AS (
    SELECT tenant_id, partner_id, count(*) AS checkins,
           list_sort(list(lat))[(count(*) + 1) // 2] AS lat,
           list_sort(list(lon))[(count(*) + 1) // 2] AS lon
    FROM check_ins GROUP BY tenant_id, partner_id HAVING count(*) >= 5
), support AS (
    SELECT tenant_id, partner_id, count(*) FILTER ({_A_TO_B_DISTANCE} <= 150) AS supporting
    FROM check_ins a JOIN medians b USING (tenant_id, partner_id) GROUP BY ALL
)
SELECT tenant_id, partner_id, checkins, b.lat AS suggested_latitude, b.lon AS suggested_longitude,
       CASE WHEN {has_valid_coordinates("a.lat", "a.lon")} THEN {_A_TO_B_DISTANCE} END AS offset_m, supporting
FROM ({PARTNERS}) a JOIN medians b USING (tenant_id, partner_id)
JOIN support USING (tenant_id, partner_id)
WHERE coalesce(offset_m > 150, true)
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT *, replace(lower(name), ' ', '') AS plain FROM ({PARTNERS}) WHERE {_IS_LOCATED}
), links AS (
    SELECT tenant_id, a.partner_id, b.partner_id AS other
    FROM named a JOIN named b USING (tenant_id, plain) WHERE plain <> '' AND {_A_TO_B_DISTANCE} <= 50
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.tenant_id, r.partner_id, l.other
    FROM reach r JOIN links l ON l.tenant_id = r.tenant_id AND l.partner_id = r.other
)
SELECT tenant_id, partner_id, min(other) AS group_id, count(*) AS group_size
FROM reach GROUP BY ALL HAVING count(*) > 1
"""

UNLISTED_SITE_DISCOVERY = f"""
WITH RECURSIVE strays AS (
    SELECT p.*, [floor(round(lat * 1e7) / 1e4), floor(round(lon * 1e7) / 1e4)]::BIGINT[] AS cell
    FROM ({PUNCHES}) p JOIN ({PUNCH_SITE_AUDIT}) USING (tenant_id, punch_id)
    WHERE verdict = 'outside' AND {_IS_LOCATED}
), dense AS (
    SELECT tenant_id, cell FROM strays GROUP BY ALL HAVING count(*) >= 3
), reach AS (
    SELECT tenant_id, cell, cell AS other FROM dense
    UNION
    SELECT tenant_id, r.cell, d.cell FROM reach r JOIN dense d USING (tenant_id)
    WHERE abs(d.cell[1] - r.other[1]) <= 1 AND abs(d.cell[2] - r.other[2]) <= 1
)
SELECT tenant_id, place[1] AS cell_row, place[2] AS cell_column, count(DISTINCT cell) AS cells,
       count(*) AS punches, count(DISTINCT employee_id) AS employees,
       avg(lat) AS latitude, avg(lon) AS longitude
FROM strays JOIN (SELECT tenant_id, cell, min(other) AS place FROM reach GROUP BY ALL)
    USING (tenant_id, cell)
GROUP BY tenant_id, place
"""
