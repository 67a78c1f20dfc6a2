"""Pieces of DuckDB SQL that several result statements share.

The statements favour being obviously right over being fast, and share no code with the jobs.
"""


def haversine(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Metres between two points."""
    return f"""(2 * 6371000.0 * asin(sqrt(least(1, abs(
        pow(sin((radians({other_lat}) - radians({lat})) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
        * pow(sin((radians({other_lon}) - radians({lon})) / 2), 2))))))"""


def has_fix(*coordinates: str) -> str:
    """Whether all the coordinates are finite and non-zero."""
    return f"coalesce({' AND '.join(f'isfinite({c}) AND {c} <> 0' for c in coordinates)}, false)"


def has_valid_coordinates(lat: str, lon: str) -> str:
    """Whether a point has a fix and lies on the globe."""
    return f"({has_fix(lat, lon)} AND abs({lat}) <= 90 AND abs({lon}) <= 180)"


def unix_seconds(moment: str) -> str:
    """An instant in whole Unix seconds."""
    return f"floor(epoch_us({moment}) / 1e6)::BIGINT"


def utc_date(moment: str) -> str:
    """The UTC date of an instant."""
    return f"timezone('UTC', {moment})::DATE"


def hmac_hex(secret: str, message: str) -> str:
    """The hex HMAC-SHA256 of a message."""
    key = (
        f"CASE WHEN strlen({secret}) > 64 THEN sha256({secret}) ELSE hex({secret}) END"
    )
    inner, outer = (
        f"xor(unhex(rpad({key}, 128, '0'))::BIT, unhex(repeat('{mask}', 64))::BIT)::BLOB"
        for mask in ("36", "5c")
    )
    return f"sha256({outer} || unhex(sha256({inner} || encode({message}))))"


def json_object(text: str) -> str:
    """The text as JSON if it is one object without repeated keys, else null."""
    parsed = f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"
    return f"""CASE WHEN json_type({parsed}) = 'OBJECT'
        AND len(json_keys({parsed})) = len(list_distinct(json_keys({parsed}))) THEN {parsed} END"""


def json_string(document: str, name: str) -> str:
    """A top-level value if it is a string."""
    return f"if(json_type({document}, '{name}') = 'VARCHAR', {document} ->> '{name}', NULL)"


VISITS = """
SELECT DISTINCT * EXCLUDE (notes, signature, photo) REPLACE (
    coalesce(check_in, received_at) AS check_in,
    coalesce(purpose, 'sales') AS purpose,
    coalesce(state, 'draft') AS state,
    coalesce(geofence_radius_m, 150) AS geofence_radius_m,
    round(check_in_latitude, 7) AS check_in_latitude,
    round(check_in_longitude, 7) AS check_in_longitude,
    round(check_out_latitude, 7) AS check_out_latitude,
    round(check_out_longitude, 7) AS check_out_longitude)
FROM visits
"""

PARTNERS = """
SELECT tenant_id, partner_id, name,
       round(partner_latitude, 7) AS lat, round(partner_longitude, 7) AS lon
FROM partners
"""

PUNCHES = """
SELECT DISTINCT tenant_id, punch_id, employee_id, ts, received_at,
       round(latitude, 7) AS lat, round(longitude, 7) AS lon
FROM punches
"""

SITES = """
SELECT tenant_id, site_id, radius, round(latitude, 7) AS lat, round(longitude, 7) AS lon FROM sites
"""

TENANT_TIMEZONES = "SELECT tenant_id, tz FROM tenants WHERE tz IN (SELECT name FROM pg_timezone_names())"

ENABLED_CHANGES = """
SELECT c.*, t.integration_uid
FROM (SELECT DISTINCT * FROM record_changes) c JOIN tenants t USING (tenant_id)
WHERE c.committed AND t.tenant_id <> '' AND t.webhook_url <> '' AND t.webhook_secret <> ''
"""


def build_scored_visits_sql(visits: str = VISITS, partners: str = PARTNERS) -> str:
    """Visits with their customer's name, distance and verdict."""
    points = ("v.check_in_latitude", "v.check_in_longitude", "p.lat", "p.lon")
    return f"""
    SELECT *, has_fix AND NOT isnan(geofence_radius_m) AND distance_m <= geofence_radius_m
              AS within_geofence
    FROM (SELECT v.*, p.name AS customer_name, {has_fix(*points)} AS has_fix,
                 CASE WHEN {has_fix(*points)} THEN {haversine(*points)} ELSE 0 END AS distance_m
          FROM ({visits}) v LEFT JOIN ({partners}) p USING (tenant_id, partner_id))
    """


def build_latest_changes_sql(model: str) -> str:
    """Per record of a model, its committed create, write or unlink with the highest seq."""
    return f"""
    SELECT * FROM record_changes
    WHERE committed AND model = '{model}' AND op IN ('create', 'write', 'unlink')
    QUALIFY row_number() OVER (PARTITION BY tenant_id, record_id ORDER BY seq DESC) = 1
    """


def build_signed_events_sql(events: str) -> str:
    """Events with the signature of their body."""
    return f"""
    SELECT e.*, 'sha256=' || {hmac_hex("t.webhook_secret", "e.body")} AS signature
    FROM ({events}) e JOIN tenants t USING (tenant_id)
    """


EDITED_PARTNERS = f"""
WITH edits AS ({build_latest_changes_sql("res.partner")})
SELECT tenant_id, partner_id, partner_latitude, partner_longitude, is_service_man
FROM partners p ANTI JOIN edits e ON e.tenant_id = p.tenant_id AND e.record_id = p.partner_id
UNION ALL
SELECT tenant_id, record_id, latitude, longitude, is_service_man FROM edits WHERE op <> 'unlink'
"""
