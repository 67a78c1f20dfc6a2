"""DuckDB reference queries for the expected results of the catalog and stock jobs."""

from fieldlake.plans.shared_sql import (
    EDITED_PARTNERS,
    ENABLED_CHANGES,
    build_latest_changes_sql,
    build_signed_events_sql,
)

_CATALOG_CHANGES = f"""
WITH c AS ({ENABLED_CHANGES})
SELECT tenant_id, txn_id, seq, commit_ts, op, model, record_id FROM c
WHERE op IN ('create', 'write') AND model IN (
        'product.template', 'product.pricelist', 'account.tax', 'pos.payment.method', 'pos.category'
      )
   OR op = 'unlink' AND model = 'pos.category'
   OR op = 'create' AND model = 'res.partner' AND is_service_man
   OR op = 'write' AND model = 'res.partner' AND list_contains(written_fields, 'is_service_man')
UNION ALL
SELECT tenant_id, txn_id, seq, commit_ts, op, 'product.pricelist', pricelist_id FROM c
WHERE op IN ('create', 'write') AND model = 'product.pricelist.item' AND pricelist_id IS NOT NULL
"""

_SELLABLE_STOCK_JOINS = """
JOIN stock_locations USING (tenant_id, location_id)
JOIN product_variants USING (tenant_id, product_id)
WHERE usage = 'internal' AND warehouse_id IS NOT NULL AND template_id IS NOT NULL
"""

_STOCK_CHANGES = f"""
WITH c AS (SELECT * FROM ({ENABLED_CHANGES}) WHERE model = 'stock.quant'), images AS (
    SELECT tenant_id, txn_id, seq, location_id, product_id, false AS is_old FROM c
    WHERE op IN ('create', 'write', 'unlink')
    UNION ALL
    SELECT tenant_id, txn_id, seq, old_location_id, old_product_id, true FROM c
    WHERE op = 'write' AND list_contains(written_fields, 'location_id')
)
SELECT * FROM images {_SELLABLE_STOCK_JOINS}
"""

CHANGED_RECORDS = f"""
SELECT tenant_id, txn_id, 'catalog' AS kind, seq, model AS target, record_id
FROM ({_CATALOG_CHANGES})
UNION ALL
SELECT tenant_id, txn_id, 'stock', seq, warehouse_id::VARCHAR, template_id FROM ({_STOCK_CHANGES})
"""


def _build_changesets_sql(
    changes_sql: str, event_name: str, payload_key: str, group_col: str, id_col: str
) -> str:
    return build_signed_events_sql(f"""
    SELECT tenant_id, txn_id, min(seq) AS seq,
           '{{"tenant_id":' || to_json(tenant_id)::VARCHAR || ',"event":"{event_name}","{payload_key}":{{'
           || string_agg('"' || {group_col} || '":[' || ids || ']', ',' ORDER BY {group_col})
           || '}}}}' AS body
    FROM (SELECT tenant_id, txn_id, {group_col}, min(seq) AS seq,
                 array_to_string(list_sort(list(DISTINCT {id_col})), ',') AS ids
          FROM ({changes_sql}) GROUP BY tenant_id, txn_id, {group_col})
    GROUP BY tenant_id, txn_id
    """)


CATALOG_CHANGESETS = _build_changesets_sql(
    _CATALOG_CHANGES, "catalog.changed", "models", "model", "record_id"
)

STOCK_CHANGESETS = _build_changesets_sql(
    _STOCK_CHANGES, "stock.changed", "warehouses", "warehouse_id", "template_id"
)

CATALOG_DIRTY_SET = f"""
SELECT tenant_id, txn_id, model, record_id, count(*) AS change_count, min(seq) AS first_seq
FROM ({_CATALOG_CHANGES}) GROUP BY ALL
"""

STOCK_DIRTY_SET = f"""
SELECT tenant_id, txn_id, warehouse_id, template_id,
       count(*) FILTER (NOT is_old) AS current_images, count(*) FILTER (is_old) AS old_images
FROM ({_STOCK_CHANGES}) GROUP BY ALL
"""

CATALOG_DELTA_PULL = f"""
SELECT tenant_id, model, record_id, count(DISTINCT txn_id) AS transactions,
       max(commit_ts) AS last_commit_ts,
       if(arg_max(op, seq) = 'unlink', 'drop', 'fetch') AS sync_action
FROM ({_CATALOG_CHANGES}) WHERE commit_ts > TIMESTAMPTZ '2025-03-15 00:00:00+00'
GROUP BY tenant_id, model, record_id
"""

CATALOG_SYNC_GAPS = f"""
SELECT tenant_id, model, record_id, CASE
    WHEN op = 'unlink' AND model IN ('product.template', 'product.pricelist',
        'product.pricelist.item', 'account.tax', 'pos.payment.method') THEN 'deleted'
    WHEN op = 'unlink' AND model = 'res.partner' AND is_service_man THEN 'deleted'
    WHEN op IN ('create', 'write', 'unlink') AND model = 'product.product' THEN 'variant_changed'
    WHEN op = 'write' AND model = 'res.partner' AND is_service_man
        AND NOT list_contains(coalesce(written_fields, []), 'is_service_man')
        THEN 'contractor_edited'
    WHEN op IN ('create', 'write') AND model = 'product.pricelist.item' AND pricelist_id IS NULL
        THEN 'orphan_rule'
    WHEN op = 'write' AND model = 'stock.quant'
        AND NOT list_contains(coalesce(written_fields, []), 'location_id')
        AND old_product_id IS NOT NULL AND old_product_id IS DISTINCT FROM product_id
        THEN 'product_swapped'
    END AS gap, count(*) AS change_count, max(seq) AS last_seq
FROM ({ENABLED_CHANGES}) WHERE gap IS NOT NULL GROUP BY ALL
"""

STALE_PRICELISTS = f"""
WITH reports AS (FROM ({_CATALOG_CHANGES}) WHERE model = 'product.pricelist'), all_moves AS (
    SELECT tenant_id, seq, txn_id,
           lag(pricelist_id) OVER (PARTITION BY tenant_id, record_id ORDER BY seq) AS former
    FROM ({ENABLED_CHANGES})
    WHERE model = 'product.pricelist.item' AND op IN ('create', 'write', 'unlink')
    QUALIFY op = 'write' AND former IS NOT NULL AND former IS DISTINCT FROM pricelist_id
), moves AS (
    FROM all_moves m ANTI JOIN reports r
      ON r.tenant_id = m.tenant_id AND r.txn_id = m.txn_id AND r.record_id = former
)
SELECT m.tenant_id, former AS pricelist_id,
       max(m.seq) AS last_moved_seq, max(r.seq) AS last_reported_seq
FROM moves m LEFT JOIN reports r ON r.tenant_id = m.tenant_id AND r.record_id = former
GROUP BY ALL HAVING coalesce(last_reported_seq < last_moved_seq, true)
"""

CONTRACTOR_ROSTER = f"""
SELECT tenant_id, partner_id, p.name, NOT coalesce(p.is_service_man, false) AS newly_eligible
FROM ({EDITED_PARTNERS}) e LEFT JOIN partners p USING (tenant_id, partner_id)
WHERE e.is_service_man
"""

STOCK_ON_HAND_MERGE = f"""
SELECT tenant_id, warehouse_id, template_id, count(*) AS stock_rows,
       coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS on_hand, max(seq) AS last_seq
FROM ({build_latest_changes_sql("stock.quant")}) {_SELLABLE_STOCK_JOINS} AND op <> 'unlink'
GROUP BY tenant_id, warehouse_id, template_id
"""

STOCKOUT_PERIODS = f"""
WITH states AS (
    SELECT *, lead(seq) OVER (PARTITION BY tenant_id, record_id ORDER BY seq) AS next_seq
    FROM (SELECT DISTINCT * FROM record_changes)
    WHERE committed AND model = 'stock.quant' AND op IN ('create', 'write', 'unlink')
), counting AS (
    FROM states {_SELLABLE_STOCK_JOINS} AND op <> 'unlink'
), moments AS (
    SELECT DISTINCT tenant_id, warehouse_id, template_id, unnest([seq, next_seq]) AS moment
    FROM counting
), levels AS (
    SELECT tenant_id, warehouse_id, template_id, moment AS seq,
           coalesce(sum(quantity) FILTER (c.seq <= moment AND coalesce(moment < next_seq, true)), 0)
               AS level
    FROM moments JOIN counting c USING (tenant_id, warehouse_id, template_id)
    GROUP BY tenant_id, warehouse_id, template_id, moment
), timed AS (
    SELECT levels.*, commit_ts, level <= 0 AND lag(level) OVER product > 0 AS falls,
           min(if(level > 0, seq, NULL)) OVER (
               product ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS end_seq
    FROM levels JOIN states USING (tenant_id, seq)
    WINDOW product AS (PARTITION BY tenant_id, warehouse_id, template_id ORDER BY seq)
)
SELECT tenant_id, warehouse_id, template_id, s.seq AS start_seq, s.commit_ts AS started_at,
       s.end_seq, max(t.commit_ts) FILTER (t.seq = s.end_seq) AS ended_at,
       min(t.level)::DECIMAL(28, 3) AS lowest_on_hand
FROM timed s JOIN timed t USING (tenant_id, warehouse_id, template_id)
WHERE s.falls AND t.seq >= s.seq AND coalesce(t.seq <= s.end_seq, true)
GROUP BY ALL
"""
