"""DuckDB reference query for hot products, the only estimation job with an exact result."""

APPROX_HOT_PRODUCTS = """
SELECT tenant_id, product_id, sum(n) OVER (PARTITION BY tenant_id)::BIGINT AS tenant_changes,
       n AS estimated_changes
FROM (SELECT tenant_id, product_id, count(DISTINCT seq) AS n FROM record_changes
      WHERE committed AND model = 'stock.quant' AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY 50 * n >= tenant_changes
"""
