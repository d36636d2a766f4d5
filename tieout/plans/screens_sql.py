"""DuckDB reference queries for :mod:`tieout.plans.screens`: the audit sample and exact values for the estimates."""

from tieout.plans.shared_sql import (
    BREAKS_CTES,
    ITEM_ORDER,
    LINE_ITEMS_CTES,
    BASE_ROWS_CTES,
)

AUDIT_SAMPLE = f"""
WITH {BREAKS_CTES},
laid_out AS (
    SELECT *, sum(abs(source_revenue)) OVER (ORDER BY {ITEM_ORDER}) * 2000 AS finish,
           finish - abs(source_revenue) * 2000 AS start
    FROM items WHERE source_revenue <> 0
), points AS (SELECT unnest(range(1, 2000, 2))::INT * sum(abs(source_revenue)) AS place FROM items)
SELECT business_date, order_id, product_id, count(*) AS hits, source_revenue, target_revenue
FROM laid_out JOIN points ON place > start AND place <= finish GROUP BY ALL"""

EXACT_ORDER_COVERAGE = f"""
WITH {BASE_ROWS_CTES},
sides AS (
    SELECT business_date, order_id, true AS in_source FROM src
    UNION ALL SELECT business_date, order_id, false FROM tgt
), members AS (
    SELECT order_id, in_source, unnest(['day', 'month', 'all']) AS grain,
           unnest([business_date, date_trunc('month', business_date)::DATE, NULL]) AS period_start
    FROM sides WHERE order_id IS NOT NULL
    UNION ALL SELECT NULL, NULL, 'all', NULL
)
SELECT grain, period_start, count(DISTINCT order_id) FILTER (in_source) AS source_orders,
       count(DISTINCT order_id) FILTER (NOT in_source) AS target_orders, count(DISTINCT order_id) AS either_orders
FROM members GROUP BY ALL"""

SORTED_VARIANCES_PER_MONTH = f"""
WITH {BREAKS_CTES}
SELECT date_trunc('month', business_date)::DATE AS month_start, list_sort(list(abs(revenue_variance))) AS gaps
FROM items WHERE revenue_variance <> 0 GROUP BY 1"""

ALL_MISSING_KEYS = f"""
WITH {LINE_ITEMS_CTES}
SELECT business_date, order_id, product_id, source_revenue
FROM source_items ANTI JOIN target_items USING (business_date, order_id, product_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL"""

DAY_CONTENT_COMPARISON = f"""
WITH {BREAKS_CTES}
SELECT business_date, count(*) FILTER (source_volume <> 0 OR source_revenue <> 0) AS source_items,
       count(*) FILTER (target_volume <> 0 OR target_revenue <> 0) AS target_items,
       NOT bool_or(is_break) AS same_content
FROM items GROUP BY 1"""
