"""DuckDB SQL equivalents of the results of :mod:`tieout.plans.strict`."""

from tieout.plans.shared_sql import (
    BREAKS_CTES,
    HAS_VARIANCE,
    METRIC_COLUMNS,
    METRIC_EXPRESSIONS,
    BASE_ROWS_CTES,
    same,
)

STRICT_BREAKS = f"""
WITH {BREAKS_CTES}
SELECT business_date, order_id, product_id,
       CASE WHEN target_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'target_only'
            ELSE 'differs' END AS kind,
       source_rows, target_rows, {METRIC_COLUMNS}
FROM breaks"""

STRICT_DAY_SUMMARY = f"""
WITH {BREAKS_CTES}
SELECT business_date,
       CASE WHEN totals_status = 'mismatch' THEN 'mismatch' WHEN bool_or(is_break) THEN 'masked'
            ELSE 'clean' END AS verdict,
       count(*) AS item_count, count(*) FILTER (is_break) AS break_count,
       count(*) FILTER (NOT is_break) / count(*) AS match_rate,
       sum(abs(i.volume_variance)) AS gross_volume, sum(abs(i.revenue_variance)) AS gross_revenue
FROM items i JOIN days USING (business_date) GROUP BY business_date, totals_status"""

VARIANCE_BRIDGE = f"""
WITH {BREAKS_CTES},
measured AS (
    SELECT i.*, unnest(['volume', 'revenue']) AS measure, unnest([i.volume_variance, i.revenue_variance]) AS amount,
           unnest([d.volume_variance, d.revenue_variance]) AS total_variance, unnest([filled_q, filled_r]) AS filled
    FROM items i JOIN days d USING (business_date)
), parted AS (
    SELECT *, CASE WHEN order_id IS NULL OR product_id IS NULL THEN 1 WHEN target_rows = 0 THEN 2
                   WHEN source_rows = 0 THEN 3 WHEN filled = 0 THEN 4 ELSE 5 END AS part
    FROM measured
)
SELECT business_date, measure, total_variance, coalesce(sum(amount) FILTER (part = 1), 0) AS null_key,
       coalesce(sum(amount) FILTER (part = 2), 0) AS source_only,
       coalesce(sum(amount) FILTER (part = 3), 0) AS target_only,
       coalesce(sum(amount) FILTER (part = 4), 0) AS null_target,
       coalesce(sum(amount) FILTER (part = 5), 0) AS differing, total_variance - sum(amount) AS rounding
FROM parted GROUP BY 1, 2, 3"""

ROW_LEVEL_DIFF = f"""
WITH {BASE_ROWS_CTES}
SELECT coalesce(s.business_date, t.business_date) AS business_date, coalesce(s.order_id, t.order_id) AS order_id,
       coalesce(s.product_id, t.product_id) AS product_id, coalesce(s.q, t.q) AS quantity,
       coalesce(s.r, t.r) AS revenue, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       target_count - source_count AS surplus
FROM (SELECT business_date, order_id, product_id, q, r, count(*) n FROM src GROUP BY ALL) s
FULL JOIN (SELECT business_date, order_id, product_id, q, r, count(*) n FROM tgt GROUP BY ALL) t
    ON {same("s", "t")} AND s.q = t.q AND s.r = t.r
WHERE s.n IS DISTINCT FROM t.n"""

TOLERANCE_RECONCILE = f"""
WITH {BREAKS_CTES},
sorted AS (
    SELECT *, is_break AND abs(volume_variance) <= 0.01
              AND (abs(revenue_variance) <= 0.05 OR abs(revenue_variance) * 200 <= abs(source_revenue)) AS small,
           is_break AND NOT small AS large
    FROM items
)
SELECT business_date,
       CASE WHEN bool_or(large) THEN 'material' WHEN bool_or(small) THEN 'tolerated' ELSE 'clean' END AS status,
       count(*) FILTER (small) AS tolerated_breaks, count(*) FILTER (large) AS material_breaks,
       coalesce(sum(revenue_variance) FILTER (small), 0) AS tolerated_revenue,
       coalesce(sum(revenue_variance) FILTER (large), 0) AS material_revenue
FROM sorted GROUP BY 1"""

ORDER_RECONCILE = f"""
WITH {BASE_ROWS_CTES}
SELECT order_id, least(s.first_day, t.first_day) AS first_date, greatest(s.last_day, t.last_day) AS last_date,
       {METRIC_EXPRESSIONS}
FROM (SELECT order_id, min(business_date) first_day, max(business_date) last_day, sum(q) q, sum(r) r
      FROM src GROUP BY 1) s
FULL JOIN (SELECT order_id, min(business_date) first_day, max(business_date) last_day, sum(q) q, sum(r) r
           FROM loaded GROUP BY 1) t USING (order_id)
WHERE order_id IS NOT NULL AND {HAS_VARIANCE}"""

TOP_BREAKS_PER_DAY = f"""
WITH {BREAKS_CTES}
SELECT business_date,
       (row_number() OVER (PARTITION BY business_date ORDER BY abs(revenue_variance) DESC,
            abs(volume_variance) DESC, order_id NULLS FIRST, product_id NULLS FIRST))::INT AS place,
       order_id, product_id, volume_variance, revenue_variance,
       abs(revenue_variance)::DOUBLE
           / nullif(sum(abs(revenue_variance)) OVER (PARTITION BY business_date), 0)::DOUBLE AS day_share
FROM breaks QUALIFY place <= 10"""

PRODUCT_VARIANCE_RANKING = f"""
WITH {BREAKS_CTES},
products AS (
    SELECT product_id, count(*) AS item_count, count(*) FILTER (is_break) AS break_count,
           count(DISTINCT business_date) FILTER (is_break) AS break_days,
           sum(revenue_variance) AS net_revenue_variance, sum(abs(revenue_variance)) AS gross_revenue_variance
    FROM items GROUP BY 1 HAVING break_count > 0
)
SELECT *, rank() OVER by_gross AS place,
       (sum(gross_revenue_variance) OVER by_gross)::DOUBLE
           / nullif(sum(gross_revenue_variance) OVER (), 0)::DOUBLE AS cumulative_share
FROM products WINDOW by_gross AS (ORDER BY gross_revenue_variance DESC)"""
