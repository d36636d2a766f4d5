"""DuckDB reference queries for :mod:`tieout.plans.daily`."""

from tieout.plans.shared_sql import (
    CALLS_CTES,
    DAILY_TOTALS_CTES,
    METRIC_COLUMNS,
    METRICS_UNLESS_ERROR,
    FOLDER_RECONCILIATION_CTES,
    LINE_ITEMS_CTES,
)

RECONCILE_DAY = f"""
WITH {FOLDER_RECONCILIATION_CTES},
summary AS (SELECT business_date, status, {METRICS_UNLESS_ERROR} FROM file_days),
detail AS (
    SELECT business_date, order_id, product_id,
           source_volume AS item_source_volume, target_volume AS item_target_volume,
           source_revenue AS item_source_revenue, target_revenue AS item_target_revenue
    FROM file_listed
)
SELECT business_date, coalesce(status, 'error') AS status, {METRIC_COLUMNS}, detail.* EXCLUDE (business_date)
FROM (SELECT DATE '2024-05-27' AS business_date)
LEFT JOIN summary USING (business_date) LEFT JOIN detail USING (business_date)"""

RECONCILE_DATES = f"""
WITH {FOLDER_RECONCILIATION_CTES}, {CALLS_CTES}
SELECT token, business_date, coalesce(d.status, 'error') AS status,
       CASE WHEN business_date IS NULL THEN 'invalid_date' WHEN d.status IS NULL THEN 'missing_file'
            ELSE d.error_kind END AS error_kind,
       {METRICS_UNLESS_ERROR}
FROM (SELECT DISTINCT token, business_date FROM calls WHERE token IS NOT NULL)
LEFT JOIN file_days d USING (business_date)"""

RECONCILE_FOLDER_DETAIL = f"WITH {FOLDER_RECONCILIATION_CTES} FROM file_listed"

RECONCILE_HISTORY = f"WITH {DAILY_TOTALS_CTES} SELECT business_date, status, {METRICS_UNLESS_ERROR} FROM days"

SOURCE_ONLY_ITEMS = f"""
WITH {LINE_ITEMS_CTES} FROM source_items ANTI JOIN target_items USING (business_date, order_id, product_id)"""

TARGET_ONLY_ITEMS = f"""
WITH {LINE_ITEMS_CTES} FROM target_items ANTI JOIN source_items USING (business_date, order_id, product_id)"""

MEASURE_DIFFERS = f"WITH {LINE_ITEMS_CTES} FROM differing"

RECONCILE_OTHER_TABLES = """
WITH lines AS (
    SELECT l_orderkey AS order_key,
           round(sum(coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(28, 6)), 0)), 2) AS source_amount
    FROM lineitem GROUP BY 1
), headers AS (
    SELECT o_orderkey AS order_key,
           round(sum(coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 6)), 0)), 2) AS target_amount
    FROM orders GROUP BY 1
)
SELECT order_key,
       CASE WHEN target_amount IS NULL THEN 'source_only' WHEN source_amount IS NULL THEN 'target_only'
            ELSE 'differs' END AS kind,
       source_amount, target_amount, coalesce(source_amount, 0) - coalesce(target_amount, 0) AS amount_variance
FROM lines FULL JOIN headers USING (order_key)
WHERE source_amount IS DISTINCT FROM target_amount"""
