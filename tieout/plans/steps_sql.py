"""DuckDB reference queries for :mod:`tieout.plans.steps`."""

from tieout.plans.shared_sql import (
    CALLS_CTES,
    DAILY_TOTALS_CTES,
    LANDING_CTES,
    LINE_ITEMS_CTES,
    BASE_ROWS_CTES,
)

PARSE_BUSINESS_DATE = f"WITH {CALLS_CTES} SELECT DISTINCT token, business_date FROM calls WHERE token IS NOT NULL"

DAILY_FILE_LOOKUP = f"""
WITH {CALLS_CTES},
wanted AS (
    SELECT DISTINCT business_date, 'Sales_Out_' || token || '.csv' AS file_name
    FROM calls WHERE business_date IS NOT NULL
)
SELECT *, file_name IN (SELECT file_name FROM landing_files) AS found FROM wanted"""

SOURCE_LOAD_ERROR = f"""
WITH {CALLS_CTES}, {LANDING_CTES},
judged AS (
    SELECT token, business_date, missing,
           CASE WHEN business_date IS NULL THEN 'invalid_date' WHEN missing IS NULL THEN 'missing_file'
                ELSE extracts.error_kind END AS error_kind
    FROM (SELECT DISTINCT token, business_date FROM calls WHERE token IS NOT NULL)
    LEFT JOIN extracts USING (business_date)
)
SELECT token, business_date, error_kind,
       CASE error_kind WHEN 'invalid_date' THEN 'the date must be six digits that name a real day as yyMMdd'
                       WHEN 'missing_file' THEN 'the extract has not arrived yet'
                       WHEN 'unreadable' THEN 'a settled row of the extract holds a malformed number'
                       ELSE 'the extract has no column ' || array_to_string(missing, ', ') END AS error_detail
FROM judged WHERE error_kind IS NOT NULL"""

CATALOG_TABLE_SCAN = """
SELECT settlement_date AS business_date, order_id, product_id,
       processed_quantity AS volume, processed_revenue AS revenue
FROM processed_rows"""

SETTLED_FILTER = "SELECT * FROM extract_rows WHERE transaction_status = 'settled'"

FILL_NULL_MEASURES = f"WITH {BASE_ROWS_CTES} SELECT business_date, order_id, product_id, q AS volume, r AS revenue FROM src"

SETTLEMENT_DATE_FILTER = f"""
WITH {CALLS_CTES} FROM processed_rows WHERE settlement_date IN (SELECT business_date FROM calls)"""

SOURCE_TOTALS = f"WITH {DAILY_TOTALS_CTES} SELECT business_date, source_volume, source_revenue FROM days WHERE source_rows > 0"

TARGET_TOTALS = f"""
WITH {BASE_ROWS_CTES}
SELECT business_date, round(sum(raw_q), 2) AS target_volume, round(sum(raw_r), 2) AS target_revenue
FROM tgt GROUP BY 1"""

ROUND_MEASURES = f"""
WITH {BASE_ROWS_CTES}
SELECT business_date, side, sum(q) AS exact_volume, sum(r) AS exact_revenue,
       round(sum(q), 2) AS volume, round(sum(r), 2) AS revenue
FROM (SELECT *, 'source' AS side FROM src UNION ALL BY NAME SELECT *, 'target' AS side FROM tgt)
GROUP BY 1, 2"""

TOTALS_PAIR = f"""
WITH {DAILY_TOTALS_CTES}
SELECT business_date, round(s.q, 2) AS source_volume, round(t.q, 2) AS target_volume,
       round(s.r, 2) AS source_revenue, round(t.r, 2) AS target_revenue
FROM known_days
LEFT JOIN (SELECT business_date, sum(quantity) q, sum(revenue) r FROM extract_rows
           WHERE transaction_status = 'settled' GROUP BY 1) s USING (business_date)
LEFT JOIN (SELECT business_date, sum(raw_q) q, sum(raw_r) r FROM tgt GROUP BY 1) t USING (business_date)"""

EMPTY_TOTAL_AS_ZERO = f"""
WITH {DAILY_TOTALS_CTES} SELECT business_date, source_volume, target_volume, source_revenue, target_revenue FROM days"""

TOTALS_VARIANCE = f"""
WITH {DAILY_TOTALS_CTES} SELECT business_date, volume_variance, revenue_variance FROM days WHERE source_rows + target_rows > 0"""

TOTALS_MATCH = f"""
WITH {DAILY_TOTALS_CTES} SELECT business_date, totals_status AS status FROM days WHERE source_rows + target_rows > 0"""

SOURCE_LINE_ITEMS = f"WITH {LINE_ITEMS_CTES} FROM source_items"

TARGET_LINE_ITEMS = f"WITH {LINE_ITEMS_CTES} FROM target_items"

LINE_ITEM_JOIN = f"WITH {LINE_ITEMS_CTES} FROM paired"

MISMATCH_PROJECTION = f"WITH {LINE_ITEMS_CTES} FROM listed"

MISMATCH_RECORDS = f"""
WITH {LINE_ITEMS_CTES},
numbered AS (
    SELECT business_date, row_number() OVER (PARTITION BY business_date ORDER BY order_id, product_id) AS place,
           concat('{{"order_id":', order_id, ',"product_id":', to_json(product_id),
                  ',"source_volume":', source_volume, ',"table_volume":', coalesce(target_volume::VARCHAR, 'null'),
                  ',"source_revenue":', source_revenue,
                  ',"table_revenue":', coalesce(target_revenue::VARCHAR, 'null'), '}}') AS record
    FROM listed
)
SELECT business_date, (place + 999) // 1000 AS page_no, count(*) AS item_count,
       '[' || string_agg(record, ',' ORDER BY place) || ']' AS records
FROM numbered GROUP BY 1, 2"""
