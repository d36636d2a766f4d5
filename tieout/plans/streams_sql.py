"""DuckDB SQL equivalents of the final results of :mod:`tieout.plans.streams`."""

from tieout.plans.shared_sql import (
    BREAKS_CTES,
    DAILY_TOTALS_CTES,
    METRIC_COLUMNS,
    METRICS_UNLESS_ERROR,
    FOLDER_RECONCILIATION_CTES,
    REQUESTED_DATES_CTES,
    BASE_ROWS_CTES,
    same,
)

STREAM_RECONCILE_ON_ARRIVAL = f"""
WITH {FOLDER_RECONCILIATION_CTES} SELECT business_date, status, error_kind, {METRICS_UNLESS_ERROR} FROM file_days"""

STREAM_DAY_TOTALS = f"""
WITH {DAILY_TOTALS_CTES}
SELECT business_date, totals_status AS status, source_rows, target_rows, {METRIC_COLUMNS}, last_arrival
FROM days WHERE source_rows + target_rows > 0"""

STREAM_OPEN_BREAKS = f"""
WITH {BREAKS_CTES}
SELECT business_date, order_id, product_id, volume_variance, revenue_variance, last_arrival FROM breaks"""

STREAM_OVERDUE_ITEMS = f"""
WITH {BASE_ROWS_CTES}
SELECT DISTINCT business_date, order_id, product_id, arrived AS received_at, arrived + INTERVAL 24 HOUR AS due_at
FROM src s
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (FROM tgt t WHERE {same("s", "t")}
                  AND t.arrived BETWEEN s.arrived AND s.arrived + INTERVAL 24 HOUR)"""

STREAM_LOAD_MONITOR = """
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (settlement_date IS NULL OR order_id IS NULL OR product_id IS NULL
                        OR processed_quantity IS NULL OR processed_revenue IS NULL) AS incomplete_rows,
       count(*) FILTER (settlement_date < loaded_at::DATE - 3) AS backdated_rows,
       round(coalesce(sum(processed_revenue), 0), 2) AS revenue,
       row_count >= 20 AND incomplete_rows * 20 > row_count AS alert
FROM processed_rows GROUP BY 1"""

STREAM_ANSWER_REQUESTS = f"""
WITH {DAILY_TOTALS_CTES}, {REQUESTED_DATES_CTES}
SELECT request_id, business_date,
       CASE WHEN business_date IS NULL THEN 'no_date' ELSE coalesce(d.status, 'error') END AS status
FROM asked LEFT JOIN days d USING (business_date)"""
