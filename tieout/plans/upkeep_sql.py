"""DuckDB SQL equivalents of the results of :mod:`tieout.plans.upkeep`."""

from tieout.plans.shared_sql import BREAKS_CTES, DAILY_TOTALS_CTES, same


def _as_of_earlier_run(ctes: str, result_cte: str) -> str:
    """Build a query that computes ``result_cte`` using only rows that arrived before the earlier run."""
    for table in ("extract_rows", "processed_rows", "extract_deliveries"):
        ctes = ctes.replace(table, f"early_{table}")
    return f"""
    WITH early_extract_rows AS (FROM extract_rows WHERE received_at < '2024-05-01'),
         early_processed_rows AS (FROM processed_rows WHERE loaded_at < '2024-05-01'),
         early_extract_deliveries AS (FROM extract_deliveries WHERE delivered_at < '2024-05-01'), {ctes}
    FROM {result_cte}"""


INCREMENTAL_RECONCILE = f"""
WITH earlier AS ({_as_of_earlier_run(DAILY_TOTALS_CTES, "days")}), {DAILY_TOTALS_CTES},
touched AS (
    SELECT business_date FROM extract_rows WHERE received_at >= '2024-05-01'
    UNION SELECT business_date FROM tgt WHERE arrived >= '2024-05-01'
    UNION SELECT business_date FROM extract_deliveries WHERE delivered_at >= '2024-05-01'
)
SELECT business_date, d.status, e.status AS previous_status,
       CASE WHEN business_date IN (FROM touched) THEN 2 ELSE 1 END AS last_run,
       CASE WHEN d.status <> 'error' THEN d.volume_variance END AS volume_variance,
       CASE WHEN d.status <> 'error' THEN d.revenue_variance END AS revenue_variance
FROM days d LEFT JOIN earlier e USING (business_date)"""

BREAK_REGISTER_MERGE = f"""
WITH earlier AS ({_as_of_earlier_run(BREAKS_CTES, "breaks")}), {BREAKS_CTES}
SELECT coalesce(e.business_date, b.business_date) AS business_date, coalesce(e.order_id, b.order_id) AS order_id,
       coalesce(e.product_id, b.product_id) AS product_id,
       CASE WHEN e.is_break IS NULL THEN 'new' WHEN b.is_break IS NULL THEN 'resolved'
            WHEN e.volume_variance = b.volume_variance AND e.revenue_variance = b.revenue_variance THEN 'unchanged'
            ELSE 'changed' END AS state,
       coalesce(e.volume_variance, 0) AS earlier_volume_variance,
       coalesce(e.revenue_variance, 0) AS earlier_revenue_variance,
       coalesce(b.volume_variance, 0) AS volume_variance, coalesce(b.revenue_variance, 0) AS revenue_variance
FROM earlier e FULL JOIN breaks b ON {same("e", "b")}"""

_MISMATCHED_ITEMS_CTES = f"""{BREAKS_CTES},
wrong AS (
    FROM items
    WHERE (exact_q <> 0 OR exact_r <> 0) AND business_date IN (SELECT business_date FROM extract_deliveries)
)"""

CORRECTION_ENTRIES = f"""
WITH {_MISMATCHED_ITEMS_CTES}
SELECT business_date AS settlement_date, order_id, product_id,
       exact_q AS processed_quantity, exact_r AS processed_revenue,
       CASE WHEN target_rows = 0 THEN 'add' WHEN source_rows = 0 THEN 'reverse' ELSE 'adjust' END AS kind
FROM wrong"""

REPAIR_PROCESSED_TABLE = f"""
WITH {_MISMATCHED_ITEMS_CTES},
changes AS (
    SELECT business_date, 'kept' AS action, 1 AS row_change, q, r FROM loaded
    UNION ALL
    SELECT business_date,
           CASE WHEN target_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'delete' ELSE 'update' END,
           least(source_rows, 1) - target_rows, exact_q, exact_r
    FROM wrong
)
SELECT business_date AS settlement_date, count(*) FILTER (action = 'insert') AS inserted_items,
       count(*) FILTER (action = 'update') AS updated_items, count(*) FILTER (action = 'delete') AS deleted_items,
       count(*) FILTER (action = 'kept') AS rows_before, sum(row_change)::BIGINT AS rows_after,
       sum(q) AS volume_after, sum(r) AS revenue_after
FROM changes GROUP BY 1"""

PUBLISH_RECONCILED_DAYS = f"""
WITH {DAILY_TOTALS_CTES}
SELECT settlement_date, order_id, product_id, processed_quantity, processed_revenue, loaded_at,
       CASE WHEN settlement_date IS NULL THEN 'undated' WHEN status = 'error' THEN 'no_extract'
            WHEN status = 'mismatch' THEN 'mismatch' END AS hold_reason
FROM processed_rows LEFT JOIN days ON business_date = settlement_date"""
