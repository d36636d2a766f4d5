"""DuckDB ground-truth queries for the models in :mod:`tieout.plans.learning`."""

from tieout.plans.shared_sql import BREAKS_CTES

INTENT_LABELS = """
SELECT DISTINCT request_id,
       (request_id IN (SELECT request_id FROM tool_calls WHERE tool_name = 'reconciliation_menu'))::INT AS label
FROM chat_requests WHERE asked_at >= '2024-05-01'"""

BREAK_LABELS = f"""
WITH {BREAKS_CTES}
SELECT business_date, order_id, product_id, is_break::INT AS label
FROM items WHERE source_rows > 0 AND business_date >= '2024-06-01'"""

SETTLED_ROWS_PER_DELIVERY = """
SELECT business_date, count(*) FILTER (transaction_status = 'settled') AS settled_rows
FROM extract_deliveries LEFT JOIN extract_rows USING (business_date) GROUP BY 1"""
