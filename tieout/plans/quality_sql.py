"""DuckDB reference queries for :mod:`tieout.plans.quality`."""

from tieout.plans.shared_sql import BASE_ROWS_CTES

STATUS_BREAKDOWN = """
SELECT business_date,
       CASE WHEN transaction_status = 'settled' THEN 'settled'
            WHEN regexp_full_match(coalesce(transaction_status, ''), ' *') THEN 'blank'
            WHEN regexp_full_match(transaction_status, ' *[Ss][Ee][Tt][Tt][Ll][Ee][Dd] *') THEN 'near_settled'
            ELSE 'other' END AS status_class,
       count(*) AS row_count, count(DISTINCT transaction_status) AS spellings,
       round(coalesce(sum(quantity), 0), 2) AS volume, round(coalesce(sum(revenue), 0), 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY business_date) AS row_share
FROM extract_rows GROUP BY 1, 2"""

COMPLETENESS_PROFILE = """
WITH sides AS (
    SELECT 'source' AS side, business_date, order_id, product_id, quantity, revenue
    FROM extract_rows WHERE transaction_status = 'settled'
    UNION ALL
    SELECT 'target', settlement_date, order_id, product_id, processed_quantity, processed_revenue
    FROM processed_rows
)
SELECT side, business_date, count(*) AS row_count, count(*) - count(order_id) AS null_order_id,
       count(*) - count(product_id) AS null_product_id, count(*) - count(quantity) AS null_quantity,
       count(*) - count(revenue) AS null_revenue, count(*) FILTER (quantity < 0 OR revenue < 0) AS negative_rows,
       count(*) - count(DISTINCT (order_id, product_id, quantity, revenue)) AS repeated_rows,
       count(DISTINCT order_id) AS distinct_orders, count(DISTINCT product_id) AS distinct_products
FROM sides GROUP BY 1, 2"""

UNMATCHED_REVERSALS = f"""
WITH {BASE_ROWS_CTES},
balances AS (
    SELECT *, sum(q) OVER (PARTITION BY order_id, product_id ORDER BY business_date) AS balance
    FROM src WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT order_id, product_id, min(business_date) FILTER (balance < 0) AS first_negative_date,
       min(balance) AS lowest_balance, sum(q) AS final_balance, sum(r) AS net_revenue, max(q) > 0 AS ever_sold
FROM balances GROUP BY ALL HAVING lowest_balance < 0"""

UNIT_PRICE_OUTLIERS = """
WITH priced AS (
    SELECT business_date, order_id, product_id, quantity, revenue, revenue::DOUBLE / quantity::DOUBLE AS unit_price
    FROM extract_rows
    WHERE transaction_status = 'settled' AND product_id IS NOT NULL AND quantity > 0 AND revenue IS NOT NULL
), medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY 1 HAVING count(*) >= 20
)
SELECT priced.*, median_price, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_id)
WHERE median_price > 0 AND unit_price NOT BETWEEN median_price / 8 AND median_price * 8"""

DELIVERY_GAPS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS business_date
    FROM extract_deliveries
), delays AS (
    SELECT *, epoch_us(delivered_at) - epoch_us(business_date + INTERVAL 30 HOUR) AS delay
    FROM calendar LEFT JOIN extract_deliveries USING (business_date)
)
SELECT business_date, CASE WHEN delay IS NULL THEN 'missing' WHEN delay > 0 THEN 'late' ELSE 'on_time' END AS state,
       CASE WHEN delay <= 0 THEN 0 ELSE delay // 60000000 END AS minutes_late, count(received_at) AS row_count,
       count(*) FILTER (received_at > delivered_at) AS late_rows,
       round(coalesce(sum(revenue) FILTER (received_at > delivered_at AND transaction_status = 'settled'), 0), 2)
           AS late_settled_revenue
FROM delays LEFT JOIN extract_rows USING (business_date) GROUP BY 1, 2, 3"""

LOAD_LATENCY = f"""
WITH {BASE_ROWS_CTES},
latencies AS (
    SELECT business_date, floor((epoch_us(t.arrived) - epoch_us(s.arrived)) / 1e6)::BIGINT AS latency
    FROM (SELECT business_date, order_id, product_id, min(arrived) arrived FROM src GROUP BY ALL) s
    LEFT JOIN (SELECT business_date, order_id, product_id, min(arrived) arrived FROM tgt GROUP BY ALL) t
        USING (business_date, order_id, product_id)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sorted AS (
    SELECT business_date, count(latency) AS n, count(*) AS items, list(latency ORDER BY latency NULLS LAST) AS ladder
    FROM latencies GROUP BY 1
)
SELECT business_date, n AS loaded_items, items - n AS unloaded_items, ladder[(50 * n + 99) // 100] AS p50_seconds,
       ladder[(95 * n + 99) // 100] AS p95_seconds, ladder[(99 * n + 99) // 100] AS p99_seconds,
       ladder[n] AS max_seconds
FROM sorted"""
