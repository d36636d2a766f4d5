"""DuckDB reference queries for :mod:`tieout.plans.history`."""

from tieout.plans.shared_sql import (
    BREAKS_CTES,
    DAILY_TOTALS_CTES,
    HAS_VARIANCE,
    METRIC_EXPRESSIONS,
    same,
)

PERIOD_CLOSE_ROLLUP = f"""
WITH {DAILY_TOTALS_CTES},
members AS (
    SELECT business_date, status, unnest(['month', 'quarter', 'all']) AS grain,
           unnest([date_trunc('month', business_date), date_trunc('quarter', business_date), NULL])::DATE
               AS period_start
    FROM days
    UNION ALL SELECT NULL, NULL, 'all', NULL
), periods AS (
    SELECT grain, period_start, count(*) FILTER (status = 'match') AS match_days,
           count(*) FILTER (status = 'mismatch') AS mismatch_days, count(*) FILTER (status = 'error') AS error_days
    FROM members GROUP BY ALL
)
SELECT p.*, {METRIC_EXPRESSIONS}
FROM periods p
LEFT JOIN (SELECT grain, period_start, sum(q) q, sum(r) r FROM members JOIN src USING (business_date) GROUP BY ALL) s
    ON {same("p", "s", "grain period_start")}
LEFT JOIN (SELECT grain, period_start, sum(q) q, sum(r) r FROM members JOIN tgt USING (business_date) GROUP BY ALL) t
    ON {same("p", "t", "grain period_start")}"""

RUNNING_VARIANCE = f"""
WITH {DAILY_TOTALS_CTES},
calendar AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS business_date
    FROM days WHERE source_rows + target_rows > 0
), filled AS (
    SELECT business_date, coalesce(volume_variance, 0) AS volume_variance,
           coalesce(revenue_variance, 0) AS revenue_variance
    FROM calendar LEFT JOIN days USING (business_date)
)
SELECT *, sum(volume_variance) OVER (ORDER BY business_date) AS running_volume_variance,
       sum(revenue_variance) OVER (ORDER BY business_date) AS running_revenue_variance,
       sum(revenue_variance) OVER (ORDER BY business_date RANGE INTERVAL 6 DAY PRECEDING) AS week_revenue_variance
FROM filled"""

MISMATCH_STREAKS = f"""
WITH {DAILY_TOTALS_CTES},
failing AS (FROM days WHERE status = 'mismatch'),
starts AS (
    SELECT business_date AS first_date FROM failing
    WHERE business_date - 1 NOT IN (SELECT business_date FROM failing)
)
SELECT first_date, max(business_date) AS last_date, count(*) AS day_count,
       sum(revenue_variance) AS net_revenue_variance, sum(abs(revenue_variance)) AS gross_revenue_variance,
       first(business_date ORDER BY abs(revenue_variance) DESC, business_date) AS worst_date
FROM failing ASOF JOIN starts ON business_date >= first_date GROUP BY 1"""

_EVENTS = """
events AS (
    SELECT business_date, order_id, product_id, arrived, q AS sq, r AS sr FROM src
    UNION ALL BY NAME SELECT business_date, order_id, product_id, arrived, q AS tq, r AS tr FROM tgt
)"""

_RUNNING_VARIANCE_COLUMNS = """
    round(coalesce(sum(sq) OVER so_far, 0), 2) - round(coalesce(sum(tq) OVER so_far, 0), 2) AS volume_variance,
    round(coalesce(sum(sr) OVER so_far, 0), 2) - round(coalesce(sum(tr) OVER so_far, 0), 2) AS revenue_variance"""

DAY_SNAPSHOTS = f"""{DAILY_TOTALS_CTES}, {_EVENTS},
moments AS (
    SELECT business_date, arrived, revenue_variance,
           CASE WHEN delivered_at IS NULL OR arrived < delivered_at THEN 'error'
                WHEN {HAS_VARIANCE} THEN 'mismatch' ELSE 'match' END AS status
    FROM (SELECT DISTINCT business_date, arrived, {_RUNNING_VARIANCE_COLUMNS}
          FROM (FROM events UNION ALL BY NAME SELECT business_date, delivered_at AS arrived FROM extract_deliveries)
          WINDOW so_far AS (PARTITION BY business_date ORDER BY arrived))
    LEFT JOIN extract_deliveries USING (business_date)
)"""

STATUS_HISTORY = f"""
WITH {DAY_SNAPSHOTS},
changes AS (FROM moments QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY business_date ORDER BY arrived))
SELECT business_date, arrived AS valid_from,
       lead(arrived) OVER (PARTITION BY business_date ORDER BY arrived) AS valid_to, status,
       CASE WHEN status <> 'error' THEN revenue_variance END AS revenue_variance
FROM changes"""

LOAD_IMPACT = f"""
WITH {DAY_SNAPSHOTS},
steps AS (
    SELECT *, lag(status, 1, 'error') OVER in_turn AS status_before,
           coalesce(lag(revenue_variance) OVER in_turn, 0) AS revenue_variance_before
    FROM moments WINDOW in_turn AS (PARTITION BY business_date ORDER BY arrived)
)
SELECT business_date, arrived AS loaded_at, count(*) AS load_rows, status_before, status AS status_after,
       revenue_variance_before, revenue_variance AS revenue_variance_after
FROM steps JOIN tgt USING (business_date, arrived) GROUP BY ALL"""

BREAK_AGING = f"""
WITH {BREAKS_CTES}, {_EVENTS},
judged AS (
    SELECT business_date, order_id, product_id, arrived, {_RUNNING_VARIANCE_COLUMNS}
    FROM events WINDOW so_far AS (PARTITION BY business_date, order_id, product_id ORDER BY arrived)
), open_since AS (
    FROM judged
    QUALIFY bool_and({HAS_VARIANCE}) OVER (PARTITION BY business_date, order_id, product_id ORDER BY arrived DESC)
), aged AS (
    SELECT business_date, order_id, product_id, min(arrived) AS opened_at,
           (epoch_us((SELECT max(arrived) FROM events)) - epoch_us(min(arrived))) // 86400000000 AS age_days
    FROM open_since GROUP BY 1, 2, 3
)
SELECT a.*, CASE WHEN age_days > 90 THEN '91+' WHEN age_days > 60 THEN '61-90' WHEN age_days > 30 THEN '31-60'
                 ELSE '0-30' END AS age_band,
       volume_variance, revenue_variance
FROM aged a JOIN breaks b ON {same("a", "b")}"""
