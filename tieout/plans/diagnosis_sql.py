"""DuckDB reference queries for :mod:`tieout.plans.diagnosis`."""

from tieout.plans.shared_sql import BREAKS_CTES, ITEM_ORDER, BASE_ROWS_CTES, same

BREAK_CAUSES = f"""
WITH {BREAKS_CTES}
SELECT business_date,
       CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN target_rows = 0 THEN 'not_loaded'
            WHEN source_rows = 0 THEN 'not_in_source'
            WHEN least(filled_q, filled_r) < target_rows THEN 'null_measure'
            WHEN greatest(abs(volume_variance), abs(revenue_variance)) <= 0.01 THEN 'rounding'
            WHEN source_volume + target_volume = 0 AND source_revenue + target_revenue = 0 THEN 'sign_flip'
            WHEN greatest(abs(source_volume + volume_variance), abs(source_revenue + revenue_variance)) <= 0.01
                THEN 'doubled'
            WHEN source_volume = target_volume AND source_revenue <> 0
                 AND abs(source_revenue * 100 - target_revenue) <= 0.5 THEN 'cents_as_units'
            WHEN source_volume = target_volume THEN 'revenue_only'
            WHEN source_revenue = target_revenue THEN 'volume_only'
            ELSE 'other' END AS cause,
       count(*) AS break_count, sum(volume_variance) AS volume_variance, sum(revenue_variance) AS revenue_variance
FROM breaks GROUP BY 1, 2"""

DUPLICATE_LOADS = f"""
WITH {BASE_ROWS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY business_date, order_id, product_id, q, r ORDER BY arrived) AS copy,
           count(*) OVER (PARTITION BY business_date, arrived) AS load_rows
    FROM tgt
)
SELECT t.business_date, t.arrived AS loaded_at, load_rows, count(*) AS surplus_rows,
       sum(t.q) AS surplus_volume, sum(t.r) AS surplus_revenue
FROM numbered t
JOIN (SELECT business_date, order_id, product_id, q, r, count(*) n FROM src GROUP BY ALL) s
    ON {same("s", "t")} AND s.q = t.q AND s.r = t.r AND t.copy > s.n
GROUP BY ALL"""

UNSETTLED_ROWS_LOADED = f"""
WITH {BREAKS_CTES},
unsettled AS (
    SELECT *, EXISTS (FROM tgt t WHERE {same("e", "t")}
                      AND t.q = coalesce(e.quantity, 0) AND t.r = coalesce(e.revenue, 0)) AS taken_in
    FROM extract_rows e WHERE transaction_status IS DISTINCT FROM 'settled'
), per_item AS (
    SELECT business_date, order_id, product_id,
           list_sort(list(DISTINCT coalesce(transaction_status, '(null)')) FILTER (taken_in)) AS statuses,
           round(coalesce(sum(quantity), 0), 2) AS unsettled_volume,
           round(coalesce(sum(revenue), 0), 2) AS unsettled_revenue
    FROM unsettled GROUP BY ALL HAVING bool_or(taken_in)
)
SELECT u.* REPLACE (array_to_string(statuses, '|') AS statuses), volume_variance, revenue_variance
FROM per_item u JOIN breaks b ON {same("u", "b")}"""

_ONE_SIDED_ITEMS = f"""{BREAKS_CTES},
keyed AS (FROM items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
lone_source AS (
    SELECT business_date, order_id, product_id, source_volume AS volume, source_revenue AS revenue
    FROM keyed WHERE target_rows = 0
), lone_target AS (
    SELECT business_date, order_id, product_id, target_volume AS volume, target_revenue AS revenue
    FROM keyed WHERE source_rows = 0
)"""

DATE_SHIFTED_ITEMS = f"""
WITH {_ONE_SIDED_ITEMS}
SELECT s.business_date, order_id, product_id, t.business_date AS settlement_date,
       (t.business_date - s.business_date)::INT AS shift_days,
       count(*) OVER (PARTITION BY s.business_date, order_id, product_id) AS candidates, volume, revenue
FROM lone_source s JOIN lone_target t USING (order_id, product_id, volume, revenue)
WHERE abs(shift_days) <= 7
QUALIFY row_number() OVER (PARTITION BY s.business_date, order_id, product_id
                           ORDER BY abs(shift_days), shift_days DESC) = 1"""

MISCODED_PRODUCTS = f"""
WITH {_ONE_SIDED_ITEMS},
miscodings AS (
    SELECT business_date, revenue, s.product_id AS source_product, t.product_id AS target_product,
           [translate(ltrim(trim(code, ' '), '0'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR code IN [s.product_id, t.product_id]] AS bare
    FROM lone_source s JOIN lone_target t USING (business_date, order_id, volume, revenue)
    QUALIFY count(*) OVER (PARTITION BY business_date, order_id, volume, revenue) = 1
)
SELECT source_product, target_product, bare[1] = bare[2] AS cosmetic, count(*) AS item_count,
       sum(revenue) AS revenue, min(business_date) AS first_date, max(business_date) AS last_date
FROM miscodings GROUP BY ALL"""

MISTYPED_ORDER_MATCHES = f"""
WITH {_ONE_SIDED_ITEMS},
pairs AS (
    SELECT business_date, product_id, s.order_id AS source_order_id, t.order_id AS target_order_id, volume, revenue,
           s.order_id::VARCHAR AS a, t.order_id::VARCHAR AS b
    FROM lone_source s JOIN lone_target t USING (business_date, product_id, volume, revenue)
    WHERE length(a) = length(b) AND damerau_levenshtein(a, b) = 1
)
SELECT business_date, product_id, source_order_id, target_order_id,
       CASE WHEN levenshtein(a, b) = 1 THEN 'digit' ELSE 'swap' END AS error_kind,
       count(*) OVER (PARTITION BY business_date, product_id, a) = 1
           AND count(*) OVER (PARTITION BY business_date, product_id, b) = 1 AS unambiguous,
       volume, revenue
FROM pairs"""


def _build_matching_pass(pass_number: int, match_keys: str) -> str:
    """Build a CTE that marks the unmatched rows of ``pass_<pass_number - 1>`` that match on ``match_keys`` and both measures."""
    return f"""
pass_{pass_number} AS (
    SELECT * REPLACE (
        CASE WHEN match_pass = 0
              AND row_number() OVER (PARTITION BY match_pass, {match_keys}, q, r, side ORDER BY {ITEM_ORDER})
                  <= least(count(*) FILTER (side = 'source') OVER alike, count(*) FILTER (side = 'target') OVER alike)
             THEN {pass_number} ELSE match_pass END AS match_pass)
    FROM pass_{pass_number - 1} WINDOW alike AS (PARTITION BY match_pass, {match_keys}, q, r)
)"""


MULTI_PASS_MATCHING = f"""
WITH {BASE_ROWS_CTES},
pass_0 AS (
    SELECT 'source' AS side, business_date, order_id, product_id, q, r, 0 AS match_pass FROM src
    UNION ALL SELECT 'target', business_date, order_id, product_id, q, r, 0 FROM loaded
), {_build_matching_pass(1, "business_date, order_id, product_id")}, {_build_matching_pass(2, "order_id, product_id")},
{_build_matching_pass(3, "business_date, order_id")}, {_build_matching_pass(4, "business_date, product_id")}
SELECT side, business_date, match_pass, count(*) AS row_count, sum(r) AS revenue FROM pass_4 GROUP BY ALL"""

UNDATED_ROW_RECOVERY = f"""
WITH {BASE_ROWS_CTES},
undated AS (
    SELECT order_id, product_id, count(*) AS row_count, round(sum(q), 2) AS volume, round(sum(r), 2) AS revenue
    FROM loaded WHERE business_date IS NULL GROUP BY ALL
), unloaded AS (
    SELECT DISTINCT business_date, order_id, product_id
    FROM src ANTI JOIN tgt USING (business_date, order_id, product_id)
)
SELECT order_id, product_id, row_count, volume, revenue, count(business_date) AS candidate_days,
       CASE WHEN count(business_date) = 1 THEN min(business_date) END AS proposed_date
FROM undated LEFT JOIN unloaded USING (order_id, product_id) GROUP BY 1, 2, 3, 4, 5"""
