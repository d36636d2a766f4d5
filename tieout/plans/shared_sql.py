"""Common table expressions that the jobs' SQL statements build on, in DuckDB's dialect.

The statements are written for plainness, with joins and unbounded windows, and share no code with the jobs.
"""

BASE_ROWS_CTES = """
src AS (
    SELECT business_date, order_id, product_id, coalesce(quantity, 0) AS q, coalesce(revenue, 0) AS r,
           received_at AS arrived
    FROM extract_rows WHERE transaction_status = 'settled'
), loaded AS (
    SELECT settlement_date AS business_date, order_id, product_id,
           coalesce(processed_quantity, 0) AS q, coalesce(processed_revenue, 0) AS r,
           processed_quantity AS raw_q, processed_revenue AS raw_r, loaded_at AS arrived
    FROM processed_rows
), tgt AS (FROM loaded WHERE business_date IS NOT NULL)"""

# Rounded sums and variances, from the unrounded sums s.q, s.r, t.q and t.r.
METRIC_EXPRESSIONS = """
    round(coalesce(s.q, 0), 2) AS source_volume, round(coalesce(t.q, 0), 2) AS target_volume,
    source_volume - target_volume AS volume_variance,
    round(coalesce(s.r, 0), 2) AS source_revenue, round(coalesce(t.r, 0), 2) AS target_revenue,
    source_revenue - target_revenue AS revenue_variance"""

METRIC_COLUMNS = "source_volume, target_volume, volume_variance, source_revenue, target_revenue, revenue_variance"
METRICS_UNLESS_ERROR = ", ".join(
    f"CASE WHEN status <> 'error' THEN {name} END AS {name}"
    for name in METRIC_COLUMNS.split(", ")
)
HAS_VARIANCE = "(volume_variance <> 0 OR revenue_variance <> 0)"
ITEM_ORDER = "business_date NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST"


def same(
    left: str, right: str, columns: str = "business_date order_id product_id"
) -> str:
    """A join condition under which null equals null."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns.split()
    )


DAILY_TOTALS_CTES = f"""{BASE_ROWS_CTES},
known_days AS (
    SELECT business_date FROM extract_rows UNION SELECT business_date FROM tgt
    UNION SELECT business_date FROM extract_deliveries
), days AS (
    SELECT business_date, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows, {METRIC_EXPRESSIONS},
           greatest(s.arrived, t.arrived) AS last_arrival,
           CASE WHEN {HAS_VARIANCE} THEN 'mismatch' ELSE 'match' END AS totals_status,
           CASE WHEN delivered_at IS NULL THEN 'error' ELSE totals_status END AS status
    FROM known_days
    LEFT JOIN (SELECT business_date, count(*) n, sum(q) q, sum(r) r, max(arrived) arrived FROM src GROUP BY 1) s
        USING (business_date)
    LEFT JOIN (SELECT business_date, count(*) n, sum(q) q, sum(r) r, max(arrived) arrived FROM tgt GROUP BY 1) t
        USING (business_date)
    LEFT JOIN extract_deliveries USING (business_date)
)"""

LINE_ITEMS_CTES = f"""{DAILY_TOTALS_CTES},
source_items AS (
    SELECT business_date, order_id, product_id,
           round(sum(q), 2) AS source_volume, round(sum(r), 2) AS source_revenue
    FROM src GROUP BY ALL
), target_items AS (
    SELECT business_date, order_id, product_id,
           round(sum(raw_q), 2) AS target_volume, round(sum(raw_r), 2) AS target_revenue
    FROM tgt GROUP BY ALL
), paired AS (
    SELECT business_date, order_id, product_id, source_volume, target_volume, source_revenue, target_revenue
    FROM source_items JOIN target_items USING (business_date, order_id, product_id)
), differing AS (FROM paired WHERE source_volume <> target_volume OR source_revenue <> target_revenue),
listed AS (FROM differing WHERE business_date IN (SELECT business_date FROM days WHERE status = 'mismatch'))"""

BREAKS_CTES = f"""{DAILY_TOTALS_CTES},
items AS (
    SELECT coalesce(s.business_date, t.business_date) AS business_date,
           coalesce(s.order_id, t.order_id) AS order_id, coalesce(s.product_id, t.product_id) AS product_id,
           coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows, {METRIC_EXPRESSIONS},
           coalesce(s.q, 0) - coalesce(t.q, 0) AS exact_q, coalesce(s.r, 0) - coalesce(t.r, 0) AS exact_r,
           t.filled_q, t.filled_r, greatest(s.arrived, t.arrived) AS last_arrival, {HAS_VARIANCE} AS is_break
    FROM (SELECT business_date, order_id, product_id, count(*) n, sum(q) q, sum(r) r, max(arrived) arrived
          FROM src GROUP BY ALL) s
    FULL JOIN (SELECT business_date, order_id, product_id, count(*) n, sum(q) q, sum(r) r, max(arrived) arrived,
                      count(raw_q) filled_q, count(raw_r) filled_r
               FROM tgt GROUP BY ALL) t ON {same("s", "t")}
), breaks AS (FROM items WHERE is_break)"""


def parse_date_token_sql(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '[0-9]{{6}}') THEN try_strptime('20' || {token}, '%Y%m%d')::DATE END"


CALLS_CTES = f"""
calls AS (
    SELECT call_id, request_id, called_at,
           CASE WHEN json_type(document, '$.target_date') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(document, '$.target_date') END AS token,
           {parse_date_token_sql("token")} AS business_date
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(arguments) THEN arguments END AS document
          FROM tool_calls WHERE tool_name = 'reconciliation_menu')
)"""


def split_csv_line_sql(line: str) -> str:
    return f"""[nullif(trim(f, '"'), '') FOR f IN regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)]"""


LANDING_CTES = rf"""
files AS (
    SELECT file_name, ltrim(header_line, chr(65279)) AS header,
           nullif(regexp_extract(file_name, '^Sales_Out_([0-9]{{6}})\.csv$', 1), '') AS name_token,
           {parse_date_token_sql("name_token")} AS business_date,
           coalesce({split_csv_line_sql("ltrim(header_line, chr(65279))")}, []) AS names
    FROM landing_files
), layouts AS (
    SELECT *, [c FOR c IN ['order_id', 'product_id', 'quantity', 'revenue', 'transaction_status']
               IF list_position(lowered, c) IS NULL] AS missing
    FROM (SELECT *, [lower(n) FOR n IN names] AS lowered FROM files)
), raw_rows AS (
    SELECT *, {split_csv_line_sql("line_text")} AS fields
    FROM layouts JOIN landing_lines USING (file_name)
    WHERE trim(line_text, ' ') <> '' AND line_text NOT IN (header, chr(65279) || header)
), texts AS (
    SELECT *, fields[list_position(lowered, 'order_id')] AS o, fields[list_position(lowered, 'quantity')] AS q,
           fields[list_position(lowered, 'revenue')] AS r,
           fields[list_position(lowered, 'product_id')] AS product_id,
           fields[list_position(lowered, 'transaction_status')] AS transaction_status
    FROM raw_rows
), file_rows AS (
    SELECT file_name, line_text, business_date, try_cast(o AS BIGINT) AS order_id, product_id, transaction_status,
           try_cast(q AS DECIMAL(28, 6)) AS quantity, try_cast(r AS DECIMAL(28, 6)) AS revenue,
           CASE WHEN business_date IS NULL THEN 'bad_file_name'
                WHEN len(missing) > 0 THEN 'schema_mismatch'
                WHEN o IS NOT NULL AND (order_id IS NULL OR NOT regexp_full_match(o, '-?[0-9]+'))
                    THEN 'bad_order_id'
                WHEN NOT regexp_full_match(q, 'NaN|-?[0-9]{{1,22}}(\.[0-9]{{1,6}})?') THEN 'bad_quantity'
                WHEN NOT regexp_full_match(r, 'NaN|-?[0-9]{{1,22}}(\.[0-9]{{1,6}})?') THEN 'bad_revenue'
           END AS reason,
           coalesce(reason IN ('bad_order_id', 'bad_quantity', 'bad_revenue') AND transaction_status = 'settled',
                    false) AS blocks_day
    FROM texts
), extracts AS (
    SELECT business_date, missing,
           CASE WHEN len(missing) > 0 THEN 'schema_mismatch'
                WHEN file_name IN (SELECT file_name FROM file_rows WHERE blocks_day) THEN 'unreadable'
           END AS error_kind
    FROM layouts WHERE business_date IS NOT NULL
)"""

FOLDER_RECONCILIATION_CTES = f"""{LINE_ITEMS_CTES}, {LANDING_CTES},
file_src AS (
    SELECT business_date, order_id, product_id, coalesce(quantity, 0) AS q, coalesce(revenue, 0) AS r
    FROM file_rows WHERE transaction_status = 'settled'
), file_days AS (
    SELECT business_date, error_kind, {METRIC_EXPRESSIONS},
           CASE WHEN error_kind IS NOT NULL THEN 'error' WHEN {HAS_VARIANCE} THEN 'mismatch' ELSE 'match' END AS status
    FROM extracts
    LEFT JOIN (SELECT business_date, sum(q) q, sum(r) r FROM file_src GROUP BY 1) s USING (business_date)
    LEFT JOIN (SELECT business_date, sum(q) q, sum(r) r FROM tgt GROUP BY 1) t USING (business_date)
), file_listed AS (
    SELECT business_date, order_id, product_id, source_volume, target_volume, source_revenue, target_revenue
    FROM (SELECT business_date, order_id, product_id,
                 round(sum(q), 2) AS source_volume, round(sum(r), 2) AS source_revenue
          FROM file_src GROUP BY ALL)
    JOIN target_items USING (business_date, order_id, product_id)
    WHERE (source_volume <> target_volume OR source_revenue <> target_revenue)
      AND business_date IN (SELECT business_date FROM file_days WHERE status = 'mismatch')
)"""

# DuckDB's patterns can't look around, so every run of ASCII letters and digits is first put in <brackets>.
_MONTH_PATTERN = "january|february|march|april|may|june|july|august|september|october|november|december"
DATE_PATTERNS = (
    "<[0-9]{4}>-<[0-9]{2}>-<[0-9]{2}>",
    "<[0-9]{6}>",
    f"<(?:{_MONTH_PATTERN})> +<[0-9]{{1,2}}(?:st|nd|rd|th)?>(?:,? +<[0-9]{{4}}>)?",
)


def parse_date_phrase_sql(phrase: str) -> str:
    digits = f"regexp_replace({phrase}, '[^0-9]', '', 'g')"
    year = f"coalesce(nullif(regexp_extract({phrase}, '[0-9]{{4}}'), ''), '2024')"
    in_words = f"concat_ws(' ', regexp_extract({phrase}, '[a-z]+'), regexp_extract({phrase}, '[0-9]+'), {year})"
    return f"""CASE WHEN contains({phrase}, '<0000>') THEN NULL
                    WHEN contains({phrase}, ' ') THEN try_strptime({in_words}, '%B %d %Y')::DATE
                    WHEN contains({phrase}, '-') THEN try_strptime({digits}, '%Y%m%d')::DATE
                    ELSE {parse_date_token_sql(digits)} END"""


REQUESTED_DATES_CTES = rf"""
messages AS (
    SELECT DISTINCT request_id, asked_at,
           lower(regexp_replace(translate(text, '<>', '()'), '([A-Za-z0-9]+)', '<\1>', 'g')) AS marked
    FROM chat_requests
), named AS (
    SELECT DISTINCT request_id, {parse_date_phrase_sql("phrase")} AS business_date
    FROM (SELECT request_id,
                 unnest({" || ".join(f"regexp_extract_all(marked, '{form}')" for form in DATE_PATTERNS)}) AS phrase
          FROM messages)
    WHERE business_date IS NOT NULL
), asked AS (SELECT request_id, business_date FROM messages LEFT JOIN named USING (request_id))"""
