"""DuckDB reference queries for :mod:`tieout.plans.assistant`."""

from tieout.plans.history_sql import DAY_SNAPSHOTS
from tieout.plans.shared_sql import (
    CALLS_CTES,
    DATE_PATTERNS,
    DAILY_TOTALS_CTES,
    METRICS_UNLESS_ERROR,
    FOLDER_RECONCILIATION_CTES,
    REQUESTED_DATES_CTES,
    parse_date_phrase_sql,
)

REQUEST_DATES = f"WITH {REQUESTED_DATES_CTES} SELECT *, strftime(business_date, '%y%m%d') AS token FROM asked"

REQUEST_DATE_RANGES = f"""
WITH {REQUESTED_DATES_CTES},
joints AS (
    SELECT request_id, pieces, unnest(range(1, len(pieces))) AS i
    FROM (SELECT request_id, regexp_split_to_array(marked, ' +<through> +') AS pieces FROM messages)
), ends AS (
    SELECT request_id, regexp_extract(pieces[i], '(?:{"|".join(DATE_PATTERNS)})$') AS opening,
           regexp_extract(pieces[i + 1], '^(?:{"|".join(DATE_PATTERNS)})') AS closing
    FROM joints
), spans AS (
    SELECT request_id, {parse_date_phrase_sql("opening")} AS first_day, {parse_date_phrase_sql("closing")} AS last_day FROM ends
), past_week AS (SELECT request_id, marked, asked_at::DATE - unnest(range(1, 8))::INT AS business_date FROM messages)
SELECT request_id, 'range' AS form, first_day + unnest(range(last_day - first_day + 1))::INT AS business_date
FROM spans WHERE last_day - first_day BETWEEN 0 AND 366
UNION SELECT request_id, 'yesterday', asked_at::DATE - 1 FROM messages WHERE contains(marked, '<yesterday>')
UNION SELECT request_id, 'weekday', business_date FROM past_week
      WHERE contains(regexp_replace(marked, ' +', ' ', 'g'), '<last> <' || lower(dayname(business_date)) || '>')"""

REQUEST_JSON_DATE = f"""
WITH {CALLS_CTES},
resolved AS (
    SELECT call_id, token, business_date,
           CASE WHEN business_date IS NOT NULL THEN 'Sales_Out_' || token || '.csv' END AS file_name
    FROM calls
)
SELECT *, CASE WHEN token IS NULL THEN 'no_token' WHEN business_date IS NULL THEN 'invalid_date'
               WHEN file_name IN (SELECT file_name FROM landing_files) THEN 'found'
               ELSE 'missing_file' END AS verdict
FROM resolved"""

ANSWER_TOOL_CALLS = f"""
WITH {DAILY_TOTALS_CTES}, {CALLS_CTES}
SELECT call_id, request_id, business_date, coalesce(d.status, 'error') AS status,
       CASE WHEN business_date IS NULL THEN 'invalid_date'
            WHEN coalesce(d.status, 'error') = 'error' THEN 'missing_file' END AS error_kind,
       {METRICS_UNLESS_ERROR}
FROM calls LEFT JOIN days d USING (business_date)"""

# Covers every answer column except the report, which is free-form text.
REQUEST_STATUSES = f"""
WITH {FOLDER_RECONCILIATION_CTES}, {REQUESTED_DATES_CTES}
SELECT request_id, business_date,
       CASE WHEN business_date IS NULL THEN 'no_date' ELSE coalesce(d.status, 'error') END AS status
FROM asked LEFT JOIN file_days d USING (business_date)"""

TOOL_CALL_AUDIT = f"""
WITH {REQUESTED_DATES_CTES}, {CALLS_CTES},
counts AS (
    SELECT request_id, count(DISTINCT a.business_date) AS named_days, count(DISTINCT c.business_date) AS called_days,
           count(DISTINCT a.business_date) FILTER (a.business_date = c.business_date) AS shared_days,
           count(DISTINCT call_id) FILTER (c.business_date IS NULL) AS bad_calls
    FROM asked a LEFT JOIN calls c USING (request_id) GROUP BY 1
)
SELECT *, CASE WHEN named_days = shared_days AND called_days = shared_days THEN 'agree'
               WHEN called_days = shared_days THEN 'missed' WHEN named_days = shared_days THEN 'extra'
               ELSE 'wrong' END AS verdict
FROM counts"""

STALE_ANSWERS = f"""
WITH {DAY_SNAPSHOTS}, {CALLS_CTES},
answered AS (
    SELECT call_id, request_id, c.business_date, coalesce(arg_max(m.status, m.arrived), 'error') AS status_then
    FROM calls c LEFT JOIN moments m ON m.business_date = c.business_date AND m.arrived <= c.called_at
    GROUP BY ALL
)
SELECT call_id, user_id, business_date, status_then, status AS status_now
FROM answered JOIN days USING (business_date)
LEFT JOIN (SELECT DISTINCT request_id, user_id FROM chat_requests) USING (request_id)
WHERE status_then <> status"""
