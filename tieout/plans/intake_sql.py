"""DuckDB reference queries for :mod:`tieout.plans.intake`."""

from tieout.plans.shared_sql import FOLDER_RECONCILIATION_CTES, LANDING_CTES

_VALUE_COLUMNS = (
    "business_date, order_id, product_id, transaction_status, quantity, revenue"
)

LANDING_FOLDER_AUDIT = f"""
WITH {LANDING_CTES}
SELECT file_name, f.business_date,
       CASE WHEN f.name_token IS NULL THEN 'foreign_name' WHEN f.business_date IS NULL THEN 'invalid_date'
            WHEN len(f.missing) > 0 THEN 'schema_mismatch' WHEN count(line_id) = 0 THEN 'header_only'
            ELSE 'ok' END AS verdict,
       coalesce(array_to_string(f.missing, ','), '') AS missing_columns, len(f.names)::INT AS header_fields,
       count(line_id) AS row_count, count(*) FILTER (len(fields) < len(f.names)) AS short_rows,
       count(*) FILTER (len(fields) > len(f.names)) AS long_rows
FROM layouts f LEFT JOIN raw_rows USING (file_name)
GROUP BY file_name, f.business_date, f.name_token, f.missing, f.names"""

CSV_INFERRED_TYPES = rf"""
WITH {LANDING_CTES},
cells AS (
    SELECT file_name, column_no, column_name, line_id, fields[column_no] AS cell,
           regexp_full_match(cell, '[+-]?[0-9]+') AS whole
    FROM (SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
          FROM layouts)
    LEFT JOIN raw_rows USING (file_name)
)
SELECT file_name, column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(cell AS INT)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
               THEN 'double'
           ELSE 'string' END AS inferred_type,
       count(cell) AS filled_fields, count(line_id) - count(cell) AS null_fields
FROM cells GROUP BY 1, 2, 3"""

LANDING_INGEST = (
    f"WITH {LANDING_CTES} SELECT {_VALUE_COLUMNS} FROM file_rows WHERE reason IS NULL"
)

LANDING_QUARANTINE = f"""
WITH {LANDING_CTES}
SELECT file_name, line_text, reason, count(*) AS copies, blocks_day
FROM file_rows WHERE reason IS NOT NULL GROUP BY ALL"""

RESENT_EXTRACT_DIFF = f"""
WITH {LANDING_CTES},
both_copies AS (
    SELECT {_VALUE_COLUMNS}, true AS resent FROM file_rows WHERE reason IS NULL
    UNION ALL
    SELECT {_VALUE_COLUMNS}, false FROM extract_rows
    WHERE business_date IN (SELECT business_date FROM extracts WHERE len(missing) = 0)
)
SELECT {_VALUE_COLUMNS}, count(*) FILTER (NOT resent) AS archive_count, count(*) FILTER (resent) AS file_count,
       CASE WHEN file_count > archive_count THEN 'added' ELSE 'removed' END AS change
FROM both_copies GROUP BY {_VALUE_COLUMNS} HAVING archive_count <> file_count"""

ARCHIVE_REFRESH_MERGE = f"""
WITH {LANDING_CTES},
sound AS (SELECT business_date FROM extracts WHERE error_kind IS NULL),
merged AS (
    SELECT {_VALUE_COLUMNS} FROM file_rows WHERE reason IS NULL AND business_date IN (FROM sound)
    UNION ALL SELECT {_VALUE_COLUMNS} FROM extract_rows WHERE business_date NOT IN (FROM sound)
)
SELECT d.business_date, CASE WHEN d.business_date IN (FROM sound) THEN 'landing' ELSE 'archive' END AS origin,
       (SELECT count(*) FROM extract_rows e WHERE e.business_date = d.business_date) AS rows_before,
       count(m.business_date) AS rows_after,
       round(coalesce(sum(quantity) FILTER (transaction_status = 'settled'), 0), 2) AS settled_volume,
       round(coalesce(sum(revenue) FILTER (transaction_status = 'settled'), 0), 2) AS settled_revenue
FROM (FROM sound UNION SELECT business_date FROM extract_rows) d
LEFT JOIN merged m ON m.business_date = d.business_date GROUP BY d.business_date"""

_THREE_WAY_SUMS = ", ".join(
    f"round(coalesce(sum({column}) FILTER (side = '{side}'), 0), 2) AS {side}_{measure}"
    for measure, column in (("volume", "q"), ("revenue", "r"))
    for side in ("archive", "file", "target")
)

THREE_WAY_RECONCILE = f"""
WITH {FOLDER_RECONCILIATION_CTES},
three AS (
    SELECT business_date, order_id, product_id, {_THREE_WAY_SUMS}
    FROM (SELECT 'archive' AS side, * FROM src UNION ALL BY NAME SELECT 'file' AS side, * FROM file_src
          UNION ALL BY NAME SELECT 'target' AS side, * FROM tgt)
    WHERE business_date IN (SELECT business_date FROM extracts WHERE error_kind IS NULL)
      AND business_date IN (SELECT business_date FROM extract_deliveries)
    GROUP BY ALL
), compared AS (
    SELECT *, [archive_volume, archive_revenue] AS a, [file_volume, file_revenue] AS f,
           [target_volume, target_revenue] AS t
    FROM three
)
SELECT business_date, order_id, product_id,
       CASE WHEN a = f THEN 'load_fault' WHEN a = t THEN 'restated' WHEN f = t THEN 'archive_stale'
            ELSE 'all_differ' END AS finding,
       archive_volume, file_volume, target_volume, archive_revenue, file_revenue, target_revenue
FROM compared WHERE a <> f OR f <> t"""
