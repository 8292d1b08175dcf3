"""Reference SQL (DuckDB dialect) for the CSV-lines jobs.

Fields are split with a regular expression (a quoted field, or a run without commas, each
after the start or a comma) and unquoted by hand, independently of Spark's CSV parser.
"""

from __future__ import annotations

from ludex.sources.csv_lines import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_FIELDS = (
    """list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
       lambda x: CASE WHEN x LIKE '"%' AND length(x) >= 2 THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)"""
)

LINES_CTE = f"""
WITH l AS (SELECT file_name, line_no, line, {_FIELDS} AS fields FROM csv_lines WHERE file_name LIKE '%.csv'),
h AS (SELECT file_name, fields AS cols FROM l WHERE line_no = 1),
d AS (SELECT file_name, line_no, fields FROM l WHERE line_no > 1 AND line <> ''),
hp AS (SELECT file_name, unnest(cols) AS column_name, unnest(range(1, len(cols) + 1)) AS pos FROM h),
cells AS (
  SELECT d.file_name, d.line_no, hp.column_name,
         CASE WHEN d.fields[hp.pos] IN ({_TOKENS}) THEN NULL ELSE d.fields[hp.pos] END AS value
  FROM d JOIN hp USING (file_name)
),
stats AS (
  SELECT file_name, column_name, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS decs,
         count(*) FILTER (WHERE value IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
  FROM cells GROUP BY file_name, column_name
),
ft AS (
  SELECT hp.file_name, hp.column_name, hp.pos,
         CASE WHEN coalesce(n, 0) = 0 THEN 'double'
              WHEN ints = n AND nulls = 0 THEN 'bigint'
              WHEN decs = n THEN 'double'
              WHEN bools = n THEN 'boolean'
              ELSE 'string' END AS type
  FROM hp LEFT JOIN stats USING (file_name, column_name)
),
firsts AS (
  SELECT column_name, file_name, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY file_name, pos) AS r FROM ft
  ) WHERE r = 1
),
ut AS (
  SELECT t.column_name,
         CASE WHEN bool_or(type = 'string') THEN 'string' WHEN bool_or(type = 'double') THEN 'double'
              WHEN bool_or(type = 'bigint') THEN 'bigint' ELSE 'boolean' END AS type,
         CAST(row_number() OVER (ORDER BY min(f.file_name), min(f.pos)) AS INTEGER) AS first_seen
  FROM ft t JOIN firsts f USING (column_name) GROUP BY t.column_name
)
"""

SCAN_CSV_FOLDER_SQL = LINES_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, column_name, value FROM cells
"""

INFER_CSV_SCHEMA_SQL = LINES_CTE + """
SELECT ft.file_name, ft.column_name, ft.type,
       CASE WHEN ft.type IN ('bigint', 'double') THEN 'numeric' ELSE 'categorical' END AS role, ut.first_seen
FROM ft JOIN ut USING (column_name)
UNION ALL
SELECT NULL AS file_name, column_name, type,
       CASE WHEN type IN ('bigint', 'double') THEN 'numeric' ELSE 'categorical' END AS role, first_seen
FROM ut
"""

CSV_FILE_OVERVIEW_SQL = LINES_CTE + """
, tgt AS (
  SELECT coalesce(
    (SELECT column_name FROM ut WHERE lower(trim(column_name)) = 'target' ORDER BY first_seen LIMIT 1),
    (SELECT column_name FROM ut WHERE type IN ('bigint', 'double') ORDER BY first_seen DESC LIMIT 1),
    (SELECT column_name FROM ut ORDER BY first_seen DESC LIMIT 1)) AS target
)
SELECT h.file_name, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, h.cols AS columns, CAST(len(h.cols) AS INTEGER) AS n_columns,
       tgt.target, list_contains(h.cols, tgt.target) AS has_target
FROM h CROSS JOIN tgt LEFT JOIN (SELECT file_name, count(*) AS n FROM d GROUP BY file_name) c USING (file_name)
"""
