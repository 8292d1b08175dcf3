"""Reference SQL (DuckDB dialect) for the student-table profiling jobs."""

from __future__ import annotations

FEATURES = [
    "age", "hours_studied", "attendance_pct", "sleep_hours", "tutoring_sessions",
    "school", "gender", "internet_access", "extracurricular", "parent_education", "enrolled_on",
]
FLOATING = {"hours_studied", "attendance_pct", "sleep_hours", "score"}
COLUMNS = [
    ("record_id", "bigint"), ("student_code", "string"), ("school", "string"), ("gender", "string"), ("age", "bigint"),
    ("hours_studied", "double"), ("attendance_pct", "double"), ("sleep_hours", "double"), ("internet_access", "boolean"),
    ("extracurricular", "boolean"), ("parent_education", "string"), ("tutoring_sessions", "bigint"),
    ("enrolled_on", "string"), ("remarks", "string"), ("final_grade", "string"), ("passed", "boolean"), ("score", "double"),
]


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in FLOATING else f"({c} IS NOT NULL)"


def _all_ok(cols) -> str:
    return " AND ".join(_ok(c) for c in cols)


def _text(c: str) -> str:
    if c in FLOATING:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} + 0.0 AS VARCHAR) END"
    if dict(COLUMNS)[c] == "boolean":
        return f"CASE WHEN {c} THEN 'true' WHEN NOT {c} THEN 'false' END"
    return f"CAST({c} AS VARCHAR)"


COMPLETE_CASES_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE {_all_ok(FEATURES + ['score'])}) AS n_complete
FROM student_records GROUP BY source_file
"""

_CANDIDATES = ["score", "attendance_pct", "age", "tutoring_sessions", "final_grade", "passed"]
_NUMERIC = {"score", "attendance_pct", "age", "tutoring_sessions"}

INFER_TASK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS target, count(DISTINCT {_text(c)}) FILTER (WHERE {_all_ok([f for f in FEATURES if f != c] + [c])}) AS n_distinct,
       CASE WHEN {str(c in _NUMERIC).lower()} AND count(DISTINCT {_text(c)}) FILTER (WHERE {_all_ok([f for f in FEATURES if f != c] + [c])}) > 10
            THEN 'regression' ELSE 'classification' END AS task
FROM student_records"""
    for c in _CANDIDATES
)

ENCODE_LABELS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS target, label, CAST(row_number() OVER (ORDER BY label COLLATE "C") - 1 AS INTEGER) AS code, n
FROM (SELECT {_text(t)} AS label, count(*) AS n FROM student_records WHERE {_all_ok(FEATURES + [t])} GROUP BY 1)"""
    for t in ["final_grade", "passed"]
)

TOP_CATEGORIES_SQL = "WITH cells AS (" + "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, {_text(c)} AS value FROM student_records" for c in ["student_code", "school", "gender"]
) + """),
counted AS (SELECT source_file, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_file, column_name ORDER BY n DESC, value COLLATE "C") AS rank FROM counted)
SELECT source_file, column_name, CAST(rank AS INTEGER) AS rank, value, n FROM ranked WHERE rank <= 10
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT {_ok(c)}) AS n_missing,
       count(DISTINCT CASE WHEN {_ok(c)} THEN {_text(c)} END) AS n_distinct, '{t}' AS type
FROM student_records GROUP BY source_file"""
    for c, t in COLUMNS
)

OVERVIEW_SQL = f"""
SELECT source_file, count(*) AS n_rows, 'regression' AS task, 'score' AS target,
       ['age', 'hours_studied', 'attendance_pct', 'sleep_hours', 'tutoring_sessions'] AS numeric_features,
       ['school', 'gender', 'internet_access', 'extracurricular', 'parent_education', 'enrolled_on'] AS categorical_features,
       bool_or({_ok('score')}) AS has_target
FROM student_records GROUP BY source_file
"""


def _hist_sql(cols) -> str:
    values = "\nUNION ALL\n".join(
        f"SELECT source_file, '{c}' AS column_name, CASE WHEN {_ok(c)} THEN CAST({c} AS DOUBLE) END AS x FROM student_records"
        for c in cols
    )
    return f"""
WITH v AS ({values}),
st AS (
  SELECT source_file, column_name,
         CASE WHEN min(x) IS NULL THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN max(x) IS NULL THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY source_file, column_name
),
est AS (
  SELECT v.source_file, v.column_name, v.x, st.lo, st.hi,
         least(greatest(CAST(floor((v.x - st.lo) * (30.0 / (st.hi - st.lo))) AS INTEGER), 0), 29) AS i
  FROM v JOIN st USING (source_file, column_name) WHERE v.x IS NOT NULL
),
binned AS (
  SELECT source_file, column_name,
         CASE WHEN x < i * ((hi - lo) / 30.0) + lo THEN i - 1
              WHEN i < 29 AND x >= (i + 1) * ((hi - lo) / 30.0) + lo THEN i + 1
              ELSE i END AS bin
  FROM est
),
counts AS (SELECT source_file, column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT st.source_file, st.column_name, CAST(b AS INTEGER) AS bin,
       b * ((st.hi - st.lo) / 30.0) + st.lo AS lower,
       CASE WHEN b = 29 THEN st.hi ELSE (b + 1) * ((st.hi - st.lo) / 30.0) + st.lo END AS upper,
       coalesce(c.n, 0) AS n
FROM st CROSS JOIN range(0, 30) t(b)
LEFT JOIN counts c ON c.source_file = st.source_file AND c.column_name = st.column_name AND c.bin = b
"""


HISTOGRAMS_SQL = _hist_sql(["age", "hours_studied", "attendance_pct", "sleep_hours"])

_NUMERIC_FEATURES = ["age", "hours_studied", "attendance_pct", "sleep_hours", "tutoring_sessions"]
_CATEGORICAL_FEATURES = ["school", "gender", "internet_access", "extracurricular", "parent_education", "enrolled_on"]

ENCODE_FEATURES_SQL = (
    "WITH train AS (SELECT * FROM student_records WHERE " + _all_ok(FEATURES + ["score"]) + "),\n"
    + "cats AS (" + "\nUNION ALL\n".join(
        f"SELECT DISTINCT {k} AS k, '{c}' AS column_name, {_text(c)} AS category FROM train"
        for k, c in enumerate(_CATEGORICAL_FEATURES)
    ) + "),\n"
    + """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY category) - 1 AS r,
         count(*) OVER (PARTITION BY k) AS m
  FROM cats
),
offs AS (SELECT k, coalesce(sum(m) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM (SELECT DISTINCT k, m FROM ranked))
"""
    + "SELECT * FROM (VALUES " + ", ".join(f"({i}, '{c}', NULL)" for i, c in enumerate(_NUMERIC_FEATURES))
    + ") AS t(slot, column_name, category)\nUNION ALL\n"
    + f"SELECT CAST({len(_NUMERIC_FEATURES)} + off + r AS INTEGER) AS slot, column_name, category FROM ranked JOIN offs USING (k)"
)

# Mean score per school and month, and its change since the school's month before.
SCORE_TRENDS_SQL = r"""
WITH months AS (
  SELECT lower(regexp_replace(school, '^\s+|\s+$', '', 'g')) AS school, CAST(date_trunc('month', scored_at) AS DATE) AS month,
         count(*) AS n, avg(score) AS mean_score
  FROM student_records JOIN score_dates USING (record_id)
  WHERE score IS NOT NULL AND NOT isnan(score) AND scored_at IS NOT NULL
  GROUP BY ALL
)
SELECT *, mean_score - lag(mean_score) OVER (PARTITION BY school ORDER BY month) AS change FROM months
"""
