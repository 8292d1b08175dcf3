"""Reference SQL (DuckDB dialect) for the learning and game-graph jobs, used as checks."""

from __future__ import annotations

from ludex.plans.board_games_sql import REPLAY_CTE

_FINISHED = """
, fin AS (SELECT p.*, o.result, o.ended_at AS game_end FROM plies p JOIN outcomes o USING (game_id) WHERE o.result IS NOT NULL)
"""

_MERGE = """
, both_ AS (
  SELECT state, value * count AS total, count FROM value_snapshots
  UNION ALL
  SELECT board_after AS state, CAST(result AS DOUBLE) AS total, 1 AS count FROM contrib
)
SELECT state, sum(total) / sum(count) AS value, CAST(sum(count) AS BIGINT) AS count FROM both_ GROUP BY state
"""

LEARN_POSITION_VALUES_SQL = REPLAY_CTE + _FINISHED + """
, contrib AS (SELECT * FROM fin WHERE mark = 'O')
""" + _MERGE

MERGE_DAILY_STATE_VALUES_SQL = REPLAY_CTE + _FINISHED + """
, contrib AS (SELECT * FROM fin WHERE mark = 'O' AND CAST(timezone('UTC', game_end) AS DATE) = DATE '2026-03-02')
""" + _MERGE

APPEND_PATTERN_HISTORY_SQL = REPLAY_CTE + _FINISHED + """
SELECT game_id, list(cell ORDER BY ply) AS pattern FROM fin GROUP BY game_id
"""

GREEDY_POLICY_SQL = REPLAY_CTE + """
, pos AS (SELECT DISTINCT board_before AS state FROM plies WHERE mark = 'O'),
known AS (SELECT DISTINCT state FROM q_snapshots),
cells AS (
  SELECT p.state, CAST(c AS INTEGER) AS cell, k.state IS NOT NULL AS known, coalesce(q.q, 0.0) AS value
  FROM pos p CROSS JOIN range(0, 9) t(c)
  LEFT JOIN q_snapshots q ON q.state = p.state AND q.action = c
  LEFT JOIN known k ON k.state = p.state
  WHERE substr(p.state, c + 1, 1) = '-'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY
           CASE WHEN known THEN -value ELSE 0 END, CASE WHEN known THEN cell ELSE 0 END,
           md5(state || '|' || CAST(cell AS VARCHAR) || '|0')) AS r
  FROM cells
)
SELECT state, known, cell AS best_cell, CASE WHEN known THEN value ELSE 0.0 END AS q FROM ranked WHERE r = 1
"""

IMPORT_VALUE_FILES_SQL = """
WITH ok AS (
  SELECT file_name, body FROM value_files
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (SELECT file_name, unnest(json_keys(body)) AS state, unnest(json_extract(body, '$.*')) AS entry FROM ok)
SELECT file_name, state,
       CASE WHEN json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.value') AS DOUBLE) END AS value,
       CASE WHEN json_type(entry, '$.count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(trunc(CAST(json_extract(entry, '$.count') AS DOUBLE)) AS BIGINT) END AS count
FROM fields
"""

GRAPH_REACHABILITY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, action, dst FROM graph_edges),
roots AS (SELECT node FROM graph_nodes WHERE node NOT IN (SELECT dst FROM e)),
r(node, depth) AS (
  SELECT node, 0 FROM roots
  UNION
  SELECT e.dst, r.depth + 1 FROM r JOIN e ON e.src = r.node
)
SELECT n.node, CAST((SELECT min(depth) FROM r WHERE r.node = n.node) AS INTEGER) AS depth,
       (SELECT count(DISTINCT src) FROM e WHERE e.dst = n.node) AS n_parents,
       (SELECT count(DISTINCT dst) FROM e WHERE e.src = n.node) AS n_children
FROM graph_nodes n
"""


def _solve_sql(layers: int = 12) -> str:
    parts = [
        "WITH e AS (SELECT DISTINCT src, action, dst FROM graph_edges),",
        "fan AS (SELECT src, count(*) AS k FROM e GROUP BY src),",
        "v0 AS (SELECT node, terminal_value AS value FROM graph_nodes WHERE terminal_value IS NOT NULL),",
    ]
    for i in range(1, layers + 1):
        p = f"v{i - 1}"
        parts.append(
            f"""v{i} AS (
  SELECT node, value FROM {p}
  UNION ALL
  SELECT e.src AS node, CASE WHEN any_value(n.maximize) THEN max(c.value) ELSE min(c.value) END AS value
  FROM e JOIN {p} c ON c.node = e.dst JOIN graph_nodes n ON n.node = e.src
  WHERE e.src NOT IN (SELECT node FROM {p})
  GROUP BY e.src HAVING count(*) = (SELECT k FROM fan WHERE fan.src = e.src)
),"""
        )
    parts.append(
        f"""best AS (
  SELECT src, action FROM (
    SELECT e.src, e.action, row_number() OVER (PARTITION BY e.src ORDER BY c.value DESC, e.action) AS r
    FROM e JOIN v{layers} c ON c.node = e.dst JOIN graph_nodes n ON n.node = e.src
    WHERE n.maximize AND n.terminal_value IS NULL
  ) WHERE r = 1
)
SELECT n.node, CAST(v.value AS INTEGER) AS value, CAST(b.action AS INTEGER) AS best_action
FROM graph_nodes n LEFT JOIN v{layers} v ON v.node = n.node LEFT JOIN best b ON b.src = n.node"""
    )
    return "\n".join(parts)


SOLVE_GAME_GRAPH_SQL = _solve_sql()


PRINCIPAL_LINES_SQL = SOLVE_GAME_GRAPH_SQL.replace("WITH e AS", "WITH RECURSIVE e AS", 1).replace(
    "SELECT n.node, CAST(v.value AS INTEGER) AS value, CAST(b.action AS INTEGER) AS best_action\n"
    "FROM graph_nodes n LEFT JOIN v12 v ON v.node = n.node LEFT JOIN best b ON b.src = n.node",
    """, choice AS (
  SELECT src, action, dst FROM (
    SELECT e.src, e.action, e.dst, row_number() OVER (
             PARTITION BY e.src ORDER BY CASE WHEN n.maximize THEN -c.value ELSE c.value END, e.action) AS r
    FROM e JOIN v12 c ON c.node = e.dst JOIN graph_nodes n ON n.node = e.src
    WHERE n.terminal_value IS NULL
  ) WHERE r = 1
),
roots AS (SELECT node FROM graph_nodes WHERE node NOT IN (SELECT dst FROM e)),
walk(root, cur, line) AS (
  SELECT node, node, []::INTEGER[] FROM roots
  UNION ALL
  SELECT w.root, c.dst, list_append(w.line, CAST(c.action AS INTEGER)) FROM walk w JOIN choice c ON c.src = w.cur
)
SELECT w.root, CAST(v.value AS INTEGER) AS value, w.line, w.cur AS end_node, CAST(len(w.line) AS INTEGER) AS length
FROM walk w JOIN v12 v ON v.node = w.root
WHERE w.cur NOT IN (SELECT src FROM choice)""",
)


VALIDATE_GAME_GRAPH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, action, dst FROM graph_edges),
reach(s, d) AS (SELECT src, dst FROM e UNION SELECT r.s, e.dst FROM reach r JOIN e ON e.src = r.d)
SELECT (SELECT count(*) FROM graph_nodes) AS n_nodes,
       (SELECT count(*) FROM graph_edges) AS n_edge_rows,
       (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(*) FROM graph_nodes WHERE node NOT IN (SELECT dst FROM e)) AS n_roots,
       (SELECT count(*) FROM graph_nodes WHERE terminal_value IS NOT NULL) AS n_terminal,
       (SELECT count(*) FROM graph_nodes WHERE terminal_value IS NULL AND node NOT IN (SELECT src FROM e)) AS n_unvalued_leaves,
       (SELECT count(*) FROM graph_nodes WHERE terminal_value IS NOT NULL AND node IN (SELECT src FROM e)) AS n_terminal_with_children,
       (SELECT count(*) FROM (SELECT src AS x FROM e UNION SELECT dst FROM e) WHERE x NOT IN (SELECT node FROM graph_nodes)) AS n_unknown_endpoints,
       (SELECT count(*) FROM (SELECT src, action FROM e GROUP BY src, action HAVING count(DISTINCT dst) > 1)) AS n_conflicts,
       EXISTS (SELECT 1 FROM reach WHERE s = d) AS has_cycle
"""
