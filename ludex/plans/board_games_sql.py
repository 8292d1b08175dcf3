"""Reference SQL (DuckDB dialect) for the board-game jobs, used as an independent check.

The replay here is a recursive query that walks each game one click at a time, carrying
the two marks' masks, the ply and an ended flag — a serial formulation, unlike the
window-based replay of the Spark jobs. Tables are visible as views named after the inputs.
"""

from __future__ import annotations

from ludex.functions.board import LINE_MASKS


def _win(mask: str) -> str:
    return "(" + " OR ".join(f"(({mask}) & {m}) = {m}" for m in LINE_MASKS) + ")"


def _board(x: str, o: str) -> str:
    cells = [f"CASE WHEN ({x}) & {1 << i} <> 0 THEN 'X' WHEN ({o}) & {1 << i} <> 0 THEN 'O' ELSE '-' END" for i in range(9)]
    return "(" + " || ".join(cells) + ")"


REPLAY_CTE = f"""
WITH RECURSIVE
ev AS (SELECT DISTINCT move_id, game_id, player_id, seq, cell, first_mark, ts, received_at, client FROM game_moves),
ordered AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY seq, move_id) AS k FROM ev),
walk AS (
  SELECT game_id, 0::BIGINT AS k, 0 AS xm, 0 AS om, 0 AS ply, false AS ended,
         NULL::VARCHAR AS reason, NULL::VARCHAR AS mover, 0 AS xb, 0 AS ob, NULL::VARCHAR AS winner
  FROM (SELECT DISTINCT game_id FROM ordered)
  UNION ALL
  SELECT game_id, k,
         xm | xb AS xm, om | ob AS om,
         CASE WHEN reason = 'accepted' THEN ply + 1 ELSE ply END AS ply,
         ended OR (reason = 'accepted' AND ({_win('xm | xb')} OR {_win('om | ob')} OR ((xm | xb | om | ob) = 511))) AS ended,
         reason, mover, xb, ob,
         CASE WHEN reason = 'accepted' AND mover = 'X' AND {_win('xm | xb')} THEN 'X'
              WHEN reason = 'accepted' AND mover = 'O' AND {_win('om | ob')} THEN 'O'
              WHEN reason = 'accepted' AND (xm | xb | om | ob) = 511 THEN 'draw' END AS winner
  FROM (
    SELECT s.*,
           CASE WHEN reason = 'accepted' AND mover = 'X' THEN (1 << cell) ELSE 0 END AS xb,
           CASE WHEN reason = 'accepted' AND mover = 'O' THEN (1 << cell) ELSE 0 END AS ob
    FROM (
      SELECT w.game_id, o.k, w.xm, w.om, w.ply, w.ended, o.cell,
             CASE WHEN w.ended THEN 'after_end'
                  WHEN o.cell IS NULL THEN 'null_cell'
                  WHEN o.cell < 0 OR o.cell > 8 THEN 'off_board'
                  WHEN ((w.xm | w.om) & (1 << o.cell)) <> 0 THEN 'taken_cell'
                  ELSE 'accepted' END AS reason,
             CASE WHEN w.ply % 2 = 0 THEN o.first_mark WHEN o.first_mark = 'X' THEN 'O' ELSE 'X' END AS mover
      FROM walk w JOIN ordered o ON o.game_id = w.game_id AND o.k = w.k + 1
    ) s
  ) t
),
clicks AS (
  SELECT o.*, w.reason, w.reason = 'accepted' AS accepted,
         CASE WHEN w.reason = 'accepted' THEN w.ply END AS ply,
         CASE WHEN w.reason = 'accepted' THEN w.mover END AS mark,
         CASE WHEN w.reason = 'accepted' THEN {_board('w.xm - w.xb', 'w.om - w.ob')} END AS board_before,
         CASE WHEN w.reason = 'accepted' THEN {_board('w.xm', 'w.om')} END AS board_after,
         w.winner IS NOT NULL AS ends_game, w.winner
  FROM ordered o JOIN walk w ON w.game_id = o.game_id AND w.k = o.k
),
plies AS (SELECT * FROM clicks WHERE accepted),
outcomes AS (
  SELECT game_id, min(player_id) AS player_id, min(first_mark) AS first_mark,
         count(*) AS n_clicks, CAST(count(*) FILTER (WHERE accepted) AS INTEGER) AS n_accepted,
         CASE max(winner) WHEN 'X' THEN 'x_win' WHEN 'O' THEN 'o_win' WHEN 'draw' THEN 'draw' ELSE 'unfinished' END AS outcome,
         CAST(CASE max(winner) WHEN 'X' THEN -1 WHEN 'O' THEN 1 WHEN 'draw' THEN 0 END AS INTEGER) AS result,
         coalesce(arg_max(board_after, ply) FILTER (WHERE accepted), '---------') AS final_board,
         max(ts) FILTER (WHERE ends_game) AS ended_at,
         min(ts) AS started_at, max(ts) AS last_at
  FROM clicks GROUP BY game_id
)
"""

REPLAY_MOVES_SQL = REPLAY_CTE + """
SELECT game_id, CAST(ply AS INTEGER) AS ply, seq, mark, cell, board_before, board_after, ts FROM plies
"""

GAME_OUTCOMES_SQL = REPLAY_CTE + """
SELECT game_id, player_id, first_mark, n_clicks, n_accepted, outcome, result, final_board, ended_at FROM outcomes
"""

MOVE_QUALITY_REPORT_SQL = REPLAY_CTE + """
SELECT r.client, r.n_rows, c.n_events, r.n_rows - c.n_events AS redelivered,
       c.accepted, c.after_end, c.null_cell, c.off_board, c.taken_cell
FROM (SELECT client, count(*) AS n_rows FROM game_moves GROUP BY client) r
JOIN (SELECT client, count(*) AS n_events,
             count(*) FILTER (WHERE reason = 'accepted') AS accepted,
             count(*) FILTER (WHERE reason = 'after_end') AS after_end,
             count(*) FILTER (WHERE reason = 'null_cell') AS null_cell,
             count(*) FILTER (WHERE reason = 'off_board') AS off_board,
             count(*) FILTER (WHERE reason = 'taken_cell') AS taken_cell
      FROM clicks GROUP BY client) c USING (client)
"""

ARRIVAL_DELAY_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT move_id, ts, received_at FROM game_moves),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM ev)
SELECT day, count(*) AS n_events,
       count(*) FILTER (WHERE delay > 60) AS late_1m,
       count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d,
       max(delay) AS max_delay_s
FROM d GROUP BY day
"""

PLAYER_RESULTS_SQL = REPLAY_CTE + """
SELECT player_id, count(*) AS games,
       count(*) FILTER (WHERE outcome <> 'unfinished') AS finished,
       count(*) FILTER (WHERE outcome = 'x_win') AS x_wins,
       count(*) FILTER (WHERE outcome = 'o_win') AS o_wins,
       count(*) FILTER (WHERE outcome = 'draw') AS draws,
       count(*) FILTER (WHERE outcome = 'unfinished') AS unfinished,
       CAST(sum(n_accepted) AS BIGINT) AS accepted_moves
FROM outcomes GROUP BY player_id
"""

OPENING_CELL_STATS_SQL = REPLAY_CTE + """
SELECT o.first_mark, p.cell AS first_cell, count(*) AS games,
       count(*) FILTER (WHERE (o.first_mark = 'X' AND outcome = 'x_win') OR (o.first_mark = 'O' AND outcome = 'o_win')) AS first_wins,
       count(*) FILTER (WHERE (o.first_mark = 'X' AND outcome = 'o_win') OR (o.first_mark = 'O' AND outcome = 'x_win')) AS second_wins,
       count(*) FILTER (WHERE outcome = 'draw') AS draws,
       (count(*) FILTER (WHERE (o.first_mark = 'X' AND outcome = 'x_win') OR (o.first_mark = 'O' AND outcome = 'o_win'))) / count(*) AS first_win_rate
FROM outcomes o JOIN plies p ON p.game_id = o.game_id AND p.ply = 1
WHERE o.result IS NOT NULL
GROUP BY o.first_mark, p.cell
"""

CELL_HEATMAP_SQL = REPLAY_CTE + """
SELECT CAST(ply AS INTEGER) AS ply, cell, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY ply) AS share
FROM plies GROUP BY ply, cell
"""

GAME_LENGTH_HISTOGRAM_SQL = REPLAY_CTE + """
SELECT outcome, n_accepted, count(*) AS games FROM outcomes GROUP BY outcome, n_accepted
"""

GAME_DURATIONS_SQL = REPLAY_CTE + """
SELECT game_id, started_at, last_at, (epoch_us(last_at) - epoch_us(started_at)) / 1e6 AS duration_s, n_clicks, outcome
FROM outcomes
"""

PLAYER_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT move_id, player_id, game_id, ts FROM game_moves),
g AS (SELECT *, lag(ts) OVER (PARTITION BY player_id ORDER BY ts, move_id) AS prev FROM ev),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY player_id ORDER BY ts, move_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT player_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_clicks, count(DISTINCT game_id) AS n_games
FROM s GROUP BY player_id, sid
"""

TOP_OPENINGS_SQL = REPLAY_CTE + """
, op AS (
  SELECT game_id, [max(cell) FILTER (WHERE ply = 1), max(cell) FILTER (WHERE ply = 2), max(cell) FILTER (WHERE ply = 3)] AS opening
  FROM plies WHERE ply <= 3 GROUP BY game_id HAVING count(*) = 3
), counted AS (
  SELECT o.first_mark, op.opening, count(*) AS games, avg(o.result) AS o_result_mean
  FROM outcomes o JOIN op USING (game_id) GROUP BY o.first_mark, op.opening
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY first_mark ORDER BY games DESC, opening[1], opening[2], opening[3]) AS rank FROM counted
)
SELECT first_mark, CAST(rank AS INTEGER) AS rank, opening, games, o_result_mean FROM ranked WHERE rank <= 10
"""

LEGAL_MOVES_SQL = REPLAY_CTE + """
, pos AS (SELECT DISTINCT board_before AS board, mark FROM plies)
SELECT board, mark, CAST(c AS INTEGER) AS cell, substr(board, 1, c) || mark || substr(board, c + 2) AS board_after
FROM pos, range(0, 9) t(c)
WHERE substr(board, c + 1, 1) = '-'
"""

SCOREBOARD_SQL = REPLAY_CTE + """
SELECT player_id, game_id, ended_at,
       count(*) FILTER (WHERE outcome = 'x_win') OVER w AS x_wins,
       count(*) FILTER (WHERE outcome = 'o_win') OVER w AS o_wins
FROM outcomes WHERE result IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY ended_at, game_id ROWS UNBOUNDED PRECEDING)
"""

TRANSITIONS_SQL = REPLAY_CTE + """
SELECT p.game_id, CAST(p.ply AS INTEGER) AS ply, p.board_after AS state, p.cell AS action, o.result AS reward,
       lead(p.board_after) OVER (PARTITION BY p.game_id ORDER BY p.ply) AS next_state
FROM plies p JOIN outcomes o USING (game_id) WHERE o.result IS NOT NULL
"""

STATE_VALUES_SQL = REPLAY_CTE + """
SELECT p.board_after AS state, avg(o.result) AS value, count(*) AS count
FROM plies p JOIN outcomes o USING (game_id)
WHERE o.result IS NOT NULL AND p.mark = 'O'
GROUP BY p.board_after
"""

MOVE_RESPONSE_COUNTS_SQL = REPLAY_CTE + """
, gaps AS (
  SELECT ply, mark, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY game_id ORDER BY seq, move_id))) / 1e6 AS gap_s
  FROM plies
)
SELECT CAST(ply AS INTEGER) AS ply, mark, count(*) AS n, avg(gap_s) AS mean_s FROM gaps WHERE gap_s IS NOT NULL GROUP BY ply, mark
"""

OPENING_REPLIES_SQL = REPLAY_CTE + """
, op AS (
  SELECT game_id, max(cell) FILTER (WHERE ply = 1) AS c1, max(cell) FILTER (WHERE ply = 2) AS c2
  FROM plies WHERE ply <= 2 GROUP BY game_id HAVING count(*) = 2
)
SELECT o.first_mark, op.c1 AS first_cell, op.c2 AS reply_cell, count(*) AS games,
       count(*) FILTER (WHERE o.result IS NOT NULL) AS finished,
       count(*) FILTER (WHERE (o.first_mark = 'X' AND outcome = 'x_win') OR (o.first_mark = 'O' AND outcome = 'o_win')) AS first_wins,
       count(*) FILTER (WHERE (o.first_mark = 'X' AND outcome = 'o_win') OR (o.first_mark = 'O' AND outcome = 'x_win')) AS reply_wins,
       count(*) FILTER (WHERE outcome = 'draw') AS draws
FROM outcomes o JOIN op USING (game_id)
GROUP BY o.first_mark, op.c1, op.c2
"""
