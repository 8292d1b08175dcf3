"""Reference SQL (DuckDB dialect) for the streaming jobs: each stream's final table equals
the batch computation over the whole log."""

from __future__ import annotations

from ludex.plans.board_games_sql import REPLAY_CTE
from ludex.plans.word_games_sql import WALK_CTE

STREAM_BOARD_GAMES_SQL = REPLAY_CTE + """
SELECT o.game_id, o.player_id, o.result, o.n_accepted AS n_moves, list(p.board_after ORDER BY p.ply) AS states
FROM outcomes o JOIN plies p USING (game_id)
WHERE o.result IS NOT NULL
GROUP BY o.game_id, o.player_id, o.result, o.n_accepted
"""

STREAM_STATE_VALUES_SQL = REPLAY_CTE + """
SELECT p.board_after AS state, avg(o.result) AS value, count(*) AS count
FROM plies p JOIN outcomes o USING (game_id)
WHERE o.result IS NOT NULL AND p.mark = 'O'
GROUP BY p.board_after
"""

STREAM_WORD_GAMES_SQL = WALK_CTE + """
SELECT game_id, status, display, wrong_letters, attempts_left FROM final WHERE n_guesses > 0
"""

UPSERT_GAME_STATUS_SQL = REPLAY_CTE + """
SELECT game_id, player_id, final_board AS board, n_accepted, n_clicks,
       CASE outcome WHEN 'x_win' THEN 'x_won' WHEN 'o_win' THEN 'o_won' WHEN 'draw' THEN 'draw' ELSE 'in_progress' END AS status,
       last_at AS last_ts
FROM outcomes
"""

STREAM_HOURLY_ACTIVITY_SQL = """
WITH ev AS (SELECT DISTINCT move_id, game_id, player_id, cell, ts FROM game_moves)
SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start, count(*) AS clicks,
       count(DISTINCT game_id) AS games, count(DISTINCT player_id) AS players,
       count(*) FILTER (WHERE cell IS NULL OR cell < 0 OR cell > 8) AS rejected
FROM ev GROUP BY 1
"""
