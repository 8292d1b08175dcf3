import datetime

import pytest
from pyspark.sql import functions as F

from ludex.operators import replay as rp
from ludex.plans import board_games as bg
from ludex.plans import board_games_sql as sql
from tests.oracle import assert_same

MOVES_SCHEMA = "move_id bigint, game_id bigint, player_id bigint, seq int, cell int, first_mark string, ts timestamp"

# Six small games covering wins, a draw, a full-board win, ignored clicks and an O start.
GAMES = {
    1: ("X", [0, 3, 1, 4, 2]),
    2: ("X", [0, 3, 1, 4, 8, 5]),
    3: ("X", [0, 4, 8, 1, 7, 6, 2, 5, 3]),
    4: ("X", [0, 1, 2, 3, 4, 5, 7, 6, 8]),
    5: ("X", [0, 0, 9, 3]),
    6: ("O", [4, 0, 2, 1, 6, 8]),
}


def small_moves(spark, extra=()):
    rows, mid = [], 0
    for g, (first, cells) in GAMES.items():
        for i, c in enumerate(cells):
            mid += 1
            rows.append((mid, g, 100 + g % 2, i + 1, c, first, datetime.datetime(2026, 1, 5, 0, g, i)))
    rows.extend(extra)
    df = spark.createDataFrame(rows, MOVES_SCHEMA)
    return df.unionByName(df.filter("move_id % 3 = 0"))


def test_fixture_outcomes(spark):
    out = {r.game_id: r for r in rp.game_outcomes(small_moves(spark)).collect()}
    assert out[1].final_board == "XXXOO----" and out[1].outcome == "x_win" and out[1].result == -1
    assert out[2].final_board == "XX-OOO--X" and out[2].result == 1
    assert out[3].final_board == "XOXXOOOXX" and out[3].outcome == "draw"
    assert out[4].final_board == "XOXOXOOXX" and out[4].outcome == "x_win"
    assert out[5].final_board == "X--O-----" and out[5].outcome == "unfinished" and out[5].result is None
    assert out[5].n_accepted == 2 and out[5].n_clicks == 4
    assert out[6].final_board == "XXO-O-O--" and out[6].result == 1 and out[6].n_accepted == 5


def test_null_cell_and_after_end(spark):
    extra = [(900, 1, 101, 6, 5, "X", datetime.datetime(2026, 1, 5, 1)), (901, 5, 101, 5, None, "X", datetime.datetime(2026, 1, 5, 1))]
    clicks = {r.move_id: r.reason for r in rp.classify_clicks(small_moves(spark, extra)).collect()}
    assert clicks[900] == "after_end"
    assert clicks[901] == "null_cell"
    assert sorted(set(clicks.values())) == ["accepted", "after_end", "null_cell", "off_board", "taken_cell"]


def test_replay_independent_of_partitioning(spark):
    m = small_moves(spark)
    a = sorted(rp.replay_moves(m.repartition(1)).collect())
    b = sorted(rp.replay_moves(m.repartition(7, "move_id")).collect())
    assert a == b


def test_legal_moves_counts(spark):
    pos = spark.createDataFrame([("X--------", "O"), ("---------", "X")], "board string, mark string")
    from ludex.operators.episodes import legal_moves

    rows = legal_moves(pos).collect()
    assert len(rows) == 17
    assert {r.board_after for r in rows if r.board == "X--------" and r.cell == 4} == {"X---O----"}


CASES = [
    ("replay_moves", sql.REPLAY_MOVES_SQL),
    ("game_outcomes", sql.GAME_OUTCOMES_SQL),
    ("move_quality_report", sql.MOVE_QUALITY_REPORT_SQL),
    ("arrival_delay_report", sql.ARRIVAL_DELAY_REPORT_SQL),
    ("player_results", sql.PLAYER_RESULTS_SQL),
    ("opening_cell_stats", sql.OPENING_CELL_STATS_SQL),
    ("cell_heatmap", sql.CELL_HEATMAP_SQL),
    ("game_length_histogram", sql.GAME_LENGTH_HISTOGRAM_SQL),
    ("game_durations", sql.GAME_DURATIONS_SQL),
    ("player_sessions", sql.PLAYER_SESSIONS_SQL),
    ("top_openings", sql.TOP_OPENINGS_SQL),
    ("legal_moves", sql.LEGAL_MOVES_SQL),
    ("scoreboard", sql.SCOREBOARD_SQL),
    ("transitions", sql.TRANSITIONS_SQL),
    ("state_values", sql.STATE_VALUES_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, query):
    assert_same(getattr(bg, name)(spark, sf01), sf01, query)


@pytest.mark.parametrize("name,query", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, query):
    folder = f"{data_root}/odd"
    assert_same(getattr(bg, name)(spark, folder), folder, query)


def test_opening_replies_matches_reference_sql(spark, sf01):
    assert_same(bg.opening_replies(spark, sf01), sf01, sql.OPENING_REPLIES_SQL)


def test_move_response_times(spark, sf01):
    got = bg.move_response_times(spark, sf01)
    assert_same(got.select("ply", "mark", "n", "mean_s"), sf01, sql.MOVE_RESPONSE_COUNTS_SQL)
    assert got.filter(~((F.col("p50_s") <= F.col("p90_s")) & (F.col("p50_s") >= 0))).count() == 0


def test_approximate_queries_meet_their_bounds(spark, sf01):
    from ludex.functions.time import utc_date

    m = bg.moves_of(spark, sf01)
    exact = {r.day: r.n for r in m.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.countDistinct("player_id").alias("n")).collect()}
    est = {r.day: r.players_est for r in bg.approx_daily_players(spark, sf01).collect()}
    assert set(est) == set(exact) and all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    durations = {}
    for r in bg.game_durations(spark, sf01).collect():
        durations.setdefault(r.outcome, []).append(r.duration_s)
    for r in bg.approx_game_duration_quantiles(spark, sf01).collect():
        vals = sorted(durations[r.outcome])
        n = len(vals)
        assert r.n_games == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n

    boards = bg.replay_moves(spark, sf01).groupBy("board_after").count().collect()
    total = sum(r["count"] for r in boards)
    got = {r.state: r.est_count for r in bg.approx_frequent_states(spark, sf01).collect()}
    for r in boards:
        if r["count"] >= 0.01 * total:
            assert abs(got[r.board_after] - r["count"]) <= 0.001 * total
        if r["count"] < 0.009 * total:
            assert r.board_after not in got
