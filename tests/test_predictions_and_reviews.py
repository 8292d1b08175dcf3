"""Move reviews, learned advice, next moves, next letters, retention and backtests against direct computation."""

import datetime
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from ludex.functions.board import LINES
from ludex.operators import patterns
from ludex.plans import board_games, learning, students


@lru_cache(None)
def minimax(board, mark):
    """Value of a position and its best cell."""
    for side, value in (("O", 10), ("X", -10)):
        if any(all(board[c] == side for c in line) for line in LINES):
            return value, None
    if "-" not in board:
        return 0, None
    other, pick = ("X", max) if mark == "O" else ("O", min)
    values = [(minimax(board[:i] + mark + board[i + 1 :], other)[0], i) for i in range(9) if board[i] == "-"]
    best = pick(v for v, _ in values)
    return best, min(i for v, i in values if v == best)


@pytest.fixture(scope="module")
def replayed(spark, sf001):
    return board_games.replay_moves(spark, sf001).collect()


def test_review_moves(spark, sf001, replayed):
    got = {(r.game_id, r.ply): r for r in board_games.review_moves(spark, sf001).collect()}
    assert len(got) == len(replayed)
    wrong = defaultdict(bool)
    for r in replayed:
        before, best = minimax(r.board_before, r.mark)
        after = minimax(r.board_after, "X" if r.mark == "O" else "O")[0]
        g = got[r.game_id, r.ply]
        assert (g.mark, g.cell, g.value_before, g.value_after, g.best_cell, g.mistake) == (r.mark, r.cell, before, after, best, before != after)
        assert after <= before if r.mark == "O" else after >= before
        wrong[r.game_id] |= g.mistake
    for r in board_games.game_outcomes(spark, sf001).where("result is not null").collect():
        assert wrong[r.game_id] or r.outcome == "draw"


def test_learned_policy_against_perfect_play(spark, sf001, replayed):
    table = defaultdict(dict)
    for r in learning.learn_q_table_before(spark, sf001).collect():
        table[r.state][r.action] = r.q
    want = defaultdict(lambda: [0, 0, 0, 0])
    for board in {r.board_before for r in replayed if r.mark == "O"}:
        row = want[9 - board.count("-")]
        row[0] += 1
        if board in table:
            cell = min((-table[board].get(i, 0.0), i) for i in range(9) if board[i] == "-")[1]
            before, after = minimax(board, "O")[0], minimax(board[:cell] + "O" + board[cell + 1 :], "X")[0]
            row[1] += 1
            row[2] += before == after
            row[3] += before >= 0 and after == -10
    got = learning.evaluate_learned_policy(spark, sf001).collect()
    assert {tuple(r) for r in got} == {(k, *v) for k, v in want.items()}
    assert sum(r.positions for r in got) == learning.greedy_policy(spark, sf001).count()


def direct_prediction(position, games, least):
    for length in range(len(position), -1, -1):
        context = position[len(position) - length :]
        found = Counter(g[i] for g in games for i in range(length, len(g)) if g[i - length : i] == context and g[i] not in position)
        if found.total() >= least or not length:
            break
    best = min(((-n, int(c)) for c, n in found.items()), default=(None, None))
    return length, found.total(), best[1], best[0] and -best[0] / found.total()


def test_next_moves(spark, sf001, replayed):
    games = ["0123", "0124", "0124", "4012", "8", ""]
    history = spark.createDataFrame([([int(c) for c in g],) for g in games], "pattern array<int>")
    positions = ["", "0", "01", "012", "34012", "7", "012345678"]
    got = patterns.predict_next(spark.createDataFrame([(p,) for p in positions], "moves string"), history, min_matches=2).collect()
    assert {r.moves: tuple(r)[1:] for r in got} == {p: direct_prediction(p, games, 2) for p in positions}
    nothing = patterns.predict_next(spark.createDataFrame([("4",)], "moves string"), history.limit(0)).first()
    assert tuple(nothing) == ("4", 0, 0, None, None)

    played = defaultdict(str)
    for r in sorted(replayed, key=lambda r: r.ply):
        played[r.game_id] += str(r.cell)
    over = {r.game_id for r in board_games.game_outcomes(spark, sf001).where("result is not null").collect()}
    still_open = {""} | {p[:i] for g, p in played.items() for i in range(len(p) + (g not in over))}
    finished = [played[g] for g in over]
    got = {r.moves: tuple(r)[1:] for r in board_games.predict_next_move(spark, sf001).collect()}
    assert set(got) == still_open
    for position in sorted(still_open)[::9]:
        assert got[position] == direct_prediction(position, finished, 20)


def test_player_retention(spark, sf001):
    weeks = defaultdict(set)
    for table, column in (("game_moves", "ts"), ("word_games", "started_at")):
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").select("player_id", F.col(column).cast("string").alias("at")).collect():
            day = datetime.date.fromisoformat(r.at[:10])
            weeks[r.player_id].add(day - datetime.timedelta(day.weekday()))
    last, want = max(map(max, weeks.values())), set()
    for first in {min(w) for w in weeks.values()}:
        players = [w for w in weeks.values() if min(w) == first]
        for k in range((last - first).days // 7 + 1):
            active = sum(first + datetime.timedelta(7 * k) in w for w in players)
            want.add((first, k, len(players), active, active / len(players)))
    assert {tuple(r) for r in board_games.player_retention(spark, sf001).collect()} == want


def test_backtest_learns_from_earlier_months_only(spark, sf001, tmp_path):
    got = students.backtest_score_model(spark, sf001).collect()
    assert sum(r.mae * r.n_test for r in got) < sum(r.baseline_mae * r.n_test for r in got)
    assert all(abs(r.bias) <= r.mae for r in got) and all(b.n_train == a.n_train + a.n_test for a, b in zip(got, got[1:]))

    # Other scores from April on, made up for this test, leave what was learned before as it was.
    april = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)
    dates = spark.read.parquet(f"{sf001}/score_dates.parquet")
    late = dates.where(F.col("scored_at") >= F.lit(april)).select("record_id", F.lit(True).alias("late"))
    rows = spark.read.parquet(f"{sf001}/student_records.parquet")
    rows = rows.join(late, "record_id", "left").withColumn("score", F.when(F.col("late"), F.col("score") + 50).otherwise(F.col("score"))).select(rows.columns)
    rows.write.parquet(f"{tmp_path}/student_records.parquet")
    dates.write.parquet(f"{tmp_path}/score_dates.parquet")
    changed = {r.month: r for r in students.backtest_score_model(spark, str(tmp_path)).collect()}
    for r in got:
        if r.month < april.date():
            assert changed[r.month] == r
        elif r.month == april.date():
            assert changed[r.month].bias == pytest.approx(r.bias - 50)
