"""Jobs on input that is valid but unusual: gaps, ties, pauses, reruns, blank names."""

import glob
from datetime import datetime, timedelta

import pytest
from ludex.operators.episodes import merge_state_values
from ludex.operators.values import empty_value_files, parse_value_files
from ludex.plans import board_games, students
from ludex.plans.students_sql import SCORE_TRENDS_SQL
from tests.oracle import assert_same

MOVES = "move_id long, game_id long, player_id long, seq int, cell int, first_mark string, ts timestamp, received_at timestamp, client string"
START = datetime(2026, 2, 1)


def click(move, game, seq, cell, day=0):
    at = START + timedelta(days=day, seconds=move)
    return move, game, 1, seq, cell, "X", at, at, "web"


# Game 1 lacks seq 2, game 2 has two clicks at seq 2, game 3 pauses for 12 days, and game 4's
# first click arrives last and turns a win of X into one of O.
BATCHES = [
    [click(1, 1, 1, 0), click(2, 1, 3, 3), click(3, 1, 4, 1), click(10, 2, 1, 0), click(11, 2, 2, 3), click(12, 2, 2, 1), click(20, 3, 1, 0), click(21, 3, 2, 3)]
    + [click(31 + i, 4, 2 + i, c) for i, c in enumerate((0, 3, 1, 4, 2, 5))],
    [click(4, 1, 5, 4), click(5, 1, 6, 2), click(13, 2, 3, 4), click(14, 2, 4, 2), click(15, 2, 5, 8)],
    [click(22, 3, 3, 1, day=12), click(23, 3, 4, 4, day=12), click(24, 3, 5, 2, day=12), click(30, 4, 1, 8, day=12)],
]


def test_second_ingest_adds_nothing(spark, scratch):
    for name, bad in (("good", []), ("mixed", [click(90, 9, 1, None), click(91, 9, 2, 12)])):
        folder, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        spark.createDataFrame([click(1, 1, 1, 0), click(2, 1, 2, 4, day=3), *bad], MOVES).write.parquet(f"{folder}/game_moves.parquet")
        for _ in range(2):
            assert board_games.ingest_move_log(spark, folder, out).count() == 2
        if bad:
            reasons = spark.read.parquet(f"{out}/quarantine").select("move_id", "reason").collect()
            assert sorted(map(tuple, reasons)) == [(90, "null_cell"), (91, "off_board")]


def test_merge_leaves_untouched_states(spark):
    schema = "state string, value double, count long"
    stored = spark.createDataFrame([("a", 0.1, 3), ("b", 0.5, 0), ("c", 0.5, 1)], schema)
    new = spark.createDataFrame([("c", -0.5, 1), ("d", 1.0, 2)], schema)
    assert sorted(map(tuple, merge_state_values(stored, new).collect())) == [("a", 0.1, 3), ("b", 0.5, 0), ("c", 0.0, 2), ("d", 1.0, 2)]


def test_win_streaks(spark, sf001):
    rows = board_games.game_outcomes(spark, sf001).where("result is not null").orderBy("ended_at", "game_id").collect()
    best, run = {}, {}
    for r in rows:
        for side, win in (("X", -1), ("O", 1)):
            key = r.player_id, side
            run[key] = run.get(key, 0) + 1 if r.result == win else 0
            best[key] = max(best.get(key, 0), run[key])
    assert {(r.player_id, r.side): r.longest_streak for r in board_games.player_win_streaks(spark, sf001).collect()} == best


def test_value_file_with_a_repeated_key_keeps_its_last_entry(spark):
    # Made-up stored files.
    body = '{"X--------": {"value": 1, "count": 2}, "O--------": {"value": 0, "count": 1}, "X--------": {"value": 0.5, "count": 7}}'
    files = spark.createDataFrame([("a", body), ("b", "{}"), ("c", '{"X": 1} tail')], "file_name string, body string")
    rows = {(r.state, r.value, r["count"]) for r in parse_value_files(files).collect()}
    assert rows == {("X--------", 0.5, 7), ("O--------", 0.0, 1)}
    assert {tuple(r) for r in empty_value_files(files).collect()} == {("b", "no_entries"), ("c", "malformed")}


def test_score_trends(spark, sf01):
    assert_same(students.score_trends(spark, sf01), sf01, SCORE_TRENDS_SQL)


def _csv(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")
