"""Learning jobs over the board-game log: position values, Q tables and greedy policies,
with their snapshot stores."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.time import utc_date
from ludex.operators import replay as rp
from ludex.operators.episodes import merge_state_values, state_values_of_finished, transitions_of_finished
from ludex.operators.perfect_play import policy_quality
from ludex.operators.qlearning import q_learning
from ludex.operators.values import empty_value_files, greedy_policy as policy_from_q, parse_value_files
from ludex.session import read_table, work_dir
from ludex.sources.stores import load_snapshot, save_snapshot, write_value_json

VALUE_SCHEMA = "state string, value double, count bigint"
Q_SCHEMA = "state string, action int, q double"
DEFAULT_DAY = datetime.date(2026, 3, 2)


def _finished(spark: SparkSession, folder: str) -> DataFrame:
    return rp.finished_moves(rp.classify_clicks(read_table(spark, folder, "game_moves")))


def learn_position_values(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Learn position values from the log, merge them into the stored values, and save the
    result as a new snapshot plus its JSON object form. Returns the merged table."""
    stored = read_table(spark, folder, "value_snapshots")
    merged = merge_state_values(stored, state_values_of_finished(_finished(spark, folder)))
    out = store or work_dir(spark, "position_values")
    path = save_snapshot(merged, out)
    result = spark.read.schema(VALUE_SCHEMA).parquet(path)
    write_value_json(result, f"{out}/json-{path.rsplit('-', 1)[-1]}")
    return result


def merge_daily_state_values(
    spark: SparkSession, folder: str, day: datetime.date = DEFAULT_DAY, store: str | None = None
) -> DataFrame:
    """Upsert one UTC day of finished games (by the day of their last accepted move) into
    the stored position values; untouched states keep their stored row."""
    moves = read_table(spark, folder, "game_moves")
    games = moves.filter(utc_date(F.col("ts")) == F.lit(day)).select("game_id").distinct()
    finished = rp.finished_moves(rp.classify_clicks(moves.join(games, "game_id", "left_semi")))
    that_day = finished.filter(utc_date(F.col("ended_at")) == F.lit(day))
    merged = merge_state_values(read_table(spark, folder, "value_snapshots"), state_values_of_finished(that_day))
    path = save_snapshot(merged, store or work_dir(spark, "position_values"))
    return spark.read.schema(VALUE_SCHEMA).parquet(path)


def import_value_files(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Rows of the stored JSON value files; files that load as empty are written to a
    report table (file_name, reason)."""
    files = read_table(spark, folder, "value_files")
    save_snapshot(empty_value_files(files), report or work_dir(spark, "empty_value_files"))
    return parse_value_files(files)


def greedy_policy(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Best move by stored Q for every board where O moved in the log."""
    plies = rp.classify_clicks(read_table(spark, folder, "game_moves")).filter(F.col("accepted"))
    positions = plies.filter(F.col("mark") == "O").select(F.col("board_before").alias("state"))
    return policy_from_q(positions, read_table(spark, folder, "q_snapshots"), seed)


def learn_q_table(
    spark: SparkSession, folder: str, prior: str | None = None, store: str | None = None
) -> DataFrame:
    """Q-learning keyed by the board after each move, in game end order, starting from the
    stored Q table (or from the snapshot at ``prior``). Saves the table as a new snapshot
    and returns every stored entry, touched or not."""
    start = load_snapshot(spark, prior, Q_SCHEMA) if prior else read_table(spark, folder, "q_snapshots")
    learned = q_learning(transitions_of_finished(_finished(spark, folder), "after"), start)
    path = save_snapshot(learned, store or work_dir(spark, "q_table"))
    return spark.read.schema(Q_SCHEMA).parquet(path)


def learn_q_table_before(spark: SparkSession, folder: str) -> DataFrame:
    """Q-learning keyed by the board before each move, from an empty table, so the result
    can drive ``greedy_policy``."""
    return q_learning(transitions_of_finished(_finished(spark, folder), "before"), None, keep_untouched=False)


def evaluate_learned_policy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the moves that a Q table learned from the log advises to O match perfect play, by the
    number of taken cells."""
    plies = rp.classify_clicks(read_table(spark, folder, "game_moves")).filter(F.col("accepted") & (F.col("mark") == "O"))
    advice = policy_from_q(plies.select(F.col("board_before").alias("state")), learn_q_table_before(spark, folder))
    return policy_quality(advice.checkpoint())
