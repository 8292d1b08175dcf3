"""Operators over replayed games: positions, legal moves, transitions and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.board import empty_cells, set_cell
from ludex.functions.time import utc_hour_bucket
from ludex.operators.ordered import running_sums


def legal_moves(positions: DataFrame, board: str = "board", mark: str = "mark") -> DataFrame:
    """One row per (position, empty cell) with the board after playing ``mark`` there."""
    expanded = positions.select(F.col(board).alias("board"), F.col(mark).alias("mark")).select(
        "board", "mark", F.explode(empty_cells(F.col("board"))).alias("cell")
    )
    return expanded.select(
        "board", "mark", F.col("cell").cast("int"), set_cell(F.col("board"), F.col("cell"), F.col("mark")).alias("board_after")
    )


def finished_plies(plies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accepted moves of finished games, with the game's result from O's side."""
    done = outcomes.filter(F.col("result").isNotNull()).select("game_id", "result", "ended_at")
    return plies.join(done, "game_id")


def transitions(plies: DataFrame, outcomes: DataFrame, key: str = "after") -> DataFrame:
    """(state, action, reward, next_state) for every accepted move of a finished game.

    ``key='after'`` keys a step by the board after the move, ``'before'`` by the board
    before it. Every step carries the final reward; the last step's next_state is null.
    """
    if key not in ("after", "before"):
        raise ValueError("key must be 'after' or 'before'")
    state = F.col("board_after") if key == "after" else F.col("board_before")
    w = Window.partitionBy("game_id").orderBy("ply")
    return (
        finished_plies(plies, outcomes)
        .withColumn("state", state)
        .withColumn("next_state", F.lead("state").over(w))
        .select(
            "game_id",
            F.col("ply").cast("int"),
            "state",
            F.col("cell").cast("int").alias("action"),
            F.col("result").cast("int").alias("reward"),
            "next_state",
            "ended_at",
        )
    )


def transitions_of_finished(moves: DataFrame, key: str = "after") -> DataFrame:
    """Transitions from ``finished_moves`` rows (ordered within each game by seq, move_id,
    which is ply order, so the window reuses the replay's ordering)."""
    if key not in ("after", "before"):
        raise ValueError("key must be 'after' or 'before'")
    state = F.col("board_after") if key == "after" else F.col("board_before")
    w = Window.partitionBy("game_id").orderBy("seq", "move_id")
    return (
        moves.withColumn("state", state)
        .withColumn("next_state", F.lead("state").over(w))
        .select(
            "game_id",
            F.col("ply").cast("int"),
            "state",
            F.col("cell").cast("int").alias("action"),
            F.col("result").cast("int").alias("reward"),
            "next_state",
            "ended_at",
        )
    )


def state_values_of_finished(moves: DataFrame) -> DataFrame:
    """State values from ``finished_moves`` rows."""
    return (
        moves.filter(F.col("mark") == "O")
        .groupBy(F.col("board_after").alias("state"))
        .agg(F.avg(F.col("result").cast("double")).alias("value"), F.count(F.lit(1)).alias("count"))
    )


def win_streaks(outcomes: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per player and side over finished games in order of
    (ended_at, game_id): player_id, side ('X' or 'O'), longest_streak (0 without a win).

    Games between two that a side didn't win share the running count of such games. The count
    is split by the hour of ended_at, like the scoreboard's.
    """
    done = outcomes.filter(F.col("result").isNotNull())
    sides = F.explode(F.array(F.struct(F.lit("X").alias("side"), F.lit(-1).alias("win")), F.struct(F.lit("O").alias("side"), F.lit(1).alias("win"))))
    games = done.select("player_id", "game_id", "ended_at", "result", sides.alias("s")).select(
        F.struct("player_id", "s.side").alias("who"),
        "game_id",
        "ended_at",
        (F.col("result") != F.col("s.win")).cast("long").alias("other"),
        utc_hour_bucket(F.col("ended_at")).alias("_hour"),
    )
    run = running_sums(games, "who", "_hour", ["ended_at", "game_id"], ["other"])
    streaks = run.groupBy("who", "other_running").agg(F.count_if(F.col("other") == 0).alias("n"))
    return streaks.groupBy("who").agg(F.max("n").alias("longest_streak")).select("who.player_id", "who.side", "longest_streak")


def scoreboard(outcomes: DataFrame) -> DataFrame:
    """Running X and O wins per player over finished games ordered by (ended_at, game_id).

    The running count is split by the hour of ended_at, so a player with a large share of
    all games does not serialize into one task.
    """
    done = outcomes.filter(F.col("result").isNotNull()).select(
        "player_id",
        "game_id",
        "ended_at",
        (F.col("outcome") == "x_win").cast("long").alias("x"),
        (F.col("outcome") == "o_win").cast("long").alias("o"),
        utc_hour_bucket(F.col("ended_at")).alias("_hour"),
    )
    run = running_sums(done, "player_id", "_hour", ["ended_at", "game_id"], ["x", "o"])
    return run.select(
        "player_id", "game_id", "ended_at", F.col("x_running").alias("x_wins"), F.col("o_running").alias("o_wins")
    )


def state_values(plies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean O-side result and visit count of every board just after an O move of a finished game."""
    return (
        finished_plies(plies, outcomes)
        .filter(F.col("mark") == "O")
        .groupBy(F.col("board_after").alias("state"))
        .agg(F.avg(F.col("result").cast("double")).alias("value"), F.count(F.lit(1)).alias("count"))
    )


def merge_state_values(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new (state, value, count) rows, one for each state, into stored ones by count-weighted
    mean. A stored state without new counts keeps its row as it is."""
    more = new.select("state", F.col("value").alias("_value"), F.col("count").alias("_count"))
    count = F.coalesce("count", F.lit(0)) + F.col("_count")
    mean = (F.coalesce(F.col("value") * F.col("count"), F.lit(0.0)) + F.col("_value") * F.col("_count")) / count
    touched = F.coalesce(F.col("_count") > 0, F.lit(False))
    return stored.select("state", "value", "count").join(more, "state", "full_outer").select(
        "state",
        F.when(touched, mean).otherwise(F.col("value")).alias("value"),
        F.when(touched, count).otherwise(F.col("count")).cast("long").alias("count"),
    )
