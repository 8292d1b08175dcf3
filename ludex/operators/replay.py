"""Replay of board-game click logs.

Every click of a game is classified in one pass over the game, ordered by (seq, move_id):

- redelivered copies (same move_id) are adjacent in that order and dropped with ``lag``;
- a click is *fresh* when it is on the board and no earlier click of the game used its cell;
- the ply of a fresh click is the running count of fresh clicks, its mark alternates from
  ``first_mark``, and the two marks' boards are running ``bit_or`` masks;
- the game ends at the first fresh click that completes a line of the mover's mark or
  fills the board; every later click is ``after_end``.

All windows share one partitioning (game_id) and one ordering, so the whole replay costs a
single shuffle and a single sort, and the per-game aggregates that follow reuse it. Games are
small (tens of clicks), so no partition grows with a hot player or a hot day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.board import FULL_MASK, board_from_masks, cell_bit, has_line, o_result, other_mark

REASONS = ["accepted", "after_end", "null_cell", "off_board", "taken_cell"]
OUTCOMES = {"X": "x_win", "O": "o_win", "draw": "draw"}


def _game_order() -> Window:
    return Window.partitionBy("game_id").orderBy("seq", "move_id")


def drop_redelivered(moves: DataFrame) -> DataFrame:
    """One row per move_id; copies of an event carry equal columns, so any copy will do.

    Runs inside the game partitioning: copies share game_id, seq and move_id and sit next
    to each other in game order.
    """
    w = _game_order()
    return moves.withColumn("_copy", F.lag("move_id").over(w) == F.col("move_id")).filter(
        ~F.coalesce(F.col("_copy"), F.lit(False))
    ).drop("_copy")


def classify_clicks(moves: DataFrame) -> DataFrame:
    """Every distinct click with its replay verdict.

    Adds: ``reason`` (accepted, after_end, null_cell, off_board, taken_cell), ``accepted``,
    ``ply`` (accepted clicks only), ``mark``, ``board_before``, ``board_after``, ``ends_game``
    and ``winner`` ('X', 'O' or 'draw' on the ending click).
    """
    w = _game_order()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cell = F.col("cell")
    df = drop_redelivered(moves).withColumn("_bit", cell_bit(cell))
    df = df.withColumn("_seen", F.coalesce(F.bit_or("_bit").over(before), F.lit(0)))
    df = df.withColumn("_fresh", cell.between(0, 8) & (F.col("_seen").bitwiseAND(F.col("_bit")) == 0))
    df = df.withColumn("_fresh", F.coalesce(F.col("_fresh"), F.lit(False)))
    df = df.withColumn("_ply", F.sum(F.col("_fresh").cast("int")).over(upto))
    mark = F.when(F.col("_ply") % 2 == 1, F.col("first_mark")).otherwise(other_mark(F.col("first_mark")))
    df = df.withColumn("_mark", mark)
    df = df.withColumn("_xb", F.when(F.col("_fresh") & (F.col("_mark") == "X"), F.col("_bit")).otherwise(0))
    df = df.withColumn("_ob", F.when(F.col("_fresh") & (F.col("_mark") == "O"), F.col("_bit")).otherwise(0))
    df = df.withColumn("_x", F.bit_or("_xb").over(upto)).withColumn("_o", F.bit_or("_ob").over(upto))
    mover_mask = F.when(F.col("_mark") == "X", F.col("_x")).otherwise(F.col("_o"))
    wins = has_line(mover_mask)
    full = (F.col("_x").bitwiseOR(F.col("_o"))) == F.lit(FULL_MASK)
    df = df.withColumn("_terminal", F.col("_fresh") & (wins | full))
    df = df.withColumn("_winner", F.when(F.col("_fresh") & wins, F.col("_mark")).when(F.col("_fresh") & full, "draw"))
    df = df.withColumn(
        "_ended_before", F.coalesce(F.max(F.col("_terminal").cast("int")).over(before), F.lit(0)) == 1
    )
    reason = (
        F.when(F.col("_ended_before"), "after_end")
        .when(cell.isNull(), "null_cell")
        .when(~cell.between(0, 8), "off_board")
        .when(~F.col("_fresh"), "taken_cell")
        .otherwise("accepted")
    )
    accepted = F.col("reason") == "accepted"
    return (
        df.withColumn("reason", reason)
        .withColumn("accepted", accepted)
        .withColumn("ply", F.when(accepted, F.col("_ply")))
        .withColumn("mark", F.when(accepted, F.col("_mark")))
        .withColumn(
            "board_before",
            F.when(accepted, board_from_masks(F.col("_x") - F.col("_xb"), F.col("_o") - F.col("_ob"))),
        )
        .withColumn("board_after", F.when(accepted, board_from_masks(F.col("_x"), F.col("_o"))))
        .withColumn("ends_game", accepted & F.col("_terminal"))
        .withColumn("winner", F.when(accepted & F.col("_terminal"), F.col("_winner")))
        .drop("_bit", "_seen", "_fresh", "_ply", "_mark", "_xb", "_ob", "_x", "_o", "_terminal", "_winner", "_ended_before")
    )


def with_game_result(clicks: DataFrame) -> DataFrame:
    """Add each game's ``game_winner``, O-side ``result`` and ``ended_at`` to its clicks.

    An unordered window over the replay's own partitioning: no join and no new shuffle.
    """
    w = Window.partitionBy("game_id")
    winner = F.max(F.when(F.col("ends_game"), F.col("winner"))).over(w)
    ended = F.max(F.when(F.col("ends_game"), F.col("ts"))).over(w)
    return clicks.withColumn("game_winner", winner).withColumn("ended_at", ended).withColumn(
        "result", o_result(F.col("game_winner")).cast("int")
    )


def finished_moves(clicks: DataFrame) -> DataFrame:
    """Accepted moves of finished games with the game's result and end time, in one pass."""
    return with_game_result(clicks).filter(F.col("accepted") & F.col("game_winner").isNotNull())


def replay_moves(moves: DataFrame) -> DataFrame:
    """One row per accepted move: game_id, ply, seq, mark, cell, board_before, board_after, ts."""
    return (
        classify_clicks(moves)
        .filter(F.col("accepted"))
        .select(
            "game_id",
            F.col("ply").cast("int").alias("ply"),
            F.col("seq").cast("int").alias("seq"),
            "mark",
            F.col("cell").cast("int").alias("cell"),
            "board_before",
            "board_after",
            "ts",
        )
    )


def outcome_label(winner: Column) -> Column:
    return (
        F.when(winner == "X", "x_win").when(winner == "O", "o_win").when(winner == "draw", "draw").otherwise("unfinished")
    )


def game_outcomes_from_clicks(clicks: DataFrame) -> DataFrame:
    """Per-game outcome from classified clicks; reuses the replay's game partitioning."""
    acc = F.col("accepted")
    g = clicks.groupBy("game_id").agg(
        F.min("player_id").alias("player_id"),
        F.min("first_mark").alias("first_mark"),
        F.count(F.lit(1)).alias("n_clicks"),
        F.sum(acc.cast("int")).cast("int").alias("n_accepted"),
        F.max(F.when(F.col("ends_game"), F.col("winner"))).alias("_winner"),
        F.max_by(F.when(acc, F.col("board_after")), F.when(acc, F.col("ply"))).alias("_final"),
        F.max(F.when(F.col("ends_game"), F.col("ts"))).alias("ended_at"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_at"),
    )
    return g.select(
        "game_id",
        "player_id",
        "first_mark",
        "n_clicks",
        "n_accepted",
        outcome_label(F.col("_winner")).alias("outcome"),
        o_result(F.col("_winner")).cast("int").alias("result"),
        F.coalesce(F.col("_final"), F.lit("-" * 9)).alias("final_board"),
        "ended_at",
        "started_at",
        "last_at",
    )


def game_outcomes(moves: DataFrame) -> DataFrame:
    """One row per game: player_id, first_mark, n_clicks, n_accepted, outcome, result,
    final_board and ended_at."""
    return game_outcomes_from_clicks(classify_clicks(moves)).drop("started_at", "last_at")
