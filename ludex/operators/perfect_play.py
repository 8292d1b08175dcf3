"""Noughts and crosses under perfect play: the value of positions, and moves held against it.

A position is a board followed by the mark to move. There are fewer than 3^9 boards, so a table of
all positions is small whatever the size of the log, and is sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.board import BLANK, line_on_board, other_mark
from ludex.operators import graph as gr
from ludex.operators.episodes import legal_moves

WIN = 10


def position(board: Column, mark: Column) -> Column:
    return F.concat(board, mark)


def terminal_value(board: Column) -> Column:
    """Ten for a line of O, minus ten for one of X, 0 for a full board, null while the game is open."""
    return F.when(line_on_board(board, "O"), WIN).when(line_on_board(board, "X"), -WIN).when(~F.contains(board, F.lit(BLANK)), 0).cast("int")


def _moves(positions: DataFrame) -> DataFrame:
    """Legal moves of the positions at which the game isn't over."""
    board, mark = F.substring("node", 1, 9), F.substring("node", 10, 1)
    open_ones = positions.select(board.alias("board"), mark.alias("mark")).where(terminal_value(F.col("board")).isNull())
    return legal_moves(open_ones).select(
        position(F.col("board"), F.col("mark")).alias("src"), F.col("cell").alias("action"), position(F.col("board_after"), other_mark(F.col("mark"))).alias("dst")
    )


def position_values(positions: DataFrame) -> DataFrame:
    """``node``, ``value`` and ``best_cell`` of the ``positions`` (``board``, ``mark``) and of all that can follow.

    The value counts every legal continuation: the highest of the next positions where O moves and the
    lowest where X does. ``best_cell`` leads to it, the lowest such cell; it is null where the game is over.
    """
    start = positions.select(position(F.col("board"), F.col("mark")).alias("node"))
    nodes, edges = gr.continuations(start, _moves)
    nodes = nodes.select("node", (F.substring("node", 10, 1) == "O").alias("maximize"), terminal_value(F.substring("node", 1, 9)).alias("terminal_value"))
    values = gr.backward_induction(nodes, edges)
    best = gr.best_actions(nodes, edges, values).select("node", F.col("action").alias("best_cell"))
    return values.join(best, "node", "left")


def with_value(rows: DataFrame, board: str, mark: Column, values: DataFrame, **names: str) -> DataFrame:
    """``rows`` with columns of ``position_values`` for the position (``board``, ``mark``), as ``names`` calls them."""
    wanted = values.select(F.col("node").alias("_node"), *(F.col(column).alias(name) for column, name in names.items()))
    return rows.join(F.broadcast(wanted), position(F.col(board), mark) == F.col("_node")).drop("_node")


def graded_moves(moves: DataFrame) -> DataFrame:
    """Accepted ``moves`` (``mark``, ``board_before``, ``board_after``) with ``value_before``, ``value_after``,
    ``best_cell`` and ``mistake``: whether the move has changed the value."""
    values = position_values(moves.select(F.col("board_before").alias("board"), "mark")).checkpoint()
    rows = with_value(moves, "board_before", F.col("mark"), values, value="value_before", best_cell="best_cell")
    rows = with_value(rows, "board_after", other_mark(F.col("mark")), values, value="value_after")
    return rows.withColumn("mistake", F.col("value_after") != F.col("value_before"))


def policy_quality(policy: DataFrame) -> DataFrame:
    """How the advice of a ``policy`` (``state``, ``known``, ``best_cell``) for O fares against perfect play.

    One row for each number of taken cells: ``positions``, ``known`` ones, and of these those where the
    advised cell keeps the value (``optimal``) or turns a won or drawn position into a lost one (``losing``).
    """
    values = position_values(policy.select(F.col("state").alias("board"), F.lit("O").alias("mark"))).checkpoint()
    rows = with_value(policy, "state", F.lit("O"), values, value="value_before")
    rows = rows.withColumn("after", F.overlay("state", F.lit("O"), F.col("best_cell") + 1, F.lit(1)))
    rows = with_value(rows, "after", F.lit("X"), values, value="value_after")
    taken = F.length(F.replace("state", F.lit(BLANK), F.lit(""))).cast("int")
    return rows.groupBy(taken.alias("n_taken")).agg(
        F.count("*").alias("positions"),
        F.count_if("known").alias("known"),
        F.count_if(F.col("known") & (F.col("value_after") == F.col("value_before"))).alias("optimal"),
        F.count_if(F.col("known") & (F.col("value_before") >= 0) & (F.col("value_after") == -WIN)).alias("losing"),
    )
