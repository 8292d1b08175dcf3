"""Jobs over stored game graphs (``graph_nodes``, ``graph_edges``) and over the graph of
positions that the board-game log itself reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.board import other_mark
from ludex.operators import graph as gr
from ludex.operators import replay as rp
from ludex.session import checkpoint_dir, read_table, work_dir
from ludex.sources.stores import save_snapshot

TERMINAL_WIN = 10
LEARNED_WEIGHT = 2.0


def _graph(spark: SparkSession, folder: str):
    return read_table(spark, folder, "graph_nodes"), read_table(spark, folder, "graph_edges")


def solve_game_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Minimax value of every node and the best action at maximizing nodes.

    Fails with GraphError on cycles, unvalued leaves or unknown nodes; writes the node
    values table and returns it.
    """
    nodes, edges = _graph(spark, folder)
    solved = gr.solve(nodes, edges)
    path = save_snapshot(solved, out_dir or work_dir(spark, "node_values"))
    return spark.read.parquet(path)


def graph_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Depth from the nearest root, parents and children of every node."""
    return gr.reachability(*_graph(spark, folder))


def principal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Minimax line of play from every root to a terminal node."""
    return gr.principal_lines(*_graph(spark, folder))


def validate_game_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, roots, unvalued leaves, unknown endpoints, conflicts and cycles."""
    return gr.validate(*_graph(spark, folder))


def logged_game_graph(clicks: DataFrame):
    """Graph of the finished games of a replayed log.

    A node is a board with the side to move (id: board followed by that mark). Edges are the
    distinct logged (board_before, cell, board_after) moves. The ending board of a finished
    game is terminal: +10 O win, -10 X win, 0 draw. O maximizes.
    """
    plies = rp.finished_moves(clicks)
    src = F.concat(F.col("board_before"), F.col("mark"))
    dst = F.concat(F.col("board_after"), other_mark(F.col("mark")))
    edges = plies.select(src.alias("src"), F.col("cell").cast("int").alias("action"), dst.alias("dst")).distinct()
    inner = plies.select(src.alias("node"), (F.col("mark") == "O").alias("maximize"), F.lit(None).cast("int").alias("terminal_value"))
    ends = plies.filter(F.col("ends_game")).select(
        dst.alias("node"), F.lit(False).alias("maximize"), (F.col("result") * TERMINAL_WIN).cast("int").alias("terminal_value")
    )
    nodes = inner.unionByName(ends).distinct()
    return nodes, edges


def best_moves_learned(spark: SparkSession, folder: str, weight: float = LEARNED_WEIGHT) -> DataFrame:
    """Advice for O at every non-terminal logged position where O moves: each logged move
    scores minimax(child) + weight * stored value of the child board (0 if none); the best
    has the highest score, ties to the lowest cell."""
    clicks = rp.classify_clicks(read_table(spark, folder, "game_moves"))
    nodes, edges = logged_game_graph(clicks)
    checkpoint_dir(spark)
    # Both tables come from one replay of the log; cut them once so that the solver's
    # rounds reuse them instead of replaying the log again.
    nodes = nodes.checkpoint(eager=True)
    edges = edges.checkpoint(eager=True)
    values = gr.backward_induction(nodes, edges)
    learned = read_table(spark, folder, "value_snapshots").select(F.col("state").alias("key"), F.col("value").alias("learned"))
    best = gr.best_moves(nodes, edges, values, learned, weight, child_key=lambda dst: F.substring(dst, 1, 9))
    return best.select(
        F.substring(F.col("node"), 1, 9).alias("board"), F.col("best_action").alias("best_cell"), "score", "minimax"
    )
