"""Operators over acyclic game graphs: ``nodes(node, maximize, terminal_value)`` and
``edges(src, action, dst)``.

Every graph walk here is a loop of set-at-a-time rounds on the cluster: each round is one
join of the edge table against the nodes settled so far and one aggregation, so the number
of rounds is the depth of the graph (9 for noughts and crosses), not its size. The settled
set is checkpointed every round to keep plans and lineage short. Only round counters reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir


class GraphError(ValueError):
    """The graph cannot be solved: an unvalued leaf, an unknown endpoint or a cycle."""


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "action", "dst").distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def check_solvable(nodes: DataFrame, edges: DataFrame) -> None:
    """Raise GraphError for edges to unknown nodes or non-terminal nodes without children."""
    e = distinct_edges(edges)
    names = nodes.select("node")
    ends = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    unknown = ends.join(names, "node", "left_anti").limit(1).count()
    if unknown:
        raise GraphError("an edge names a node missing from the node table")
    has_children = e.select(F.col("src").alias("node")).distinct()
    leaves = nodes.filter(F.col("terminal_value").isNull()).join(has_children, "node", "left_anti").limit(1).count()
    if leaves:
        raise GraphError("a non-terminal node has no children and cannot be valued")


def backward_induction(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Minimax value of every node: terminal nodes keep terminal_value; others take the
    maximum of their children's values when ``maximize`` is true, else the minimum.

    Values propagate from the terminals one frontier at a time: each round joins only the
    edges into the nodes settled in the previous round, adds their count and extremes to
    each parent's running tally, and settles the parents whose children are all counted.
    Distinct edges are stored once, and no round reads the edge table again. A round that settles nothing while nodes
    remain means a cycle, and raises GraphError.
    """
    check_solvable(nodes, edges)
    e = _cut(distinct_edges(edges).filter(F.col("src").isNotNull()))
    inner = nodes.filter(F.col("terminal_value").isNull()).select("node", "maximize")
    fanout = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    pending = _cut(
        inner.join(fanout, "node").select(
            "node", "maximize", "n_children", F.lit(0).cast("long").alias("solved"),
            F.lit(None).cast("int").alias("hi"), F.lit(None).cast("int").alias("lo"),
        )
    )
    frontier = _cut(nodes.filter(F.col("terminal_value").isNotNull()).select("node", F.col("terminal_value").cast("int").alias("value")))
    settled = [frontier]
    left = pending.count()
    while left:
        inc = (
            e.join(frontier.select(F.col("node").alias("dst"), "value"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.count(F.lit(1)).alias("k"), F.max("value").alias("khi"), F.min("value").alias("klo"))
        )
        tally = pending.join(inc, "node", "left").select(
            "node",
            "maximize",
            "n_children",
            (F.col("solved") + F.coalesce(F.col("k"), F.lit(0))).alias("solved"),
            F.greatest("hi", "khi").alias("hi"),
            F.least("lo", "klo").alias("lo"),
        )
        tally = _cut(tally)
        done = tally.filter(F.col("solved") == F.col("n_children"))
        frontier = _cut(done.select("node", F.when(F.col("maximize"), F.col("hi")).otherwise(F.col("lo")).alias("value")))
        count = frontier.count()
        if count == 0:
            raise GraphError("the graph has a cycle; some nodes can never be valued")
        settled.append(frontier)
        pending = tally.filter(F.col("solved") < F.col("n_children"))
        left -= count
    values = settled[0]
    for part in settled[1:]:
        values = values.unionByName(part)
    return values


def best_actions(nodes: DataFrame, edges: DataFrame, values: DataFrame) -> DataFrame:
    """Per non-terminal node: the action to its best child (highest value at maximizing
    nodes, lowest at minimizing ones, ties to the lowest action) and that child."""
    e = distinct_edges(edges)
    kids = e.join(values.select(F.col("node").alias("dst"), F.col("value").alias("child_value")), "dst")
    inner = nodes.filter(F.col("terminal_value").isNull()).select(F.col("node").alias("src"), "maximize")
    scored = kids.join(inner, "src")
    key = F.when(F.col("maximize"), -F.col("child_value")).otherwise(F.col("child_value"))
    w = Window.partitionBy("src").orderBy(key, F.col("action"))
    return (
        scored.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(F.col("src").alias("node"), "maximize", "action", "dst", "child_value")
    )


def solve(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, value and best_action (maximizing non-terminal nodes only)."""
    values = backward_induction(nodes, edges)
    best = best_actions(nodes, edges, values).filter(F.col("maximize")).select("node", F.col("action").alias("best_action"))
    return nodes.select("node").join(values, "node", "left").join(best, "node", "left").select(
        "node", F.col("value").cast("int"), F.col("best_action").cast("int")
    )


def continuations(start: DataFrame, expand: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """All positions that can follow from ``start`` (``node``), and the ``edges`` between them.

    ``expand`` takes positions and returns their moves as ``src``, ``action`` and ``dst``. Each round
    expands only the positions that the round before has found first, until none is new.
    """
    frontier = seen = _cut(start.select("node").distinct())
    edges = None
    while frontier.limit(1).count():
        moves = _cut(expand(frontier).select("src", "action", "dst"))
        edges = moves if edges is None else edges.union(moves)
        frontier = _cut(moves.select(F.col("dst").alias("node")).distinct().join(seen, "node", "left_anti"))
        seen = seen.union(frontier)
    return seen, edges if edges is not None else expand(frontier).select("src", "action", "dst")


def reachability(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest edges from any root (a node without incoming edges) to every node, by
    breadth-first rounds; null for nodes no root reaches. Adds parent and child counts."""
    e = _cut(distinct_edges(edges))
    roots = nodes.select("node").join(e.select(F.col("dst").alias("node")).distinct(), "node", "left_anti")
    seen = _cut(roots.withColumn("depth", F.lit(0)))
    frontier = seen
    depth = 0
    while frontier.limit(1).count():
        depth += 1
        step = e.join(frontier.select(F.col("node").alias("src")), "src").select(F.col("dst").alias("node")).distinct()
        frontier = _cut(step.join(seen.select("node"), "node", "left_anti").withColumn("depth", F.lit(depth)))
        seen = _cut(seen.unionByName(frontier))
    parents = e.groupBy(F.col("dst").alias("node")).agg(F.countDistinct("src").alias("n_parents"))
    children = e.groupBy(F.col("src").alias("node")).agg(F.countDistinct("dst").alias("n_children"))
    return (
        nodes.select("node")
        .join(seen, "node", "left")
        .join(parents, "node", "left")
        .join(children, "node", "left")
        .select(
            "node",
            F.col("depth").cast("int"),
            F.coalesce("n_parents", F.lit(0)).cast("long").alias("n_parents"),
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        )
    )


def has_cycle(nodes: DataFrame, edges: DataFrame) -> bool:
    """True when some node reaches itself: repeatedly peel nodes without outgoing edges
    among those left; a cycle is what can never be peeled."""
    e = _cut(distinct_edges(edges).select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    while True:
        n = e.count()
        if n == 0:
            return False
        sources = e.select(F.col("src").alias("dst")).distinct()
        kept = _cut(e.join(sources, "dst", "left_semi"))
        if kept.count() == n:
            return True
        e = kept


def validate(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One-row health check of a graph before solving.

    The distinct edges are cut once; node facts come from one aggregate over the nodes
    joined to their in and out flags, edge facts from small aggregates over the cut edges.
    """
    spark = nodes.sparkSession
    e = _cut(distinct_edges(edges))
    out_of = e.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    into = e.select(F.col("dst").alias("node")).distinct().withColumn("has_in", F.lit(True))
    term = F.col("terminal_value").isNotNull()
    has_out = F.coalesce(F.col("has_out"), F.lit(False))
    node_facts = (
        nodes.select("node", "terminal_value")
        .join(out_of, "node", "left")
        .join(into, "node", "left")
        .agg(
            F.count(F.lit(1)).alias("n_nodes"),
            F.count_if(F.col("has_in").isNull()).alias("n_roots"),
            F.count_if(term).alias("n_terminal"),
            F.count_if(~term & ~has_out).alias("n_unvalued_leaves"),
            F.count_if(term & has_out).alias("n_terminal_with_children"),
        )
        .first()
    )
    ends = out_of.select("node").union(into.select("node")).distinct()
    stats = {
        "n_nodes": node_facts["n_nodes"],
        "n_edge_rows": edges.count(),
        "n_edges": e.count(),
        "n_roots": node_facts["n_roots"],
        "n_terminal": node_facts["n_terminal"],
        "n_unvalued_leaves": node_facts["n_unvalued_leaves"],
        "n_terminal_with_children": node_facts["n_terminal_with_children"],
        "n_unknown_endpoints": ends.join(nodes.select("node"), "node", "left_anti").count(),
        "n_conflicts": e.groupBy("src", "action").agg(F.countDistinct("dst").alias("k")).filter(F.col("k") > 1).count(),
    }
    cyc = has_cycle(nodes, e)
    schema = ", ".join(f"{k} bigint" for k in stats) + ", has_cycle boolean"
    return spark.createDataFrame([(*stats.values(), cyc)], schema)


def principal_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """From every root, the line of play when both sides follow minimax, to a terminal."""
    values = backward_induction(nodes, edges)
    best = _cut(best_actions(nodes, edges, values).select("node", "action", "dst"))
    e = distinct_edges(edges)
    roots = nodes.select("node").join(e.select(F.col("dst").alias("node")).distinct(), "node", "left_anti")
    walk = _cut(
        roots.join(values, "node")
        .select(F.col("node").alias("root"), F.col("value").cast("int"), F.col("node").alias("at"), F.array().cast("array<int>").alias("line"))
    )
    done = None
    while True:
        nxt = walk.join(best, walk["at"] == best["node"], "left")
        finished = nxt.filter(F.col("action").isNull()).select("root", "value", "line", F.col("at").alias("end_node"))
        done = finished if done is None else done.unionByName(finished)
        walk = _cut(
            nxt.filter(F.col("action").isNotNull()).select(
                "root", "value", F.col("dst").alias("at"), F.concat("line", F.array(F.col("action").cast("int"))).alias("line")
            )
        )
        if walk.limit(1).count() == 0:
            break
        done = _cut(done)
    return done.select("root", "value", "line", "end_node", F.size("line").cast("int").alias("length"))


def best_moves(
    nodes: DataFrame,
    edges: DataFrame,
    values: DataFrame,
    learned: DataFrame | None = None,
    weight: float = 2.0,
    child_key=None,
) -> DataFrame:
    """For each maximizing non-terminal node, the action with the highest
    ``value(child) + weight * learned(child)`` (learned 0 when absent), ties to the lowest
    action. ``learned(key, learned)`` is matched on ``child_key(dst)`` (the child's node id
    by default). Without ``learned`` this is plain minimax."""
    e = distinct_edges(edges)
    movers = nodes.filter(F.col("maximize") & F.col("terminal_value").isNull()).select(F.col("node").alias("src"))
    scored = e.join(movers, "src").join(values.select(F.col("node").alias("dst"), F.col("value").alias("child_value")), "dst")
    bonus = F.lit(0.0)
    if learned is not None:
        key = child_key(F.col("dst")) if child_key is not None else F.col("dst")
        scored = scored.withColumn("key", key).join(learned.select("key", "learned"), "key", "left")
        bonus = F.coalesce(F.col("learned"), F.lit(0.0))
    scored = scored.withColumn("score", F.col("child_value") + F.lit(weight) * bonus)
    own = values.select(F.col("node").alias("src"), F.col("value").alias("minimax"))
    w = Window.partitionBy("src").orderBy(F.desc("score"), F.asc("action"))
    return (
        scored.join(own, "src")
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(F.col("src").alias("node"), F.col("action").cast("int").alias("best_action"), F.col("score").cast("double"), F.col("minimax").cast("int"))
    )
