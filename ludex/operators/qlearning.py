"""Tabular Q-learning over logged episodes, exact and distributed.

The serial rule applies, for each game in order and each step in ply order,
``Q(s,a) += alpha * (r + gamma * m - Q(s,a))`` where m is the largest stored Q of the next
state (0 when none is stored or the step is the last). A state belongs to a single ply
(on a board the ply fixes the number of marks), and a game's step at ply p reads the next
state *before* the same game updates it at ply p + 1. So m depends only on earlier games'
updates at ply p + 1, and the plies can be solved from the last to the first:

1. For ply p, join each step to ``v_before`` of the same game's step at ply p + 1 and form
   its target ``r + gamma * m``. Targets of one ply are then fixed.
2. For a fixed (state, action) the updates are affine, ``q -> (1 - alpha) q + alpha t``, so
   any run of them is summarised by a count and an offset. Games are split in their order into
   chunks of about ``GAMES_PER_CHUNK``; each (state, action, chunk) is
   summarised on the JVM, the summaries are composed per state in chunk order, and each
   (state, chunk) is then scanned from its exact start values to emit ``v_before``.

No task holds more than one chunk of one state, however many games share an opening or end
in the same hour. Steps are stored by ply, so a round reads only its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir, work_dir

ALPHA = 0.1
GAMMA = 0.9
GAMES_PER_CHUNK = 50_000

_START_SCHEMA = "state string, chunk long, start_actions array<int>, start_q array<double>"
_VBEFORE_SCHEMA = "game_id long, v_before double"
_FINAL_SCHEMA = "state string, action int, q double"


def _compose_chunks(decay: float):
    """Per state, in chunk order: start values of every chunk, then (chunk -1) the values
    after the last chunk. Input rows are sorted by (state, chunk, action); prior entries
    come as chunk -1 with the stored q in ``b``."""

    def emit(out, state, chunk, current):
        acts = sorted(current)
        out.append((state, chunk, acts, [current[a] for a in acts]))

    def run(batches):
        state, chunk, current, out = None, None, {}, []
        for pdf in batches:
            for st, ch, a, n, b in zip(pdf["state"], pdf["chunk"], pdf["action"], pdf["n"], pdf["b"]):
                ch, a = int(ch), int(a)
                if st != state:
                    if state is not None:
                        emit(out, state, -1, current)
                    state, chunk, current = st, None, {}
                if ch < 0:
                    current[a] = float(b)
                    continue
                if ch != chunk:
                    emit(out, state, ch, current)
                    chunk = ch
                current[a] = (decay ** int(n)) * current.get(a, 0.0) + float(b)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["state", "chunk", "start_actions", "start_q"])
                out = []
        if state is not None:
            emit(out, state, -1, current)
        yield pd.DataFrame(out, columns=["state", "chunk", "start_actions", "start_q"])

    return run


def _scan_chunks(alpha: float):
    """Replay each (state, chunk) run of updates from its start values, emitting for every
    step the largest stored Q of the state just before it (0 when none). Input rows are
    sorted by (state, chunk, ended_at, game_id)."""

    def run(batches):
        key, current = None, {}
        for pdf in batches:
            games, before = [], []
            cols = zip(pdf["state"], pdf["chunk"], pdf["game_id"], pdf["action"], pdf["target"], pdf["start_actions"], pdf["start_q"])
            for st, ch, g, a, t, acts, qs in cols:
                if (st, ch) != key:
                    key = (st, ch)
                    current = {int(x): float(q) for x, q in zip(acts if acts is not None else [], qs if qs is not None else [])}
                before.append(max(current.values()) if current else 0.0)
                games.append(int(g))
                a = int(a)
                q = current.get(a, 0.0)
                current[a] = q + alpha * (float(t) - q)
            yield pd.DataFrame({"game_id": games, "v_before": before})

    return run


def _with_chunks(steps: DataFrame) -> DataFrame:
    """``steps`` with their game's ``chunk``: equal shares of the games in (ended_at, game_id) order."""
    games = steps.groupBy("game_id").agg(F.first("ended_at").alias("ended_at"))
    n = -(-games.count() // GAMES_PER_CHUNK)
    if n <= 1:
        return steps.withColumn("chunk", F.lit(0).cast("long"))
    chunks = games.repartitionByRange(n, "ended_at", "game_id").select("game_id", F.spark_partition_id().cast("long").alias("chunk"))
    return steps.join(chunks.checkpoint(), "game_id")


def q_learning(
    steps: DataFrame,
    prior: DataFrame | None = None,
    alpha: float = ALPHA,
    gamma: float = GAMMA,
    keep_untouched: bool = True,
) -> DataFrame:
    """Exact Q-learning over ``steps(game_id, ply, state, action, reward, next_state, ended_at)``.

    Games apply in (ended_at, game_id) order and steps in ply order. ``prior(state, action,
    q)`` seeds the table. Returns (state, action, q) for every entry updated at least once,
    plus untouched prior entries when ``keep_untouched``. Raises ValueError when a state
    occurs at two plies, which the layered method cannot order.
    """
    spark = steps.sparkSession
    checkpoint_dir(spark)
    decay = 1.0 - alpha
    steps = steps.select(
        "game_id", F.col("ply").cast("int"), "state", F.col("action").cast("int"), F.col("reward").cast("double"),
        "next_state", "ended_at",
    ).checkpoint(eager=True)
    steps = _with_chunks(steps)
    path = work_dir(spark, "q_steps")
    steps.write.partitionBy("ply").parquet(path)
    steps = spark.read.schema(steps.schema).parquet(path)
    mixed = steps.groupBy("state").agg(F.countDistinct("ply").alias("k")).filter(F.col("k") > 1).limit(1).count()
    if mixed:
        raise ValueError("a state occurs at more than one ply; add the step number to the state")
    if prior is None:
        prior = spark.createDataFrame([], _FINAL_SCHEMA)
    prior = prior.select("state", F.col("action").cast("int"), F.col("q").cast("double"))
    max_ply = steps.agg(F.max("ply")).first()[0] or 0
    next_values = None
    finals = []
    for ply in range(max_ply, 0, -1):
        layer = steps.filter(F.col("ply") == ply)
        if next_values is None:
            m = F.lit(0.0)
        else:
            layer = layer.join(next_values, "game_id", "left")
            m = F.when(F.col("next_state").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("v_before"), F.lit(0.0)))
        layer = layer.withColumn("target", F.col("reward") + F.lit(gamma) * m).select(
            "game_id", "state", "action", "target", "ended_at", "chunk"
        )
        layer = layer.checkpoint(eager=True)
        order = Window.partitionBy("state", "action", "chunk").orderBy("ended_at", "game_id")
        whole = Window.partitionBy("state", "action", "chunk")
        summary = (
            layer.withColumn("_k", F.row_number().over(order))
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .groupBy("state", "action", "chunk")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.lit(alpha) * F.pow(F.lit(decay), (F.col("_n") - F.col("_k")).cast("double")) * F.col("target")).alias("b"),
            )
        )
        touched = layer.select("state").distinct()
        seeds = prior.join(touched, "state", "left_semi").select(
            "state", "action", F.lit(-1).cast("long").alias("chunk"), F.lit(0).cast("long").alias("n"), F.col("q").alias("b")
        )
        starts = (
            summary.unionByName(seeds)
            .repartition("state")
            .sortWithinPartitions("state", "chunk", "action")
            .mapInPandas(_compose_chunks(decay), _START_SCHEMA)
        )
        starts = starts.checkpoint(eager=True)
        finals.append(
            starts.filter(F.col("chunk") == -1).select(
                "state", F.explode(F.arrays_zip("start_actions", "start_q")).alias("e")
            ).select("state", F.col("e.start_actions").alias("action"), F.col("e.start_q").alias("q"))
        )
        if ply > 1:
            scan_in = layer.join(starts.filter(F.col("chunk") >= 0), ["state", "chunk"])
            next_values = (
                scan_in.repartition("state", "chunk")
                .sortWithinPartitions("state", "chunk", "ended_at", "game_id")
                .mapInPandas(_scan_chunks(alpha), _VBEFORE_SCHEMA)
                .checkpoint(eager=True)
            )
    learned = finals[0]
    for f in finals[1:]:
        learned = learned.unionByName(f)
    if keep_untouched:
        untouched = prior.join(steps.select("state").distinct(), "state", "left_anti")
        learned = learned.unionByName(untouched)
    return learned.select("state", F.col("action").cast("int"), F.col("q").cast("double"))
