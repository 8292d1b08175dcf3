"""Predictions from stored move patterns: what was played most often after the same last moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_MATCHES = 20


def beginnings(patterns: DataFrame, pattern: str = "pattern", most: Column | None = None) -> DataFrame:
    """The different first parts of all ``patterns``, up to ``most`` moves long, as ``moves`` (a digit for each cell)."""
    text = F.array_join(F.transform(pattern, lambda c: c.cast("string")), "")
    lengths = F.sequence(F.lit(0), F.size(pattern) if most is None else most)
    return patterns.select(F.explode(F.transform(lengths, lambda n: F.substring(text, F.lit(1), n))).alias("moves")).distinct()


def followers(history: DataFrame) -> DataFrame:
    """``context`` and ``next``: after every run of moves in the ``history`` (``pattern``), how often each cell came next.

    Runs are counted at every place of every game and at every length, so a context is as short as none.
    """
    text = F.array_join(F.transform("pattern", lambda c: c.cast("string")), "")
    places = F.transform(
        F.sequence(F.lit(1), F.length("text")),
        lambda at: F.transform(F.sequence(F.lit(0), at - 1), lambda n: F.struct(F.substring("text", at - n, n).alias("context"), F.substring("text", at, F.lit(1)).alias("cell"))),
    )
    pairs = history.select(text.alias("text")).where("text != ''").select(F.explode(F.flatten(places)).alias("p"))
    counts = pairs.groupBy("p.context", "p.cell").agg(F.count("*").alias("n"))
    return counts.groupBy("context").agg(F.collect_list(F.struct("cell", "n")).alias("next"))  # nine cells at most


def predict_next(positions: DataFrame, history: DataFrame, min_matches: int = MIN_MATCHES) -> DataFrame:
    """The likeliest next cell at each of ``positions`` (``moves``), from what followed its last moves in ``history``.

    Only cells that the position leaves empty count as matches. ``context_length`` is the largest number of
    last moves with ``min_matches`` matches (``n_matches``), or 0. ``cell`` is the most frequent one, the
    lowest of equals, and ``share`` its part; both are null without matches.
    """
    lengths = F.sequence(F.lit(0), F.length("moves"))
    asked = positions.select("moves", F.explode(lengths).alias("length"))
    context = F.when(F.col("length") == 0, "").otherwise(F.expr("right(moves, length)"))
    found = asked.withColumn("context", context).join(followers(history), "context", "left")
    free = F.filter(F.coalesce("next", F.array().cast("array<struct<cell: string, n: bigint>>")), lambda x: ~F.contains("moves", x["cell"]))
    found = found.select("moves", "length", free.alias("free"))
    total = F.aggregate("free", F.lit(0).cast("long"), lambda n, x: n + x["n"])
    best = F.array_min(F.transform("free", lambda x: F.struct((-x["n"]).alias("less"), x["cell"].cast("int").alias("cell"))))
    found = found.withColumn("n", total).where((F.col("n") >= min_matches) | (F.col("length") == 0))
    longest = found.groupBy("moves").agg(F.max(F.struct("length", "n", best.alias("best"))).alias("m"))
    return longest.select(
        "moves",
        F.col("m.length").alias("context_length"),
        F.col("m.n").alias("n_matches"),
        F.col("m.best.cell").alias("cell"),
        F.try_divide(-F.col("m.best.less"), F.col("m.n")).alias("share"),
    )
