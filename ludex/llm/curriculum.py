"""Mixing sources to target weights along a time-varying curriculum.

Every source has a schedule of weights over the training run. The integral of the schedule is
the source's share of all words; the share of the integral passed at a time is the share of its
words used by then. A document's place among its source's words therefore gives, by inverting
that curve, its position in training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 2
ROWS_PER_SLOT = 100_000


def _before(*order: str | Column, by: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], total: float, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sizes`` (one row for each ``source`` with its ``source_size``) with ``schedule`` and ``target``.

    Sources in code-point order, null last, take the schedules in turn. A schedule lists weights
    at equal steps of time, straight lines between them, and its mean is the source's weight. All
    sources share ``total`` times their summed size by weight; none gets more than ``max_repeats``
    times its own size, and what is cut off there goes to the others by weight.
    """
    weights = [sum((a + b) / 2 for a, b in zip(s, s[1:])) / (len(s) - 1) for s in schedules]
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(schedules)
    pick = lambda values: F.element_at(F.array(*values), (turn + 1).cast("int"))
    limit, level = F.col("source_size") * float(max_repeats), F.col("limit") / F.col("weight")
    everyone = Window.partitionBy()
    rows = sizes.select(
        "source",
        "source_size",
        pick([F.array(*(F.lit(float(w)) for w in s)) for s in schedules]).alias("schedule"),
        pick([F.lit(float(w)) for w in weights]).alias("weight"),
        limit.alias("limit"),
        (F.sum("source_size").over(everyone) * float(total)).alias("all"),
    )
    # Sources reach their limits in the order of limit / weight: the first that doesn't sets the words for each unit of weight.
    rows = rows.withColumn("level", level).withColumn(
        "unit",
        (F.col("all") - F.coalesce(F.sum("limit").over(_before("level", "source")), F.lit(0.0)))
        / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(_before("level", "source")), F.lit(0.0))),
    )
    unit = F.min(F.when(F.col("level") >= F.col("unit"), F.struct("level", "unit"))).over(everyone)["unit"]
    return rows.withColumn("share", F.coalesce(unit, F.lit(float("inf"))) * F.col("weight")).select(
        "source", "source_size", "schedule", F.least("limit", "share").alias("target")
    )


def position(schedule: Column, share: Column) -> Column:
    """The time (0 to 1) by which ``share`` of the integral of ``schedule`` has passed."""
    steps = F.size(schedule) - 1
    areas = F.transform(F.sequence(F.lit(1), steps), lambda i: (F.get(schedule, i - 1) + F.get(schedule, i)) / 2)
    wanted = share * F.aggregate(areas, F.lit(0.0), lambda a, x: a + x)
    # Walk over the steps: how many lie wholly before, and what is left for the one that remains.
    start = F.struct(F.lit(0).alias("step"), wanted.alias("left"), F.lit(True).alias("on"))
    at = F.aggregate(
        areas,
        start,
        lambda a, x: F.when(
            a["on"] & (a["left"] > x) & (a["step"] < steps - 1),
            F.struct((a["step"] + 1).alias("step"), (a["left"] - x).alias("left"), F.lit(True).alias("on")),
        ).otherwise(F.struct(a["step"].alias("step"), a["left"].alias("left"), F.lit(False).alias("on"))),
    )

    def inside(a: Column) -> Column:  # solves from * t + (to - from) * t * t / 2 = left
        begin, end = F.get(schedule, a["step"]), F.get(schedule, a["step"] + 1)
        root = F.sqrt(F.greatest(begin * begin + 2 * (end - begin) * a["left"], F.lit(0.0)))
        part = F.when(begin + root > 0, 2 * a["left"] / (begin + root)).otherwise(F.lit(0.0))
        return (a["step"] + F.least(part, F.lit(1.0))) / steps

    return F.element_at(F.transform(F.array(at), inside), 1)


def _own(column: str) -> str:
    """The name under which a column of the documents is kept apart from those that the plan adds."""
    return column if column in ("doc_id", "text", "source") else f"own_{column}"


def plan(docs: DataFrame, schedules: Sequence[Sequence[float]], total: float = 1.5, seed: int = 0) -> DataFrame:
    """All rows of ``docs`` (``doc_id``, ``text``, ``source``) with their part in the mix.

    Added are ``size`` (words; 0 for a null text), ``source_size``, the source's ``target`` in
    words, and ``positions``: the times, from 0 to 1, at which the document is trained on, one
    for each use. A source's documents are used in an order drawn by ``seed``, again from the
    start when all were used, until its target is met to half a document; texts without words
    are not used. The same table and seed give the same plan. Columns with these names in
    ``docs`` are replaced.
    """
    added = ("size", "source_size", "target", "positions")
    names = [c for c in docs.columns if c not in added]
    docs = docs.select(*(F.col(c).alias(_own(c)) for c in names))
    checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")

    # A source's running total runs inside slots of the drawn order, on top of the sums of earlier slots.
    slots = -(-docs.count() // ROWS_PER_SLOT) * 4 or 1
    order = F.xxhash64("doc_id", F.length("text"), F.lit(seed))
    rows = docs.withColumn("size", size).withColumn("_order", order).withColumn("_slot", F.pmod("_order", F.lit(slots)))
    sums = rows.groupBy("source", "_slot").agg(F.sum("size").alias("_sum")).checkpoint()
    per_source = targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), schedules, total)
    earlier = F.coalesce(F.sum("_sum").over(_before("_slot", by=["source"])), F.lit(0))
    slot_starts = sums.select(F.col("source").alias("_source"), F.col("_slot").alias("_of"), earlier.alias("_earlier"))
    rows = rows.join(slot_starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_of"))).drop("_source", "_of")
    wide = per_source.withColumnRenamed("source", "_source")
    rows = rows.join(wide, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    inside = F.coalesce(F.sum("size").over(_before("_order", "doc_id", by=["source", "_slot"])), F.lit(0))
    rows = rows.withColumn("_middle", F.col("_earlier") + inside + F.col("size") / 2)
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: F.col("_middle") + k * F.col("source_size")),
        lambda x: (x < F.col("target")) & (F.col("size") > 0),
    )
    rows = rows.withColumn("positions", F.transform(uses, lambda x: position(F.col("schedule"), x / F.col("target"))))
    return rows.select(*(F.col(_own(c)).alias(c) for c in names), *added)


def mix(docs: DataFrame, schedules: Sequence[Sequence[float]], total: float = 1.5, seed: int = 0) -> DataFrame:
    """The documents of the mix, one row for each use, sorted by their position in training."""
    names = docs.columns
    uses = plan(docs.select(*(F.col(c).alias(_own(c)) for c in names)), schedules, total, seed)
    uses = uses.select(*(_own(c) for c in names), F.explode("positions").alias("_at")).repartitionByRange("_at").sortWithinPartitions("_at")
    return uses.select(*(F.col(_own(c)).alias(c) for c in names))
