"""Places in a linked list that is spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir, ship_package

AT_ONCE = 50_000


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks in a short list, by jumping twice as far in each step."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches).sort_by("id")
    ids, after = rows["id"].to_numpy(), rows["next"]
    last = after.is_null().to_numpy()
    target = np.where(last, np.arange(len(ids)), np.searchsorted(ids, after.fill_null(0).to_numpy()))
    ahead = np.where(last, 0, rows["steps"].to_numpy())
    while not last[target].all():
        ahead, target = ahead + ahead[target], target[target]
    yield pa.record_batch({"id": ids, "rank": ahead.max(initial=0) - ahead})


def ranks(links: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """``id`` and ``rank``, its distance from the head, for every element of one linked list.

    ``links`` has ``id`` and ``next`` (both long), null for the last element. In each round every
    element draws a coin, and one with heads takes in a following one with tails, which leaves about three
    quarters. When ``at_once`` or fewer are left, one task ranks them, and the rounds are undone:
    what was taken in stands a known distance behind what took it.
    """
    checkpoint_dir(links.sparkSession)
    ship_package(links.sparkSession)
    rest, taken = links.select("id", "next", F.lit(1).cast("long").alias("steps")).checkpoint(), []
    while rest.count() > at_once:

        def heads(element: str, n: int = len(taken)) -> Column:
            return F.xxhash64(element, F.lit(n)) % 2 == 0

        takes = F.coalesce(heads("id") & ~heads("next") & F.col("next").isNotNull(), F.lit(False))
        pick = lambda which, column: F.max(F.when(which, F.col(column)))
        pairs = (
            rest.groupBy(F.when(takes, F.col("next")).otherwise(F.col("id")).alias("key"))
            .agg(pick(takes, "id").alias("by"), pick(takes, "steps").alias("offset"), pick(~takes, "next").alias("next"), pick(~takes, "steps").alias("steps"))
            .checkpoint()
        )
        taken.append(pairs.where("by is not null").select(F.col("key").alias("id"), "by", "offset"))
        rest = pairs.select(F.coalesce("by", "key").alias("id"), "next", (F.coalesce("offset", F.lit(0)) + F.col("steps")).alias("steps"))
    found = rest.repartition(1).mapInArrow(_walk, "id long, rank long").checkpoint()
    for part in reversed(taken):
        behind = part.join(found.withColumnRenamed("id", "by"), "by").select("id", (F.col("rank") + F.col("offset")).alias("rank"))
        found = found.union(behind).checkpoint()
    return found
