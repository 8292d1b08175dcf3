"""Connected components of a large graph, by rewriting its edges into stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import ship_package

AT_ONCE = 500_000


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of a small graph: roots are hung under smaller ones that they are linked to, until none is."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    u, v = (links[c].to_numpy() for c in "uv")
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b, root = at[: len(u)], at[len(u) :], np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def connected(edges: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it, for every node of ``edges`` (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones, to its smallest
    neighbour. Smallest neighbours come from an aggregate, so a node with a large share of all
    edges is summed up before it is shuffled. Rounds end when no edge changes; each writes its
    edges as a checkpoint, so that a lost executor costs one round at most. A graph of ``at_once`` edges or
    fewer needs no rounds, because one task can hold it.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    if links.count() <= at_once:
        ship_package(edges.sparkSession)
        kind = links.schema["u"].dataType.simpleString()
        return links.repartition(1).mapInArrow(_roots, f"node {kind}, root {kind}").checkpoint()
    before = None
    while True:
        state = links.where("u != v").agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = links.join(low.select(F.col("u").alias("v"), "m"), "v").select("u", "m").union(low).distinct()
        lowest = large.groupBy("u").agg(F.min("m").alias("least"))
        small = large.join(lowest, "u").select(F.col("m").alias("u"), F.col("least").alias("v"))
        links = small.union(lowest).distinct().checkpoint()
    return links.groupBy("u").agg(F.min("v").alias("root")).withColumnRenamed("u", "node")
