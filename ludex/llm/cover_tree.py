"""Exact top-k search by inner product with two cover trees.

Queries and data are both indexed: a node covers its points within a radius, its children within
smaller ones. The inner product of any query and any vector below a pair of nodes has an upper
bound from the centres and radii; a pair whose bound is below the worst k-th score among the
node's queries is pruned with all that lies below it. Components are whole numbers, so scores
are exact.

The data stay where they are; queries go to them in blocks of ``BLOCK_QUERIES``. Every task
returns its own top k for each query, and these are ranked once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir, ship_package

BLOCK_QUERIES = 20_000
LEAF = 512
FAN_OUT = 32
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Points ``start`` to ``end`` of a tree's order, all within ``radius`` of ``center``."""

    start: int
    end: int
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


@dataclass
class CoverTree:
    """Vectors and their ids in the order of the tree's leaves."""

    ids: np.ndarray
    points: np.ndarray
    root: Node


def build(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Index ``points`` (whole numbers as doubles, one row each)."""
    order = np.arange(len(ids))
    squares = np.einsum("ij,ij->i", points, points)

    def cover(start: int, end: int, center: np.ndarray) -> Node:
        mine = order[start:end]
        held = points[mine]
        node = Node(start, end, center, float(np.linalg.norm(held - center, axis=1).max(initial=0)))
        if end - start <= LEAF:
            return node

        def away(c: np.ndarray) -> np.ndarray:  # squared distances
            return squares[mine] - 2 * (held @ c) + c @ c

        nearest, of, centers = away(center), np.zeros(len(mine), np.int64), [center]
        most = min(FAN_OUT, 2 * len(mine) // LEAF)
        while nearest.max() > node.radius**2 / 4 and len(centers) < most:  # the farthest point becomes a centre
            centers.append(held[nearest.argmax()])
            distance = away(centers[-1])
            of[distance < nearest] = len(centers) - 1
            nearest = np.minimum(nearest, distance)
        order[start:end] = mine[np.lexsort((nearest, of))]
        ends = start + np.cumsum(np.bincount(of, minlength=len(centers)))
        for a, b, c in zip([start, *ends], ends, centers):
            # A child with most of the points is cut into the nearer and the farther half, which bounds the depth.
            cuts = [a, (a + b) // 2, b] if 2 * (b - a) > end - start else [a, b]
            node.children += [cover(int(x), int(y), c) for x, y in zip(cuts, cuts[1:]) if y > x]
        return node

    root = cover(0, len(ids), points.mean(axis=0) if len(ids) else np.zeros(points.shape[1]))
    return CoverTree(ids[order], points[order], root)


class Best:
    """The k best scores of every query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        hits = scores >= self.scores[rows, -1:]
        if scores.shape[1] > k and np.count_nonzero(hits) > 4 * k * len(scores):
            hits &= scores >= np.partition(scores, -k, axis=1)[:, -k:].min(axis=1, keepdims=True)
        row, column = np.nonzero(hits)
        if not len(row):
            return
        changed, row = np.unique(row, return_inverse=True)
        at = rows.start + changed
        of = np.concatenate([np.repeat(np.arange(len(at)), k), row])
        score = np.concatenate([self.scores[at].ravel(), scores[changed[row], column].astype(np.int64)])
        vec = np.concatenate([self.ids[at].ravel(), ids[column]])
        order = np.lexsort((vec, ~score, of))
        first = np.searchsorted(of[order], np.arange(len(at)))
        top = order[first[:, None] + np.arange(k)]
        self.scores[at], self.ids[at] = score[top], vec[top]


def search(queries: CoverTree, data: CoverTree, best: Best) -> None:
    """Improve ``best`` (rows in the order of ``queries``) by the vectors of ``data``, each but the query's own."""
    largest = np.abs(queries.points).max(initial=0) * np.abs(data.points).max(initial=0) * data.points.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # holds every sum exactly
    left, right = queries.points.astype(kind), data.points.astype(kind)
    norm = np.linalg.norm

    def bound(q: Node, d: Node) -> float:
        middle, around = q.center @ d.center, norm(q.center) * d.radius + norm(d.center) * q.radius + q.radius * d.radius
        return float(middle + around + (abs(middle) + around) * 1e-9) + 1  # room for rounding, also below 0

    stack = [(queries.root, data.root)]
    while stack:
        q, d = stack.pop()
        rows = slice(q.start, q.end)
        worst = best.scores[rows, -1].min()
        if worst > NONE and bound(q, d) < worst:
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            stack += [(c, d) for c in q.children]
        elif d.children:
            stack += sorted(((q, c) for c in d.children), key=lambda pair: bound(*pair))  # the most promising is next
        else:
            scores = left[rows] @ right[d.start : d.end].T
            ids = data.ids[d.start : d.end]
            scores[queries.ids[rows, None] == ids] = NONE
            best.add(rows, scores, ids)


def _points(vectors: pa.Array, scale: float, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have finite components only, and these times ``scale``, rounded down, padded to one width."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(len(lengths)), lengths)
    usable = np.bincount(of, ~np.isfinite(values), len(lengths)) == 0
    usable &= vectors.is_valid().to_numpy(zero_copy_only=False)
    width = max(width, int(lengths.max(initial=0)))
    points = np.zeros((len(lengths), width))
    at = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    points[of, at] = np.floor(scale * np.where(np.isfinite(values), values, 0))
    return usable, points[usable]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the highest score for every row where ``is_query``.

    Components are multiplied by ``scale`` and rounded down; the score is the inner product of
    these whole numbers, missing components counting as 0. One row for each find: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; equal scores rank by ``vec_id``. A query never finds
    a row with its own id. Vectors that are null or hold a null or non-finite component take no
    part. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull())
    queries = vectors.where(is_query)
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    found = None
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        column = table["embedding"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float64()))
        usable, points = _points(column, scale)
        ids = table["vec_id"].to_numpy()[usable]
        shared = spark.sparkContext.broadcast((ids, points))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, query_points = shared.value
            tree, best = build(query_ids, query_points), Best(len(query_ids), k)
            for batch in batches if len(query_ids) else ():
                usable, points = _points(batch["embedding"], scale, tree.points.shape[1])
                if points.shape[1] > tree.points.shape[1]:  # a query's missing components are 0
                    points = points[:, : tree.points.shape[1]]
                if len(points):
                    search(tree, build(batch["vec_id"].to_numpy()[usable], points), best)
            row, column = np.nonzero(best.scores > NONE)
            yield pa.record_batch({"query_id": tree.ids[row], "vec_id": best.ids[row, column], "score": best.scores[row, column]})

        part = vectors.mapInArrow(find, "query_id long, vec_id long, score long")
        if blocks > 1:  # one block of queries at a time
            part = part.checkpoint()
            shared.destroy()
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
