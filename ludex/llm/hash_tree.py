"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are the leaves of one tree for each partition of the dataset (``part``), in ``doc_id`` order,
and the roots of these trees, in order of ``part``, are the leaves of one more. The digest of a
node is the SHA-256 of its two children's digests as text, or of the only one where a level
has an odd number.

Trees are stored in van Emde Boas layout. A tree of any size is cut into aligned subtrees of
``LEVELS`` levels below their root (4,096 leaves), and the roots of these subtrees are the leaves of the next
tier of subtrees. Inside one, the nodes are split at half the height again and again: first the
upper half, then each of the lower ones from left to right. So every walk from a leaf to the root
stays within few neighbouring stretches, whatever size a page or cache has. ``address`` computes the
place of a node, both when a subtree is built and when a proof's siblings are read from it.

A task holds one subtree, so a part with most of all rows is spread as evenly as the others.
"""

from __future__ import annotations

from binascii import hexlify, unhexlify
from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.parts import wider
from ludex.session import checkpoint_dir, ship_package, work_dir

LEVELS = 12
_SUBTREE = "part string, block long, total long, size int, digest string, nodes binary"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: for each column its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``index`` (from the left) at ``depth`` in a full tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    below = depth - upper  # depth inside one of the lower trees
    lower = index >> below
    return (1 << upper) - 1 + lower * ((1 << (levels - upper)) - 1) + address(below, index & ((1 << below) - 1), levels - upper)


def _height(size: int) -> int:
    """Steps from ``size`` leaves to a single root."""
    return (size - 1).bit_length()


def _height(size: int) -> int:
    """Steps from ``size`` leaves to a single root."""
    return (size - 1).bit_length()


def _build(levels: int):
    def build(leaves: pa.Table) -> pa.Table:
        """The subtree over one block of leaves. It has all its levels, also where a single node is left,
        unless it is the only one: then it ends with the root."""
        digests = [x.encode() for x in leaves.sort_by("rank")["digest"].to_pylist()]
        height = min(_height(leaves["total"][0].as_py()), levels)
        nodes = np.zeros(((2 << height) - 1, 32), np.uint8)
        for depth in range(height, -1, -1):
            nodes[address(depth, np.arange(len(digests)), height + 1)] = np.frombuffer(unhexlify(b"".join(digests)), np.uint8).reshape(-1, 32)
            if depth:
                digests = [sha256(b"".join(digests[i : i + 2])).hexdigest().encode() for i in range(0, len(digests), 2)]
        first = leaves.slice(0, 1).select(["part", "block", "total"])
        for name, value in (("size", pa.scalar(leaves.num_rows, pa.int32())), ("digest", pa.scalar(digests[0].decode())), ("nodes", pa.scalar(nodes.tobytes()))):
            first = first.append_column(name, pa.array([value]))
        return first

    return build


def _texts(digests: np.ndarray, there: np.ndarray) -> pa.Array:
    """``digests`` where they are ``there``, else empty texts."""
    ends = np.concatenate([[0], np.cumsum(there.ravel() * 64)]).astype(np.int32)
    return pa.StringArray.from_buffers(there.size, pa.py_buffer(ends), pa.py_buffer(digests[there].tobytes()))


def _prove(keep: Sequence[str], levels: int):
    def prove(leaves: pa.Table, subtree: pa.Table) -> pa.Table:
        """The steps of each leaf inside the subtree, then those of the subtree's root."""
        index, size = leaves["rank"].to_numpy() % (1 << levels), subtree["size"][0].as_py()
        digests = np.frombuffer(hexlify(subtree["nodes"][0].as_buffer()), "S64")
        height, above = len(digests).bit_length() - 1, subtree["above"][0].as_py()
        siblings = np.zeros((len(index), height + len(above)), "S64")
        left, right = np.zeros(siblings.shape, bool), np.zeros(siblings.shape, bool)
        for level in range(height):
            other = (index >> level) ^ 1
            there = other <= (size - 1) >> level
            siblings[:, level] = digests[address(height - level, np.where(there, other, 0), height + 1)]
            left[:, level], right[:, level] = there & (other % 2 == 0), there & (other % 2 == 1)
        for level, step in enumerate(above, height):
            siblings[:, level] = (step["left"] or step["right"]).encode()
            left[:, level], right[:, level] = bool(step["left"]), bool(step["right"])
        steps = pa.StructArray.from_arrays([_texts(siblings, left), _texts(siblings, right)], ["left", "right"])
        ends = np.arange(len(index) + 1, dtype=np.int32) * siblings.shape[1]
        return leaves.select(keep).append_column("proof", pa.ListArray.from_arrays(ends, steps))

    return prove


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``rank`` in their part and the part's ``total``, counted in sorted pieces."""
    at = F.monotonically_increasing_id()  # from the number of the piece and the place in it
    rows = leaves.repartitionByRange("part", *order).sortWithinPartitions("part", *order).withColumn("_at", at).checkpoint()
    rows = rows.withColumn("_piece", F.shiftright("_at", 33))
    pieces = rows.groupBy("part", "_piece").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    part = Window.partitionBy("part")
    before = F.coalesce(F.sum("_n").over(part.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("part", "_piece", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(part).alias("total"))
    return rows.join(pieces, ["part", "_piece"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_piece", "_shift")


def _subtrees(leaves: DataFrame, path: str, levels: int) -> list[DataFrame]:
    """Write the subtrees over ranked ``leaves`` in tiers, up to where each part has a single one."""
    tiers, most = [], leaves.agg(F.max("total")).first()[0] or 0
    while most:
        built = leaves.select("part", F.shiftright("rank", levels).alias("block"), "total", "rank", "digest").groupBy("part", "block").applyInArrow(_build(levels), _SUBTREE)
        built.write.parquet(tier := f"{path}/tier={len(tiers)}")
        tiers.append(leaves.sparkSession.read.schema(_SUBTREE).parquet(tier))
        most = -(-most >> levels) if most > 1 << levels else 0
        total = F.ceil(F.col("total") / (1 << levels)).alias("total")
        leaves = tiers[-1].where(F.col("total") > 1 << levels).select("part", F.col("block").alias("rank"), total, "digest")
    return tiers


def _roots(tiers: list[DataFrame], levels: int) -> DataFrame:
    """The root of each part."""
    return reduce(DataFrame.union, (t.where(F.col("total") <= 1 << levels).select("part", "digest") for t in tiers))


def _proofs(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Ranked ``leaves`` with their ``proof``; ``above`` has the steps that follow each part's root."""
    proven = tiers[0].where(F.col("total") <= 1 << levels).join(above, "part")
    if len(tiers) > 1:
        blocks = tiers[0].where(F.col("total") > 1 << levels)
        upper = _proofs(blocks.select("part", F.col("block").alias("rank")), tiers[1:], above, levels)
        upper = upper.select("part", F.col("rank").alias("block"), F.col("proof").alias("above"))
        proven = proven.unionByName(blocks.join(upper, ["part", "block"]))
    schema = wider(leaves.schema, "proof array<struct<left: string, right: string>>")
    rows = leaves.withColumn("_block", F.shiftright("rank", levels))
    return rows.groupBy("part", "_block").cogroup(proven.groupBy("part", "block")).applyInArrow(_prove(leaves.columns, levels), schema)


def prove(rows: DataFrame, path: str | None = None, levels: int = LEVELS) -> DataFrame:
    """``rows`` (``part``, ``doc_id``, ``digest``) with ``subroot``, ``root`` and ``proof`` added.

    ``subroot`` is the root of the row's part and ``root`` that of the whole dataset. ``proof`` lists,
    from the leaf up, the digest to the ``left`` or ``right`` of the path, both empty where a node has no
    sibling; ``folded`` computes the root from it. A null ``part`` comes before all others, a null
    ``doc_id`` first in its part, and rows with equal ``doc_id`` are ordered by ``digest``, so the same
    rows always have the same root. Other columns are kept, but for those named like the added ones.
    An empty table gives an empty result. The trees are written to the new folder ``path``,
    in subtrees of ``levels`` levels below their root.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    path = path or work_dir(spark, "hash-tree")
    others = [c for c in rows.columns if c not in ("part", "doc_id", "digest", "subroot", "root", "proof")]
    part = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))  # text that sorts null first
    leaves = _ranked(rows.select(part.alias("part"), "doc_id", "digest", F.struct(F.col("part").alias("_part"), *others).alias("row")), "doc_id", "digest")
    tiers = _subtrees(leaves, f"{path}/parts", levels)
    if not tiers:
        return rows.select("part", "doc_id", "digest", *others, *(F.lit("").alias(c) for c in ("subroot", "root")), F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))).alias("proof"))
    subroots = _ranked(_roots(tiers, levels).select(F.lit("").alias("part"), F.col("part").alias("of"), "digest"), "of")
    whole = _subtrees(subroots, f"{path}/whole", levels)
    nothing = spark.createDataFrame([("", [])], "part string, above array<struct<left: string, right: string>>")
    tops = _proofs(subroots, whole, nothing, levels).select(F.col("of").alias("part"), F.col("digest").alias("subroot"), F.col("proof").alias("above")).checkpoint()
    leaves = leaves.join(tops.select("part", "subroot"), "part")
    proven = _proofs(leaves, tiers, tops.select("part", "above"), levels)
    root = F.lit(_roots(whole, levels).first()["digest"]).alias("root")
    return proven.select(F.col("row._part").alias("part"), "doc_id", "digest", *(F.col("row")[c].alias(c) for c in others), "subroot", root, "proof")


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's ``digest`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))
