"""Near-duplicate documents: a Jaccard join on word n-grams through MinHash banding.

1. Every text gets a number of signatures, called trees here, each of the same number of MinHash
   values folded into one hash. Two texts meet in a tree when these hashes are equal.
   ``prefix_length`` chooses the number of values so that texts at the threshold meet in some
   tree with the wanted recall.
2. Texts with the same n-grams form one class and go on as one representative with a weight.
3. Representatives that meet are gathered in groups, each set of n-grams moving once. Large
   groups are cut into blocks that are compared pair by pair, so no task holds a whole group.
4. Every pair of a group is verified on its full sets of n-grams, whether or not the two
   texts met in a tree. A task returns the number of links of each text and a spanning forest of
   them, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import connected
from ludex.llm.text_arrays import mix, ngrams, slices, word_hashes
from ludex.session import checkpoint_dir, ship_package

BLOCK_TEXTS = 2_048
BLOCK_NGRAMS = 500_000


def prefix_length(threshold: float, recall: float, trees: int, longest: int = 16) -> int:
    """The most MinHash values a signature can have so that two texts of similarity ``threshold``
    agree in at least one of ``trees`` signatures with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _signatures(trees: int, length: int, n: int):
    seeds = np.random.default_rng(11)
    factors = seeds.integers(0, 2**31, trees * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = seeds.integers(0, 2**32, trees * length, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, offsets = ngrams(*word_hashes(part["text"]), n, short=True)
            some = np.flatnonzero(np.diff(offsets) > 0)
            at = offsets[some]
            low = grams.astype(np.uint32)
            prefixes = np.zeros((len(some), trees), np.uint64)
            if len(some):
                for k, (a, b) in enumerate(zip(factors, shifts)):
                    least = np.minimum.reduceat(low * a + b, at)
                    prefixes[:, k // length] = mix(prefixes[:, k // length] + least + np.uint64(k // length + 1))
            sets = [np.unique(grams[a:b]) for a, b in zip(at, offsets[some + 1])]
            content = [mix(np.array([s.sum(), (mix(s + np.uint64(1))).sum()], np.uint64)).tobytes() for s in sets]
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"].take(pa.array(some)),
                    "content": pa.array(content, pa.binary()),
                    "n_grams": pa.array([len(s) for s in sets], pa.int64()),
                    "prefixes": pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * trees, prefixes.ravel().view(np.int64)),
                }
            )

    return sign


def _gram_sets(n: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, offsets = ngrams(*word_hashes(part["text"]), n, short=True)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch({"rep": part["rep"], "grams": pa.array(sets, pa.binary())})

    return gather


def _overlaps(sets: list[np.ndarray], cut: int) -> np.ndarray:
    """Common n-grams of each of the first ``cut`` sets with each of the others (of all, if ``cut`` is 0)."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1  # an n-gram of one text adds nothing
    keep = shared[columns]
    rows, columns = rows[keep], (np.cumsum(shared) - 1)[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    out, width = 0, 1024
    for at in range(0, int(shared.sum()) or 1, width):
        a, b = np.searchsorted(columns, (at, at + width))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], columns[a:b] - at] = 1
        out = out + (held[:cut] @ held[cut:].T if cut else held @ held.T)
    return out


def _verify(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("rep", "ascending")]).combine_chunks()
        reps, block = table["rep"].to_numpy(), table["block"].to_numpy()
        copies = table["copies"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
        cut = int(np.searchsorted(block, block[0], "right")) if block[0] != block[-1] else 0
        alone = len(reps) < 2 or table["first"][0].as_py() != table["second"][0].as_py() and not cut
        links = np.zeros(len(reps), np.int64)
        root = np.arange(len(reps))
        if not alone:
            both = _overlaps(sets, cut)
            sizes = np.array([len(s) for s in sets])
            left, right = (slice(0, cut), slice(cut, None)) if cut else (slice(None), slice(None))
            near = both >= threshold * (sizes[left, None] + sizes[None, right] - both) - 1e-6
            if not cut:
                np.fill_diagonal(near, False)
            links[left] += near @ copies[right]
            if cut:
                links[right] += near.T @ copies[left]
            for a, b in zip(*np.nonzero(near)):  # union by smaller index
                b += cut
                while root[a] != a:
                    root[a] = a = root[root[a]]
                while root[b] != b:
                    root[b] = b = root[root[b]]
                root[max(a, b)] = min(a, b)
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"rep": reps, "near": reps[root], "links": links})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, trees: int = 10, recall: float = 0.99) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id``, ``links``.

    Two texts are linked when their sets of ``n``-word runs have a Jaccard similarity of
    ``threshold`` or more; words are compared without case and punctuation, and a text of fewer
    than ``n`` words counts as one run. ``links`` is the number of other rows linked to this one
    and ``class_id`` the smallest ``doc_id`` among all that links connect. A text that is null,
    empty or has no word is in no link, and its own ``doc_id`` is its class. At the threshold
    itself a link is found with the probability ``recall`` at least, above it with a higher one,
    and always where other texts connect the two.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    length = prefix_length(threshold, recall, trees)
    signed = docs.mapInArrow(
        _signatures(trees, length, n), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content binary, n_grams long, prefixes array<long>"
    ).checkpoint()
    texts = (
        signed.groupBy("content")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("prefixes").alias("prefixes"))
        .checkpoint()
    )

    met = texts.select("rep", F.posexplode("prefixes").alias("tree", "prefix"))
    first = met.groupBy("tree", "prefix").agg(F.min("rep").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected(met.join(first, ["tree", "prefix"]).select(F.col("rep").alias("a"), F.col("low").alias("b")))
    members = texts.drop("prefixes").join(groups.select(F.col("node").alias("rep"), F.col("root").alias("group")), "rep")
    sizes = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    grams = docs.join(members.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "rep")
    grams = grams.mapInArrow(_gram_sets(n), f"rep {docs.schema['doc_id'].dataType.simpleString()}, grams binary").dropDuplicates(["rep"])
    blocks = (
        members.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .join(grams, "rep")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .select("group", "first", "second", "block", "rep", "copies", "grams")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = blocks.groupBy("group", "first", "second").applyInArrow(_verify(threshold), f"rep {kind}, near {kind}, links long").checkpoint()

    roots = connected(found.where("rep != near").select(F.col("rep").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("others"))
    classes = (
        texts.select("content", "rep", "copies")
        .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
        .join(links, "rep", "left")
        .select("content", F.coalesce("root", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    )
    known = signed.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id", "links")
    blank = docs.where(F.col("text").isNull() | ~F.col("text").rlike(r"[A-Za-z0-9]|[^\x00-\x7F]"))
    return known.unionByName(blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each class only the row with the smallest ``doc_id`` stays, once."""
    found = near_duplicates(docs, **options)
    extra = found.where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
