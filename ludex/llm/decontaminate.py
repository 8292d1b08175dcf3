"""Benchmark decontamination: rare word n-grams find candidate passages, alignment scores them.

At every place of a test item the shortest run of words that is rare in the documents is a seed,
from ``SEED`` words on, so usual phrases don't pair a document with many items. A run that stays
common up to ``LONGEST`` words is no phrase but a widely copied item, and its first ``SEED`` words
are the seed. A passage around a seed that lacks too many of the item's words to reach the
threshold is passed over. The others are aligned with the item by Smith-Waterman on words, so
copies with words replaced, added or left out still score high.

The test items are sent to every task. Where they are larger than ``MAX_ITEM_BYTES``, they are
taken in blocks of that size, each with its own pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.text_arrays import ngrams, slices, word_hashes
from ludex.session import checkpoint_dir, ship_package

SEED, LONGEST = 3, 6
#: A run is common if it makes up more than this share of all runs, and occurs more often than ``FEW`` times.
COMMON, FEW = 1e-5, 100
MATCH, MISMATCH, GAP = 2, -1, 1
MAX_ITEM_BYTES = 16 << 20
_FILTER_BITS = 22
_AT_ONCE = 1 << 20


class _Lookup:
    """Sorted hashes with a bit table in front that turns most other values away."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.table = np.zeros(1 << _FILTER_BITS, bool)
        self.table[self._slot(keys)] = True

    @staticmethod
    def _slot(x: np.ndarray) -> np.ndarray:
        return (x >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the values that are keys, and the first index of each among the keys."""
        at = np.flatnonzero(self.table[self._slot(values)])
        index = np.searchsorted(self.keys, values[at])
        hit = self.keys[np.minimum(index, len(self.keys) - 1)] == values[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[hit], index[hit]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman on word hashes: the best score and where it begins and ends in ``passage``."""

    def best(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
        drift = np.arange(len(b) + 1) * GAP
        row, found = np.zeros(len(b) + 1, np.int64), (0, 0, 0)
        for i, word in enumerate(a):
            new = np.zeros_like(row)
            new[1:] = np.maximum(row[:-1] + np.where(b == word, MATCH, MISMATCH), row[1:] - GAP)
            row = np.maximum(np.maximum.accumulate(new + drift) - drift, 0)
            top = int(row.argmax())
            if row[top] > found[0]:
                found = int(row[top]), i + 1, top
        return found

    score, rows, end = best(item, passage)
    if not score:
        return 0, 0, 0
    _, _, length = best(item[:rows][::-1], passage[:end][::-1])
    return score, end - length, end


def _runs(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``n`` words: its hash, its text and its place there."""
    grams, starts = ngrams(words, offsets, n)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    return grams, text, np.arange(len(grams)) - starts[text]


def _common_runs(docs: DataFrame, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of the items' runs that are common in ``docs``; at most 1 / ``COMMON`` for each length."""
    keys = np.unique(np.concatenate([_runs(words, offsets, n)[0] for n in range(SEED, LONGEST + 1)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, times, total = _Lookup(keys), np.zeros(len(keys), np.int64), 0
        for part in slices(batches):
            text, starts = word_hashes(part["text"])
            total += len(text)
            for n in range(SEED, LONGEST + 1):
                times += np.bincount(lookup.find(ngrams(text, starts, n)[0])[1], minlength=len(keys))
        met = np.flatnonzero(times)
        yield pa.record_batch({"run": pa.array([None, *keys[met].view(np.int64).tolist()], pa.int64()), "n": np.append(total, times[met])})

    counts = docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).checkpoint()
    total = (counts.where("run is null").first() or (None, 0))[1]
    common = counts.where(F.col("run").isNotNull() & (F.col("n") > max(FEW, COMMON * total))).select("run").toArrow()
    return np.sort(common["run"].to_numpy().astype(np.int64).view(np.uint64))


def _seeds(words: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items' seeds: sorted hashes with each one's item and place.

    Where an item repeats a seed, the first and the last place stand for all, because the
    passages that they point to overlap.
    """
    grams, item, place = _runs(words, offsets, SEED)
    seed_of = np.full(len(words) + 1, -1)  # for the words that begin a common run, its index
    usual = np.flatnonzero(np.isin(grams, common))
    seed_of[offsets[item[usual]] + place[usual]] = usual
    for n in range(SEED + 1, LONGEST + 1):
        longer, text, at = _runs(words, offsets, n)
        begin = offsets[text] + at
        rare = (seed_of[begin] >= 0) & ~np.isin(longer, common)
        grams[seed_of[begin[rare]]] = longer[rare]
        seed_of[begin[rare]] = -1
    order = np.lexsort((place, item, grams))
    grams, item, place = grams[order], item[order], place[order]
    same = (grams[1:] == grams[:-1]) & (item[1:] == item[:-1])
    keep = np.ones(len(grams), bool)
    keep[1:-1] = ~(same[1:] & same[:-1])
    return grams[keep], item[keep], place[keep]


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a row of things so that the ``sizes`` of each part add up to about ``_AT_ONCE``, one thing at least."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _AT_ONCE, "right")))
        yield slice(at, end)
        at = end


def _matcher(ids: list, words: np.ndarray, offsets: np.ndarray, seeds, threshold: float):
    lengths = np.diff(offsets)
    vocabulary, word_of = np.unique(words, return_inverse=True)
    short: dict[bytes, list[int]] = {}
    for i in np.flatnonzero((lengths > 0) & (lengths < SEED)).tolist():
        short.setdefault(words[offsets[i] : offsets[i + 1]].tobytes(), []).append(i)

    def passages(text: np.ndarray, starts: np.ndarray, lookup: _Lookup) -> Iterator[tuple[np.ndarray, ...]]:
        """Document, item, first and end word (in ``text``) of the stretches around seeds."""
        keys, item_of, place_of = seeds
        met = []
        for n in range(SEED, LONGEST + 1):
            grams, gram_starts = ngrams(text, starts, n)
            hits, first = lookup.find(grams)
            doc = np.searchsorted(gram_starts, hits, "right") - 1
            met.append((doc, hits - gram_starts[doc], first, np.searchsorted(keys, grams[hits], "right") - first))
        doc_of, hits, first, counts = (np.concatenate(x) for x in zip(*met))
        order = np.lexsort((hits, doc_of))
        doc_of, hits, first, counts = doc_of[order], hits[order], first[order], counts[order]
        for block in _blocks(counts):
            many = counts[block]
            index = np.repeat(first[block], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            doc = np.repeat(doc_of[block], many)
            item, begin = item_of[index], np.repeat(hits[block], many) - place_of[index]
            order = np.lexsort((begin, item, doc))
            doc, item, begin = doc[order], item[order], begin[order]
            slack = lengths[item] // 2 + SEED
            low, high = begin - slack, begin + lengths[item] + slack
            new = np.ones(len(doc) + 1, bool)  # stretches that overlap are one
            new[1:-1] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
            a, b = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            doc = doc[a]
            yield doc, item[a], starts[doc] + np.maximum(low[a], 0), np.minimum(starts[doc + 1], starts[doc] + high[b])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, known = _Lookup(seeds[0]), _Lookup(vocabulary)
        for part in slices(batches):
            text, starts = word_hashes(part["text"])
            at, word = known.find(text)
            held = np.sort(word * len(text) + at)  # the places of each item word in turn
            found = {}
            sizes = np.diff(starts)
            for d in np.flatnonzero((sizes > 0) & (sizes < SEED)).tolist() if short else ():
                for i in short.get(text[starts[d] : starts[d + 1]].tobytes(), ()):
                    found[d, i] = 1.0, 0, int(sizes[d])
            for doc, item, low, high in passages(text, starts, lookup):
                for block in _blocks(lengths[item]):
                    size = lengths[item[block]]
                    ends = np.cumsum(size)
                    word = word_of[np.repeat(offsets[item[block]] - ends + size, size) + np.arange(ends[-1])] * len(text)
                    next_at = np.searchsorted(held, word + np.repeat(low[block], size))
                    there = held[np.minimum(next_at, len(held) - 1)] < word + np.repeat(high[block], size)
                    shared = np.add.reduceat(there & (next_at < len(held)), ends - size, dtype=np.int64)
                    enough = np.flatnonzero(shared / size >= threshold) + block.start
                    for d, i, a, b in zip(*(x[enough].tolist() for x in (doc, item, low, high))):
                        target = words[offsets[i] : offsets[i + 1]]
                        score, begin, end = align(target, text[a:b])
                        share = score / (MATCH * len(target))
                        if share >= threshold and share > found.get((d, i), (0,))[0]:
                            found[d, i] = share, a + begin - int(starts[d]), a + end - int(starts[d])
            pairs = list(found)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array([d for d, _ in pairs], pa.int64())),
                    pa.array([ids[i] for _, i in pairs], pa.int64()),
                    pa.array([x[0] for x in found.values()], pa.float64()),
                    pa.array([x[1] for x in found.values()], pa.int64()),
                    pa.array([x[2] for x in found.values()], pa.int64()),
                ],
                ["doc_id", "item_id", "similarity", "first_word", "end_word"],
            )

    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that copy items of ``benchmark`` (``item_id``, ``text``).

    One row for each document and item: ``doc_id``, ``item_id``, ``similarity`` (the alignment's
    score as a share of the item's own, ``threshold`` to 1) and the passage's words ``first_word``
    to ``end_word`` (from 0, end exclusive). Where a document has several such passages the best
    one counts, then the first. An item of one or two words proves no copy inside a longer text: it
    is found in documents that hold nothing else. Null texts and empty tables give no row; items
    with equal texts each give theirs.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // MAX_ITEM_BYTES) or 1
    out = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        words, offsets = word_hashes(pa.array([r.text for r in rows], pa.string()))
        scan = _matcher([r.item_id for r in rows], words, offsets, _seeds(words, offsets, _common_runs(docs, words, offsets)), threshold)
        kind = docs.schema["doc_id"].dataType.simpleString()
        found = docs.mapInArrow(scan, f"doc_id {kind}, item_id long, similarity double, first_word long, end_word long")
        if blocks > 1:  # one block of items at a time
            found = found.checkpoint()
        out = found if out is None else out.unionByName(found)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that copy an item of ``benchmark``."""
    leaks = find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
