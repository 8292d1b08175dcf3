"""Passages that an earlier document has too, found through difference-cover anchors.

Two texts that share a passage have it at places which differ by some distance. A difference
cover is a small set of places modulo a period such that every distance lies between two of them:
so within the first ``PERIOD`` words of the passage, both texts have a cover place at the same
word. Only runs of words at cover places, the anchors, are hashed and compared over the whole
corpus, a fifth of all places. Where an anchor is found elsewhere too, it is extended: the
windows around it are compared as a whole.

1. Documents are dealt into groups of about ``GROUP_BYTES`` of text. Each sends its different
   anchors, dealt out by hash range, and learns which of them other groups have.
2. Each sends the windows around repeated anchors with the smallest ``doc_id`` that has them, and
   learns for which of them another group has a smaller one.

A hash crosses the network once for each group that has it, however often it occurs there, and is
answered by one bit, so passages that a large share of all documents hold make no larger groups
and no pairs. Hashes have 64 bits: among 100 billion different windows near repeated anchors, about
one in 200 million would be taken for another.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.packed import pack, ranges, steps, unpack
from ludex.llm.text_arrays import mix, powers, word_hashes
from ludex.session import ship_package

GROUP_BYTES = 8 << 20
SHARD_BYTES = 64 << 20
#: Places modulo PERIOD; every distance from 1 to 30 is the difference of exactly one pair of them.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
_SIGN = np.uint64(1 << 63)


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each place on, text borders ignored."""
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[: max(len(words) - n + 1, 0)])


class _Group:
    """The texts of one group by ``doc_id`` (null last), with the places of their words."""

    def __init__(self, docs: pa.Table, window: int):
        self.docs, self.window = docs.sort_by("doc_id"), window
        self.words, self.offsets = word_hashes(self.docs["text"].combine_chunks(), exact=True)
        sizes = np.diff(self.offsets)
        self.begins, self.ends = np.repeat(self.offsets[:-1], sizes), np.repeat(self.offsets[1:], sizes)
        ids = self.docs["doc_id"].cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
        self.ids = ids.view(np.uint64) ^ _SIGN  # in order as unsigned numbers

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all anchors in texts that have a window."""
        cover = np.zeros(PERIOD, bool)
        cover[list(COVER)] = True
        length = self.window - PERIOD + 1
        at = np.arange(len(self.words))
        at = at[cover[(at - self.begins) % PERIOD] & (at + length <= self.ends) & (self.ends - self.begins >= self.window)]
        return at, _runs(self.words, length)[at] if len(at) else np.zeros(0, np.uint64)

    def windows(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows that hold a repeated anchor: their places, their different hashes, the number of
        each one's hash among these, and the smallest id that has each hash."""
        at, hashes = self.anchors()
        different, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        before = np.zeros(len(self.words) + 1, np.int64)
        before[1 + at[(repeated | (counts > 1))[which]]] = 1
        before = np.cumsum(before)
        at = np.arange(len(self.words))
        at = at[at + self.window <= self.ends]
        at = at[before[at + PERIOD] > before[at]]
        if not len(at):
            return at, np.zeros(0, np.uint64), at, np.zeros(0, np.uint64)
        different, first, which = np.unique(_runs(self.words, self.window)[at], return_index=True, return_inverse=True)
        return at, different, which, self.id_at(at[first])

    def id_at(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, places, "right") - 1]


_ASKED = pa.schema({"shard": pa.int32(), "group": pa.int32(), "hashes": pa.binary(), "ids": pa.binary()})


def _ask_anchors(window: int, shards: int):
    def ask(docs: pa.Table) -> pa.Table:
        group, hashes = docs["group"][0].as_py(), np.unique(_Group(docs, window).anchors()[1])
        rows = [(shard, group, pack(steps(hashes[a:b])), None) for shard, a, b in ranges(hashes, shards)]
        return pa.Table.from_pylist([dict(zip(_ASKED.names, r)) for r in rows], _ASKED)

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For each group of one shard, a bit for each of its hashes: whether another group has the
    hash too or, where ids are given, has it with a smaller one."""
    if asked["shard"][0].as_py() < 0:  # what a group has noted for itself
        return pa.table({"group": asked["group"], "shard": asked["shard"], "bits": asked["hashes"]})
    parts = [np.cumsum(unpack(x)) for x in asked["hashes"]]
    _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    if asked["ids"][0].is_valid:
        ids = np.concatenate([unpack(x) for x in asked["ids"]])
        least = np.full(len(counts), 2**64 - 1, np.uint64)
        np.minimum.at(least, which, ids)
        yes = least[which] < ids
    else:
        yes = counts[which] > 1
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(yes[b - len(p) : b]).tobytes() for p, b in zip(parts, ends)]
    return pa.table({"group": asked["group"], "shard": asked["shard"], "bits": pa.array(bits, pa.binary())})


def _told(answers: pa.Table, hashes: np.ndarray, shards: int) -> np.ndarray:
    """The answer to each of a group's sorted hashes."""
    bits = {s: np.frombuffer(b.as_buffer(), np.uint8) for s, b in zip(answers["shard"].to_pylist(), answers["bits"])}
    out = np.zeros(len(hashes), bool)
    for shard, a, b in ranges(hashes, shards):
        out[a:b] = np.unpackbits(bits[shard], count=b - a)
    return out


def _ask_windows(window: int, shards: int):
    def ask(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _ASKED.empty_table()
        group, texts = docs["group"][0].as_py(), _Group(docs, window)
        repeated = _told(answers, np.unique(texts.anchors()[1]), shards)
        _, hashes, _, ids = texts.windows(repeated)
        rows = [(shard, group, pack(steps(hashes[a:b])), pack(ids[a:b])) for shard, a, b in ranges(hashes, shards)]
        rows.append((-1 - group, group, np.packbits(repeated).tobytes(), None))
        return pa.Table.from_pylist([dict(zip(_ASKED.names, r)) for r in rows], _ASKED)

    return ask


def _cut(window: int, shards: int):
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Group(docs, window)
        noted = next(b for s, b in zip(answers["shard"].to_pylist(), answers["bits"]) if s < 0)
        n_anchors = len(np.unique(texts.anchors()[1]))
        at, hashes, which, ids = texts.windows(np.unpackbits(np.frombuffer(noted.as_buffer(), np.uint8), count=n_anchors).astype(bool))
        at = at[_told(answers, hashes, shards)[which] | (ids[which] < texts.id_at(at))]
        covered = np.zeros(len(texts.words) + 1, np.int32)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + window, -1)
        keep = np.cumsum(covered)[:-1] == 0
        kept = []
        for text, a, b in zip(texts.docs["text"], texts.offsets, texts.offsets[1:]):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            kept.append(b" ".join(compress(words, keep[a:b].tolist())))
        sizes = np.diff(texts.offsets)
        removed = sizes - np.diff(np.concatenate([[0], np.cumsum(keep)])[texts.offsets])
        return pa.table({"doc_id": texts.docs["doc_id"], "n_words": sizes, "n_removed": removed, "text": pa.array(kept, pa.binary()).cast(pa.string())})

    return cut


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the words that stay with one space between them.

    Words are runs of anything but ASCII white space, compared unchanged. Every word is removed that
    lies in ``window`` consecutive words which a row with a smaller ``doc_id`` has too; this is judged on
    the texts as they came. A null text counts as empty. Rows with the same ``doc_id`` don't remove
    each other's words, and a null ``doc_id`` counts as the largest. ``doc_id`` is a whole number;
    ``window`` is at least 31.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, shards = (int(-(-size // n)) or 1 for n in (GROUP_BYTES, SHARD_BYTES))
    deal = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("int")
    texts = docs.select("doc_id", "text", deal.alias("group"))
    asked, answered = "shard int, group int, hashes binary, ids binary", "group int, shard int, bits binary"
    answers = texts.groupBy("group").applyInArrow(_ask_anchors(window, shards), asked).groupBy("shard").applyInArrow(_answer, answered)
    around = texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(_ask_windows(window, shards), asked)
    answers = around.groupBy("shard").applyInArrow(_answer, answered)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _cut(window, shards), f"doc_id {kind}, n_words long, n_removed long, text string"
    )
