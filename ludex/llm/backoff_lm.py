"""Stupid-backoff language-model scores for every document of a corpus.

The score of a word is the frequency of its n-gram relative to the n-gram's context, or, where
the corpus doesn't repeat the n-gram, a fixed factor times the score with one word less of
context.

1. Documents are dealt into groups of about ``GROUP_BYTES`` of text. A group explodes its texts
   into n-grams of all orders and counts its different ones.
2. The counts are partitioned by hash range and added up: the n-gram count tables. Each group
   gets back the corpus counts of its own n-grams.
3. The groups join the counts to their exploded n-grams and sum the scores of each document.

An n-gram crosses the network once for each group that has it, however often it occurs there,
so the most frequent ones are spread as evenly as the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.packed import pack, ranges, steps, unpack
from ludex.llm.text_arrays import ngrams, totals, word_hashes
from ludex.session import checkpoint_dir, ship_package

GROUP_BYTES = 10 << 20
#: Bits of an n-gram's hash. Shorter hashes are less to move; with ten trillion different n-grams
#: about one in 7,000 would still share its hash with another.
HASH_BITS = 56


def _exploded(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """All n-grams of the texts."""
    grams = ngrams(words, offsets, n)[0]
    grams >>= np.uint64(64 - HASH_BITS)
    return grams


def _ask(order: int, shards: int):
    def count(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        words, offsets = word_hashes(table["text"].combine_chunks())
        rows = {"n": [], "shard": [], "group": [], "grams": [], "counts": []}
        for n in range(1, order + 1):
            grams, counts = np.unique(_exploded(words, offsets, n), return_counts=True)
            for shard, a, b in ranges(grams, shards, HASH_BITS):
                for name, value in zip(rows, (n, shard, group, pack(steps(grams[a:b])), pack(counts[a:b]))):
                    rows[name].append(value)
        return pa.table(rows, pa.schema({"n": pa.int32(), "shard": pa.int32(), "group": pa.int32(), "grams": pa.binary(), "counts": pa.binary()}))

    return count


def _add_up(table: pa.Table) -> pa.Table:
    parts = [np.cumsum(unpack(x)) for x in table["grams"]]
    _, at = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.bincount(at, np.concatenate([unpack(x) for x in table["counts"]]))[at].astype(np.uint64)
    ends = np.cumsum([len(p) for p in parts])
    sums = [pack(counts[b - len(p) : b]) for p, b in zip(parts, ends)]
    return pa.table({"group": table["group"], "n": table["n"], "shard": table["shard"], "counts": pa.array(sums, pa.binary())})


def _score(order: int, backoff: float, least: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, offsets = word_hashes(docs["text"].combine_chunks())
        answers = answers.sort_by([("n", "ascending"), ("shard", "ascending")])
        place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        context = np.minimum(place, order - 1).astype(np.int8)
        del place
        logs, before, whole = np.zeros(len(words)), None, np.ones(len(words), bool)
        for n in range(1, order + 1):
            mine = [unpack(x) for x, k in zip(answers["counts"], answers["n"].to_pylist()) if k == n]
            counts = np.zeros(len(words))
            if mine:
                which = np.unique(_exploded(words, offsets, n), return_inverse=True)[1]
                counts[context >= n - 1] = np.concatenate(mine)[which]  # at each n-gram's last word
                del which, mine
            if n == 1:
                np.log(np.maximum(counts, 1), out=logs)
                logs += context * math.log(backoff)
            else:
                known = np.flatnonzero(counts >= least)
                logs[known] = np.log(counts[known] / before[known - 1]) + (context[known] - n + 1) * math.log(backoff)
                whole[known] = False
            before = counts
        return pa.table(
            {"doc_id": docs["doc_id"], "n_words": np.diff(offsets), "logs": totals(logs, offsets), "alone": totals(whole.astype(np.int64), offsets)}
        )

    return score


def score(docs: DataFrame, order: int = 3, backoff: float = 0.4, least: int = 2) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``log_score``.

    ``log_score`` is the mean natural logarithm of the words' scores, with counts over all of
    ``docs``; higher is more usual text. N-grams of two words or more that occur fewer than
    ``least`` times count as unseen. Words at the start of a text have a shorter context. A text
    that is null or has no words has ``n_words`` 0 and a null score.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = -(-size // GROUP_BYTES) or 1
    deal = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_groups)).cast("int")
    docs = docs.select("doc_id", "text", deal.alias("group"))
    asked = docs.groupBy("group").applyInArrow(_ask(order, n_groups), "n int, shard int, group int, grams binary, counts binary")
    answers = asked.groupBy("n", "shard").applyInArrow(_add_up, "group int, n int, shard int, counts binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (
        docs.groupBy("group")
        .cogroup(answers.groupBy("group"))
        .applyInArrow(_score(order, backoff, least), f"doc_id {kind}, n_words long, logs double, alone long")
        .checkpoint()
    )
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    return scored.select("doc_id", "n_words", F.try_divide(F.col("logs") - F.col("alone") * math.log(words), "n_words").alias("log_score"))
