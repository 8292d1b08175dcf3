"""Token-id files: tokenized documents as Parquet list columns that can be read in parts.

Rows are written in ``doc_id`` order with small row groups and pages, whose statistics let a
reader skip to a range of documents; ids are dictionary-coded, or delta-coded where a row group
has too many different ones. Metadata can be read without touching the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.parts import wider
from ludex.llm.text_arrays import slices, word_hashes
from ludex.session import ship_package

END_ID = 1
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 2_000_000
WORDS_AT_ONCE = 4_000
#: Stands between words that are encoded together; a control character that texts hardly hold.
MARK = "\x01"
#: Parquet settings: version 2 pages have delta coding; sizes are in bytes and rows.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "500",
}


def _hashes(words: pa.Array) -> np.ndarray:
    """One hash for each word; 0 for the empty one that white space around a text gives."""
    out = np.zeros(len(words), np.uint64)
    out[pc.not_equal(words, "").to_numpy(zero_copy_only=False)] = word_hashes(words, exact=True)[0]
    return out


def _gather(starts: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids picked from others, in the order of ``at``: where each begins (one more than lists), and all ids."""
    lengths = starts[at + 1] - starts[at]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ends, ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], lengths)]


class WordEncoder:
    """Encodes texts through their different words.

    Only for tokenizers that drop white space before they look for tokens: there a text's ids
    are those of its words in a row. The ids of words already seen are found by the word's 64-bit
    hash; at most ``KNOWN_WORDS`` are kept, then the memory starts anew.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer  # only encoding needs the package

        self.tokenizer = Tokenizer.from_str(definition)
        mark = self._encode([MARK])[1]
        self.mark = mark[0] if len(mark) == 1 else None
        self.by_word = self._encode(["a b", "a", "b"])[1].tolist() == [*self._encode(["a", "b"])[1]] * 2
        self.folds = (n := self.tokenizer.normalizer) is not None and n.normalize_str("Aa Z") == "aa z"
        names = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [os.path.commonprefix(names)] if os.path.commonprefix(names) else names
        self.ends = self._ends()
        self._forget()

    def _ends(self) -> dict[str, int]:
        """The ids of signs that the tokenizer takes on their own after a letter; empty unless it does so with all."""
        split = self.tokenizer.pre_tokenizer
        ids = {sign: self._encode([sign])[1].tolist() for sign in ",."}
        alone = split is not None and all(
            len(split.pre_tokenize_str(word + sign)) == 2 and self._encode([word + sign])[1].tolist() == self._encode([word])[1].tolist() + ids[sign]
            for sign in ids
            for word in ("word", "é", "漢")
        )
        return {sign: n[0] for sign, n in ids.items()} if alone and all(len(n) == 1 for n in ids.values()) else {}

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted by hash
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids begin (one more than texts), and the ids of all texts."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.cumsum([0, *map(len, encoded)]), np.fromiter((i for e in encoded for i in e), np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words, which are encoded as one text with marks between them."""
        if self.mark is not None:
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids, np.int32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(words) - 1:  # else a word holds the mark itself
                return np.concatenate([[0], marks - np.arange(len(marks)), [len(ids) - len(marks)]]), np.delete(ids, marks)
        return self._encode(words)

    def _add(self, hashes: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ids of words that aren't known yet."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.places = np.insert(self.places, at, len(self.places) + order)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        """Encode new words and keep their ids."""
        starts, ids, size = [np.zeros(1, np.int64)], [], 0
        for at in range(0, len(words), WORDS_AT_ONCE):
            more, new = self._encode_words(words.slice(at, WORDS_AT_ONCE).to_pylist())
            starts.append(size + more[1:])
            ids.append(new)
            size += len(new)
        self._add(hashes, np.concatenate(starts), np.concatenate(ids))

    def _learn_in_parts(self, words: pa.Array, hashes: np.ndarray) -> None:
        """The same, but what stands before a comma or full stop at a word's end is encoded as a word of its own."""
        cores = pc.replace_substring_regex(words, r"(\pL)[.,]$", r"\1")
        cut = pc.not_equal(cores, words).to_numpy(zero_copy_only=False)
        signs = pc.utf8_slice_codeunits(words.filter(pa.array(cut)), -1).to_numpy(zero_copy_only=False)
        cores = cores.dictionary_encode()
        core_hashes = _hashes(cores.dictionary)
        known, _ = self._known(core_hashes)
        if not known.all():
            self._learn(cores.dictionary.filter(pa.array(~known)), core_hashes[~known])
        if cut.any():
            starts, ids = _gather(self.starts, self.ids, self._known(core_hashes)[1][cores.indices.to_numpy()[cut]])
            numbers = np.select([signs == sign for sign in self.ends], list(self.ends.values()))
            self._add(hashes[cut], starts + np.arange(len(starts)), np.insert(ids, starts[1:], numbers))

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are known, and their number in the order in which they were learned."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        order, at = np.argsort(hashes), np.zeros(len(hashes), np.int64)
        at[order] = np.searchsorted(self.hashes, hashes[order])  # in order, so that neighbours are in the cache
        at = np.minimum(at, len(self.hashes) - 1)
        return self.hashes[at] == hashes, self.places[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids begin (one more than texts), and the ids of all texts."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._encode(texts.to_pylist())
        if self.folds:  # folding ASCII letters here leaves fewer different words
            low = pc.ascii_lower(texts)
            fold = pc.string_is_ascii(texts)
            for name in self.special:  # special tokens are found before case is folded
                fold = pc.and_not(fold, pc.match_substring(low, name))
            texts = pc.if_else(fold, low, texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        hashes = _hashes(words.dictionary)
        known, _ = self._known(hashes)
        if (~known).sum() + len(self.hashes) > KNOWN_WORDS:
            self._forget()
            known[:] = False
        if not known.all():
            learn = self._learn_in_parts if self.ends else self._learn
            learn(words.dictionary.filter(pa.array(~known)), hashes[~known])
        own = _gather(self.starts, self.ids, self._known(hashes)[1])  # few enough to stay in the cache
        ends, ids = _gather(*own, words.indices.to_numpy())
        return ends[split.offsets.to_numpy() - split.offsets[0].as_py()], ids


_encoders: dict[str, WordEncoder] = {}


def encode(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``docs`` with ``text`` replaced by ``n_tokens`` and ``ids``, the end id included, and by
    ``offset``, the number of ids in earlier rows of the same partition.

    ``tokenizer`` is the path of a tokenizers file on the driver; a null text counts as empty
    and so has the end id alone.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    keep = [c for c in docs.columns if c not in ("text", "offset", "n_tokens", "ids")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _encoders:  # a worker goes on to other tasks and keeps the words it knows
            _encoders[tokenizer] = WordEncoder(definition.value)
        before = 0
        for part in slices(batches, limit=SLICE_BYTES):
            starts, ids = _encoders[tokenizer].encode(part["text"])
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            lists = pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids, pa.int32()))
            columns = [*(part[c] for c in keep), pa.array(before + starts[:-1]), pa.array(np.diff(starts)), lists]
            before += int(starts[-1])
            yield pa.RecordBatch.from_arrays(columns, [*keep, "offset", "n_tokens", "ids"])

    docs = docs.select(*keep, "text")
    return docs.mapInArrow(add, wider(docs.drop("text").schema, "offset long, n_tokens long, ids array<int>"))


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, order: Sequence[str] = ("doc_id",)) -> None:
    """Tokenize ``docs`` and write them to the new folder ``path`` in ``order``, null first.

    Rows that are equal there stand next to each other in any order. Texts are dealt out before they
    are tokenized, so each is encoded once. All other columns are kept as metadata; ``offset``,
    ``n_tokens`` and ``ids`` take the place of any so named.
    """
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    encode(ordered, tokenizer, end_id).write.options(**LAYOUT).parquet(path)


def read(spark: SparkSession, path: str, columns: Sequence[str] = ("doc_id", "n_tokens", "ids"), first=None, last=None) -> DataFrame:
    """Chosen columns of the documents with ids from ``first`` to ``last`` (inclusive).

    ``start``, if asked for, is the number of token ids of all documents before the row's.
    """
    rows = spark.read.parquet(path)
    if "start" in columns:
        name = F.col("_metadata.file_name").alias("_file")
        files = rows.select("offset", "n_tokens", name).groupBy("_file").agg(F.sum("n_tokens").alias("_sum"), F.min("offset").alias("_first"))
        before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
        files = files.select("_file", (F.coalesce(F.sum("_sum").over(before), F.lit(0)) - F.col("_first")).alias("_before"))
        # Some bytes for each file, less than the driver's own list of them.
        rows = rows.select("*", name).drop("start").join(F.broadcast(files), "_file").withColumn("start", F.col("_before") + F.col("offset"))
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    return rows.select(*columns)


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids`` replaced by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    ship_package(tokens.sparkSession)
    keep = [c for c in tokens.columns if c != "ids"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ids, at = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), sums], [*keep, "ids_crc32"])

    tokens = tokens.select(*keep, "ids")
    return tokens.mapInArrow(add, wider(tokens.drop("ids").schema, "ids_crc32 long"))
