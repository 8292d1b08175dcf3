"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters counts as a gap between words. Every letter
gives three n-grams: itself, itself with the next character, and both neighbours around it.
They are hashed into a fixed number of buckets, so a model is one matrix of log-probabilities
with a row for each language, small enough to send to every task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.parts import SUMS, as_batch, total, wider
from ludex.llm.text_arrays import slices
from ludex.session import ship_package

BUCKET_BITS = 16
MAX_LANGUAGES = 500
UNDETERMINED = "und"
#: Name of the model's row for letters in no order, and the probability from which a text counts as such.
NOISE = ""
SURELY_NOISE = 0.999999
_letters: np.ndarray | None = None


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every bucket (columns) in every language (rows)."""

    languages: list[str]
    log_probs: np.ndarray


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
    return _letters[codes]


def char_ngrams(texts: pa.Array, shuffled: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the n-grams of one, two and three characters, one of each for every letter,
    and the index of each text's first letter (one more than texts). With ``shuffled``, all letters
    change places first."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    letter = _is_letter(codes)
    codes, at = np.where(letter, codes, np.uint32(32)), np.flatnonzero(letter)
    if shuffled:
        codes[at] = np.random.default_rng(0).permutation(codes[at])
    left, right = np.full_like(codes, 32), np.full_like(codes, 32)
    left[1:], right[:-1] = codes[:-1], codes[1:]
    first = offsets[:-1][np.diff(offsets) > 0]
    left[first], right[first[1:] - 1] = 32, 32
    one, left, right = codes[at] * np.uint32(0x9E3779B1), left[at], right[at]
    two = (one + right) * np.uint32(0x85EBCA6B) + np.uint32(1)
    three = (two + left) * np.uint32(0xC2B2AE35) + np.uint32(2)
    shift = np.uint32(32 - BUCKET_BITS)
    return [(x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> shift for x in (one, two, three)], np.searchsorted(at, offsets)


def _count(noise: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches):
            grams, offsets = char_ngrams(part["text"])
            lang = part["lang"].dictionary_encode()
            of_letter = np.repeat(lang.indices.to_numpy(), np.diff(offsets))
            for k, name in enumerate(lang.dictionary.to_pylist()):
                mine = of_letter == k
                counts = sum(np.bincount(g[mine], minlength=1 << BUCKET_BITS) for g in grams)
                sums[name] = sums.get(name, 0) + counts
            if noise:
                counts = sum(np.bincount(g, minlength=1 << BUCKET_BITS) for g in char_ngrams(part["text"], shuffled=True)[0])
                sums[NOISE] = sums.get(NOISE, 0) + counts
        yield as_batch(sums)

    return count


def fit(labelled: DataFrame, smoothing: float = 0.5, noise: bool = False) -> LanguageModel:
    """Learn from every row of ``labelled`` that has a ``text`` and a ``lang``.

    With ``noise``, the model has one more row, called ``NOISE``, for the same letters in random order.

    Languages are equally likely beforehand. An empty table gives a model without languages,
    for which every text is undetermined. More than ``MAX_LANGUAGES`` labels raise an error,
    because the model would no longer be small.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    if len(known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = {k: v for k, v in total(known.mapInArrow(_count(noise), SUMS)).items() if v.sum()}
    names = sorted(counts)
    matrix = np.array([counts[k] + smoothing for k in names]).reshape(len(names), 1 << BUCKET_BITS)
    return LanguageModel(names, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    grams, offsets = char_ngrams(texts)
    some = np.flatnonzero(np.diff(offsets) > 0)
    names = np.full(len(texts), UNDETERMINED, object)
    sure = np.zeros(len(texts))
    if len(some) and model.languages:
        scores = np.array([sum(np.add.reduceat(row[g], offsets[some], dtype=np.float64) for g in grams) for row in model.log_probs])
        best = scores.argmax(axis=0)
        names[some] = np.array(model.languages, object)[best]
        sure[some] = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    return names, sure


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) added, in place of any columns so named.

    A text that is null or has no letter is ``und`` with score 0; so is every text when the
    model knows no language. Equal scores go to the language first in code-point order.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, sure = score_texts(shared.value, part["text"])
            columns = [*part.columns, pa.array(names, pa.string()), pa.array(sure, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(add, wider(docs.schema, "lang_pred string, lang_score double"))


def keep_known(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``) whose text is in a language.

    Texts without a letter go, and so do those that letters in random order explain far better than
    any language that ``docs`` has labels for. Without labels only texts without a letter go.
    """
    model = fit(docs, noise=True)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    in_language = (F.col("lang_pred") != UNDETERMINED) & ~((F.col("lang_pred") == NOISE) & (F.col("lang_score") >= SURELY_NOISE))
    return predict(docs, model).where(in_language).select(*docs.columns)
