"""Text quality: a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (shares of letters, digits, signs
and line ends, word lengths, repetition). Both classes are modelled as normal distributions
whose covariances are shrunk towards their diagonals. A score is the difference of the two
log-densities, from Mahalanobis distances with Cholesky factors computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.parts import SUMS, as_batch, total, wider
from ludex.llm.text_arrays import slices, text_bytes, totals, word_hashes
from ludex.session import ship_package

_KINDS = ("upper", "lower", "digit", "space", "line", "mark", "sign", "wide")


def _kind(byte: int) -> str:
    c = chr(byte)
    if byte >= 128:
        return "wide"
    if c.isalpha():
        return "upper" if c.isupper() else "lower"
    if c.isdigit():
        return "digit"
    if c == "\n":
        return "line"
    return "space" if c.isspace() else "mark" if c in ".,;:'\"?-()" else "sign"


_KIND_OF = np.array([_KINDS.index(_kind(b)) for b in range(256)])
STATISTICS = (*_KINDS, "word_length", "distinct", "repeats")
#: A made-up plain sentence of 100 characters that is counted into every text, so that a few
#: words alone, or none, don't look unusual: its characters by kind, and its words.
_PLAIN = np.array([2, 76, 0.3, 16, 0.4, 3, 0.3, 2])
_PLAIN_WORDS = 17


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a null text counts as empty."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    rows = np.repeat(np.arange(n) * len(_KINDS), sizes)
    counts = np.bincount(rows + _KIND_OF[data], minlength=n * len(_KINDS)).reshape(n, -1)
    words, starts = word_hashes(texts)
    n_words = np.diff(starts)
    of = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    order = np.sort((words >> np.uint64(24)) | (of << np.uint64(40)))  # 40 bits of each word tell the words of a text apart
    new = np.ones(len(order), np.int64)
    new[1:] = order[1:] != order[:-1]
    distinct = totals(new, starts)
    same = np.zeros(len(words), np.int64)
    same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    letters = counts[:, [0, 1, 2, 7]].sum(axis=1)
    shares = np.log((counts + _PLAIN) / (sizes[:, None] + _PLAIN.sum()))
    more = [
        np.log((letters + _PLAIN[[0, 1, 2, 7]].sum()) / (n_words + _PLAIN_WORDS)),
        np.log((distinct + _PLAIN_WORDS) / (n_words + _PLAIN_WORDS)) / np.log(n_words + _PLAIN_WORDS),
        np.log((totals(same, starts) + 0.5) / (n_words + _PLAIN_WORDS)),
    ]
    return np.column_stack([shares, *more])


@dataclass(frozen=True)
class QualityModel:
    """For each class: log prior, mean, inverse Cholesky factor and half log-determinant."""

    log_prior: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    half_log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = []
        for k in (0, 1):
            z = (x - self.means[k]) @ self.whiten[k].T
            logs.append(self.log_prior[k] - self.half_log_det[k] - 0.5 * (z * z).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        x = np.array(batch["stats"].flatten()).reshape(-1, len(STATISTICS))
        label = batch["label"].to_numpy()
        for k in (0, 1):
            mine = np.column_stack([np.ones((label == k).sum()), x[label == k]])
            sums[str(k)] = sums.get(str(k), 0) + (mine.T @ mine).ravel()
    yield as_batch(sums)


def fit(examples: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Learn from rows of ``stats`` (from ``with_statistics``) and an integer ``label`` of 0 or 1.

    Rows with another label or none are left out. ``shrinkage`` is the weight of the diagonal
    in each covariance. A class without rows takes the other's distribution, so that it adds
    nothing but its prior; without any rows every score is 0.5.
    """
    ship_package(examples.sparkSession)
    known = examples.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("int").alias("label"))
    d = len(STATISTICS)
    sums = total(known.mapInArrow(_moments, SUMS))
    blocks = np.array([sums.get(k, np.zeros((d + 1) ** 2)).reshape(d + 1, d + 1) for k in ("0", "1")])
    counts = blocks[:, 0, 0]
    parts = []
    for k in (0, 1):
        s = blocks[k] if counts[k] else blocks[1 - k]
        n = max(s[0, 0], 1)
        mean = s[0, 1:] / n
        cov = s[1:, 1:] / n - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        parts.append((mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum()))
    prior = np.log((counts + 1) / (counts.sum() + 2))
    return QualityModel(prior, *(np.array(x) for x in zip(*parts)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` replaced by the vector ``stats``."""
    ship_package(docs.sparkSession)
    keep = [c for c in docs.columns if c not in ("text", "stats")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            stats = statistics(part["text"])
            rows = pa.ListArray.from_arrays(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1], stats.ravel())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), rows], [*keep, "stats"])

    docs = docs.select(*keep, "text")
    return docs.mapInArrow(measure, wider(docs.drop("text").schema, "stats array<double>"))


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` (from ``with_statistics``) with ``quality_score`` in place of ``stats``: the probability of class 1."""
    keep = [c for c in measured.columns if c not in ("stats", "quality_score")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["stats"].flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(model.score(x))], [*keep, "quality_score"])

    measured = measured.select(*keep, "stats")
    return measured.mapInArrow(add, wider(measured.drop("stats").schema, "quality_score double"))
