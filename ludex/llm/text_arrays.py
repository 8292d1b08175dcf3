"""Words and word n-grams of a whole Arrow text column as numpy arrays.

A word is a run of letters and digits, compared without case; every other ASCII
character separates words. Each word becomes a 64-bit hash, so a batch of documents is
handled by a few array operations instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
_IS_SOLID = bytes(b not in b" \t\n\v\f\r" for b in range(256))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()  # workers live on after a task


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _inside(data: np.ndarray, of_word: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(of_word), bool)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, PIECE_BYTES + 1)
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def word_hashes(texts: pa.Array, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word (one more than texts).

    With ``exact``, a word is a run of anything but ASCII white space and is compared unchanged.
    """
    texts = pc.fill_null(texts, "")
    data, offsets = text_bytes(texts if exact else pc.utf8_lower(texts))
    of_word = _IS_SOLID if exact else _IS_WORD
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):  # a piece ends between two words or texts
            gaps = np.flatnonzero(~_inside(data[at:end], of_word))
            last = max(int(offsets[np.searchsorted(offsets, end, "right") - 1]), at + int(gaps[-1]) + 1 if len(gaps) else 0)
            if last > at:
                end = last
            else:
                while end < len(data) and of_word[data[end]]:
                    end += 1
        piece = data[at:end]
        inside = _inside(piece, of_word)
        first = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[first] = False
        after[first[first > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        up, down = powers(len(piece) + 1)
        if exact:  # a zero byte counts too
            piece = piece + np.uint8(1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def ngrams(words: np.ndarray, offsets: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words inside one text, and each text's first index.

    With ``short``, a text of one to ``n - 1`` words has one n-gram made of all its words.
    """
    counts = np.diff(offsets)
    full = np.maximum(counts - n + 1, 0)
    few = np.flatnonzero((counts > 0) & (counts < n)) if short else np.zeros(0, np.int64)
    made = full.copy()
    made[few] = 1
    made = np.concatenate([[0], np.cumsum(made)])
    runs = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        runs = runs * np.uint64(_BASE) + words[k : k + len(runs)]
    keep = np.zeros(len(words) + 1, np.int64)  # +1 where a text's n-grams begin, -1 after them
    np.add.at(keep, offsets[:-1][full > 0], 1)
    np.add.at(keep, (offsets[:-1] + full)[full > 0], -1)
    runs = runs[np.cumsum(keep)[: len(runs)] > 0]
    if len(few):
        whole = np.zeros(len(few), np.uint64)
        for k in range(n - 1):
            at = np.minimum(offsets[few] + k, len(words) - 1)
            whole = np.where(k < counts[few], whole * np.uint64(_BASE) + words[at], whole)
        out = np.empty(made[-1], np.uint64)
        of_few = np.zeros(made[-1], bool)
        of_few[made[few]] = True
        out[of_few], out[~of_few] = whole, runs
        runs = out
    return mix(runs), made


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive offsets; 0 for an empty stretch."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
