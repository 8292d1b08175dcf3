"""Sets of hashes that groups of documents send to each other, as packed bytes.

Hashes are dealt out by range, so that each range (shard) is answered by one task, and sorted
ones travel as their differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first: high bytes that are mostly 0 compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def steps(values: np.ndarray) -> np.ndarray:
    """Sorted numbers as the first one and the differences that follow; ``np.cumsum`` undoes it."""
    return np.diff(values, prepend=np.uint64(0))


def ranges(values: np.ndarray, shards: int, bits: int = 64) -> Iterator[tuple[int, int, int]]:
    """Where each shard's part of sorted hashes of ``bits`` bits begins and ends; parts without any are left out."""
    edges = np.array([-(-(s << bits) // shards) for s in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield shard, a, b
