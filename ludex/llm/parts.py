"""Sums of large arrays that every task of a job adds to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SUMS = "key string, sums binary"


def wider(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the fields that ``more`` declares."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def as_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The partial sums of one task as rows of ``SUMS``."""
    return pa.record_batch(
        {"key": pa.array(sums.keys(), pa.string()), "sums": pa.array([np.asarray(x, np.float64).tobytes() for x in sums.values()], pa.binary())}
    )


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, np.ndarray] = {}
    for batch in batches:
        for key, sums in zip(batch["key"].to_pylist(), batch["sums"]):
            out[key] = out.get(key, 0) + np.frombuffer(sums.as_buffer(), np.float64)
    yield as_batch(out)


def total(partial: DataFrame) -> dict[str, np.ndarray]:
    """Add up rows of ``SUMS`` in two steps and return one array for each key.

    Tasks read their rows one by one, so their memory is that of one array for each key,
    however many tasks wrote partial sums. The caller bounds the keys and the arrays' length.
    """
    rows = partial.repartition(16).mapInArrow(_add, SUMS).repartition(1).mapInArrow(_add, SUMS).collect()
    return {r.key: np.frombuffer(r.sums, np.float64) for r in rows}
