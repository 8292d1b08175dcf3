"""Snapshot stores for learned tables.

A store is a folder of Parquet snapshots; each save writes a new snapshot folder and never
rewrites an old one, so a reader of an earlier snapshot is never disturbed. Value tables
also have a JSON object form ``{state: {"value": v, "count": n}}``, written as one object
per hash bucket of states so that no file grows with the whole table.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.sources.fs import has_parquet

STATES_PER_JSON_FILE = 100_000


def save_snapshot(df: DataFrame, store: str) -> str:
    """Write ``df`` as a new snapshot of the store; returns its path."""
    path = f"{store.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def load_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a saved snapshot; a missing snapshot is an empty table of ``schema``."""
    if not has_parquet(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_value_json(values: DataFrame, path: str) -> None:
    """Write (state, value, count) as JSON object text files, one object per bucket."""
    n = values.count()
    buckets = max(1, math.ceil(n / STATES_PER_JSON_FILE))
    entry = F.struct(F.col("value").alias("value"), F.col("count").alias("count"))
    (
        values.withColumn("_b", F.pmod(F.hash("state"), F.lit(buckets)))
        .groupBy("_b")
        .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("state", entry)))).alias("value"))
        .select("value")
        .write.text(path)
    )


def read_value_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON object files of a folder into (file_name, body)."""
    return spark.read.option("wholetext", "true").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )
