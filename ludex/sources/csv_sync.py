"""A table of a CSV folder's cells that is kept in step with the folder.

Each run compares the files with what the run before has seen and loads only new and changed ones.
Its log, written last, says for every file what has happened and which part of the table holds its
cells. Readers follow the newest log, so they see the state before a run or after it, and what a
broken run has left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.sources import csv_lines as cl
from ludex.sources.fs import has_parquet, names_in

LOG = "file_name string, n_lines bigint, content decimal(38,0), status string, loaded_run int, part string"


def runs(spark: SparkSession, store: str) -> list[str]:
    """Names of the complete runs' logs, oldest first."""
    return [name for name in names_in(spark, f"{store}/log") if has_parquet(spark, f"{store}/log/{name}")]


def log(spark: SparkSession, store: str, run: str) -> DataFrame:
    """What a run has found: each file's ``status`` (new, changed, unchanged or removed), the run that has
    loaded its cells and the part that holds them."""
    return spark.read.schema(LOG).parquet(f"{store}/log/{run}")


def sync(lines: DataFrame, store: str) -> DataFrame:
    """Bring the table at ``store`` in step with a folder's ``lines`` (``file_name``, ``line_no``, ``line``) and return it.

    Only files that ``csv_lines`` counts take part. The table has ``file_name``, ``line_no``, ``column_name``,
    ``value`` and ``loaded_run``, the number of the run that loaded the file.
    """
    spark, store = lines.sparkSession, store.rstrip("/")
    lines, before = cl.counted(lines), runs(spark, store)
    number, part = len(before) + 1, uuid.uuid4().hex[:12]
    known = log(spark, store, before[-1]).where("status != 'removed'") if before else spark.createDataFrame([], LOG)
    seen = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.sum(F.xxhash64("line_no", "line").cast("decimal(20,0)")).cast("decimal(38,0)").alias("content"))
    old = known.select("file_name", *(F.col(c).alias(f"old_{c}") for c in ("n_lines", "content", "loaded_run", "part")))
    same = (F.col("n_lines") == F.col("old_n_lines")) & (F.col("content") == F.col("old_content"))
    status = F.when(F.col("n_lines").isNull(), "removed").when(F.col("old_n_lines").isNull(), "new").when(same, "unchanged").otherwise("changed")
    files = seen.join(old, "file_name", "full_outer").withColumn("status", status)
    fresh = F.col("status").isin("new", "changed")
    files = files.select(
        "file_name",
        "n_lines",
        "content",
        "status",
        F.when(fresh, number).otherwise(F.col("old_loaded_run")).cast("int").alias("loaded_run"),
        F.when(fresh, F.lit(part)).otherwise(F.col("old_part")).alias("part"),
    ).checkpoint()
    cl.cells(lines.join(files.where(fresh).select("file_name"), "file_name", "left_semi")).write.parquet(f"{store}/cells/{part}")
    files.write.parquet(f"{store}/log/{number:08d}")
    return table(spark, store)


def table(spark: SparkSession, store: str) -> DataFrame:
    """The cells of all files that the last complete run has found."""
    files = log(spark, store, runs(spark, store)[-1]).where("status != 'removed'").select("file_name", "loaded_run", "part")
    parts = [r.part for r in files.select("part").distinct().collect()]  # one for each run at most
    if not parts:
        return spark.createDataFrame([], "file_name string, line_no int, column_name string, value string, loaded_run int")
    cells = spark.read.parquet(*(f"{store}/cells/{p}" for p in parts))
    cells = cells.withColumn("part", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
    return cells.join(files, ["file_name", "part"]).select("file_name", "line_no", "column_name", "value", "loaded_run")
