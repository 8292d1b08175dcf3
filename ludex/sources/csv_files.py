"""A folder of CSV files read as physical lines ``(file_name, line_no, line)``.

Files are read as text; each line's number comes from its position inside its file block
plus the number of lines in the file's earlier blocks, so numbering never needs one task
to hold a whole file. Quoted fields spanning lines are not joined (one physical line is one
record).

Spark's file sources never read files whose names start with '_' or '.', even when named
explicitly; such files are listed and returned as skipped so the caller can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def list_csv_files(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """(readable paths, skipped names) of files directly in ``folder`` ending in '.csv',
    in name order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isFile())
    csv = [n for n in names if n.endswith(".csv")]
    skipped = [n for n in csv if n.startswith(("_", "."))]
    readable = [f"{folder.rstrip('/')}/{n}" for n in csv if n not in skipped]
    return readable, skipped


def folder_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Lines of every readable CSV file of ``folder`` and the names Spark cannot read."""
    paths, skipped = list_csv_files(spark, folder)
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no int, line string"), skipped
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "_block").orderBy("_id")
    raw = raw.withColumn("_pos", F.row_number().over(in_block))
    sizes = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    lines = raw.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_off") + F.col("_pos")).cast("int").alias("line_no"), "line"
    )
    return lines, skipped
