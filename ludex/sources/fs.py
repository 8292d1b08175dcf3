"""File-system checks through the session's Hadoop configuration (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def has_parquet(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a written Parquet table (its commit marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, in order; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []
