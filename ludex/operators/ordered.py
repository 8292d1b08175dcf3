"""Ordered computations per key that stay balanced when one key holds much of the data.

A window partitioned by a hot key (a bot player, a popular state) puts all of its rows in
one task. Both helpers here split each key's ordered rows into buckets that are monotone
with the order (for example the hour of a timestamp), run the window per (key, bucket), and
stitch buckets together through a per-(key, bucket) summary. The summary holds one row per
bucket, so the only key-wide window runs over a table that is smaller by the bucket size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """Add ``<value>_running``: the sum of ``value`` over rows of the same key up to and
    including this one in ``order``. ``bucket`` must not decrease along ``order``."""
    upto = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select("*", *[F.sum(v).over(upto).alias(f"_in_{v}") for v in values])
    totals = df.groupBy(key, bucket).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    prior = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, bucket, *[F.coalesce(F.sum(f"_tot_{v}").over(prior), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    out = local.join(offsets, [key, bucket])
    for v in values:
        out = out.withColumn(f"{v}_running", F.col(f"_in_{v}") + F.col(f"_off_{v}"))
    return out.drop(*[f"_in_{v}" for v in values], *[f"_off_{v}" for v in values])


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    bucket: Column,
    gap_micros: int,
) -> DataFrame:
    """Assign each row a ``session_start``: a new session begins at a key's first row and at
    every row more than ``gap_micros`` after the previous row of the key (ordered by ts, tie).

    Rows must be distinct. ``bucket`` is a monotone function of ``ts`` used to split keys.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket).withColumn("_us", F.unix_micros(F.col(ts)))
    w = Window.partitionBy(key, b).orderBy("_us", tie)
    rows = rows.withColumn("_prev", F.lag("_us").over(w))
    # Last timestamp of the key before each bucket, for the bucket's first row.
    span = rows.groupBy(key, b).agg(F.max("_us").alias("_last"))
    before = Window.partitionBy(key).orderBy(b)
    span = span.withColumn("_prev_bucket_last", F.lag("_last").over(before)).drop("_last")
    rows = rows.join(span, [key, b])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    rows = rows.withColumn("_start", prev.isNull() | ((F.col("_us") - prev) > F.lit(gap_micros)))
    start_us = F.when(F.col("_start"), F.col("_us"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_start", F.max(start_us).over(upto))
    # Latest session start of the key in earlier buckets, for rows before the bucket's first start.
    starts = rows.groupBy(key, b).agg(F.max(start_us).alias("_bucket_start"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.max("_bucket_start").over(earlier)).drop("_bucket_start")
    rows = rows.join(starts, [key, b])
    session = F.coalesce(F.col("_in_start"), F.col("_carry"))
    return rows.withColumn("session_start", F.timestamp_micros(session)).drop(
        b, "_us", "_prev", "_prev_bucket_last", "_start", "_in_start", "_carry"
    )
