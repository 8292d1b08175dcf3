"""Hourly activity of the click stream, exact and idempotent.

Each micro-batch drops redelivered events (within the watermark), appends the events the
store does not hold yet to an event table partitioned by UTC day, and recomputes the
hourly counts of just the days the batch touched from the stored events, writing them as
that batch's rows of an upsert log keyed by hour. Late clicks (up to the 3-day watermark) land in their
own day and trigger its recount; a replayed batch finds its events already stored and
rewrites the same counts. Day partitions keep the number of folders small while a batch
still rewrites only a few days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.time import MICROS_PER_HOUR, utc_date, utc_hour_bucket
from ludex.sources.fs import has_parquet
from ludex.streaming.sinks import UpsertLog, write_batch_once

LATE_DELAY = "3 days 1 hour"
HOUR_COLUMNS = ["window_start", "clicks", "games", "players", "rejected"]


def hourly_counts(events: DataFrame) -> DataFrame:
    rejected = ~F.coalesce(F.col("cell").between(0, 8), F.lit(False))
    return events.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("game_id").alias("games"),
        F.countDistinct("player_id").alias("players"),
        F.count_if(rejected).alias("rejected"),
    )


def _batch_writer(spark: SparkSession, events_dir: str, hours_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_micros(utc_hour_bucket(F.col("ts")) * F.lit(MICROS_PER_HOUR))
        fresh = batch.withColumn("hour", hour).withColumn("day", utc_date(F.col("ts")))
        fresh = fresh.dropDuplicates(["move_id"]).select("move_id", "game_id", "player_id", "cell", "ts", "hour", "day").persist()
        touched = F.col("day").isin([r.day for r in fresh.select("day").distinct().collect()])  # a list of days prunes partitions
        if has_parquet(spark, events_dir):
            stored = spark.read.parquet(events_dir).where(touched).select("day", "move_id")
            new = fresh.join(stored, ["day", "move_id"], "left_anti")
        else:
            new = fresh
        new.repartition("day", F.pmod(F.xxhash64("move_id"), F.lit(16))).write.mode("append").partitionBy("day").parquet(events_dir)
        counts = hourly_counts(spark.read.parquet(events_dir).where(touched))
        write_batch_once(counts, f"{hours_dir}/batch={batch_id}")
        fresh.unpersist()

    return write


def start_hourly_activity(spark: SparkSession, moves: DataFrame, events_dir: str, hours_dir: str, checkpoint: str):
    deduped = moves.select("move_id", "game_id", "player_id", "cell", "ts").withWatermark("ts", LATE_DELAY).dropDuplicatesWithinWatermark(["move_id"])
    return (
        deduped.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(spark, events_dir, hours_dir))
        .trigger(availableNow=True)
        .start()
    )


def read_hourly(spark: SparkSession, hours_dir: str) -> DataFrame:
    """The newest count of every hour."""
    current = UpsertLog(hours_dir, ["hour"]).current(spark)
    return current.select(F.col("hour").alias("window_start"), "clicks", "games", "players", "rejected")
