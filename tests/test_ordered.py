import datetime
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ludex.functions.time import utc_hour_bucket
from ludex.operators.ordered import gap_sessions, running_sums


def _events(spark):
    """Made-up clicks: player 1 holds half of all rows; gaps straddle the 30-minute limit,
    including an exact 30-minute gap, equal timestamps and hour boundaries."""
    rnd = random.Random(7)
    base = datetime.datetime(2026, 1, 5)
    rows, mid = [], 0
    for player, n in ((1, 3000), (2, 1500), (3, 1500)):
        t = base
        for _ in range(n):
            step = rnd.choice([0, 1, 59, 600, 1799, 1800, 1801, 3600, 7200])
            t = t + datetime.timedelta(seconds=step, microseconds=rnd.choice([0, 0, 1]))
            mid += 1
            rows.append((mid, player, mid % 97, t, rnd.choice([0, 1])))
    return spark.createDataFrame(rows, "move_id bigint, player_id bigint, game_id bigint, ts timestamp, x bigint")


def test_running_sums_equal_plain_window(spark):
    df = _events(spark)
    plain = {
        r.move_id: r.s
        for r in df.withColumn("s", F.sum("x").over(Window.partitionBy("player_id").orderBy("ts", "move_id").rowsBetween(Window.unboundedPreceding, 0))).collect()
    }
    for parts in (1, 7):
        split = df.repartition(parts).withColumn("_h", utc_hour_bucket(F.col("ts")))
        got = {r.move_id: r.x_running for r in running_sums(split, "player_id", "_h", ["ts", "move_id"], ["x"]).collect()}
        assert got == plain


def test_gap_sessions_equal_plain_window(spark):
    df = _events(spark)
    w = Window.partitionBy("player_id").orderBy("ts", "move_id")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    start = F.when(F.lag("ts").over(w).isNull() | (gap > 1800 * 1_000_000), F.col("ts"))
    plain = df.withColumn("_s", start).withColumn("session_start", F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = {r.move_id: r.session_start for r in plain.collect()}
    for parts in (1, 5):
        got = gap_sessions(df.repartition(parts), "player_id", "ts", "move_id", utc_hour_bucket(F.col("ts")), 1800 * 1_000_000)
        assert {r.move_id: r.session_start for r in got.collect()} == want
