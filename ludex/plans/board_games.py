"""Jobs over the board-game click log (``game_moves``).

Each job reads ``<folder>/game_moves.parquet`` and builds on one replay
(``ludex.operators.replay.classify_clicks``), which shuffles the log once by game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.time import seconds_between, utc_date, utc_hour_bucket
from ludex.operators import patterns
from ludex.operators import replay as rp
from ludex.operators.episodes import legal_moves as expand_legal_moves
from ludex.operators.episodes import scoreboard as running_scoreboard, win_streaks
from ludex.operators.episodes import state_values_of_finished, transitions_of_finished
from ludex.operators.ordered import gap_sessions
from ludex.operators.perfect_play import graded_moves
from ludex.session import read_table, work_dir
from ludex.sources.fs import has_parquet

MOVE_COLUMNS = ["move_id", "game_id", "player_id", "seq", "cell", "first_mark", "ts", "received_at", "client"]
SESSION_GAP_MICROS = 30 * 60 * 1_000_000

#: A sketch of 2 to this many registers is within 2% and nearly exact for small counts.
SKETCH_BITS = 14


def moves_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_moves")


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return rp.classify_clicks(moves_of(spark, folder))


def replay_moves(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted move with ply, mark and the boards before and after."""
    return rp.replay_moves(moves_of(spark, folder))


def review_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted move graded against perfect play: the value of the position before and after it,
    the best cell, and whether the move was a mistake."""
    moves = _clicks(spark, folder).filter("accepted")
    columns = ["game_id", F.col("ply").cast("int").alias("ply"), "player_id", "mark", F.col("cell").cast("int").alias("cell")]
    graded = graded_moves(moves.select(*columns, "board_before", "board_after"))
    return graded.select("game_id", "ply", "player_id", "mark", "cell", "value_before", "value_after", "best_cell", "mistake")


def game_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, O-side result, final board and end time of every logged game."""
    return rp.game_outcomes(moves_of(spark, folder))


def ingest_move_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the click log as a clean event table partitioned by UTC day of ts.

    Redelivered copies are dropped; clicks with a null or off-board cell go to a quarantine
    table with a reason. Both tables take only events that they don't hold yet, so a rerun over
    the same input adds nothing; only the days of the input are read from them. Returns the
    clean table.
    """
    out = out_dir or work_dir(spark, "ingest_move_log")
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    events = moves_of(spark, folder).select(*MOVE_COLUMNS).dropDuplicates(["move_id"]).withColumn("day", utc_date(F.col("ts")))
    on_board = F.col("cell").between(0, 8)
    clean = events.filter(on_board)
    bad = events.filter(~F.coalesce(on_board, F.lit(False))).withColumn(
        "reason", F.when(F.col("cell").isNull(), "null_cell").otherwise("off_board")
    )
    days = None
    for df, path in ((clean, clean_path), (bad, quarantine_path)):
        if has_parquet(spark, path):
            days = days or [r.day for r in events.select("day").distinct().collect()]
            have = spark.read.schema(df.schema).parquet(path).where(F.col("day").isin(days)).select("day", "move_id")
            df = df.join(have, ["day", "move_id"], "left_anti")
        df.write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(clean.schema).parquet(clean_path).select(*MOVE_COLUMNS)


def move_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: raw rows, redeliveries and distinct clicks by replay verdict."""
    raw = moves_of(spark, folder).groupBy("client").agg(F.count(F.lit(1)).alias("n_rows"))
    verdicts = _clicks(spark, folder).groupBy("client").agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in rp.REASONS],
    )
    return raw.join(verdicts, "client").select(
        "client",
        "n_rows",
        "n_events",
        (F.col("n_rows") - F.col("n_events")).alias("redelivered"),
        *rp.REASONS,
    )


def arrival_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of ts: events, late arrivals past 1 minute, 1 hour and 1 day, worst delay."""
    events = moves_of(spark, folder).select("move_id", "ts", "received_at").dropDuplicates(["move_id"])
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    return (
        events.withColumn("delay", delay)
        .groupBy(utc_date(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("delay") > 60).alias("late_1m"),
            F.count_if(F.col("delay") > 3600).alias("late_1h"),
            F.count_if(F.col("delay") > 86400).alias("late_1d"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def player_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: games, finished, wins per side, draws, unfinished and accepted moves."""
    o = game_outcomes(spark, folder)
    return o.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("outcome") != "unfinished").alias("finished"),
        F.count_if(F.col("outcome") == "x_win").alias("x_wins"),
        F.count_if(F.col("outcome") == "o_win").alias("o_wins"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
        F.count_if(F.col("outcome") == "unfinished").alias("unfinished"),
        F.sum("n_accepted").cast("long").alias("accepted_moves"),
    )


def _openings(clicks: DataFrame, n: int) -> DataFrame:
    """Per game with at least n accepted moves: first_mark, the cells of plies 1..n and the
    O-side result (null when unfinished). One aggregate over the replay's partitioning."""
    early = rp.with_game_result(clicks).filter(F.col("accepted") & (F.col("ply") <= n))
    return (
        early.groupBy("game_id")
        .agg(
            F.min("first_mark").alias("first_mark"),
            F.max("result").alias("result"),
            F.max("game_winner").alias("game_winner"),
            *[F.max(F.when(F.col("ply") == p, F.col("cell"))).alias(f"c{p}") for p in range(1, n + 1)],
        )
        .filter(F.col(f"c{n}").isNotNull())
    )


def opening_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per (first_mark, cell of ply 1) over finished games: games, wins of each side, draws."""
    games = _openings(_clicks(spark, folder), 1).filter(F.col("result").isNotNull())
    first_won = F.col("game_winner") == F.col("first_mark")
    second_won = F.col("game_winner").isin("X", "O") & (F.col("game_winner") != F.col("first_mark"))
    return (
        games.groupBy("first_mark", F.col("c1").cast("int").alias("first_cell"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(first_won).alias("first_wins"),
            F.count_if(second_won).alias("second_wins"),
            F.count_if(F.col("game_winner") == "draw").alias("draws"),
        )
        .withColumn("first_win_rate", F.col("first_wins") / F.col("games"))
    )


def cell_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Per (ply, cell): accepted moves and their share of all accepted moves at that ply."""
    counts = replay_moves(spark, folder).groupBy("ply", "cell").agg(F.count(F.lit(1)).alias("n"))
    per_ply = Window.partitionBy("ply")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_ply))


def game_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Games per (outcome, accepted-move count)."""
    return game_outcomes(spark, folder).groupBy("outcome", "n_accepted").agg(F.count(F.lit(1)).alias("games"))


def game_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per game over its distinct clicks: first and last ts, duration, clicks and outcome."""
    o = rp.game_outcomes_from_clicks(_clicks(spark, folder))
    return o.select(
        "game_id",
        "started_at",
        "last_at",
        seconds_between(F.col("last_at"), F.col("started_at")).alias("duration_s"),
        "n_clicks",
        "outcome",
    )


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each player's clicks, split at gaps of more than 30 minutes of ts.

    Session boundaries are found per (player, hour) and stitched across hours, so a player
    with a large share of all clicks is spread over many tasks (``gap_sessions``).
    """
    events = moves_of(spark, folder).select("move_id", "player_id", "game_id", "ts").dropDuplicates(["move_id"])
    tagged = gap_sessions(events, "player_id", "ts", "move_id", utc_hour_bucket(F.col("ts")), SESSION_GAP_MICROS)
    return tagged.groupBy("player_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_clicks"),
        F.countDistinct("game_id").alias("n_games"),
    )


def top_openings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per first_mark, the k most frequent three-move openings with the mean O-side result."""
    openings = _openings(_clicks(spark, folder), 3).select(
        "first_mark", F.array("c1", "c2", "c3").cast("array<int>").alias("opening"), "result"
    )
    counted = openings.groupBy("first_mark", "opening").agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.col("result").cast("double")).alias("o_result_mean")
    )
    w = Window.partitionBy("first_mark").orderBy(F.desc("games"), F.asc("opening"))
    return (
        counted.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("first_mark", "rank", "opening", "games", "o_result_mean")
    )


def legal_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (board_before, side to move) of the log expanded to its legal moves."""
    positions = replay_moves(spark, folder).select(F.col("board_before").alias("board"), "mark").distinct()
    return expand_legal_moves(positions)


def scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Running X and O wins per player in the order that games ended."""
    return running_scoreboard(game_outcomes(spark, folder))


def player_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive won games per player and side."""
    return win_streaks(game_outcomes(spark, folder))


def _finished(spark: SparkSession, folder: str) -> DataFrame:
    return rp.finished_moves(_clicks(spark, folder))


def transitions(spark: SparkSession, folder: str, key: str = "after") -> DataFrame:
    """Learning steps (state, action, final reward, next state) of finished games."""
    return transitions_of_finished(_finished(spark, folder), key).drop("ended_at")


def state_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mean O-side result and visits of every board just after an O move of a finished game."""
    return state_values_of_finished(_finished(spark, folder))


def finished_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished game, its accepted cells in play order."""
    return (
        _finished(spark, folder)
        .groupBy("game_id")
        .agg(F.array_sort(F.collect_list(F.struct("ply", "cell"))).alias("_p"))
        .select("game_id", F.transform("_p", lambda s: s["cell"].cast("int")).alias("pattern"))
    )


def append_pattern_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Append the move sequence of each finished game to an append-only history table.

    A missing history is created by the first append. Returns the history after the append.
    """
    path = history or work_dir(spark, "pattern_history")
    finished_patterns(spark, folder).write.mode("append").parquet(path)
    return spark.read.schema("game_id bigint, pattern array<int>").parquet(path)


def predict_next_move(spark: SparkSession, folder: str, history: str | None = None, min_matches: int = patterns.MIN_MATCHES) -> DataFrame:
    """The likeliest next move at every open position of the log, from the stored move patterns."""
    stored = append_pattern_history(spark, folder, history)
    games = _clicks(spark, folder).groupBy("game_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("accepted"), F.struct("ply", "cell")))).alias("played"), F.max("ends_game").alias("over")
    )
    games = games.select(F.transform("played", lambda m: m["cell"]).alias("pattern"), "over")
    last_open = F.size("pattern") - F.col("over").cast("int")
    start = spark.createDataFrame([("",)], "moves string")
    positions = patterns.beginnings(games, most=last_open).union(start).distinct()
    return patterns.predict_next(positions, stored, min_matches)


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the players who first came in a week (of either game, Monday to Sunday, UTC), how many are active
    in each later week, up to the last week with any activity."""
    week = lambda ts: F.trunc(utc_date(F.col(ts)), "week").alias("week")
    word_games = read_table(spark, folder, "word_games")
    active = moves_of(spark, folder).select("player_id", week("ts")).union(word_games.select("player_id", week("started_at"))).distinct()
    came = active.withColumn("first_week", F.min("week").over(Window.partitionBy("player_id")))
    counts = came.groupBy("first_week", "week").agg(F.count("*").alias("active"))
    # One row for each pair of weeks from here on.
    last = F.max("week").over(Window.partitionBy())
    cohorts = counts.withColumn("last", last).where("week = first_week").select("first_week", F.col("active").alias("players"), F.explode(F.expr("sequence(first_week, last, interval 7 days)")).alias("week"))
    weeks = cohorts.join(counts, ["first_week", "week"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("long"))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    return weeks.select("first_week", later, "players", "active", (F.col("active") / F.col("players")).alias("share"))


def approx_daily_players(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct players per UTC day, from one sketch for each day."""
    players = F.hll_sketch_estimate(F.hll_sketch_agg("player_id", SKETCH_BITS)).cast("double")
    return moves_of(spark, folder).groupBy(utc_date(F.col("ts")).alias("day")).agg(players.alias("players_est"))


def approx_game_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of game duration per outcome, exact game counts."""
    d = game_durations(spark, folder)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], 10000)
    return (
        d.groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("n_games"), q.alias("_q"))
        .select("outcome", "n_games", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_frequent_states(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Boards reached by at least ``share`` of all accepted moves, with their counts.

    Counts come from a partial (map-side) aggregation, so every count is exact and the
    shuffle carries one row per distinct board and task; the threshold compares against
    the exact total.
    """
    plies = replay_moves(spark, folder)
    counts = plies.groupBy(F.col("board_after").alias("state")).agg(F.count(F.lit(1)).alias("est_count"))
    total = Window.partitionBy()
    return (
        counts.withColumn("_n", F.sum("est_count").over(total))
        .filter(F.col("est_count") >= F.lit(share) * F.col("_n"))
        .drop("_n")
    )


def move_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between consecutive accepted moves of a game, per (ply, mark): count, mean,
    approximate median and 90th percentile. Ply 1 has no previous move and is left out.

    Slow or instant replies at a ply point at bots and at confusing positions.
    """
    w = Window.partitionBy("game_id").orderBy("seq", "move_id")
    gaps = (
        _clicks(spark, folder)
        .filter(F.col("accepted"))
        .withColumn("gap_s", seconds_between(F.col("ts"), F.lag("ts").over(w)))
        .filter(F.col("gap_s").isNotNull())
    )
    q = F.percentile_approx("gap_s", [0.5, 0.9], 10000)
    return gaps.groupBy(F.col("ply").cast("int").alias("ply"), "mark").agg(
        F.count(F.lit(1)).alias("n"), F.avg("gap_s").alias("mean_s"), q.alias("_q")
    ).select("ply", "mark", "n", "mean_s", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"))


def opening_replies(spark: SparkSession, folder: str) -> DataFrame:
    """How each first move is answered: per (first_mark, first_cell, reply_cell) over games
    with at least two accepted moves, the games, and among finished ones the wins of the
    side that started, of the side that replied, and draws."""
    games = _openings(_clicks(spark, folder), 2)
    first_won = F.col("game_winner") == F.col("first_mark")
    second_won = F.col("game_winner").isin("X", "O") & (F.col("game_winner") != F.col("first_mark"))
    return games.groupBy(
        "first_mark", F.col("c1").cast("int").alias("first_cell"), F.col("c2").cast("int").alias("reply_cell")
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result").isNotNull()).alias("finished"),
        F.count_if(first_won).alias("first_wins"),
        F.count_if(second_won).alias("reply_wins"),
        F.count_if(F.col("game_winner") == "draw").alias("draws"),
    )
