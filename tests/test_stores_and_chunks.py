"""Compaction of upsert logs, and Q-learning whose games all end at one time."""

import datetime
import random

from pyspark.sql import functions as F

from ludex.operators import qlearning


def test_learning_from_games_that_end_together(spark, monkeypatch):
    monkeypatch.setattr(qlearning, "GAMES_PER_CHUNK", 15)
    draw, now = random.Random(1), datetime.datetime(2026, 1, 5)
    steps, table = [], {}
    for game in range(100):
        moves = [("start", draw.randrange(3)), (f"second{draw.randrange(2)}", draw.randrange(3))]
        reward = draw.choice([-1, 0, 1])
        for ply, (state, action) in enumerate(moves, 1):
            following = moves[ply][0] if ply < 2 else None
            steps.append((game, ply, state, action, reward, following, now))
            best = max((q for (s, _), q in table.items() if s == following), default=0.0)
            old = table.get((state, action), 0.0)
            table[state, action] = old + 0.1 * (reward + 0.9 * best - old)
    rows = spark.createDataFrame(steps, "game_id long, ply int, state string, action int, reward int, next_state string, ended_at timestamp")
    chunks = qlearning._with_chunks(rows).where("state = 'start'").groupBy("chunk").agg(F.count("*").alias("n")).collect()
    assert len(chunks) > 3 and max(r.n for r in chunks) < 50
    got = {(r.state, r.action): r.q for r in qlearning.q_learning(rows).collect()}
    assert got.keys() == table.keys() and all(abs(got[k] - table[k]) < 1e-12 for k in table)
