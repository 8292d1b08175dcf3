"""Rows that occur twice, columns whose names the operators use themselves, and seeds of usual phrases."""

import random

import numpy as np
from pyspark.sql import functions as F

from ludex.llm import cover_tree, curriculum, decontaminate, line_dedup, near_duplicates

TEXT = "one two three four five six seven eight nine ten"


def test_repeated_rows_stay_once_or_alike(spark):
    rows = [(1, TEXT), (1, TEXT), (2, TEXT), (3, "another text of a few words"), (None, "no id here at all"), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one(table).collect()
    assert sorted(map(str, kept)) == sorted(map(str, table.distinct().where("doc_id is null or doc_id != 2").collect()))

    lines = spark.createDataFrame([(1, f"{TEXT}\nfirst\n\n{TEXT}")] * 2 + [(2, f"{TEXT}!\nsecond")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(lines).collect()) == [(1, f"{TEXT}\nfirst\n")] * 2 + [(2, "second")]


def test_the_mix_keeps_columns_with_its_own_names(spark):
    names = ("_order", "_slot", "_at", "schedule", "target", "size", "_sum", "_middle")
    table = spark.createDataFrame([(i, TEXT, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    table = table.select("*", *((F.col("doc_id") * 3 + k).alias(c) for k, c in enumerate(names)))
    mixed = curriculum.mix(table, ((1, 1), (2, 1)))
    rows = mixed.collect()
    assert mixed.columns == table.columns and len(rows) == 60
    assert all(r[c] == r.doc_id * 3 + k for r in rows for k, c in enumerate(names))
    planned = curriculum.plan(table, ((1, 1), (2, 1))).collect()
    assert all(r._order == r.doc_id * 3 and r["size"] == 10 for r in planned)


def test_usual_phrases_are_lengthened_until_they_are_rare(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "FEW", 20)
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(10**6)}"
    phrase = ["as", "well", "as"]
    item = [word() for _ in range(9)] + phrase + [word() for _ in range(9)]
    copied = [word() for _ in range(15)]
    texts = [[word() for _ in range(10)] + phrase + [word() for _ in range(10)] for _ in range(300)]
    texts[5][2:2] = item
    texts[6][4:4] = [x if i % 5 else "other" for i, x in enumerate(item)]
    for i in range(100, 200):
        texts[i][3:3] = copied
    texts += [["yes"], ["yes", "no"], ["no", "yes"]]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    words, offsets = decontaminate.word_hashes(table.limit(0).toArrow()["text"].combine_chunks())
    assert len(decontaminate._common_runs(table, words, offsets)) == 0

    items = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(copied)), (2, "Yes, no.")], "item_id long, text string")
    words, offsets = decontaminate.word_hashes(items.orderBy("item_id").toArrow()["text"].combine_chunks())
    common = decontaminate._common_runs(table, words, offsets)
    runs = {n: decontaminate._runs(words, offsets, n) for n in range(3, 7)}
    assert len(common) == 1 + sum(int((text == 1).sum()) for _, text, _ in runs.values())
    seeds, of, place = decontaminate._seeds(words, offsets, common)
    assert np.isin(seeds[of == 0], common).sum() == 0 and np.isin(seeds[of == 1], runs[3][0]).all() and (of == 1).sum() == 13
    assert seeds[(of == 0) & (place == 9)] == runs[4][0][(runs[4][1] == 0) & (runs[4][2] == 9)]

    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, items).collect()}
    assert found == {(5, 0), (6, 0), (301, 2)} | {(i, 1) for i in range(100, 200)}


def test_queries_and_items_in_blocks(spark, monkeypatch):
    points = np.random.default_rng(2).integers(-9, 9, (60, 4)).astype(float).tolist()
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    whole = sorted(cover_tree.top_k(table, F.col("vec_id") % 2 == 0).collect())
    monkeypatch.setattr(cover_tree, "BLOCK_QUERIES", 8)
    assert sorted(cover_tree.top_k(table, F.col("vec_id") % 2 == 0).collect()) == whole and len(whole) == 150

    items = spark.createDataFrame([(i, f"{i} {TEXT}") for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"3 {TEXT}")], "doc_id long, text string")
    whole = sorted(decontaminate.find_leaks(docs, items).collect())
    monkeypatch.setattr(decontaminate, "MAX_ITEM_BYTES", 100)
    assert sorted(decontaminate.find_leaks(docs, items).collect()) == whole and len(whole) == 6
