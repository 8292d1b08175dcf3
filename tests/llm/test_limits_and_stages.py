"""Hard inputs of the text operators, and the whole corpus pipeline, on made-up rows."""

import hashlib
import os
import random
import re
import string
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludex.llm import cover_tree, language, secret_scan, token_files


def test_secret_scan_ends_soon_on_hard_texts():
    # Made-up texts; none holds a real key.
    draw = random.Random(7)
    sums = "\n".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000))
    keys = " ".join("".join(draw.choice(string.ascii_letters + string.digits) for _ in range(24)) for _ in range(20_000))
    for text, least in (("A" * 30 + "b1" * 9, 0), ("-" * 60 + "1a2b", 0), ("A1b2" * 200_000, 0), (sums, 20_000), (keys, 1_000)):
        begun = time.process_time()
        assert len(secret_scan.find(text)) >= least
        assert time.process_time() - begun < 4


def test_known_forms_equal_plain_expressions():
    # Random strings in the forms of credentials, made up for this test.
    draw = random.Random(8)
    parts = ["password", "API_KEY", "apikey", "Secret", "token", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIA0123ABCD4567XY", "0f1e", "deadbeef", "x.y-z", "\n", "é"]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(40))
        assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        found = [s for s in secret_scan.find(text) if s[0] != "entropy"]
        assert found == sorted(want, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_short_keys_are_measured_too():
    assert secret_scan.find("see q7Tz2LmXv9Rk there") == [("entropy", 4, 16)]  # made up for this test
    assert secret_scan.find("see 2024-01-02-03 and counterrevolution") == []


def test_words_that_hold_the_mark_keep_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    for texts in (["plain words", "", "\x01 a\x01b c"], ["more\x01", "plain words here"]):
        starts, ids = encoder.encode(pa.array(texts))
        for k, text in enumerate(texts):
            assert ids[starts[k] : starts[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_top_k_with_large_negative_scores(spark):
    draw = np.random.default_rng(9)
    vectors = [((-1) ** i * 4000.0 + draw.integers(-3, 4, 8)).tolist() for i in range(0, 300)]
    vectors = vectors[:1] + [v for i, v in enumerate(vectors) if i % 2][:149]  # the query against opposite vectors
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    best = sorted((-int(whole[0] @ whole[i]), i) for i in range(1, len(vectors)))[:5]
    found = cover_tree.top_k(table, F.col("vec_id") == 0).collect()
    assert {tuple(r) for r in found} == {(0, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """Documents of the small tables, letters in no order, and texts without letters."""
    path, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(10)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    noise = [(10_000 + i, "".join(draw.choice("qwxzkjvbpymfgh aeiou") for _ in range(300)), "en", "noise", 300) for i in range(5)]
    noise += [(10_010, None, "en", "noise", 0), (10_011, "12 34", None, None, None)]
    docs.union(spark.createDataFrame(noise, docs.schema)).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_language_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    lettered = docs.where(F.rlike("text", F.lit(r"\p{L}")))
    kept = language.keep_known(docs)
    assert kept.columns == docs.columns
    gone = {r.doc_id for r in lettered.select("doc_id").subtract(kept.select("doc_id")).collect()}
    assert gone == set(range(10_000, 10_005))
    assert language.keep_known(docs.withColumn("lang", F.lit(None).cast("string"))).count() == lettered.count()
    assert language.keep_known(docs.limit(0)).count() == 0


def test_pipeline_keeps_the_training_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, mixed = docs.columns, None
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        path = f"{folder}/{name}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        if name == "source mix":
            mixed = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and docs.count() > 0
    tokens = docs.orderBy("start").collect()
    assert [r.doc_id for r in tokens] == mixed != sorted(mixed)
    assert all(b.start == a.start + a.n_tokens for a, b in zip(tokens, tokens[1:]))
