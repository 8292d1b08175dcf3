"""Text-preparation jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Every job takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (
    backoff_lm,
    cover_tree,
    curriculum,
    decontaminate,
    language,
    line_dedup,
    near_duplicates,
    passages,
    quality,
    secret_scan,
    token_files,
)
from ludex.session import checkpoint_dir, read_table, work_dir

#: Weights over the training run, in turn for the sources in code-point order; their means are 3, 1 and 2.
SCHEDULES = ((4, 3, 2), (1, 1, 1), (1, 2, 3))
TOKENIZER = "word_bpe_49k.json"


def held_out() -> Column:
    """Whether a document is kept from training: a fixed quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar documents for every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's text is, by a trigram model of all documents."""
    return backoff_lm.score(read_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and return each one's place, length and checksum in them."""
    path = work_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write(read_table(spark, folder, "documents").select("doc_id", "text"), path, tokenizer)
    return token_files.checksums(token_files.read(spark, path, ("doc_id", "start", "n_tokens", "ids")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document are new to the corpus, equal and nearly equal lines taken as one."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that copy a benchmark item, also with edits."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document, in the order of first use (unused ones first)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    plan = curriculum.plan(docs, SCHEDULES).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), F.get("positions", F.lit(0)).alias("position")
    )
    return plan.orderBy("position", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return cover_tree.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secret_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.col("known_sha256").alias("base_sha256"), "spans", "n_entropy")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labelled documents that aren't held out."""
    checkpoint_dir(spark)
    measured = quality.with_statistics(read_table(spark, folder, "documents").select("doc_id", "text")).withColumn("held_out", held_out()).checkpoint()
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = quality.score(measured, model).withColumnRenamed("quality_score", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that have one and aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, and a checksum of the rest."""
    kept = passages.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
