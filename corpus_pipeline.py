"""A training corpus from raw documents, in stages that each work on what the one before has kept.

``run`` applies ``STAGES`` to the table ``documents``. All stages but the last return the columns
of ``documents``; the last returns the token ids that it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import curriculum, decontaminate, language, near_duplicates, token_files
from ludex.llm.queries import SCHEDULES, TOKENIZER
from ludex.session import read_table, work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and letters in no order."""
    return language.keep_known(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in training order."""
    return curriculum.mix(docs, SCHEDULES)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token-id files in training order and read them back.

    The order is that of the files which the mix has written; ``start`` tells each document's place.
    """
    path = work_dir(spark, "corpus-tokens")
    placed = docs.select("*", F.col("_metadata.file_name").alias("mix_file"), F.col("_metadata.row_index").alias("mix_row"))
    token_files.write(placed, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=("mix_file", "mix_row"))
    return token_files.read(spark, path, ("doc_id", "lang", "source", "start", "n_tokens", "ids"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
