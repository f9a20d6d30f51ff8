"""From raw documents to token ids: drop poor texts, drop near copies, mix the sources, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm import byte_pairs, mixing, simhash, weak_labels
from arrears.llm.common import read_table, unused, word_count
from arrears.session import run_path


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier doesn't reject."""
    # The documents' own columns are kept apart from those that a stage adds.
    return weak_labels.classify(docs.select("text", F.struct("*").alias("row"))).filter("keep").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id.

    One without an id is kept only if its whole group has none.  Of rows that
    repeat an id in a group, one is kept.
    """
    key, copy = unused(docs, "_key"), unused(docs, "_copy")
    no_id = F.col("doc_id").isNull()
    row = F.struct(no_id.alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn(key, row)
    groups = simhash.near_duplicates(keyed, key)
    first = groups.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    # Rows with equal keys are copies of each other.
    copies = Window.partitionBy(key).orderBy(*[c for c in docs.columns if c != "text"])
    kept = keyed.join(first, key, "left_semi").withColumn(copy, F.row_number().over(copies))
    return kept.filter(F.col(copy) == 1).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    mixed = mixing.mix(rows, word_count(F.col("row.text")), mixing.cyclic_weights(docs))
    return mixing.repeated(mixed).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, in place of its text."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encode_documents(docs, ranks_file).drop("text")


STAGES = [
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = run_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
