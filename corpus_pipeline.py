"""Turns a folder of raw documents into token ids for training.

Each stage takes all documents that the stage before kept.  Between stages the
documents are written to the cluster's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from roadlens.llm.tables import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages that repeat earlier ones."""
    return line_dedup.remove_repeats(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, and whether decoding the ids gives the text again."""
    vocabulary = bpe.Vocabulary.read(bpe.vocabulary_path())
    coded = docs.select("doc_id", "text", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (bpe.decode(F.col("ids"), vocabulary) == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeats),
    ("near-duplicate join", one_of_each),
    ("benchmark decontamination", without_leaks),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
