"""Document quality from statistics of the text, scored by boosted trees."""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boosted_trees
from .boosted_trees import Forest
from .tables import read_table
from .words import chunks

MOST_LABELLED = 20_000      # labelled documents that a classifier is fitted on
KEPT_FROM = 0.3             # documents scored lower are rejected

# Kinds of bytes whose share of a text is a statistic.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~",
         b" \t", b"\n", bytes(range(128, 256))]
_KIND = np.stack([np.isin(np.arange(256), list(kind)) for kind in KINDS], 1).astype(float)


def statistics(text: bytes) -> list[float]:
    """Length, shares of kinds of bytes, and how words repeat and end."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND / size
    lines = text.split(b"\n")
    return [np.log1p(size), np.log1p(n), size / n, *shares,
            len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n,
            len(set(words)) / np.sqrt(n), len(set(lines)) / len(lines), n / len(lines),
            sum(map(bytes.isalnum, words)) / n, sum(map(bytes.isupper, words)) / n]


def _rows(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(text) for chunk in chunks(texts) for text in chunk])


def scored(text: Column, forest: Forest) -> Column:
    """Chance from 0 to 1 that a text is of good quality; null counts as the empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_rows(texts)) if len(texts) else [], pa.float64())

    return score(text)


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Forest:
    """Trees from the documents that ``labels`` marks with ``quality`` 0 or 1.

    Beyond ``most`` labels, those with the lowest hash of their id are taken.
    Labels without a document, without an id or without a mark don't count.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(text) for chunk in chunks(texts) for text in chunk],
                        pa.list_(pa.float64()))

    # At most ``most`` small rows, so texts needn't be shuffled to find theirs.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", measured(F.col("text")).alias("row")).toPandas()
             .sort_values(["doc_id", "quality"]))
    rows = np.array(found["row"].tolist()) if len(found) else np.zeros((0, 1))
    return boosted_trees.fit(rows, found["quality"].to_numpy(float))


def training_labels(labels: DataFrame) -> DataFrame:
    """The four fifths of the labels that are not held out, by a checksum of the id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = read_table(spark, folder, "documents")
    forest = fit(docs, training_labels(read_table(spark, folder, "labels")))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    return (docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), forest).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject, unchanged."""
    forest = fit(docs, training_labels(labels))
    return docs.where(scored(F.col("text"), forest) >= KEPT_FROM)
