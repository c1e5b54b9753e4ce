"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes.  A byte costs
the bits its longest known context gives it; a byte new to that context first
pays for an escape to the next shorter one.  Statistics are frozen after
training, and the language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .words import LOWER, chunks

ORDER = 3                   # bytes of context before each byte
LEAST_SHARE = 5e-6          # a tree keeps strings at least this frequent in its language
UNKNOWN = "und"


def strings(text: bytes) -> np.ndarray:
    """Each byte with the three before it, lower-cased, as 32-bit numbers; spaces stand before the text."""
    data = LOWER[np.frombuffer(b"   " + text, np.uint8)].astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def _spread(keys: np.ndarray, langs: np.ndarray, counts: np.ndarray, n: int) -> tuple:
    """Sorted distinct keys and a matrix of their counts in each language."""
    distinct, place = np.unique(keys, return_inverse=True)
    table = np.zeros((len(distinct), n))
    np.add.at(table, (place, langs), counts)
    return distinct, table


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted keys among the sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTrees:
    """Code lengths of all languages' trees side by side, one set of arrays per order."""

    langs: list[str]
    keys: list[np.ndarray]          # by order: context and byte, sorted
    bits: list[np.ndarray]          # their code lengths, a column per language
    contexts: list[np.ndarray]      # by order: the contexts alone, sorted
    escapes: list[np.ndarray]       # the bits of leaving a context; 0 where a language lacks it

    @classmethod
    def build(cls, counts: pd.DataFrame) -> "ContextTrees":
        """From ``lang``, ``string`` (context and byte) and ``n``."""
        langs = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int)
        strings_, n = counts["string"].to_numpy(np.int64), counts["n"].to_numpy(float)
        made = cls(langs, [], [], [], [])
        for order in range(ORDER + 1):
            keys, table = _spread(strings_ & (1 << 8 * (order + 1)) - 1, column, n, len(langs))
            contexts, place = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, place, table)
            np.add.at(kinds, place, table > 0)
            whole = np.maximum(total + kinds, 1)
            escape = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / whole), 0)
            shorter = made.code_lengths(keys & (1 << 8 * order) - 1, order - 1)
            own = -np.log2(np.maximum(table, 1) / whole[place])
            made.keys.append(keys)
            made.bits.append(np.where(table > 0, own, escape[place] + shorter))
            made.contexts.append(contexts)
            made.escapes.append(escape)
        return made

    def code_lengths(self, wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each wanted string's last byte after its context, a column per language."""
        if order < 0:
            return np.full((len(wanted), len(self.langs)), 8.0)
        at, there = _found(self.keys[order], wanted)
        bits = self.bits[order][at]
        if not there.all():
            missing = wanted[~there]
            at, known = _found(self.contexts[order], missing >> 8)
            bits[~there] = (np.where(known[:, None], self.escapes[order][at], 0)
                            + self.code_lengths(missing & (1 << 8 * order) - 1, order - 1))
        return bits

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code, and its share of all languages' probability."""
        wanted, n = np.unique(strings(text), return_counts=True)
        bits = n @ self.code_lengths(wanted.astype(np.int64))
        best = int(np.argmin(bits))
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            for chunk in chunks(batch.column(1).filter(pa.array(langs == lang))):
                found, n = np.unique(strings(b"   ".join(chunk)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                     pa.array(n)], ["lang", "string", "n"])


def fit(labelled: DataFrame) -> ContextTrees:
    """Trees from all rows of ``text`` with a ``lang``.

    A string enters its language's tree with a share of at least LEAST_SHARE
    of that language's bytes, so a tree has at most 1 / LEAST_SHARE strings.
    """
    counts = (labelled.where("lang is not null and text != ''").select("lang", "text")
              .mapInArrow(_count, "lang string, string long, n long")
              .groupBy("lang", "string").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return ContextTrees.build(counts.join(totals, "lang")
                              .where(F.col("n") >= F.col("total") * LEAST_SHARE)
                              .select("lang", "string", "n").toPandas())


def predicted(text: Column, trees: ContextTrees) -> Column:
    """``lang`` and ``score`` (0 to 1) of a text column.

    A null text, a text without a letter, and any text when no language was
    learned are ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [trees.predict(text) for chunk in chunks(texts) for text in chunk]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not trees.langs:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang",
        (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1).alias("held_out"))
    trees = fit(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", predicted(F.col("text"), trees).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
