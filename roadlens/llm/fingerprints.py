"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs.  For every
sample, each word draws two gamma-distributed numbers and one uniform number
from its own hash, and the word with the smallest resulting value is the
sample.  Two texts draw the same sample with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of
the larger ones.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import stored

SAMPLES = 32
TABLE_SIZE = 1 << 14    # gamma-distributed numbers to draw from


def _gamma_table(spark: SparkSession) -> DataFrame:
    """One row with TABLE_SIZE equally likely values of a gamma distribution of shape 2, and their logarithms.

    Looking numbers up costs a tenth of working out their logarithms for every
    word and sample.  Each value solves ``(1 + x) exp(-x) = 1 - share`` by
    Newton's method.
    """
    return spark.range(1).select(F.expr(f"""
        transform(sequence(0, {TABLE_SIZE - 1}), i -> aggregate(sequence(1, 8),
            sqrt((2 * i + 1D) / {TABLE_SIZE}) - ln(1 - (i + 0.5D) / {TABLE_SIZE}), (x, step) ->
            x + (ln(1 + x) - x - ln(1 - (i + 0.5D) / {TABLE_SIZE})) * (1 + x) / x))""").alias("gamma")
    ).select("gamma", F.transform("gamma", lambda x: F.log(x)).alias("log_gamma"))


def _sample(k: int) -> Column:
    """A word's value for sample ``k`` in the upper half of a long, and its mark in the lower half."""
    drawn = F.xxhash64("term", F.lit(k))
    index = F.lit(TABLE_SIZE - 1)
    scale = F.get("gamma", drawn.bitwiseAND(index).cast("int"))
    value = F.get("log_gamma", F.shiftrightunsigned(drawn, 16).bitwiseAND(index).cast("int"))
    shift = F.shiftrightunsigned(drawn, 32) / float(1 << 32)
    step = F.floor(F.col("log_weight") / scale + shift)
    rank = ((value - scale * (step - shift + 1) + 100) * float(1 << 23)).cast("long")
    mark = drawn.bitwiseXOR(step * 0x9E3779B1).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(rank, 32).bitwiseOR(mark)


def fingerprints(texts: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``samples``, an ``array<int>`` of SAMPLES marks, for each text.

    ``key`` must tell the rows apart; rows that share it count as one text.
    Words are what white space separates; a text that begins or ends with white
    space, or is null or empty, also has the empty word.  A table that is already
    partitioned by the first column of ``key`` isn't shuffled again.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    terms = (texts.select(*key, F.explode(words).alias("word"))
             .groupBy(*key, F.xxhash64("word").alias("term"))
             .agg(F.log(F.count("*")).alias("log_weight")))
    # Stored, or the plan would hold the table's numbers, and the driver every version of the plan.
    table = stored(_gamma_table(texts.sparkSession))
    # Named once: as a part of every sample, the table's query would be planned again for each.
    terms = terms.select("*", *(table.select(name).scalar().alias(name) for name in ("gamma", "log_gamma")))
    least = [F.min(_sample(k)).alias(f"s{k}") for k in range(SAMPLES)]
    marks = [(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) - (1 << 31)).cast("int")
             for k in range(SAMPLES)]
    return terms.groupBy(*key).agg(*least).select(*key, F.array(*marks).alias("samples"))


def as_text(samples: Column) -> Column:
    """Samples as a string of hexadecimal digits, eight for each."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s.cast("long") + (1 << 31)), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity, 0 to 1: the share of equal samples."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) / float(SAMPLES)
