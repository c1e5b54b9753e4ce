"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its links lead to, from links ``a``, ``b``.

    Each pass hangs every node's larger neighbours, then its smaller ones,
    under the smallest; the passes needed grow with the logarithm of the
    graph's size.  Nodes without links don't appear.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .where("a != b").distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(hung.join(least, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                               .alias("e")).select("e.*").where("a != b").distinct())
        now = tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
