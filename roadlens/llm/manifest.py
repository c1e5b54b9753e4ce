"""Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Each tree (for example the documents of one source) hashes its leaves in order,
three at a time, level by level.  A node is labelled with the interval of leaf
ranks that it covers, so an ancestor is a node whose interval contains another's,
and the siblings of a node are what its parent's interval holds besides its own.

Six levels are worked out together: the up to 729 nodes under one ancestor form
a block, so that a tree of n leaves takes log(n) / log(729) passes, and a tree
with most of the rows is spread over many blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .tables import stored

FAN_OUT = 3
LEVELS = 6                  # levels between a block's nodes and their common ancestor
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as UTF-8 byte count, colon and value; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts]), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Adds ``lo``, the rank from 0 within ``tree`` by ``place`` and digest, and ``leaves``, the tree's size.

    Rows are sorted by ranges, so that no task needs a whole tree.
    """
    order = ["tree", "place", "digest", "_row"]
    dealt = stored(leaves.withColumn("_row", F.monotonically_increasing_id())
                   .repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                   .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    parts = dealt.groupBy("tree", "_part").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    offsets = parts.select("tree", "_part", (before - F.col("first")).alias("_shift"), F.sum("n").over(tree).alias("leaves"))
    return (dealt.join(offsets, ["tree", "_part"]).withColumn("lo", F.col("_at") + F.col("_shift"))
            .drop("_part", "_at", "_shift"))


def _levels_left(level: int) -> Column:
    """How many of a block's levels its tree has: the level with a single node is the last."""
    return sum(((F.col("leaves") > FAN_OUT ** (level + k)).cast("int") for k in range(LEVELS)), F.lit(0))


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of a level, grouped under the ancestors LEVELS above them."""
    own = [c for c in nodes.columns if c not in ("tree", "lo", "hi", "leaves")]
    return (nodes.groupBy("tree", F.expr(f"lo div {FAN_OUT ** (level + LEVELS)}").alias("bucket"))
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.first("leaves").alias("leaves"),
                 F.sort_array(F.collect_list(F.struct("lo", "hi", *own))).alias("members"))
            .withColumn("levels", _levels_left(level)))


def _merged(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level."""
    found = [digests]
    for _ in range(levels):
        digests = [hashlib.sha256("".join(digests[i:i + FAN_OUT]).encode()).hexdigest()
                   for i in range(0, len(digests), FAN_OUT)]
        found.append(digests)
    return found


@F.arrow_udf(StringType())
def _top(digests: pa.Array, levels: pa.Array) -> pa.Array:
    """The digest of a block's common ancestor."""
    return pa.array([_merged(d.as_py(), n.as_py())[-1][0] for d, n in zip(digests, levels)], pa.string())


def _siblings(lo: np.ndarray, hi: np.ndarray, digests: list[str]) -> tuple[list[str], list[str], np.ndarray]:
    """What each node's parent covers before and after the node itself, and where parents begin."""
    first = np.arange(0, len(lo), FAN_OUT)
    parent = np.arange(len(lo)) // FAN_OUT
    last = np.minimum(first + FAN_OUT, len(lo)) - 1
    begin = np.searchsorted(lo, lo[first][parent])
    end = np.searchsorted(hi, hi[last][parent]) + 1
    return (["".join(digests[b:i]) for i, b in enumerate(begin)],
            ["".join(digests[i + 1:e]) for i, e in enumerate(end)], first)


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's members, each with its siblings from its own level to the root."""
    for batch in batches:
        for row in range(batch.num_rows):
            members, above = (batch.column(k)[row].values for k in ("members", "above"))
            lo, hi = (members.field(k).to_numpy() for k in ("lo", "hi"))
            node, lefts, rights, steps = np.arange(len(members)), [], [], []
            for digests in _merged(members.field("digest").to_pylist(), batch.column("levels")[row].as_py())[:-1]:
                steps.append(len(lefts) + node)
                left, right, first = _siblings(lo, hi, digests)
                lefts, rights, node = lefts + left, rights + right, node // FAN_OUT
                lo, hi = lo[first], hi[np.minimum(first + FAN_OUT, len(hi)) - 1]
            steps += [np.full(len(members), len(lefts) + k) for k in range(len(above))]
            pairs = [pa.concat_arrays([pa.array(own, pa.string()), above.field(k)])
                     for k, own in (("left", lefts), ("right", rights))]
            order = pa.array(np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64))
            paths = pa.ListArray.from_arrays(
                pa.array(np.arange(len(members) + 1) * len(steps), pa.int32()),
                pa.StructArray.from_arrays([p.take(order) for p in pairs], ["left", "right"]))
            tree = pa.array([batch.column("tree")[row].as_py()] * len(members), pa.string())
            yield pa.RecordBatch.from_arrays([tree, members, paths], ["tree", "node", "path"])


class Forest:
    """Hash trees over rows with ``tree``, ``lo`` and ``leaves`` (from :func:`ranked`), ``digest``, and any others."""

    def __init__(self, leaves: DataFrame):
        most = leaves.agg(F.max("leaves")).first()[0] or 0
        nodes, self.blocks = leaves.withColumn("hi", F.col("lo") + 1), []
        while not self.blocks or most > FAN_OUT ** (LEVELS * len(self.blocks)):
            self.blocks.append(_blocks(nodes, LEVELS * len(self.blocks)))
            nodes = stored(self.blocks[-1].select("tree", "lo", "hi", "leaves",
                                                  _top("members.digest", "levels").alias("digest")))
        self.roots = nodes

    def paths(self, above: DataFrame) -> DataFrame:
        """The leaves with ``path``: their siblings on every level, from their own up.

        ``above`` has the ``path`` from each root on, with ``tree``, ``lo`` and ``hi``.
        """
        for k in reversed(range(len(self.blocks))):
            # A block's ancestor lies in the block's bucket of its level and covers its interval.
            higher = above.select(F.col("tree").alias("_tree"), F.expr(f"lo div {FAN_OUT ** (LEVELS * (k + 1))}").alias("_bucket"),
                                  F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("path").alias("above"))
            blocks, node = self.blocks[k], self.blocks[k].schema["members"].dataType.elementType
            found = (blocks.join(higher, (F.col("tree") == F.col("_tree")) & (F.col("bucket") == F.col("_bucket"))
                                 & (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi")))
                     .select("tree", "members", "levels", "above")
                     .mapInArrow(_with_paths, f"tree string, node {node.simpleString()}, path {PATH}"))
            above = found.select("tree", "node.*", "path")
        return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot`` (its tree's root), ``root`` (of all trees) and ``path`` to each leaf.

    ``leaves`` has ``tree`` (string, may be null), ``place`` (its order in the
    tree, nulls first; equal places go by digest) and ``digest``; other columns
    are kept.  The roots of the trees, null first and then by the bytes of
    their names, are the leaves of the tree that gives ``root``.  ``path``
    holds the siblings left and right of the leaf and of each ancestor.
    """
    # One letter before each name keeps the order and makes a name of null.
    named = stored(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))))
    forest = Forest(stored(ranked(named)))
    tops = Forest(stored(ranked(forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest",
                                                    F.col("hi").alias("end")))))
    alone = tops.roots.select("tree", "lo", "hi", F.expr(f"cast(array() as {PATH})").alias("path"))
    roots = stored(tops.paths(alone).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("lo"),
                                            F.col("end").alias("hi"), "path", F.col("digest").alias("subroot")))
    whole = tops.roots.select(F.col("digest").alias("root"))
    return (forest.paths(roots).join(roots.select("tree", "subroot"), "tree").join(F.broadcast(whole))
            .withColumn("tree", F.when(F.col("tree") != "-", F.expr("substring(tree, 2)"))).drop("lo", "hi"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``path``."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
