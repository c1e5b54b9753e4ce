"""Hard negatives for contrastive training: rows nearly as close to an anchor as its positives.

Anchors, a stated share of the rows, are searched against all rows in blocks.
A task takes one block of anchors and the rows of one slice by falling length.
Rows of similar length form a bucket, which keeps a sorted list of each
coordinate.  For the few coordinates on which an anchor is largest, the score
still to be beaten gives a range of values that a better row can have; only
rows within all those ranges are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

BLOCK_ANCHORS = 4096        # anchors that a task searches for at one time
SLICES = 16                 # tasks that share the rows for one block of anchors
BUCKET_ROWS = 2048          # rows of similar length that are pruned and scored together
FOCUS = 3                   # coordinates that prune for an anchor
NONE = np.iinfo(np.int64).min
EVERY = np.iinfo(np.int64).max


def whole_numbers(vector: str, scale: int):
    """``vector`` times ``scale``, each component rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``v`` (whole numbers) and ``size`` (squared length), one row per id.

    Rows without id or label, and vectors that are null or have a null or
    non-finite component, are left out, as are those whose squared length
    needs more than 55 bits.  Of rows with the same id the one with the
    smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select("vec_id", "label", whole_numbers("embedding", scale).alias("v"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
            .withColumn("size", F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
            .where(F.col("size") < 2.0**55))


class Bucket:
    """Rows of similar length with sorted lists of their coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(float)**2).sum(1))
        self.longest = lengths.max()
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows in order of a coordinate, and its values in that order."""
        if coordinate not in self.lists:
            order = np.argsort(self.units[:, coordinate])
            self.lists[coordinate] = order, self.units[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, unit: np.ndarray, least: float) -> np.ndarray | None:
        """Rows whose cosine with ``unit`` can reach ``least``; None for all of them.

        A row at the angle a from the anchor lies within a of the anchor's own
        angle to each axis.
        """
        if least <= 0:
            return None
        angle = np.arccos(min(least, 1.0)) + 1e-6
        ranges = []
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            own = np.arccos(np.clip(unit[f], -1, 1))
            order, values = self.sorted_list(f)
            ends = np.searchsorted(values, [np.cos(min(own + angle, np.pi)) - 1e-9, np.cos(max(own - angle, 0)) + 1e-9])
            ranges.append(order[ends[0]:ends[1]])
        if not ranges or min(map(len, ranges)) > len(self.ids) // 2:
            return None     # scoring all at once is cheaper
        return np.flatnonzero(np.bincount(np.concatenate(ranges), minlength=len(self.ids)) == len(ranges))


class Search:
    """The best ``most`` rows for each anchor and each of its score ranges so far."""

    def __init__(self, anchors: pa.Table, vectors: np.ndarray, same_label: bool, most: int):
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors, self.same, self.most = vectors, same_label, most
        self.lengths = np.sqrt((vectors.astype(float)**2).sum(1))
        ranges = anchors["ranges"].combine_chunks()
        self.first = ranges.offsets.to_numpy() - ranges.offsets[0].as_py()
        self.low, self.high = (ranges.flatten().field(k).to_numpy() for k in ("low", "high"))
        self.bar = self.low.copy()      # the score to reach in each range
        self.found = np.zeros((3, 0), np.int64)     # range, score, row's id

    def look(self, bucket: Bucket) -> None:
        least = np.minimum.reduceat(self.bar, self.first[:-1])
        reach = self.lengths * bucket.longest
        all_rows, some = [], []
        for a in np.flatnonzero(least <= reach + 1):
            near = bucket.candidates(self.vectors[a] / max(self.lengths[a], 1e-300), (least[a] - 0.5) / max(reach[a], 1e-300))
            if near is None:
                all_rows.append(a)
            elif len(near):
                some.append(self._better(np.array([a]), near, bucket))
        step = max(1, 2_000_000 // len(bucket.ids))
        some += [self._better(np.array(all_rows[i:i + step]), np.arange(len(bucket.ids)), bucket)
                 for i in range(0, len(all_rows), step)]
        self._keep(np.concatenate([self.found, *some], 1))

    def _better(self, anchors: np.ndarray, rows: np.ndarray, bucket: Bucket) -> np.ndarray:
        """Exact scores of ``rows`` that may be among the best of a range."""
        a, b = self.vectors[anchors], bucket.vectors[rows]
        if self.lengths[anchors].max() * bucket.longest < 2**52:
            scores = (a.astype(float) @ b.astype(float).T).astype(np.int64)     # exact below 2**53
        else:
            scores = a @ b.T
        alike = self.labels[anchors][:, None] == bucket.labels[rows]
        fits = alike & (self.ids[anchors][:, None] != bucket.ids[rows]) if self.same else ~alike
        scores[~fits] = NONE
        found = []
        for k in range(int((self.first[anchors + 1] - self.first[anchors]).max())):
            has = np.flatnonzero(self.first[anchors] + k < self.first[anchors + 1])
            at = self.first[anchors[has]] + k
            own = np.where(scores[has] <= self.high[at][:, None], scores[has], NONE)
            bar = np.maximum(self.bar[at], NONE + 1)
            if len(rows) > self.most:
                bar = np.maximum(bar, np.partition(own, len(rows) - self.most, 1)[:, len(rows) - self.most])
            i, j = np.nonzero(own >= bar[:, None])
            found.append(np.stack([at[i], own[i, j], bucket.ids[rows[j]]]))
        return np.concatenate(found, 1)

    def _keep(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.searchsorted(found[0], np.arange(len(self.low) + 1))
        self.found = found[:, np.arange(found.shape[1]) - starts[found[0]] < self.most]
        full = np.flatnonzero(np.diff(starts) >= self.most)
        self.bar[full] = np.maximum(self.bar[full], found[1, starts[full] + self.most - 1])

    def results(self) -> pa.RecordBatch:
        anchor = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        place, score, row = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor[place]]), pa.array((place - self.first[anchor[place]]).astype(np.int32)),
             pa.array(row), pa.array(score)], ["anchor_id", "range", "vec_id", "score"])


def _matrix(table: pa.Table, dims: int) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), dims)


def _searched(same_label: bool, most: int):
    """Searches the sorted rows of a partition: each group's anchors, then its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, anchors, search = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in ("block", "slice", "dims", "kind")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                *key, kind = keys[start].tolist()
                if key != group:
                    if search:
                        yield search.results()
                    group, anchors, search = key, [], None
                part = pa.Table.from_batches([batch.slice(start, stop - start)])
                if kind == 0:
                    anchors.append(part)
                elif anchors:
                    if not search:
                        own = pa.concat_tables(anchors)
                        search = Search(own, _matrix(own, key[2]), same_label, most)
                    for at in range(0, len(part), BUCKET_ROWS):
                        rows = part.slice(at, BUCKET_ROWS)
                        search.look(Bucket(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows, key[2])))
        if search:
            yield search.results()

    return run


def best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, most: int) -> DataFrame:
    """``anchor_id``, ``range``, ``vec_id``, ``score``, ``rank``: the ``most`` highest scores in each range.

    ``anchors`` are rows with ``ranges``, an array of ``low`` and ``high``
    scores, none empty.  Only rows of the same label, or of another label,
    count, and never the anchor itself.
    """
    shared = ["vec_id", "label", "v", "size", F.size("v").alias("dims")]
    nothing = F.lit(None).cast(anchors.schema["ranges"].dataType)
    dealt = (anchors.select(*shared, "ranges", F.lit(0).alias("kind"), F.expr(f"int(pmod(xxhash64(vec_id), {blocks}))").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
             .union(rows.select(*shared, nothing, F.lit(1), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))),
                                F.expr(f"int(pmod(xxhash64(vec_id, 1), {SLICES}))"))))
    found = (dealt.repartition("block", "slice")
             .sortWithinPartitions("block", "slice", "dims", "kind", F.desc("size"))
             .mapInArrow(_searched(same_label, most), "anchor_id long, range int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels.

    ``rows`` and ``anchors`` come from :func:`usable`.  Scores are inner
    products; equal ones go by the smaller id.  An anchor's positives are the
    ``positives`` closest other rows of its label.  A negative scores from
    ``low`` to ``high`` percent of the positive: closer rows may be wrongly
    labelled, and farther ones teach little.  Vectors of different dimensions
    are never compared.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    any_score = F.array(F.struct(F.lit(int(NONE) + 1).alias("low"), F.lit(int(EVERY)).alias("high")))
    close = best_rows(rows, anchors.withColumn("ranges", any_score), blocks, True, positives)
    chosen = stored(close.where("score >= 0").groupBy("anchor_id")
                    .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("chosen")))
    ranges = F.expr(f"transform(chosen, p -> named_struct('low', (p.score * {low} + 99) div 100, "
                    f"'high', p.score * {high} div 100))")
    asked = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).withColumn("ranges", ranges)
    far = best_rows(rows, asked, blocks, False, negatives)
    return (far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(chosen, "anchor_id").withColumn("positive", F.col("chosen")[F.col("range")])
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", "negative_id",
                    F.col("positive.score").alias("positive_score"), "negative_score"))
