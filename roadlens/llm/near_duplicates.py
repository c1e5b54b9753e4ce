"""Near-duplicate documents by a MinHash forest and exact comparison.

Every text has a signature of LONGEST values in each of TREES trees.  A tree
sorts the texts by signature, so that texts which share a prefix lie together.
The search begins with the longest shared prefixes and shortens them, down to
the length at which a pair at the threshold is found with the wanted
probability.  Texts that meet under a prefix are linked if their signatures
estimate them similar enough; others, such as pages of one template, stay apart.

Texts that links join, directly or through others, form a family.  Only within
a family are texts compared on their full sets of five-word shingles.  Neither
step writes more links than join its texts, so that the rows written don't grow
with the number of similar pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import gathered
from .components import components
from .shingles import shingle_hashes, shingle_set
from .tables import read_table, stored
from .words import chunks, mixed

SIMILAR = 0.8               # Jaccard similarity from which texts are near duplicates
TREES = 16
LONGEST = 8                 # values of a signature in one tree
RECALL = 0.9995             # chance to find a pair that is just similar enough
# The least share of equal values among all of two signatures: five standard errors below SIMILAR.
LIKELY = SIMILAR - 5 * (SIMILAR * (1 - SIMILAR) / (TREES * LONGEST))**0.5
PART_TEXTS = 1000           # a block compares two parts of a group of about this many texts,
PART_SHINGLES = 500_000     # or fewer if they are long
FEW = 8                     # texts under one prefix whose links are all written
_DRAWN = np.random.default_rng(16).integers(1, 2**63, TREES * LONGEST, np.uint64) * np.uint64(2) + np.uint64(1)


def shortest_prefix(similar: float = SIMILAR, recall: float = RECALL) -> int:
    """The longest prefix to ask for that still reaches the wanted recall; 1 at least."""
    prefix = LONGEST
    while prefix > 1 and 1 - (1 - similar**prefix)**TREES < recall:
        prefix -= 1
    return prefix


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's ``content``, the same for equal sets of shingles, ``prefixes`` and ``signature``.

    ``prefixes`` are hashes of the shortest prefixes, one for each tree; the
    signature has a byte for each value.  Empty and null texts share one
    content and have no prefixes.
    """
    shortest = shortest_prefix()
    for batch in batches:
        done = 0
        for chunk in chunks(batch.column("text")):
            hashes, runs = shingle_hashes(chunk)
            contents = [int.from_bytes(hashlib.blake2b(np.unique(part).tobytes(), digest_size=8).digest(),
                                       "little", signed=True)
                        for part in np.split(hashes, np.cumsum(runs)[:-1])]
            filled = runs > 0
            prefixes, signatures = np.zeros((0, TREES), np.uint64), np.zeros((len(chunk), TREES * LONGEST), np.uint8)
            if len(hashes):
                starts = (np.cumsum(runs) - runs)[filled]
                least = mixed(np.stack([np.minimum.reduceat(hashes * d, starts) for d in _DRAWN], 1))
                signatures[filled] = least >> np.uint64(56)
                first = least.reshape(-1, TREES, LONGEST)[:, :, :shortest] * _DRAWN[:shortest]
                prefixes = mixed(first.sum(2, dtype=np.uint64))
            ends = np.concatenate([[0], np.cumsum(filled)]) * TREES
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(done, len(chunk)) for k in ("doc_id", "text_hash")]
                + [pa.array(contents, pa.int64()),
                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(prefixes.ravel().view(np.int64))),
                   pa.array([s.tobytes() for s in signatures], pa.binary())],
                ["doc_id", "text_hash", "content", "prefixes", "signature"])
            done += len(chunk)


def _matrix(signatures: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, TREES * LONGEST)


def _alike(signatures: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the texts in rows ``a`` and ``b`` are likely similar enough."""
    return (signatures[a] == signatures[b]).sum(1) >= LIKELY * TREES * LONGEST


def _joined_by_prefix(signatures: np.ndarray, part: np.ndarray, tree: int) -> list[tuple[int, int]]:
    """Links that join the likely similar texts of one block, from the longest shared prefixes to the shortest.

    Texts of part 0 are compared with those of part 1, or with each other if
    there is no part 1.  Texts that are joined already aren't compared again.
    """
    own = signatures[:, tree * LONGEST:(tree + 1) * LONGEST]
    order = np.lexsort(own.T[::-1])
    signatures, own, part = signatures[order], own[order], part[order]
    both = part.any()
    group, links = np.arange(len(order)), []
    met = np.arange(1, len(order) + 1)      # the row after those that each row has met so far
    for length in range(LONGEST, shortest_prefix() - 1, -1):
        differs = (own[1:, :length] != own[:-1, :length]).any(1)
        ends = np.append(np.flatnonzero(differs) + 1, len(order))
        upto = ends[np.searchsorted(ends, np.arange(len(order)), "right")]
        for k in np.flatnonzero(upto > met):
            others = np.arange(met[k], upto[k])
            others = others[(group[others] != group[k]) & ((part[others] != part[k]) | (not both))]
            near = others[_alike(signatures, np.full(len(others), k), others)]
            joined, first = np.unique(group[near], return_index=True)
            links += [(order[k], order[other]) for other in near[first]]
            if len(joined):
                group[np.isin(group, joined)] = group[k]
        met = np.maximum(met, upto)
        if (group == group[0]).all():
            break
    return links


def _block_links(rows: pa.Table) -> pa.RecordBatch:
    """The links within each of some whole blocks, which follow each other in ``rows``."""
    block, tree, second = (rows[k].to_numpy() for k in ("block", "tree", "second"))
    ids, signatures = rows["content"].to_numpy(), _matrix(rows["signature"])
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    sizes = np.diff(np.append(starts, len(block)))
    few = np.repeat(sizes <= FEW, sizes)
    links = [np.zeros((0, 2), np.int64)]
    for apart in range(1, min(FEW, len(block))):
        a = np.flatnonzero(few[:-apart] & (block[apart:] == block[:-apart]))
        a = a[_alike(signatures, a, a + apart)]
        links.append(np.stack([a, a + apart], 1))
    for start, size in zip(starts, sizes):
        if size > FEW:
            own = slice(start, start + size)
            found = _joined_by_prefix(signatures[own], second[own], tree[start])
            links.append(np.array(found, np.int64).reshape(-1, 2) + start)
    a, b = np.concatenate(links).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in a partition that is sorted by block; the last block of a batch waits for the next batch."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        block = rows["block"].to_numpy()
        whole = int(np.searchsorted(block, block[-1])) if len(block) else 0
        if whole:
            yield _block_links(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest:
        yield _block_links(rest)


def families(contents: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the ``contents`` that are linked to others.

    ``contents`` has ``content``, ``prefixes`` and ``signature``.
    """
    met = stored(contents.select("content", F.posexplode("prefixes").alias("tree", "prefix")))
    shared = stored(met.groupBy("tree", "prefix").agg(F.count("*").alias("n")).where("n > 1")
                    .select("tree", "prefix", F.expr(f"int(ceil(n / {PART_TEXTS}))").alias("parts")))
    dealt = _in_blocks(met.join(shared, ["tree", "prefix"]).join(contents.select("content", "signature"), "content"), "content")
    blocks = dealt.select(F.xxhash64("tree", "prefix", "i", "j").alias("block"), "tree", "content", "signature",
                          F.expr("int(part = j and i < j)").alias("second"))
    return components(stored(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_linked, "a long, b long")))


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deals each group to its number of ``parts``; a row meets every part, in the blocks ``i``, ``j``."""
    return (rows.withColumn("part", F.expr(f"int(pmod(xxhash64({key}), parts))"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"i": F.least("part", "_other"), "j": F.greatest("part", "_other")}).drop("_other"))


def _compared(key: tuple, block: pa.Table) -> pa.Table:
    """Compares part ``i`` of a family with part ``j``, or with itself.

    Rows with ``b`` are links; together they join all texts that similar pairs
    of the block join.  Rows without ``b`` give a text's number of similar texts.
    """
    i, j = (key[0].as_py()[k] for k in "ij")
    part, ids, signatures = block["part"].to_numpy(), block["id"].to_numpy(), _matrix(block["signature"])
    sets = block["s"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    others = np.flatnonzero(part == j)
    counts, group, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    marks = np.zeros(len(values), np.int32)
    for k in np.flatnonzero(part == i):
        near = others[_alike(signatures, np.full(len(others), k), others)]
        near = near[near != k]
        if not len(near):
            continue
        own = codes[starts[k]:starts[k] + sizes[k]]
        marks[own] = 1
        theirs, _ = gathered(codes, starts[near], sizes[near])
        common = np.add.reduceat(marks[theirs], np.cumsum(sizes[near]) - sizes[near])
        marks[own] = 0
        near = near[common / (sizes[k] + sizes[near] - common) >= SIMILAR]
        counts[k] += len(near)
        if i != j:
            counts[near] += 1
        apart = near[group[near] != group[k]]
        if len(apart):
            joined, first = np.unique(group[apart], return_index=True)
            links += [(ids[k], ids[other]) for other in apart[first]]
            group[np.isin(group, joined)] = group[k]
    some = counts > 0
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(np.concatenate([a, ids[some]])),
                     "b": pa.concat_arrays([pa.array(b), pa.nulls(int(some.sum()), pa.int64())]),
                     "n": pa.concat_arrays([pa.nulls(len(b), pa.int64()), pa.array(counts[some])])})


def compared(texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` and counts ``a``, ``n`` of the similar texts within each family.

    ``texts`` has ``id``, ``root`` (its family), ``s`` (its shingles) and ``signature``.
    """
    parts = texts.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum(F.size("s")) / PART_SHINGLES))
                                      .cast("int").alias("parts"))
    # Blocks have one key, not three columns, since Spark would leave all blocks of a family in the task that
    # holds the family.
    dealt = (_in_blocks(texts.join(parts, "root"), "id")
             .select(F.struct("root", "i", "j").alias("block"), "part", "id", "s", "signature"))
    return dealt.groupBy("block").applyInArrow(_compared, "a long, b long, n long")


def _classes(docs: DataFrame) -> DataFrame:
    """As :func:`near_classes`, with ``text_hash``, and ``root``, which only documents of one class share."""
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    known = stored(hashed.mapInArrow(_signed, "doc_id long, text_hash long, content long, prefixes array<long>, signature binary"))
    contents = stored(known.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"),
                                                   F.first("prefixes").alias("prefixes"), F.first("signature").alias("signature")))
    members = (families(contents).join(contents, F.col("node") == F.col("content"))
               .select("text_hash", F.col("node").alias("id"), "root", "signature"))
    texts = stored(hashed.select("text_hash", "text").join(members, "text_hash")
                   .select("id", "root", "signature", shingle_set(F.col("text")).alias("s")).dropDuplicates(["id"]))
    found = stored(compared(texts))
    joined = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    graph = (contents.select(F.col("content").alias("node"), "doc_id")
             .join(joined, "node", "left").join(counts, "node", "left")
             .select("node", "doc_id", F.coalesce("root", "node").alias("root"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    classes = graph.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (known.select("doc_id", "text_hash", "content")
            .join(graph.join(classes, "root").select(F.col("node").alias("content"), "class_id", "n_links", "root"),
                  "content"))


def near_classes(docs: DataFrame) -> DataFrame:
    """Classes of near duplicates: ``doc_id``, ``content``, ``class_id``, ``n_links``, a row per document.

    ``content`` is the same for copies; similarity is only worked out between
    different contents.  ``class_id`` is the smallest id of all documents that
    links join; ``n_links`` counts the other contents similar to the
    document's.  Texts of fewer than five words are compared as a whole, and
    empty texts are copies of each other.
    """
    return _classes(docs).select("doc_id", "content", "class_id", "n_links")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_classes(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with all its columns.

    It is the one with the smallest id; documents without id come last, and
    equal ids are told apart by their texts.
    """
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "content", "text_hash")
    kept = _classes(docs).groupBy("root").agg(F.min(order).alias("kept")).select(F.struct("kept.missing", "kept.doc_id", "kept.text_hash").alias("kept"))
    own = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    return (docs.select(own.alias("own"), F.struct(*docs.columns).alias("row"))
            .join(kept, F.col("own").eqNullSafe(F.col("kept"))).dropDuplicates(["own"]).select("row.*"))
