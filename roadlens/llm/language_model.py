"""An interpolated, modified Kneser-Ney n-gram model counted in Spark.

Words become numbers first, frequent ones small.  Every n-gram is known by a
hash of its words' numbers.  The top bits of the hash name the bucket that
holds it, so even the n-grams of one very common word spread over all buckets;
the longest ones lie beside the n-gram that they begin with.  Buckets are sorted
arrays in the shared folder.  Workers memory-map them, so a model may be larger
than any executor's memory.

The longest n-grams count how often they occur.  Shorter ones count how many
different words precede them.  The texts are read several times, each time for
other buckets, so that the n-grams on their way never take much disk at once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, shared_folder, shuffles_removed
from .words import BASE, chunks, mixed, powers, word_hashes

ORDER = 3                                   # words in the longest n-grams
PASSES = 2                                  # over the texts, each for its share of the buckets
END = mixed(np.array([1], np.uint64))[0]    # the token after a text's last word
UNKNOWN = np.uint64(2**63)                  # the number of all words that the model hasn't seen
HELD_TOKENS = 1_500_000                     # tokens whose n-grams a task adds up before it sends them on
SMOOTHING = 0.1                             # added to every count of the plain unigram baseline

# What is kept of an n-gram: its count in the model; and of the n-grams that it begins, their counts' sum
# and how many have the counts 1, 2, and 3 or more.
FOLLOWED = ["total", "one", "two", "more"]
FIELDS = ["count", *FOLLOWED]
SENT = "bucket int, columns array<binary>"  # rows of a bucket, column by column


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, END after each text; and each text's token count."""
    hashes, sizes = word_hashes(texts)
    return np.insert(hashes, np.cumsum(sizes), END), sizes + 1


def windows(words: np.ndarray, sizes: np.ndarray, order: int, end: np.uint64) -> list[np.ndarray]:
    """For every token the ``order - 1`` before it and itself; before a text there are ``end``s."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return [np.where(place < back, end, np.roll(words, back)) for back in range(order - 1, -1, -1)]


def gram_keys(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of n-grams, given their first words, their second words and so on."""
    keys = mixed(words[0] + BASE)
    for word in words[1:]:
        keys = mixed(keys * BASE + word)
    return keys


def summed(keys: np.ndarray, kept: list[np.ndarray], added: list[np.ndarray]) -> tuple:
    """Sorted distinct keys, the columns that follow from the key, and the sums of the others."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, kept, added
    return keys[first], [k[order[first]] for k in kept], [np.add.reduceat(a[order], first) for a in added]


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed with their high bytes apart from their low ones."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return pa.compress(bytes([width]) + b"".join((values >> values.dtype.type(8 * i)).astype(np.uint8).tobytes()
                                                 for i in range(width)), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    read = pa.input_stream(pa.py_buffer(data), compression="zstd").read()
    width, found = read[0], np.frombuffer(read, np.uint8, offset=1).reshape(read[0], -1)
    values = found[0].astype(np.uint64)
    for i in range(1, width):
        values |= found[i].astype(np.uint64) << np.uint64(8 * i)
    return values


def _runs(buckets: np.ndarray) -> list[tuple[int, slice]]:
    """Each of the sorted ``buckets`` and where it lies."""
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(first, [*first[1:], len(buckets)])]


def _sent(*tables: tuple[np.ndarray, list[np.ndarray]]) -> pa.Table:
    """One row for each bucket, for the next shuffle.  Every table has its rows' sorted buckets and its columns."""
    runs = [_runs(buckets) for buckets, _ in tables]
    return pa.table({"bucket": pa.array([bucket for bucket, _ in runs[0]], pa.int32()),
                     "columns": pa.array([[packed(column[run]) for (_, run), (_, columns) in zip(row, tables)
                                           for column in columns] for row in zip(*runs)], pa.list_(pa.binary()))})


def _received(rows: pa.Table) -> list[np.ndarray]:
    """The columns of all rows of a bucket."""
    return [np.concatenate(parts) for parts in zip(*([unpacked(c) for c in row] for row in rows["columns"].to_pylist()))]


def _buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it as a whole."""
    partial = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(partial, "wb") as file:
        np.save(file, values)
    os.replace(partial, f"{folder}/{name}.npy")


@lru_cache(maxsize=10_000)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _places(keys: np.ndarray, homes: np.ndarray, bits: int) -> np.ndarray:
    """An n-gram's bucket, named by the top bits of ``homes``, and 48 further bits of its own hash."""
    return homes >> np.uint64(64 - bits) << np.uint64(48) | keys << np.uint64(bits) >> np.uint64(16)


def _save_grams(folder: str, end: str, places: np.ndarray, fields: list[np.ndarray]) -> None:
    """Write a bucket's sorted places and fields; n-grams with the same fields share them."""
    mixes = sum(f.astype(np.uint64) * p for f, p in zip(fields, powers(len(fields))))
    kinds, kind = np.unique(mixes, return_inverse=True)
    first = np.empty(len(kinds), np.int64)
    first[kind] = np.arange(len(kind))      # one n-gram of each kind
    _save(folder, f"high-{end}", (places >> np.uint64(16)).astype(np.uint32))
    _save(folder, f"low-{end}", places.astype(np.uint16))
    _save(folder, f"kind-{end}", kind.astype(np.min_scalar_type(len(first))))
    _save(folder, f"fields-{end}", np.array([f[first] for f in fields]))
    count = fields[0]
    _save(folder, f"sums-{end}", np.array([*((count == n).sum() for n in (1, 2, 3, 4)), (count > 2).sum(), count.sum()]))


@dataclass
class Words:
    """Numbers and counts of all words of the training texts, in buckets of the words' hashes."""

    folder: str
    bits: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and how often it occurs."""
        hashes, place = np.unique(hashes, return_inverse=True)
        numbers, occurs = np.full(len(hashes), UNKNOWN), np.zeros(len(hashes), np.int64)
        for bucket, run in _runs(_buckets(hashes, self.bits)):
            if os.path.exists(path := f"{self.folder}/words-{bucket}.npy"):
                known = _mapped(path)
                at = np.minimum(np.searchsorted(known, hashes[run]), len(known) - 1)
                seen = known[at] == hashes[run]
                rank = _mapped(f"{self.folder}/rank-{bucket}.npy")[at].astype(np.uint64)
                numbers[run] = np.where(seen, rank << np.uint64(self.bits) | np.uint64(bucket), UNKNOWN)
                occurs[run] = np.where(seen, _mapped(f"{self.folder}/occurs-{bucket}.npy")[at], 0)
        return numbers[place], occurs[place]


@dataclass
class Model:
    """Where the arrays lie, and the figures that hold for the whole corpus."""

    words: Words
    end: np.uint64                  # END's number
    order: int
    filled: np.ndarray              # whether n-grams of a length (from 1) have a bucket
    discounts: list[np.ndarray]     # for each length, for counts 0, 1, 2, and 3 or more
    n_tokens: int
    n_words: int                    # distinct ones
    n_pairs: int                    # sum of the words' counts
    spare: float                    # share of it that the words' discounts free

    def of(self, words: list[np.ndarray]) -> np.ndarray:
        """FIELDS of each n-gram, a row for each field; 0 for n-grams not seen.  The longest have only a count."""
        length, keys = len(words), gram_keys(words)
        homes = gram_keys(words[:-1]) if length == self.order else keys
        places, back = np.unique(_places(keys, homes, self.words.bits), return_inverse=True)
        high, low = (places >> np.uint64(16)).astype(np.uint32), places.astype(np.uint16)
        found = np.zeros((1 if length == self.order else len(FIELDS), len(places)))
        for bucket, run in _runs((places >> np.uint64(48)).astype(np.int64)):
            if self.filled[length - 1, bucket]:
                highs, lows, kinds, fields = (_mapped(f"{self.words.folder}/{name}-{length}-{bucket}.npy")
                                              for name in ("high", "low", "kind", "fields"))
                at, last = np.searchsorted(highs, high[run]), len(highs) - 1
                at = np.minimum(at, last)
                while (behind := (highs[at] == high[run]) & (lows[at] < low[run]) & (at < last)).any():
                    at += behind
                seen = (highs[at] == high[run]) & (lows[at] == low[run])
                found[:, run] = np.where(seen, fields[:, kinds[at]], 0)
        return found[:, back]

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of each text."""
        hashes, sizes = tokens(texts)
        numbers, occurs = self.words.find(hashes)
        words, starts = windows(numbers, sizes, self.order, self.end), np.cumsum(sizes) - sizes
        base = np.log10((occurs + SMOOTHING) / (self.n_tokens + SMOOTHING * (self.n_words + 1)))

        # What the discounts free goes to all words alike, and one unknown word.
        fields = self.of(words[-1:])
        cut = self.discounts[0][np.minimum(fields[0], 3).astype(int)]
        chance = (fields[0] - cut) / max(self.n_pairs, 1) + self.spare / (self.n_words + 1)
        for length in range(2, self.order + 1):
            # The words before a token are the n-gram that ends with the token before it.
            before = np.roll(fields, 1, axis=1)
            before[:, starts] = self.of([np.array([self.end])] * (length - 1))
            _, total, *followers = before
            fields, discounts = self.of(words[-length:]), self.discounts[length - 1]
            cut = discounts[np.minimum(fields[0], 3).astype(int)]
            freed = np.where(total > 0, sum(d * n for d, n in zip(discounts[1:], followers)), 1)
            chance = (fields[0] - cut + freed * chance) / np.maximum(total, 1)

        return {"n_tokens": sizes, "n_known": np.add.reduceat((occurs > 0).astype(int), starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance), starts)}


def discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many have count 1, 2, 3 and 4.

    Corpora too small to show all four get the usual fixed discounts.
    """
    if (seen <= 0).any():
        return np.array([0, 0.5, 0.75, 0.9])
    y = seen[0] / (seen[0] + 2 * seen[1])
    found = [k - (k + 1) * y * seen[k] / seen[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, [0.95, 1.95, 2.95])])


def _count_words(bits: int) -> Callable:
    """Partial counts of the words."""
    def sent(held: list) -> pa.Table:
        hashes = np.concatenate(held)
        hashes, _, (occurs,) = summed(hashes, [], [np.ones(len(hashes), np.int64)])
        return _sent((_buckets(hashes, bits), [hashes, occurs]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                held.append(tokens(chunk)[0])
                if sum(map(len, held)) >= HELD_TOKENS:
                    yield from sent(held).to_batches()
                    held = []
        if held:
            yield from sent(held).to_batches()
    return count


def _save_words(folder: str) -> Callable:
    """Write a bucket of words; return how many there are, and their tokens."""
    def save(key: tuple, rows: pa.Table) -> pa.Table:
        hashes, occurs = _received(rows)
        hashes, _, (occurs,) = summed(hashes, [], [occurs.astype(np.int64)])
        rank = np.empty(len(hashes), np.uint32)
        rank[np.argsort(-occurs, kind="stable")] = np.arange(len(hashes))
        for name, values in (("words", hashes), ("rank", rank), ("occurs", occurs)):
            _save(folder, f"{name}-{key[0].as_py()}", values)
        return pa.table({"n_words": [len(hashes)], "n_tokens": [int(occurs.sum())]})
    return save


def _count_grams(words: Words, end: np.uint64, order: int, part: int) -> Callable:
    """Partial counts of the longest n-grams, for the buckets of one pass.

    Each goes to the n-gram that is left without its last word, with that word
    and its count, and to the one left without its first word, with that word
    and the count 0.
    """
    def wanted(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(_buckets(keys, words.bits) * PASSES >> words.bits == part)

    def sent(held: list) -> pa.Table:
        keys, other, *shared = (np.concatenate(column) for column in zip(*held))
        # Equal rows come together, and before them the rows of the same shared words.
        order = np.argsort(keys >> np.uint64(24) << np.uint64(24) | other & np.uint64(2**24 - 1))
        keys, other = keys[order], other[order]
        row = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (other[1:] != other[:-1])))
        occurs = np.diff(row, append=len(keys)) * (other[row] & np.uint64(1)).astype(np.int64)
        keys, other = keys[row], other[row] >> np.uint64(1)
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        buckets, shared = _buckets(keys, words.bits), [word[order[row[new]]] for word in shared]
        return _sent((buckets[new], [*shared, np.diff(new, append=len(keys))]), (buckets, [other, occurs]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                hashes, sizes = tokens(chunk)
                grams = windows(words.find(hashes)[0], sizes, order, end)
                for shared, other, counts in ((grams[:-1], grams[-1], 1), (grams[1:], grams[0], 0)):
                    keys = gram_keys(shared)
                    kept = wanted(keys)
                    marked = other[kept] << np.uint64(1) | np.uint64(counts)
                    held.append([keys[kept], marked, *(word[kept] for word in shared)])
                    size += len(kept)
                if size >= HELD_TOKENS:
                    yield from sent(held).to_batches()
                    held, size = [], 0
        if size:
            yield from sent(held).to_batches()
    return count


def _shorter(folder: str, bucket: int, bits: int, words: list[np.ndarray], fields: list[np.ndarray]) -> pa.Table:
    """Write a bucket of n-grams; return what it adds to the n-grams one word shorter."""
    keys = gram_keys(words)
    places, words, fields = summed(_places(keys, keys, bits), words, fields)
    _save_grams(folder, f"{len(words)}-{bucket}", places, fields)
    if len(words) == 1:
        return _sent((np.array([], np.int64), []))
    seen = fields[0] > 0        # others only begin n-grams
    count, none = fields[0][seen], np.zeros(seen.sum(), np.int64)
    last = [none + 1, none, none, none, none]
    first = [none, count, *(kept.astype(np.int64) for kept in (count == 1, count == 2, count > 2))]
    words = [np.concatenate([b[seen], a[seen]]) for a, b in zip(words, words[1:])]
    _, words, fields = summed(gram_keys(words), words, [np.concatenate(both) for both in zip(last, first)])
    return _sent((np.full(len(words[0]), bucket), [*words, *fields]))


def _merge(length: int, bits: int) -> Callable:
    """Add up what many buckets of longer n-grams found, and send it on to the buckets of the shorter ones."""
    def sent(held: list) -> pa.Table:
        columns = [np.concatenate(column) for column in zip(*held)]
        keys, words, fields = summed(gram_keys(columns[:length]), columns[:length], columns[length:])
        return _sent((_buckets(keys, bits), [*words, *fields]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.column(1).to_pylist():
                held.append([unpacked(column) for column in row])
                size += len(held[-1][0])
                if size >= HELD_TOKENS:
                    yield from sent(held).to_batches()
                    held, size = [], 0
        if held:
            yield from sent(held).to_batches()
    return merge


def _save_longest(folder: str, order: int, bits: int) -> Callable:
    """Write a bucket of the longest n-grams, and of those one word shorter."""
    def save(key: tuple, rows: pa.Table) -> pa.Table:
        *shared, sizes, other, occurs = _received(rows)
        shared, occurs = [np.repeat(word, sizes.astype(np.int64)) for word in shared], occurs.astype(np.int64)
        homes = gram_keys(shared)
        places = _places(mixed(homes * BASE + other), homes, bits)
        begun = occurs > 0
        longest, first, (count,) = summed(places[begun], [word[begun] for word in shared], [occurs[begun]])
        if len(longest):
            _save_grams(folder, f"{order}-{key[0].as_py()}", longest, [count])
        _, last, _ = summed(places[~begun], [word[~begun] for word in shared], [])
        ones, none = np.ones(len(last[0]), np.int64), np.zeros(len(count), np.int64)
        fields = [none, count, *(kept.astype(np.int64) for kept in (count == 1, count == 2, count > 2))]
        return _shorter(folder, key[0].as_py(), bits, [np.concatenate(both) for both in zip(first, last)],
                        [np.concatenate(both) for both in zip(fields, [ones, *[0 * ones] * 4])])
    return save


def _save_shorter(folder: str, length: int, bits: int) -> Callable:
    def save(key: tuple, rows: pa.Table) -> pa.Table:
        columns = _received(rows)
        return _shorter(folder, key[0].as_py(), bits, columns[:length], [c.astype(np.int64) for c in columns[length:]])
    return save


def fit(texts: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the n-grams of the column ``text``, up to ``order`` (2 or more) words, and write the model to ``folder``.

    ``folder`` must be one that the driver and all executors reach as a file
    path.  An empty table gives a model that finds every word equally likely.
    """
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers can't memory-map files under {folder}")
    os.makedirs(path := url.path)
    spark, texts = texts.sparkSession, texts.select("text")
    # Several buckets for each shuffle partition, since a worker holds one bucket at a time.
    bits = min(int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1, 16)
    words = Words(path, bits)
    with shuffles_removed(spark):
        counted = texts.mapInArrow(_count_words(bits), SENT).groupBy("bucket").applyInArrow(
            _save_words(path), "n_words long, n_tokens long")
        n_words, n_tokens = (n or 0 for n in counted.agg(F.sum("n_words"), F.sum("n_tokens")).first())
        end = words.find(np.array([END]))[0][0]
        for part in range(PASSES):
            rows = texts.mapInArrow(_count_grams(words, end, order, part), SENT)
            rows = rows.groupBy("bucket").applyInArrow(_save_longest(path, order, bits), SENT)
            rows.write.mode("append").parquet(f"{folder}/shorter")
        rows = spark.read.schema(SENT).parquet(f"{folder}/shorter")
        for length in range(order - 2, 0, -1):
            rows = rows.mapInArrow(_merge(length, bits), SENT)
            rows = rows.groupBy("bucket").applyInArrow(_save_shorter(path, length, bits), SENT)
        rows.collect()      # no rows: the buckets are written

    filled, sums = np.zeros((order, 1 << bits), bool), np.zeros((order, 6), np.int64)
    for name in os.listdir(path):
        if name.startswith("sums-") and name.endswith(".npy"):
            length, bucket = map(int, name[5:-4].split("-"))
            filled[length - 1, bucket] = True
            sums[length - 1] += np.load(f"{path}/{name}")
    cuts = [discounts(of[:4].astype(float)) for of in sums]
    n_pairs = int(sums[0, 5])
    spare = float(sums[0, [0, 1, 4]] @ cuts[0][1:] / n_pairs) if n_pairs else 1.0
    return Model(words, end, order, filled, cuts, n_tokens, n_words, n_pairs, spare)


def scored(text: Column, model: Model) -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a text column; null counts as empty.

    Scores are log10 probabilities of the whole text with its end; perplexity
    is ``10 ** (-score / n_tokens)``.
    """

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(chunk) for chunk in chunks(texts)]
        names = ["n_tokens", "n_known", "base_score", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([[], *(p[n] for p in parts)]), kind) if kind == pa.float64()
             else pa.array(np.concatenate([[], *(p[n] for p in parts)]).astype(np.int64))
             for n, kind in zip(names, kinds)], names)

    return score(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a model of nine tenths of them.

    The tenth that is held out is chosen by a checksum of the id, so it stays
    the same when documents are added.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text",
        (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")), f"{shared_folder(spark)}/model")
    return (docs.select("doc_id", "held_out", scored(F.col("text"), model).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known",
                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"))
