"""Removing lines and passages that repeat earlier text, within and across documents.

Every whole line of some length has a hash, and so has every run of MATCH_WORDS
words; of the runs that lie within WINDOW_WORDS words, only the one with the
smallest hash is a fingerprint.  A repeated line, such as a page's footer, thus
shares its hash with the first one, and two texts that share a passage of
WINDOW_WORDS words share a fingerprint, wherever in their lines the passage
begins or ends.  Matches with a fingerprint's first place are extended word by
word both ways, and the later copy is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored
from .words import Words, chunks, find_words, run_hashes, word_hashes

MATCH_WORDS = 20            # a repeated run has at least so many words,
WINDOW_WORDS = 50           # and one of so many is always found
LINE_WORDS = 8              # words of a line that is removed by itself
KEY = ["doc_id", "content"]
NO_ID = 2**63 - 1           # documents without id come last


def fingerprints(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected runs of texts that lie one after the other: the word each begins with, and its hash."""
    runs = len(words) - MATCH_WORDS + 1
    if runs <= WINDOW_WORDS - MATCH_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = np.arange(runs)
    hashes = run_hashes(words, begins, begins + MATCH_WORDS)
    # The place of the smallest hash among 1, 2, 4 ... runs from each one on.
    best, width, wanted = begins, 1, WINDOW_WORDS - MATCH_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        one, other = best[:-step], best[step:]
        best = np.where(hashes[other] < hashes[one], other, one)
        width += step
    ends = np.repeat(np.cumsum(sizes), sizes)[:len(best)]
    best = np.unique(best[np.arange(len(best)) + WINDOW_WORDS <= ends])
    return best, hashes[best]


def whole_lines(texts: Words, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of LINE_WORDS words or more: the word each begins with, its number of words, and its hash.

    Those of WINDOW_WORDS or more are left out, as a run inside them is a fingerprint.
    """
    ends = np.searchsorted(texts.begin, np.flatnonzero(texts.data == ord("\n")))
    begins = np.concatenate([[0], ends[:-1]])
    short = (ends - begins >= LINE_WORDS) & (ends - begins < WINDOW_WORDS)
    begins, ends = begins[short], ends[short]
    # Told apart from the hashes of runs.
    return begins, ends - begins, ~run_hashes(words, begins, ends)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's fingerprints; ``line`` is a whole line's number of words, and 0 for a run."""
    for batch in batches:
        done = 0
        for chunk in chunks(batch.column("text")):
            texts = find_words(chunk)
            words = texts.hashes()
            begins, lengths, lines = whole_lines(texts, words)
            places, prints = fingerprints(words, texts.sizes)
            lengths = np.concatenate([lengths, np.zeros(len(places), np.int64)])
            places, prints = np.concatenate([begins, places]), np.concatenate([lines, prints])
            starts = np.concatenate([[0], np.cumsum(texts.sizes)])
            text = np.searchsorted(starts, places, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(done, len(chunk)).take(pa.array(text)) for k in KEY]
                + [pa.array(prints.view(np.int64)), pa.array((places - starts[text]).astype(np.int32)),
                   pa.array(lengths.astype(np.int32))], [*KEY, "print", "word", "line"])
            done += len(chunk)


def _words(text: Column) -> Column:
    """32-bit hashes of a text's words."""

    @F.arrow_udf("array<int>")
    def words(texts: pa.Array) -> pa.Array:
        found = [word_hashes(chunk) for chunk in chunks(texts)]
        ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in found)]))
        values = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.uint32).view(np.int32)))

    return words(text)


def _extended(own: Column, other: Column, places: Column) -> Column:
    """Matches from each pair of places on, extended both ways: ``array<struct<begin, end>>`` of own words."""

    @F.arrow_udf("array<struct<begin int, end int>>")
    def extend(owns: pa.Array, others: pa.Array, pairs: pa.Array) -> pa.Array:
        found = []
        for a, b, anchors in zip(owns, others, pairs):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            runs, reached, low_edge, high_edge = [], {}, 0, 0
            for own_word, word in sorted((p["word"], p["from"]) for p in anchors.as_py()):
                shift = own_word - word
                if own_word < reached.get(shift, 0):
                    continue
                low, high = max(0, shift), min(len(a), len(b) + shift)
                # Within a run found before, a match adds something only if it goes on beyond the run's ends.
                if low_edge <= own_word and own_word + MATCH_WORDS <= high_edge:
                    before = low < low_edge and a[low_edge - 1] == b[low_edge - 1 - shift]
                    if not before and not (high_edge < high and a[high_edge] == b[high_edge - shift]):
                        continue
                same = a[low:high] == b[low - shift:high - shift]
                apart = np.flatnonzero(~same) + low
                cut = np.searchsorted(apart, own_word)
                begin, end = int(apart[cut - 1]) + 1 if cut else low, int(apart[cut]) if cut < len(apart) else high
                reached[shift] = end
                if begin <= high_edge and end >= low_edge:
                    low_edge, high_edge = min(low_edge, begin), max(high_edge, end)
                else:
                    low_edge, high_edge = begin, end
                runs.append({"begin": begin, "end": end})
            found.append(runs)
        return pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))

    return extend(own, other, places)


def _without(text: Column, runs: Column) -> Column:
    """``text`` without the given runs of words, each with the white space after it."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, all_runs: pa.Array) -> pa.Array:
        found = []
        for text, runs in zip(texts, all_runs):
            if not runs.is_valid:
                found.append(None)
                continue
            text = text.as_py().encode()
            edges = np.append(find_words([text]).begin, len(text))
            kept, done = [], 0
            for begin, end in sorted((run["begin"], run["end"]) for run in runs.as_py()):
                kept.append(text[done:max(done, edges[begin])])
                done = max(done, edges[end])
            found.append(b"".join([*kept, text[done:]]).decode())
        return pa.array(found, pa.string())

    return cut(text, runs)


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` (NO_ID for null), ``content`` (a hash of the text) and the whole ``row``."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("content"),
                       F.struct(*docs.columns).alias("row"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of words to remove: ``doc_id``, ``content`` (a hash of the text) and ``runs``."""
    texts = _keyed(docs.where("text is not null").select("doc_id", "text")).select(*KEY, "row.text")
    prints = stored(texts.mapInArrow(_describe, "doc_id long, content long, print long, word int, line int"))
    # Stored, so that the join with it can split a print that very many places share.
    first = stored(prints.groupBy("print")
                   .agg(F.min(F.struct(*KEY, "word")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("print", "first"))
    later = stored(prints.join(first, "print").where(F.struct(*KEY, "word") != F.col("first"))
                   .groupBy(*KEY, F.when(F.col("line") == 0, F.col("first.doc_id")).alias("from_id"),
                            F.when(F.col("line") == 0, F.col("first.content")).alias("from_content"))
                   .agg(F.collect_set(F.struct("word", F.col("first.word").alias("from"), "line")).alias("places")))
    # A whole line is known to be equal; the ends of other matches are still to be found.
    lines = later.where("from_id is null").select(*KEY, F.transform("places", lambda p: F.struct(
        p["word"].alias("begin"), (p["word"] + p["line"]).alias("end"))).alias("runs"))
    matches = later.where("from_id is not null")
    # Sorted and merged at every size, so that a small corpus shows what a large one needs.
    matched = stored(matches.select(*KEY).union(matches.select("from_id", "from_content")).distinct())
    words = stored(texts.join(matched.hint("merge"), KEY, "left_semi").select(*KEY, _words(F.col("text")).alias("words"))
                   .dropDuplicates(KEY))
    source = words.select(F.col("doc_id").alias("from_id"), F.col("content").alias("from_content"),
                          F.col("words").alias("from_words"))
    return (matches.join(words, KEY).join(source, ["from_id", "from_content"])
            .select(*KEY, _extended(F.col("words"), F.col("from_words"), F.col("places")).alias("runs"))
            .union(lines).groupBy(*KEY).agg(F.flatten(F.collect_list("runs")).alias("runs")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without lines and passages that an earlier place in the corpus has too.

    Earlier means a smaller ``doc_id`` (null last), or further up in the same
    text.  Every row stays, with all its columns; a text that is one whole
    repeat becomes empty, and ``n_chars`` follows the text.  Null texts stay,
    and rows that repeat with id and text are changed alike.  Lines of fewer
    than LINE_WORDS words and other passages of fewer than MATCH_WORDS stay,
    and passages of fewer than WINDOW_WORDS may; case and white space make no
    difference.
    """
    joined = _keyed(docs).join(stored(repeated_runs(docs)).hint("merge"), KEY, "left")
    cut = joined.select("row", _without(F.when(F.col("runs").isNotNull(), F.col("row.text")), F.col("runs")).alias("cut"))
    changed = {"text": F.coalesce("cut", "row.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cut").isNull(), F.col("row.n_chars")).otherwise(F.length("cut").cast("long"))
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages that repeat earlier ones."""
    return remove_repeats(read_table(spark, folder, "documents"))
