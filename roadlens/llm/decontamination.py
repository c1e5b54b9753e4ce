"""Finding benchmark items inside training documents.

An item is short and a document may be long, so their MinHash signatures can't
be compared as a whole.  Items are put into classes by size, and for each class
every document is cut into blocks of that class's size.  An item inside a
document lies in one or two neighbouring blocks and shares MinHashes with them.
Items of a few shingles share too few, and are looked up by their shingles;
those of fewer than five words by all runs of as many words.
Every pair found that way is then checked on its exact shingles.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored

WORDS = 5
CONTAINED = 0.8         # share of an item's shingles that a document must hold
HASHES = 32             # MinHashes of a block; misses an item at the limit about once in 1000
SMALLEST = 16           # shingles in the blocks for the smallest items
SHORT = 8               # items of up to so many shingles are looked up by each of them
KEY = ["doc_id", "content"]
NO_ID = 2**63 - 1       # stands for a missing id while documents are joined


def _words_of(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")


def shingles(table: DataFrame, key: list[str], length: int = WORDS) -> DataFrame:
    """``key``, ``pos`` and ``shingle``: a row for every run of ``length`` words of ``text``.

    A shorter text is one run of all its words; an empty or null text has no
    row.  Case and the kind of white space make no difference.
    """
    runs = F.arrays_zip(*[F.slice("_words", k + 1, F.greatest(F.size("_words") - k, F.lit(0))).alias(f"w{k}")
                          for k in range(length)])
    whole = (F.col("_run")[f"w{length - 1}"].isNotNull()) | ((F.col("pos") == 0) & F.col("_short"))
    return (table.where("text is not null").select(*key, _words_of("text").alias("_words"))
            .select(*key, (F.size("_words") < length).alias("_short"), F.posexplode(runs).alias("pos", "_run"))
            .where(whole)
            .select(*key, "pos", F.xxhash64(*[F.col("_run")[f"w{k}"] for k in range(length)]).alias("shingle")))


def _signature() -> list[Column]:
    return [F.min(F.hash("shingle", F.lit(k))).alias(f"h{k}") for k in range(HASHES)]


def _hashes(table: DataFrame, *key: str) -> DataFrame:
    """A row for each MinHash: its number ``k`` and value ``h``."""
    return table.select(*key, F.posexplode(F.array(*[f"h{k}" for k in range(HASHES)])).alias("k", "h"))


def contained_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``doc_id``, ``content``, ``item_id`` and ``containment`` for the items found in documents.

    ``containment`` is the share of the item's distinct shingles that the
    document has, ``content`` a hash of the document's text.  Null texts hold
    nothing, items without id are passed over, and repeated rows count once.
    """
    docs = docs.where("text is not null").select(*_key(), "text")
    few = F.size(_words_of("text"))
    tiny = stored(items.where("item_id is not null").where(few.between(1, WORDS - 1)).select("item_id", few.alias("words"), "text"))
    items = items.where(few >= WORDS)
    wanted = stored(shingles(items.where("item_id is not null").select("item_id", "text"), ["item_id"])
                    .select("item_id", "shingle").distinct())
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("size"), *_signature())
    # The class of an item: the smallest doubling of SMALLEST that holds all its shingles.
    level = F.greatest(F.ceil(F.log2(F.col("size") / SMALLEST)), F.lit(0)).cast("int")
    sizes = stored(sizes.withColumn("level", level))
    long = sizes.where(F.col("size") > SHORT)
    levels = [row.level for row in long.select("level").distinct().collect()]
    signs = stored(_hashes(long, "item_id", "level"))

    # All blocks of a document are made where its text lies: one shuffle, of the texts.
    blocks = (shingles(docs.repartition(*KEY), KEY)
              .groupBy(*KEY, F.expr(f"int(pos div {SMALLEST})").alias("block")).agg(*_signature()))
    blocks = (blocks.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
              .groupBy(*KEY, "level", F.expr("shiftright(block, level)").alias("block"))
              .agg(*[F.min(f"h{k}").alias(f"h{k}") for k in range(HASHES)]))
    pairs = _hashes(blocks, *KEY, "level").join(signs, ["level", "k", "h"]).select(*KEY, "item_id")
    short = stored(wanted.join(sizes.where(F.col("size") <= SHORT), "item_id", "left_semi"))
    if not short.isEmpty():
        pairs = pairs.union(shingles(docs, KEY).join(short, "shingle").select(*KEY, "item_id"))
    pairs = stored(pairs.distinct())

    held = (shingles(docs.join(pairs.select(*KEY).distinct(), KEY, "left_semi"), KEY)
            .select(*KEY, "shingle").distinct())
    share = F.count("*") / F.first("size")
    found = (pairs.join(wanted, "item_id").join(held, [*KEY, "shingle"])
             .join(sizes.select("item_id", "size"), "item_id")
             .groupBy(*KEY, "item_id").agg(share.alias("containment"))
             .where(F.col("containment") >= contained))
    for length in sorted(row.words for row in tiny.select("words").distinct().collect()):
        own = shingles(tiny.where(F.col("words") == length), ["item_id"], length).select("item_id", "shingle")
        found = found.union(shingles(docs, KEY, length).join(own, "shingle").select(*KEY, "item_id", F.lit(1.0)).distinct())
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _key() -> list[Column]:
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("content")]


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "containment")


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    found = contained_items(docs, items).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "content")
    return docs.select(*_key(), F.struct(*docs.columns).alias("row")).join(found, KEY, "left_anti").select("row.*")
