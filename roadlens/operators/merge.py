"""Keeping one current version per key.

``latest_per_key`` picks, per key, the greatest row under a total order given
by ``order_cols`` (later deliveries first) with every remaining column as a
final tie-break, so the pick never depends on input order or batching.  It is
a plain aggregation (``max`` of a struct), which Spark combines map-side: a
key delivered many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.sources.buckets import BucketTable


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the max by ``order_cols`` (NULLs lowest), then by the
    remaining columns."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    ranked = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols + rest)])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    names = order_cols + rest
    return best.select(*keys, *[F.col(f"_best.o{i}").alias(c) for i, c in enumerate(names)]).select(*df.columns)


def merge_latest(table: BucketTable, updates: DataFrame, order_cols: list[str], version: int | None = None) -> DataFrame:
    """Merge ``updates`` into a keyed table, whose keys they share, and return it.

    New keys are inserted; an existing key keeps whichever version is greater
    under the order, so an older delivery never replaces a newer stored one
    and re-applying the same rows leaves the table unchanged.  Only the
    buckets that ``updates`` fall in are read and written.
    """
    buckets = table.touched(updates)
    current = table.read(buckets, before=version)
    combined = updates if current is None else current.unionByName(updates.select(*current.columns))
    table.replace(latest_per_key(combined, table.keys, order_cols), buckets, version)
    return table.read()
