"""Keyed tables that merges keep up to date, a bucket at a time.

Rows are dealt to buckets by the hash of their key.  A merge writes only the
buckets that it changes, into a new folder, and then commits a short list that
names the folder in force for every bucket.  A list counts only once its
``_SUCCESS`` marker exists, so readers see a merge as a whole or not at all,
and one that stopped half-way leaves the table as it was.  Version numbers can
follow a stream's batch ids: a replayed batch then writes the same version
again instead of being applied twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.session import children, is_complete

BUCKETS = 64


class BucketTable:
    """A table under ``path`` in ``buckets`` parts by the hash of ``keys``.

    Choose ``buckets`` so that one holds a few GB at most; it is part of the
    stored table's name, as a table can't be read with another number.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.keys, self.buckets = spark, keys, buckets
        self.path = f"{path.rstrip('/')}/{buckets}-buckets"

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to, at most as many as the table has."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def versions(self) -> list[int]:
        lists = f"{self.path}/lists"
        return sorted(int(name[2:]) for name in children(self.spark, lists)
                      if name.startswith("v=") and is_complete(self.spark, f"{lists}/{name}"))

    def _in_force(self, before: int | None = None) -> tuple[StructType, dict[int, int]] | None:
        """The table's schema and the version that each bucket was last written in."""
        found = [v for v in self.versions() if before is None or v < before]
        if not found:
            return None
        row = self.spark.read.parquet(f"{self.path}/lists/v={found[-1]}").first()
        return StructType.fromJson(json.loads(row["schema"])), row["written"]

    def read(self, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The table, or only some ``buckets`` of it, as of the last version (earlier than ``before``)."""
        found = self._in_force(before)
        if found is None:
            return None
        schema, written = found
        wanted = written if buckets is None else written.keys() & set(buckets)
        folders = [f"{self.path}/data/v={written[b]}/_bucket={b}" for b in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, buckets: Iterable[int], version: int | None = None) -> None:
        """Commits ``rows`` as the whole new content of ``buckets``."""
        version = max(self.versions(), default=-1) + 1 if version is None else version
        folder = f"{self.path}/data/v={version}"
        # Rebalancing gives a small bucket one file and spreads a large one over tasks.
        (rows.withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("_bucket").parquet(folder))
        filled = {int(name.partition("=")[2]) for name in children(self.spark, folder) if name.startswith("_bucket=")}
        before = self._in_force(version)
        written = {b: v for b, v in (before[1] if before else {}).items() if b not in set(buckets)}
        row = [(json.dumps(rows.schema.jsonValue()), written | dict.fromkeys(filled, version))]
        (self.spark.createDataFrame(row, "schema string, written map<int, bigint>").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/lists/v={version}"))
