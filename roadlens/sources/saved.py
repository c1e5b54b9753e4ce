"""Saved tables: write once, reuse while complete, rebuild on request.

A saved copy is reused only when its ``_SUCCESS`` marker exists, which the
file committer writes after every task has committed; a copy left by a run
that stopped mid-write has no marker and is rebuilt.  Copies live in folders
named from their input and parameters (see ``roadlens.session.work_path``),
so a copy is never served for a different input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.session import is_complete


class EmptyResultError(RuntimeError):
    """Raised when a job that must produce rows finds none to write."""


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    # Static: partitions of an earlier run that have no rows now must go too.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, replacing earlier output (a folder of part files).

    Values are written exactly: the writer's default trimming of leading and
    trailing spaces is turned off, since stray spaces distinguish values.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table back with declared types (no inference)."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").option("enforceSchema", False)
            .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(path))


def reuse_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame], *,
                   refresh: bool = False, fmt: str = "parquet", schema: StructType | None = None,
                   require_rows: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Serve the complete saved copy at ``path``; otherwise build, write and read it back.

    ``require_rows`` makes an empty result an error, raised before anything is
    written.  The returned DataFrame always reads the saved copy, so callers see
    exactly what later runs will reuse.
    """
    if refresh or not is_complete(spark, path):
        df = build()
        if require_rows and df.isEmpty():
            raise EmptyResultError(f"no rows qualify; nothing written to {path}")
        if fmt == "parquet":
            write_parquet(df, path, partition_by)
        else:
            write_csv(df, path)
        if schema is None:
            schema = df.schema
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv(spark, path, schema)
