"""Saved tables follow their input, and progress survives a session."""

import shutil

from pyspark.sql import functions as F
from roadlens.session import work_root
from roadlens.sources import saved


def _folder(sf0001, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile)
    return folder


def _halve(spark, folder, scratch):
    half = spark.read.parquet(f"{folder}/accidents.parquet").where("xxhash64(ID) % 2 = 0")
    half.coalesce(1).write.parquet(f"{scratch}/half")
    part = next(iter(half.sparkSession.read.parquet(f"{scratch}/half").inputFiles())).removeprefix("file://")
    shutil.copyfile(part, f"{folder}/accidents.parquet")


def test_work_folder_is_not_the_sessions_own(spark):
    assert work_root(spark) in spark.sparkContext.getCheckpointDir()
    assert spark.sparkContext.getCheckpointDir() != work_root(spark)


def test_rewritten_partitions_replace_all_old_ones(spark, scratch):
    rows = spark.range(10).withColumn("valid", F.col("id") < 5)
    saved.write_parquet(rows, f"{scratch}/t", partition_by=["valid"])
    saved.write_parquet(rows.where("valid"), f"{scratch}/t", partition_by=["valid"])
    assert spark.read.parquet(f"{scratch}/t").count() == 5
