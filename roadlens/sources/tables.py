"""The raw tables, one Parquet table per name inside an input folder.

=============  ============================================================
accidents      one row per delivered incident report (the large table)
stations       weather stations and the place each serves
weather_daily  daily readings per station, as parsed files
weather_pages  stored daily history pages (raw HTML)
holidays       holiday list
demographics   city facts keyed by city name only
=============  ============================================================

Readers return lazy DataFrames; Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("accidents", "stations", "weather_daily", "weather_pages", "holidays", "demographics")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def accidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accidents")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")


def weather_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_pages")


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holidays")


def demographics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demographics")
