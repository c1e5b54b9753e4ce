"""Streaming jobs over the incident reports of an input folder.

The folder's ``accidents`` table, one file or a folder of files, plays the
landing zone: the jobs read it as a file stream, so files that are added to it
are picked up by later runs.
Progress lives under the shared work folder; calling a job again resumes from
its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import enrich
from roadlens.plans import city_day
from roadlens.session import work_path
from roadlens.sources import tables
from roadlens.streaming import incidents, incremental

DEDUPE_COLUMNS = ["ID", "Severity", "Start_Time", "End_Time", "City", "State", "Ingested_At"]


def landing(folder: str) -> str:
    """The accidents table as a path pattern, since a file stream takes a single file only by a pattern."""
    return tables.table_path(folder, "accidents").removesuffix("t") + "[t]"


def stream_city_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = work_path(spark, "stream_city_day_counts", folder)
    return incidents.city_day_counts(spark, landing(folder), out, pattern="*")


def stream_incident_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    out = work_path(spark, "stream_incident_dedupe", folder)
    return incidents.first_arrivals(spark, landing(folder), out, DEDUPE_COLUMNS, pattern="*")


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    out = work_path(spark, "stream_late_arrivals", folder)
    return incidents.late_arrivals(spark, landing(folder), out, pattern="*")


def city_day_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The city-day feature table (as ``city_day_dataset``) kept current batch by batch."""
    out = work_path(spark, "city_day_incremental", folder)
    stations = tables.stations(spark, folder)
    weather = enrich.load_weather(tables.weather_daily(spark, folder), stations)
    holiday_dates = enrich.distinct_holidays(tables.holidays(spark, folder))
    return incremental.maintain_city_day(spark, landing(folder), out, stations, weather, holiday_dates,
                                         tables.demographics(spark, folder), city_day.FIRST_YEAR,
                                         city_day.LAST_YEAR, pattern="*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final results over the whole input at once.
# ---------------------------------------------------------------------------

_TS = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_START = f"CASE WHEN regexp_full_match(Start_Time, '{_TS}') THEN try_cast(Start_Time AS TIMESTAMP) END"

STREAM_CITY_DAY_COUNTS_SQL = f"""
WITH a AS (SELECT City, State, Severity, Ingested_At, CAST({_START} AS DATE) AS Date FROM accidents)
SELECT City, State, Date, count(*) AS incidents, max(Severity) AS max_severity FROM a
WHERE Date IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL AND Ingested_At < Date + INTERVAL 3 DAY
GROUP BY City, State, Date"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH a AS (SELECT CAST(Ingested_At AS DATE) AS arrival_date, Ingested_At, {_START} AS s FROM accidents)
SELECT arrival_date, count(*) AS arrived, count(*) FILTER (WHERE s IS NULL) AS unparsed,
       count(*) FILTER (WHERE (epoch_us(Ingested_At) - epoch_us(s)) / 3.6e9 > 24) AS late,
       max((epoch_us(Ingested_At) - epoch_us(s)) / 3.6e9) AS max_delay_hours
FROM a GROUP BY arrival_date"""
