"""Building the city-day feature table, the central dataset of the analyses.

``city_day_dataset``  incidents 2016-2021 (a range) -> one feature row per
                      place and day, with weather, holidays, calendar,
                      demographics and lag features.
``city_day_job``      the production job: incidents of the years 2016 and 2021
                      (a set) from a saved subset, no demographics, written as
                      CSV for the analysis jobs and read back with declared types.
``city_day_table``    what analysis jobs read: the written city-day table,
                      built once per input and reused while complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from roadlens.operators import clean, enrich, panel
from roadlens.session import is_complete, input_path
from roadlens.sources import files, saved, tables

# Analysis years: a range for the cleaned incidents, a set for the saved subset.
FIRST_YEAR, LAST_YEAR = 2016, 2021
SUBSET_YEARS = (2016, 2021)

CITY_DAY_SCHEMA = StructType([
    StructField("City", StringType()), StructField("State", StringType()),
    StructField("Date", DateType()), StructField("AccidentCount", LongType()),
    StructField("AverageSeverity", DoubleType()), StructField("MaxSeverity", IntegerType()),
    StructField("HighSeverityFlag", IntegerType()), StructField("Temperature", DoubleType()),
    StructField("Precipitation", DoubleType()), StructField("Is_Holiday", IntegerType()),
    StructField("Year", IntegerType()), StructField("Month", IntegerType()),
    StructField("DayOfWeek", IntegerType()), StructField("is_weekend", IntegerType()),
    StructField("Season", StringType()), StructField("is_rainy", IntegerType()),
    StructField("AccidentCount_lag1", DoubleType()), StructField("AccidentCount_7d_ma", DoubleType()),
])
CITY_DAY_COLUMNS = [f.name for f in CITY_DAY_SCHEMA.fields]
LAG_COLUMNS = ["AccidentCount_lag1", "AccidentCount_7d_ma"]


def city_day_base(incidents: DataFrame, weather: DataFrame, holiday_dates: DataFrame,
                  demographics: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """City-day rows with every feature except the lag columns, and the names
    of the demographic columns they carry."""
    df = panel.aggregate_city_day(incidents)
    df = enrich.add_weather(df, weather)
    df = enrich.add_holiday_flag(df, holiday_dates)
    df = panel.add_calendar_features(df)
    df = panel.add_weather_condition_flags(df)
    demo_cols: list[str] = []
    if demographics is not None:
        df = enrich.add_demographics(df, demographics)
        demo_cols = [c if c not in CITY_DAY_COLUMNS else f"{c}_demo"
                     for c in demographics.columns if c != "City"]
        if "Population" in demographics.columns:
            demo_cols.append("AccidentsPer100k")
    base = [c for c in CITY_DAY_COLUMNS if c not in LAG_COLUMNS]
    return df.select(*base, *demo_cols), demo_cols


def lag_tie_breakers(demo_cols: list[str]) -> list[str]:
    # Rows equal on (City, Date, State) come from repeated weather or
    # demographic rows; their order is settled by those columns.
    return ["Temperature", "Precipitation"] + demo_cols


def city_day_features(incidents: DataFrame, weather: DataFrame, holiday_dates: DataFrame,
                      demographics: DataFrame | None = None) -> DataFrame:
    """incidents -> city-day rows with every feature, in the table's column order.

    Steps: aggregate per (City, State, Date) -> left join weather -> holiday
    flag -> calendar parts -> rain flag -> demographics (optional) -> lag and
    moving average within each City, ordered by Date then State.
    """
    df, demo_cols = city_day_base(incidents, weather, holiday_dates, demographics)
    df = panel.add_lag_features(df, tie_breakers=lag_tie_breakers(demo_cols))
    base = [c for c in CITY_DAY_COLUMNS if c not in LAG_COLUMNS]
    return df.select(*base, *demo_cols, *LAG_COLUMNS)


def _inputs(spark: SparkSession, folder: str):
    stations = tables.stations(spark, folder)
    weather = enrich.load_weather(tables.weather_daily(spark, folder), stations)
    holiday_dates = enrich.distinct_holidays(tables.holidays(spark, folder))
    return stations, weather, holiday_dates


def load_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents of 2016-2021 in station places (see ``clean.load_accidents``)."""
    return clean.load_accidents(tables.accidents(spark, folder), tables.stations(spark, folder),
                                FIRST_YEAR, LAST_YEAR)


def load_weather(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.load_weather(tables.weather_daily(spark, folder), tables.stations(spark, folder))


def distinct_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.distinct_holidays(tables.holidays(spark, folder))


def city_day_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: one feature row per place and day, with demographics."""
    stations, weather, holiday_dates = _inputs(spark, folder)
    incidents = clean.load_accidents(tables.accidents(spark, folder), stations, FIRST_YEAR, LAST_YEAR)
    return city_day_features(incidents, weather, holiday_dates, tables.demographics(spark, folder))


def accidents_subset(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """Incidents of the years 2016 and 2021 in station places, saved once as a
    Parquet table and reused while complete.  Fails, writing nothing, when no
    row qualifies."""
    path = input_path(spark, "accidents_subset", folder, SUBSET_YEARS)
    build = lambda: clean.accidents_subset(tables.accidents(spark, folder), tables.stations(spark, folder),
                                           SUBSET_YEARS)
    return saved.reuse_or_build(spark, path, build, refresh=refresh, require_rows=True)


def city_day_job(spark: SparkSession, folder: str, refresh_subset: bool = False) -> DataFrame:
    """Build the city-day table from the saved subset (no demographics), write
    it as CSV with a header, replacing earlier output, and return it read back
    with declared types."""
    incidents = accidents_subset(spark, folder, refresh=refresh_subset)
    _, weather, holiday_dates = _inputs(spark, folder)
    table = city_day_features(incidents, weather, holiday_dates)
    path = city_day_path(spark, folder)
    saved.write_csv(table, path)
    return saved.read_csv(spark, path, CITY_DAY_SCHEMA)


def city_day_from_csv(spark: SparkSession, incidents: str, weather_folder: str, holidays: str,
                      stations: DataFrame, out: str, demographics: str | None = None) -> DataFrame:
    """``city_day_job`` for raw CSV files: incidents, a folder with a weather file per station, and holidays.

    With a ``demographics`` file the table also has its columns and the rate
    of incidents per 100,000 people.

    The incidents of the study years are saved under ``out`` first, so the wide
    CSV is parsed once; the table is written there as CSV and returned as read
    back.  Fails, writing nothing, when no incident qualifies.
    """
    subset = saved.reuse_or_build(
        spark, f"{out}/incidents",
        lambda: clean.accidents_subset(files.read_incidents_csv(spark, incidents), stations, SUBSET_YEARS),
        refresh=True, require_rows=True)
    weather = enrich.load_weather(files.read_weather_dir(spark, weather_folder), stations)
    holiday_dates = enrich.distinct_holidays(files.read_holidays_csv(spark, holidays))
    people = files.read_demographics_csv(spark, demographics) if demographics else None
    table = city_day_features(subset, weather, holiday_dates, people)
    saved.write_csv(table, f"{out}/city_day")
    return saved.read_csv(spark, f"{out}/city_day", table.schema)


def city_day_path(spark: SparkSession, folder: str) -> str:
    return input_path(spark, "city_day", folder, SUBSET_YEARS)


def city_day_table(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The written city-day table for analysis jobs; built by ``city_day_job``
    when no complete copy exists for this input, or when ``refresh`` is set."""
    path = city_day_path(spark, folder)
    if refresh or not is_complete(spark, path):
        city_day_job(spark, folder, refresh_subset=refresh)
    return saved.read_csv(spark, path, CITY_DAY_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).
# Tests compare the jobs above with these statements.
# ---------------------------------------------------------------------------

# Accepted time and date text shapes, as in roadlens.functions.parsing.
_TS = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_D = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def _parse_ts_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_TS}') THEN try_cast({col} AS TIMESTAMP) END"


def _parse_date_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_D}') THEN try_cast({col} AS DATE) END"


LOAD_ACCIDENTS_SQL = f"""
SELECT ID, Start_Time, City, State, Severity, CAST(Start_Time AS DATE) AS Date
FROM (SELECT ID, {_parse_ts_sql('Start_Time')} AS Start_Time, City, State, Severity FROM accidents)
WHERE Start_Time IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL AND Severity IS NOT NULL
  AND year(Start_Time) BETWEEN 2016 AND 2021
  AND City IN (SELECT City FROM stations) AND State IN (SELECT State FROM stations)
"""

ACCIDENTS_SUBSET_SQL = f"""
SELECT ID, Start_Time, City, State, Severity, CAST(Start_Time AS DATE) AS Date
FROM (SELECT ID, {_parse_ts_sql('Start_Time')} AS Start_Time, City, State, Severity FROM accidents
      WHERE substr(Start_Time, 1, 4) IN ('2016', '2021'))
WHERE Start_Time IS NOT NULL
  AND City IN (SELECT City FROM stations) AND State IN (SELECT State FROM stations)
"""

LOAD_WEATHER_SQL = f"""
SELECT coalesce(s.City, w.station) AS City, s.State AS State, w.Date, w.Temperature, w.Precipitation
FROM (SELECT station, {_parse_date_sql('"date"')} AS Date,
             CAST(actual_mean_temp AS DOUBLE) AS Temperature,
             CASE WHEN isnan(actual_precipitation) THEN NULL ELSE actual_precipitation END AS Precipitation
      FROM weather_daily) w
LEFT JOIN stations s ON s.Station = w.station
WHERE w.Date IS NOT NULL
"""

DISTINCT_HOLIDAYS_SQL = f"""
SELECT Date, CAST(coalesce(max(Is_Holiday), 1) AS INTEGER) AS Is_Holiday
FROM (SELECT {_parse_date_sql('Date')} AS Date, Is_Holiday FROM holidays)
WHERE Date IS NOT NULL GROUP BY Date
"""


def _city_day_sql(incidents_sql: str, with_demographics: bool) -> str:
    demo_join = "LEFT JOIN demographics d ON d.City = c.City" if with_demographics else ""
    demo_cols = (", d.Population, d.Density, d.MedianIncome, "
                 "CASE WHEN d.Population IS NULL OR d.Population = 0 THEN NULL "
                 "ELSE c.AccidentCount / d.Population * 100000.0 END AS AccidentsPer100k"
                 if with_demographics else "")
    demo_order = ", Population NULLS FIRST, Density NULLS FIRST, MedianIncome NULLS FIRST" \
        if with_demographics else ""
    demo_out = "Population, Density, MedianIncome, AccidentsPer100k, " if with_demographics else ""
    return f"""
WITH incidents AS ({incidents_sql}),
weather AS ({LOAD_WEATHER_SQL}),
hol AS ({DISTINCT_HOLIDAYS_SQL}),
agg AS (
  SELECT City, State, Date, CAST(count(*) AS BIGINT) AS AccidentCount,
         avg(Severity) AS AverageSeverity, max(Severity) AS MaxSeverity,
         CASE WHEN max(Severity) >= 3 THEN 1 ELSE 0 END AS HighSeverityFlag
  FROM incidents GROUP BY City, State, Date),
c AS (
  SELECT a.*, w.Temperature, w.Precipitation, coalesce(h.Is_Holiday, 0) AS Is_Holiday,
         year(a.Date) AS Year, month(a.Date) AS Month, isodow(a.Date) - 1 AS DayOfWeek,
         CASE WHEN isodow(a.Date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN month(a.Date) IN (12, 1, 2) THEN 'Winter' WHEN month(a.Date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(a.Date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS Season,
         CASE WHEN w.Precipitation > 0 THEN 1 ELSE 0 END AS is_rainy
  FROM agg a
  LEFT JOIN weather w ON w.City = a.City AND w.State = a.State AND w.Date = a.Date
  LEFT JOIN hol h ON h.Date = a.Date),
e AS (SELECT c.*{demo_cols} FROM c {demo_join})
SELECT City, State, Date, AccidentCount, AverageSeverity, MaxSeverity, HighSeverityFlag,
       Temperature, Precipitation, Is_Holiday, Year, Month, DayOfWeek, is_weekend, Season, is_rainy,
       {demo_out}
       CAST(lag(AccidentCount) OVER w AS DOUBLE) AS AccidentCount_lag1,
       avg(AccidentCount) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS AccidentCount_7d_ma
FROM e
WINDOW w AS (PARTITION BY City ORDER BY Date, State, Temperature NULLS FIRST,
             Precipitation NULLS FIRST{demo_order})
"""


CITY_DAY_DATASET_SQL = _city_day_sql(LOAD_ACCIDENTS_SQL, with_demographics=True)
CITY_DAY_JOB_SQL = _city_day_sql(ACCIDENTS_SUBSET_SQL, with_demographics=False)
