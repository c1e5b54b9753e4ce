"""Cleaning raw incident reports.

Incidents are kept only for places that have a weather station.  By
default City and State are tested separately against the station list (a
city named like a station city, in any station state, is kept);
``match_pairs=True`` tests the (City, State) pair instead.  Values are
compared as exact text: case and stray spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.parsing import minutes_between, parse_timestamp, year_prefix_range
from roadlens.functions.calendar import day_of_week

INCIDENT_COLUMNS = ["ID", "Start_Time", "City", "State", "Severity", "Date"]


def restrict_to_station_places(df: DataFrame, stations: DataFrame, match_pairs: bool = False) -> DataFrame:
    """Keep rows whose place appears in the station list (left semi joins).

    The station side is reduced to distinct values first; Spark broadcasts it
    when its measured size is under the broadcast threshold and shuffles
    otherwise, so a large station list still works.
    """
    if match_pairs:
        return df.join(stations.select("City", "State").distinct(), ["City", "State"], "left_semi")
    cities = stations.select("City").distinct()
    states = stations.select("State").distinct()
    return df.join(cities, "City", "left_semi").join(states, "State", "left_semi")


def load_accidents(accidents: DataFrame, stations: DataFrame, first_year: int = 2016,
                   last_year: int = 2021, match_pairs: bool = False, carry=()) -> DataFrame:
    """Cleaned incidents: parsed start time, City, State and Severity present,
    years ``first_year``..``last_year`` inclusive, station places only.

    Output: ID, Start_Time (timestamp_ntz), City, State, Severity, Date, then
    the ``carry`` columns.  Repeated reports stay repeated.
    """
    start = parse_timestamp("Start_Time")
    df = (accidents
          .where(year_prefix_range("Start_Time", first_year, last_year))
          .where(F.col("City").isNotNull() & F.col("State").isNotNull() & F.col("Severity").isNotNull())
          .select("ID", start.alias("Start_Time"), "City", "State", "Severity", *carry)
          # One membership test: the parse runs once per row and a NULL time fails it.
          .where(F.year("Start_Time").isin(list(range(first_year, last_year + 1)))))
    df = restrict_to_station_places(df, stations, match_pairs)
    return df.select(*INCIDENT_COLUMNS[:-1], F.to_date("Start_Time").alias("Date"), *carry)


def accidents_subset(accidents: DataFrame, stations: DataFrame, years=(2016, 2021),
                     match_pairs: bool = False) -> DataFrame:
    """Incidents whose start-time text begins with one of ``years`` (a set, not a
    range), in station places, with a parseable start time.  Null Severity is kept.
    """
    prefixes = [str(y) for y in years]
    prefix_test = None
    for p in prefixes:
        test = F.col("Start_Time").startswith(p)
        prefix_test = test if prefix_test is None else (prefix_test | test)
    df = (accidents.where(prefix_test)
          .select("ID", parse_timestamp("Start_Time").alias("Start_Time"), "City", "State", "Severity")
          .where(F.col("Start_Time").isNotNull()))
    df = restrict_to_station_places(df, stations, match_pairs)
    return df.select(*INCIDENT_COLUMNS[:-1], F.to_date("Start_Time").alias("Date"))


def valid_coordinates(lat: str = "Start_Lat", lng: str = "Start_Lng") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], both present; (0, 0) passes."""
    return (F.col(lat).isNotNull() & F.col(lng).isNotNull()
            & F.col(lat).between(-90.0, 90.0) & F.col(lng).between(-180.0, 180.0))


def filter_coordinates(accidents: DataFrame, lat: str = "Start_Lat", lng: str = "Start_Lng") -> DataFrame:
    """Drop incidents with missing or impossible coordinates."""
    return accidents.where(valid_coordinates(lat, lng)).select("ID", lat, lng, "City", "State")


def time_parts(accidents: DataFrame) -> DataFrame:
    """Parsed start and end times with year, month, day, hour, weekday and duration.

    Rows whose start time does not parse are dropped; an unparseable end time
    is NULL, and so is the duration when the end is missing or earlier.
    """
    df = accidents.select("ID", parse_timestamp("Start_Time").alias("Start_Time"),
                          parse_timestamp("End_Time").alias("End_Time"))
    df = df.where(F.col("Start_Time").isNotNull())
    return df.select(
        "ID", "Start_Time", "End_Time",
        F.year("Start_Time").alias("Year"), F.month("Start_Time").alias("Month"),
        F.dayofmonth("Start_Time").alias("Day"), F.hour("Start_Time").alias("Hour"),
        day_of_week(F.to_date("Start_Time")).alias("DayOfWeek"),
        F.when(F.col("End_Time") >= F.col("Start_Time"),
               minutes_between("Start_Time", "End_Time")).alias("duration_minutes"))


# Rejection reasons of the incident quarantine, in the order they are reported.
QUARANTINE_REASONS = ["bad_start_time", "missing_city", "untrimmed_city", "bad_state",
                      "bad_severity", "bad_coordinates", "end_before_start"]


def incident_problems(accidents: DataFrame) -> DataFrame:
    """Every raw row with ``valid`` and the list of reasons that apply to it."""
    start = parse_timestamp("Start_Time")
    end = parse_timestamp("End_Time")
    city = F.col("City")
    checks = [
        ("bad_start_time", start.isNull()),
        ("missing_city", city.isNull() | city.rlike(r"^\s*$")),
        ("untrimmed_city", F.coalesce(city.rlike(r"^\s|\s$"), F.lit(False))),
        ("bad_state", ~F.coalesce(F.col("State").rlike("^[A-Z]{2}$"), F.lit(False))),
        ("bad_severity", ~F.coalesce(F.col("Severity").between(1, 4), F.lit(False))),
        ("bad_coordinates", ~valid_coordinates()),
        ("end_before_start", F.coalesce(end < start, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return accidents.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
