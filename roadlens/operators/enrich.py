"""Weather, holiday and demographic enrichment of incident data.

All joins are left outer equi-joins on natural keys.  Small dimension tables
(stations, holiday dates, demographics) are broadcast by Spark when their
measured size is under the broadcast threshold; beyond it the same plan falls
back to a shuffle join, so nothing here assumes a dimension fits in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.calendar import flag
from roadlens.functions.parsing import nan_to_null, parse_date


def station_places(weather: DataFrame, stations: DataFrame, station_col: str = "station") -> DataFrame:
    """Attach (City, State) of each reading's station.

    A station missing from the station list keeps its code as City and gets a
    NULL State, so its readings stay visible instead of disappearing.
    """
    places = stations.select(F.col("Station").alias("_station"), F.col("City").alias("_city"),
                             F.col("State").alias("_state"))
    joined = weather.join(places, weather[station_col] == places["_station"], "left")
    return (joined.withColumn("City", F.coalesce("_city", F.col(station_col)))
            .withColumn("State", F.col("_state")).drop("_station", "_city", "_state"))


def load_weather(weather_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily weather per place: City, State, Date, Temperature, Precipitation.

    Rows whose date text does not parse are dropped; repeated days stay
    repeated; NaN precipitation becomes NULL.
    """
    df = weather_daily.select(
        "station", parse_date("date").alias("Date"),
        F.col("actual_mean_temp").cast("double").alias("Temperature"),
        nan_to_null("actual_precipitation").alias("Precipitation"))
    df = df.where(F.col("Date").isNotNull())
    return station_places(df, stations).select("City", "State", "Date", "Temperature", "Precipitation")


def distinct_holidays(holidays: DataFrame, date_col: str = "Date") -> DataFrame:
    """One row per parsed holiday date with the largest Is_Holiday of its rows
    (1 when the list has no flag or every flag is NULL)."""
    has_flag = "Is_Holiday" in holidays.columns
    flag_col = F.col("Is_Holiday") if has_flag else F.lit(None).cast("int")
    df = holidays.select(parse_date(date_col).alias("Date"), flag_col.alias("Is_Holiday"))
    return (df.where(F.col("Date").isNotNull()).groupBy("Date")
            .agg(F.coalesce(F.max("Is_Holiday"), F.lit(1)).cast("int").alias("Is_Holiday")))


def add_holiday_flag(df: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Is_Holiday from the distinct holiday list; 0 for unlisted dates."""
    return (df.join(holiday_dates, "Date", "left")
            .withColumn("Is_Holiday", F.coalesce("Is_Holiday", F.lit(0)).cast("int")))


def add_weather(df: DataFrame, weather: DataFrame, keys=("City", "State", "Date")) -> DataFrame:
    """Left join daily weather; several readings of one key repeat the row."""
    keys = list(keys)
    clashes = [c for c in weather.columns if c in df.columns and c not in keys]
    for c in clashes:
        weather = weather.withColumnRenamed(c, f"{c}_weather")
    return df.join(weather, keys, "left")


def add_demographics(df: DataFrame, demographics: DataFrame | None, count_col: str = "AccidentCount") -> DataFrame:
    """Join city facts on City alone and derive AccidentsPer100k.

    Demographics are keyed by name only, so a name shared by several states
    repeats the row once per demographic row.  A right-hand column that clashes
    with an existing one gets a ``_demo`` suffix.  A NULL or zero population
    gives a NULL rate.  Passing ``None`` returns ``df`` unchanged.
    """
    if demographics is None:
        return df
    for c in demographics.columns:
        if c != "City" and c in df.columns:
            demographics = demographics.withColumnRenamed(c, f"{c}_demo")
    out = df.join(demographics, "City", "left")
    if "Population" in demographics.columns:
        out = out.withColumn("AccidentsPer100k",
                             F.try_divide(F.col(count_col).cast("double"), F.col("Population")) * 100000.0)
    return out


def weather_flags(weather_daily: DataFrame, stations: DataFrame, max_visibility: float = 1.0) -> DataFrame:
    """Rain, snow, low-visibility and fog flags per place and day of weather.

    is_rainy: precipitation > 0; is_snowy: snow > 0; low_visibility: visibility < 5;
    is_foggy: visibility < ``max_visibility``.  NULL or NaN inputs give 0.
    """
    df = weather_daily.select(
        "station", parse_date("date").alias("Date"),
        nan_to_null("actual_precipitation").alias("_p"), nan_to_null("snow").alias("_s"),
        nan_to_null("visibility").alias("_v")).where(F.col("Date").isNotNull())
    df = station_places(df, stations)
    return df.select(
        "City", "State", "Date",
        flag(F.col("_p") > 0).alias("is_rainy"), flag(F.col("_s") > 0).alias("is_snowy"),
        flag(F.col("_v") < 5).alias("low_visibility"),
        flag(F.col("_v") < F.lit(float(max_visibility))).alias("is_foggy"))


def holiday_adjacency(df: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """pre_holiday / post_holiday: the next / previous calendar day is a day-off holiday."""
    days_off = holiday_dates.where(F.col("Is_Holiday") == 1).select("Date")
    pre = days_off.select(F.date_sub("Date", 1).alias("Date"), F.lit(1).alias("pre_holiday"))
    post = days_off.select(F.date_add("Date", 1).alias("Date"), F.lit(1).alias("post_holiday"))
    return (df.join(pre, "Date", "left").join(post, "Date", "left")
            .withColumn("pre_holiday", F.coalesce("pre_holiday", F.lit(0)))
            .withColumn("post_holiday", F.coalesce("post_holiday", F.lit(0))))
