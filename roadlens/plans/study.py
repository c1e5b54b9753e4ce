"""Statistical questions over the city-day table.

* Do rainy days have more incidents than dry ones?  (Welch t, Mann-Whitney U)
* Is severity different on holidays?                 (Welch t)
* Does rain amount move with incident counts?        (Spearman rho)
* Does temperature?                                  (Pearson r)
* Do weekdays, weekends and holidays differ?         (one-way ANOVA)
* How many times more incidents does bad weather bring?  (rate ratio within place and month)

All tests use every row (no sampling) and report NULL statistics instead of
failing when a cohort is empty or a column is constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import enrich, hypothesis, sampling
from roadlens.plans import city_day
from roadlens.plans.city_day import (CITY_DAY_JOB_SQL, DISTINCT_HOLIDAYS_SQL, LOAD_ACCIDENTS_SQL,
                                     LOAD_WEATHER_SQL)
from roadlens.plans.weather import WEATHER_FLAGS_SQL
from roadlens.sources import tables

ALPHA = 0.05
COHORT_SAMPLE_SIZE = 5000
# Weather conditions and the flags that mark their days.
CONDITIONS = {"rainy": "is_rainy", "snowy": "is_snowy", "low_visibility": "low_visibility", "foggy": "is_foggy"}


def welch_ttest_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily incident count on rainy against dry city-days."""
    return hypothesis.welch_ttest(city_day.city_day_table(spark, folder), "AccidentCount", "is_rainy", ALPHA)


def welch_ttest_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily severity on holidays against other days."""
    return hypothesis.welch_ttest(city_day.city_day_table(spark, folder), "AverageSeverity", "Is_Holiday", ALPHA)


def spearman_rain_count(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.spearman_test(city_day.city_day_table(spark, folder), "Precipitation", "AccidentCount", ALPHA)


def pearson_test(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.pearson_test(city_day.city_day_table(spark, folder), "Temperature", "AccidentCount", ALPHA)


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.mann_whitney(city_day.city_day_table(spark, folder), "AccidentCount", "is_rainy", ALPHA)


def day_type(cd: DataFrame) -> DataFrame:
    """'holiday' beats 'weekend' beats 'weekday'."""
    return cd.withColumn("day_type", F.when(F.col("Is_Holiday") == 1, "holiday")
                         .when(F.col("is_weekend") == 1, "weekend").otherwise("weekday"))


def anova_day_type(spark: SparkSession, folder: str) -> DataFrame:
    cd = day_type(city_day.city_day_table(spark, folder))
    return hypothesis.one_way_anova(cd, "AccidentCount", "day_type", ALPHA)


def hypothesis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three headline tests side by side: statistic, p-value, decision."""
    cd = city_day.city_day_table(spark, folder)
    rain = hypothesis.welch_ttest(cd, "AccidentCount", "is_rainy", ALPHA).select(
        F.lit("rain_count").alias("test"), (F.col("n1") + F.col("n0")).alias("n"),
        F.col("t").alias("statistic"), "p_value", "reject")
    holiday = hypothesis.welch_ttest(cd, "AverageSeverity", "Is_Holiday", ALPHA).select(
        F.lit("holiday_severity").alias("test"), (F.col("n1") + F.col("n0")).alias("n"),
        F.col("t").alias("statistic"), "p_value", "reject")
    spearman = hypothesis.spearman_test(cd, "Precipitation", "AccidentCount", ALPHA).select(
        F.lit("precipitation_count").alias("test"), "n", F.col("rho").alias("statistic"), "p_value", "reject")
    return rain.unionByName(holiday).unionByName(spearman)


def cohort_sample(spark: SparkSession, folder: str, seed: int = 42, size: int = COHORT_SAMPLE_SIZE) -> DataFrame:
    """Up to ``size`` city-days per rain cohort, drawn without replacement."""
    cd = city_day.city_day_table(spark, folder).where(F.col("AccidentCount").isNotNull())
    rows = cd.select("is_rainy", "City", "State", "Date", "AccidentCount",
                     "Temperature", "Precipitation")
    return sampling.sample_per_group(rows, "is_rainy", size, seed).select(
        "is_rainy", "City", "State", "Date", "AccidentCount")


def _holiday_dates(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.distinct_holidays(tables.holidays(spark, folder))


def holiday_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Flags for the day before and the day after a day-off holiday."""
    cd = city_day.city_day_table(spark, folder)
    out = enrich.holiday_adjacency(cd, _holiday_dates(spark, folder))
    return out.select("City", "State", "Date", "Is_Holiday", "pre_holiday", "post_holiday")


def holiday_effect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and severity on holidays, the days around them and other days."""
    cd = enrich.holiday_adjacency(city_day.city_day_table(spark, folder), _holiday_dates(spark, folder))
    kind = (F.when(F.col("Is_Holiday") == 1, "holiday").when(F.col("pre_holiday") == 1, "pre_holiday")
            .when(F.col("post_holiday") == 1, "post_holiday").otherwise("other"))
    return cd.withColumn("day_type", kind).groupBy("day_type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("AccidentCount").cast("double")).alias("mean_count"),
        F.avg("AverageSeverity").alias("mean_severity"),
        F.avg(F.col("HighSeverityFlag").cast("double")).alias("high_share"))


def rain_lag_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Incident counts by rain on the day and on the day before.

    Wet roads persist after rain stops; splitting city-days by whether it
    rained that day and the previous day separates the two effects.  The
    previous day's rain comes from the place's weather readings (any reading
    with precipitation > 0); a day without readings counts as dry, as in
    the rain flag.
    """
    cd = city_day.city_day_table(spark, folder)
    wet = (enrich.load_weather(tables.weather_daily(spark, folder), tables.stations(spark, folder))
           .groupBy("City", "State", "Date")
           .agg(F.max(F.when(F.col("Precipitation") > 0, 1).otherwise(0)).alias("rained_yesterday"))
           .withColumn("Date", F.date_add("Date", 1)))
    joined = cd.join(wet, ["City", "State", "Date"], "left").withColumn(
        "rained_yesterday", F.coalesce("rained_yesterday", F.lit(0)))
    return joined.groupBy("is_rainy", "rained_yesterday").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("AccidentCount").cast("double")).alias("mean_count"),
        F.avg(F.col("HighSeverityFlag").cast("double")).alias("high_share"))


def rain_lag_effect_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incident count on dry city-days after a rainy day against those after a dry day.

    The day before is the calendar day, with or without incidents.  City-days
    whose day before has no known precipitation are left out.
    """
    dry = city_day.city_day_table(spark, folder).where("is_rainy = 0")
    before = (enrich.load_weather(tables.weather_daily(spark, folder), tables.stations(spark, folder))
              .where("Precipitation is not null").groupBy("City", "State", F.date_add("Date", 1).alias("Date"))
              .agg(F.max((F.col("Precipitation") > 0).cast("int")).alias("rained_yesterday")))
    return hypothesis.welch_ttest(dry.join(before, ["City", "State", "Date"]), "AccidentCount", "rained_yesterday",
                                  ALPHA)


def weather_relative_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How many times more incidents a day brings with rain, snow, low visibility or fog than without.

    Days are compared within the same place and month, so that neither busy
    places nor seasons count as weather (a Mantel-Haenszel rate ratio).  Every
    day with weather readings counts, also without incidents.
    """
    place_day = ["City", "State", "Date"]
    years = F.year("Date").between(city_day.FIRST_YEAR, city_day.LAST_YEAR)
    flags = enrich.weather_flags(tables.weather_daily(spark, folder), tables.stations(spark, folder))
    days = (flags.where(F.col("State").isNotNull() & years).groupBy(*place_day)
            .agg(*[F.max(flag).alias(name) for name, flag in CONDITIONS.items()]))
    incidents = city_day.load_accidents(spark, folder).groupBy(*place_day).agg(F.count("*").alias("incidents"))
    months = (days.join(incidents, place_day, "left").na.fill(0, ["incidents"])
              .groupBy("City", "State", F.trunc("Date", "month"))
              .agg(F.count("*").alias("days"), F.sum("incidents").alias("incidents"),
                   *[F.sum(name).alias(f"{name}_days") for name in CONDITIONS],
                   *[F.sum(F.col(name) * F.col("incidents")).alias(f"{name}_incidents") for name in CONDITIONS]))
    return months.agg(F.array(*[_relative_risk(name) for name in CONDITIONS]).alias("rows")).select(F.inline("rows"))


def _relative_risk(condition: str) -> Column:
    days, incidents = F.col(f"{condition}_days"), F.col(f"{condition}_incidents")
    other_days, other_incidents = F.col("days") - days, F.col("incidents") - incidents
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    ratio = F.try_divide(F.sum(incidents * other_days / F.col("days")), F.sum(other_incidents * days / F.col("days")))
    return F.struct(F.lit(condition).alias("condition"), total(days).alias("days_with"),
                    total(other_days).alias("days_without"), total(incidents).alias("incidents_with"),
                    total(other_incidents).alias("incidents_without"), ratio.alias("risk_ratio"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  p-values need the incomplete beta function, which
# DuckDB lacks, so only tests whose whole row is arithmetic get a statement.
# ---------------------------------------------------------------------------

HOLIDAY_ADJACENCY_SQL = f"""
WITH cd AS ({CITY_DAY_JOB_SQL}), h AS ({DISTINCT_HOLIDAYS_SQL}),
off AS (SELECT Date FROM h WHERE Is_Holiday = 1)
SELECT City, State, Date, Is_Holiday,
       CASE WHEN Date + INTERVAL 1 DAY IN (SELECT Date FROM off) THEN 1 ELSE 0 END AS pre_holiday,
       CASE WHEN Date - INTERVAL 1 DAY IN (SELECT Date FROM off) THEN 1 ELSE 0 END AS post_holiday
FROM cd"""

RAIN_LAG_EFFECT_SQL = f"""
WITH cd AS ({CITY_DAY_JOB_SQL}), w AS ({LOAD_WEATHER_SQL}),
wet AS (SELECT City, State, Date + INTERVAL 1 DAY AS Date,
               max(CASE WHEN Precipitation > 0 THEN 1 ELSE 0 END) AS rained_yesterday
        FROM w GROUP BY City, State, Date)
SELECT cd.is_rainy, coalesce(wet.rained_yesterday, 0) AS rained_yesterday, count(*) AS rows,
       avg(cd.AccidentCount) AS mean_count, avg(cd.HighSeverityFlag) AS high_share
FROM cd LEFT JOIN wet ON wet.City = cd.City AND wet.State = cd.State AND CAST(wet.Date AS DATE) = cd.Date
GROUP BY 1, 2"""

# Cohort sizes and means of rain_lag_effect_tests.
RAIN_LAG_COHORTS_SQL = f"""
WITH cd AS ({CITY_DAY_JOB_SQL}), w AS ({LOAD_WEATHER_SQL}),
d AS (SELECT AccidentCount AS n, (SELECT max(CASE WHEN w.Precipitation > 0 THEN 1 ELSE 0 END) FROM w
                                  WHERE w.City = cd.City AND w.State = cd.State AND w.Date + 1 = cd.Date
                                    AND w.Precipitation IS NOT NULL) AS wet
      FROM cd WHERE is_rainy = 0)
SELECT count(*) FILTER (wet = 1) AS n1, count(*) FILTER (wet = 0) AS n0,
       avg(n) FILTER (wet = 1) AS mean1, avg(n) FILTER (wet = 0) AS mean0
FROM d"""

HOLIDAY_EFFECT_SUMMARY_SQL = f"""
WITH a AS ({HOLIDAY_ADJACENCY_SQL.replace('SELECT City, State, Date, Is_Holiday,', 'SELECT cd.*,')})
SELECT CASE WHEN Is_Holiday = 1 THEN 'holiday' WHEN pre_holiday = 1 THEN 'pre_holiday'
            WHEN post_holiday = 1 THEN 'post_holiday' ELSE 'other' END AS day_type,
       count(*) AS rows, avg(AccidentCount) AS mean_count, avg(AverageSeverity) AS mean_severity,
       avg(HighSeverityFlag) AS high_share
FROM a GROUP BY 1"""

WEATHER_RELATIVE_RISK_SQL = f"""
WITH f AS ({WEATHER_FLAGS_SQL}), a AS ({LOAD_ACCIDENTS_SQL}),
d AS (SELECT City, State, Date, max(is_rainy) AS rainy, max(is_snowy) AS snowy, max(low_visibility) AS low_visibility,
             max(is_foggy) AS foggy FROM f
      WHERE State IS NOT NULL AND year(Date) BETWEEN 2016 AND 2021 GROUP BY ALL),
i AS (SELECT City, State, Date, count(*) AS incidents FROM a GROUP BY ALL),
l AS (UNPIVOT (SELECT d.*, coalesce(incidents, 0) AS incidents FROM d LEFT JOIN i USING (City, State, Date))
      ON rainy, snowy, low_visibility, foggy INTO NAME condition VALUE has),
g AS (SELECT condition, sum(has) AS n1, sum(1 - has) AS n0, sum(has * incidents) AS a, sum((1 - has) * incidents) AS b
      FROM l GROUP BY condition, City, State, year(Date), month(Date))
SELECT condition, CAST(sum(n1) AS BIGINT) AS days_with, CAST(sum(n0) AS BIGINT) AS days_without,
       CAST(sum(a) AS BIGINT) AS incidents_with, CAST(sum(b) AS BIGINT) AS incidents_without,
       sum(a * n0 / (n1 + n0)) / nullif(sum(b * n1 / (n1 + n0)), 0) AS risk_ratio
FROM g GROUP BY condition"""
