"""Exploratory analysis jobs over the city-day table and the cleaned incidents.

Each job reads the written city-day table (``city_day.city_day_table``) or the
cleaned incidents and returns a small summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import SEASON_NAMES, day_of_week, season_order
from roadlens.functions.parsing import minutes_between, parse_timestamp
from roadlens.operators import clean, ordering, profile
from roadlens.plans import city_day
from roadlens.plans.city_day import CITY_DAY_JOB_SQL, LOAD_ACCIDENTS_SQL, LOAD_WEATHER_SQL, _parse_ts_sql
from roadlens.sources import tables

# The five main city-day measures charted as histograms, and the measures
# whose pairwise correlations are reported.
HISTOGRAM_COLUMNS = ["AccidentCount", "AverageSeverity", "HighSeverityFlag", "Temperature", "Precipitation"]
CORRELATION_COLUMNS = ["AccidentCount", "AverageSeverity", "HighSeverityFlag", "Temperature", "Precipitation",
                       "AccidentCount_lag1", "AccidentCount_7d_ma"]


def agg_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per place: total incidents, mean daily incidents, mean of daily mean severity."""
    return city_stats(city_day.city_day_table(spark, folder))


def city_stats(cd: DataFrame) -> DataFrame:
    return cd.groupBy("City", "State").agg(
        F.sum("AccidentCount").cast("bigint").alias("TotalAccidents"),
        F.avg(F.col("AccidentCount").cast("double")).alias("MeanDailyAccidents"),
        F.avg("AverageSeverity").alias("MeanSeverity"))


def top_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` places with most incidents, ties by City then State."""
    stats = city_stats(city_day.city_day_table(spark, folder))
    ranked = profile.top_k(stats, k, [F.col("TotalAccidents").desc(), F.col("City").asc(), F.col("State").asc()])
    return ranked.select("rank", "City", "State", "TotalAccidents", "MeanDailyAccidents", "MeanSeverity")


def agg_by_month(spark: SparkSession, folder: str) -> DataFrame:
    cd = city_day.city_day_table(spark, folder)
    return profile.group_mean(cd, "Month", "AccidentCount").where(F.col("Month").isNotNull())


def agg_by_season(spark: SparkSession, folder: str) -> DataFrame:
    cd = city_day.city_day_table(spark, folder).where(F.col("Season").isin(*SEASON_NAMES))
    means = profile.group_mean(cd, "Season", "AccidentCount")
    return means.select(season_order("Season").alias("season_order"), "Season", "MeanAccidentCount", "rows")


def agg_by_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_mean_median_count(city_day.city_day_table(spark, folder), "is_weekend", "AccidentCount")


def agg_by_holiday(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_mean_median_count(city_day.city_day_table(spark, folder), "Is_Holiday", "AccidentCount")


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_schema(city_day.city_day_table(spark, folder))


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_describe(city_day.city_day_table(spark, folder))


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_missing(city_day.city_day_table(spark, folder))


def sort_preview(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """First rows in (City, Date, State) order, nulls last, for a quick look."""
    cd = city_day.city_day_table(spark, folder)
    order = [F.col(c).asc_nulls_last() for c in ("City", "Date", "State", "Temperature", "Precipitation")]
    head = profile.top_k(cd, k, order, rank_name="position")
    return head.select("position", "City", "State", "Date", "AccidentCount", "Temperature", "Precipitation")


def histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    return profile.histogram(city_day.city_day_table(spark, folder), HISTOGRAM_COLUMNS, bins)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of daily incident counts, rainy against dry days."""
    return profile.box_stats(city_day.city_day_table(spark, folder), "is_rainy", "AccidentCount")


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.corr_matrix(city_day.city_day_table(spark, folder), CORRELATION_COLUMNS)


def skewness(spark: SparkSession, folder: str) -> DataFrame:
    cd = city_day.city_day_table(spark, folder)
    return profile.skewness(cd, profile.numeric_columns(cd))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Incident totals per (Year, Month), per Year (Month NULL) and overall."""
    inc = city_day.load_accidents(spark, folder)
    return (inc.select(F.year("Date").alias("Year"), F.month("Date").alias("Month"))
            .rollup("Year", "Month").agg(F.count(F.lit(1)).alias("incidents")))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents by weekday (Monday 0) and hour of start, with their share of all."""
    inc = city_day.load_accidents(spark, folder)
    counts = (inc.select(day_of_week("Date").alias("DayOfWeek"), F.hour("Start_Time").alias("Hour"))
              .groupBy("DayOfWeek", "Hour").agg(F.count(F.lit(1)).alias("incidents")))
    # At most 7 x 24 rows, so the total is taken over one small partition.
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.withColumn("share", F.col("incidents") / total)


def severity_by_hour_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Share of high-severity incidents by hour of start, on rainy and on dry days.

    A day is rainy when any of its place's readings has rain; days without
    readings count as dry.
    """
    # Counted per place, day and hour before the join, which then never meets single incidents.
    counts = (city_day.load_accidents(spark, folder)
              .groupBy("City", "State", "Date", F.hour("Start_Time").alias("Hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Severity") >= 3).alias("high")))
    rainy = (city_day.load_weather(spark, folder).where("Precipitation > 0").select("City", "State", "Date").distinct()
             .withColumn("rain", F.lit(1)))
    return (counts.join(rainy, ["City", "State", "Date"], "left")
            .groupBy("Hour", F.coalesce("rain", F.lit(0)).alias("is_rainy"))
            .agg(F.sum("n").alias("incidents"), F.sum("high").alias("high_severity"))
            .withColumn("high_share", F.col("high_severity") / F.col("incidents")))


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from start to end of each cleaned incident with a usable end time."""
    acc = tables.accidents(spark, folder)
    inc = clean.load_accidents(acc.withColumn("_end", parse_timestamp("End_Time")).select(
        "ID", "Start_Time", "City", "State", "Severity", "_end"), tables.stations(spark, folder),
        city_day.FIRST_YEAR, city_day.LAST_YEAR, carry=["_end"])
    return (inc.where(F.col("_end").isNotNull() & (F.col("_end") >= F.col("Start_Time")))
            .select("City", "State", minutes_between("Start_Time", "_end").alias("duration")))


def incident_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per place: n, mean, exact median and max incident duration in minutes.

    Durations are nearly distinct per row and one place can hold a large share
    of all incidents, so the median uses the bounded two-pass exact quantile.
    """
    d = _durations(spark, folder)
    moments = d.groupBy("City", "State").agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration").alias("mean_minutes"), F.max("duration").alias("max_minutes"))
    median = ordering.exact_quantile(d, ["City", "State"], "duration", 0.5, out_col="median_minutes")
    return moments.join(median, ["City", "State"]).select(
        "City", "State", "n", "mean_minutes", "median_minutes", "max_minutes")


def approx_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 of incident duration per place.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    ``accuracy`` its rank error is at most 1/accuracy of n (0.01 %), well inside
    a one-percent rank tolerance, whatever the group size.
    """
    d = _durations(spark, folder)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("City", "State").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "City", "State", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_incidents(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per (State, Year): exact rows and a HyperLogLog++ estimate of distinct IDs.

    ``rsd`` is the sketch's relative standard deviation; at 0.01 an error above
    5 % is a five-sigma event.
    """
    inc = city_day.load_accidents(spark, folder)
    return inc.groupBy("State", F.year("Date").alias("Year")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ID", rsd).cast("bigint").alias("approx_ids"))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and year: city-days, those with weather, rainy ones, and the share."""
    cd = city_day.city_day_table(spark, folder)
    return cd.groupBy("City", "State", "Year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Temperature").isNotNull() | F.col("Precipitation").isNotNull()).alias("with_weather"),
        F.count_if(F.col("is_rainy") == 1).alias("rainy")).withColumn(
        "share", F.col("with_weather") / F.col("rows"))


def city_rate_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Places with most incidents per 100,000 residents.

    A place is ranked only when exactly one demographics row carries its name
    and that row has a positive population.
    """
    inc = city_day.load_accidents(spark, folder)
    counts = inc.groupBy("City", "State").agg(F.count(F.lit(1)).alias("incidents"))
    demo = (tables.demographics(spark, folder).groupBy("City")
            .agg(F.count(F.lit(1)).alias("_rows"), F.max("Population").alias("Population"))
            .where((F.col("_rows") == 1) & (F.col("Population") > 0)).drop("_rows"))
    rates = counts.join(demo, "City").withColumn(
        "rate", F.col("incidents") / F.col("Population") * 100000.0)
    ranked = profile.top_k(rates, k, [F.col("rate").desc(), F.col("City").asc(), F.col("State").asc()])
    return ranked.select("rank", "City", "State", "incidents", "Population", "rate")


def keep_top_cities(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Cleaned incidents of the ``n`` places with most incidents."""
    inc = city_day.load_accidents(spark, folder)
    counts = inc.groupBy("City", "State").agg(F.count(F.lit(1)).alias("incidents"))
    top = profile.top_k(counts, n, [F.col("incidents").desc(), F.col("City").asc(), F.col("State").asc()])
    # ``top`` holds at most n rows, so broadcasting it is bounded by the parameter.
    kept = inc.join(F.broadcast(top.select("City", "State")), ["City", "State"], "left_semi")
    return kept.select(*clean.INCIDENT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables).
# ---------------------------------------------------------------------------

def _on_city_day(select: str) -> str:
    return f"WITH cd AS ({CITY_DAY_JOB_SQL})\n{select}"


def _on_incidents(select: str) -> str:
    return f"WITH inc AS ({LOAD_ACCIDENTS_SQL})\n{select}"


AGG_CITY_STATS_SQL = _on_city_day("""
SELECT City, State, CAST(sum(AccidentCount) AS BIGINT) AS TotalAccidents,
       avg(AccidentCount) AS MeanDailyAccidents, avg(AverageSeverity) AS MeanSeverity
FROM cd GROUP BY City, State""")

TOP_CITIES_SQL = _on_city_day("""
SELECT CAST(row_number() OVER (ORDER BY TotalAccidents DESC, City, State) AS INTEGER) AS rank, *
FROM (SELECT City, State, CAST(sum(AccidentCount) AS BIGINT) AS TotalAccidents,
             avg(AccidentCount) AS MeanDailyAccidents, avg(AverageSeverity) AS MeanSeverity
      FROM cd GROUP BY City, State)
ORDER BY TotalAccidents DESC, City, State LIMIT 10""")

AGG_BY_MONTH_SQL = _on_city_day("""
SELECT Month, avg(AccidentCount) AS MeanAccidentCount, count(*) AS rows FROM cd
WHERE Month IS NOT NULL GROUP BY Month""")

AGG_BY_SEASON_SQL = _on_city_day("""
SELECT CAST(CASE Season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END AS INTEGER)
         AS season_order, Season, avg(AccidentCount) AS MeanAccidentCount, count(*) AS rows
FROM cd WHERE Season IN ('Winter', 'Spring', 'Summer', 'Fall') GROUP BY Season""")

AGG_BY_WEEKEND_SQL = _on_city_day("""
SELECT is_weekend, avg(AccidentCount) AS mean, quantile_cont(AccidentCount, 0.5) AS median,
       count(*) AS count FROM cd WHERE is_weekend IS NOT NULL GROUP BY is_weekend""")

AGG_BY_HOLIDAY_SQL = _on_city_day("""
SELECT Is_Holiday, avg(AccidentCount) AS mean, quantile_cont(AccidentCount, 0.5) AS median,
       count(*) AS count FROM cd WHERE Is_Holiday IS NOT NULL GROUP BY Is_Holiday""")

PROFILE_MISSING_SQL = _on_city_day("""
SELECT CAST(row_number() OVER (ORDER BY null_fraction DESC, column_name) AS INTEGER) AS rank,
       column_name, null_fraction
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS {c}" for c in city_day.CITY_DAY_COLUMNS) + """ FROM cd)
      ON COLUMNS(*) INTO NAME column_name VALUE null_fraction)
ORDER BY null_fraction DESC, column_name LIMIT 20""")

SORT_PREVIEW_SQL = _on_city_day("""
SELECT CAST(row_number() OVER (ORDER BY City NULLS LAST, Date NULLS LAST, State NULLS LAST,
                               Temperature NULLS LAST, Precipitation NULLS LAST) AS INTEGER) AS position,
       City, State, Date, AccidentCount, Temperature, Precipitation
FROM cd ORDER BY City NULLS LAST, Date NULLS LAST, State NULLS LAST, Temperature NULLS LAST,
                 Precipitation NULLS LAST LIMIT 5""")

BOX_STATS_SQL = _on_city_day(""", q AS (SELECT is_rainy, quantile_cont(AccidentCount, 0.25) AS q1, quantile_cont(AccidentCount, 0.5) AS median,
                  quantile_cont(AccidentCount, 0.75) AS q3 FROM cd WHERE AccidentCount IS NOT NULL GROUP BY is_rainy)
SELECT q.is_rainy, count(*) AS n, q1, median, q3, q3 - q1 AS iqr,
       CAST(min(CASE WHEN AccidentCount >= q1 - 1.5 * (q3 - q1) THEN AccidentCount END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN AccidentCount <= q3 + 1.5 * (q3 - q1) THEN AccidentCount END) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE AccidentCount < q1 - 1.5 * (q3 - q1) OR AccidentCount > q3 + 1.5 * (q3 - q1)) AS outliers
FROM cd JOIN q USING (is_rainy) WHERE AccidentCount IS NOT NULL
GROUP BY q.is_rainy, q1, median, q3""")

CORR_MATRIX_SQL = _on_city_day(" UNION ALL ".join(
    f"""SELECT '{x}' AS col_x, '{y}' AS col_y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n,
       CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
                 AND count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
            THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS r
FROM cd""" for x in CORRELATION_COLUMNS for y in CORRELATION_COLUMNS))

_SKEW_COLUMNS = ["AccidentCount", "AverageSeverity", "MaxSeverity", "HighSeverityFlag", "Temperature",
                 "Precipitation", "Is_Holiday", "Year", "Month", "DayOfWeek", "is_weekend", "is_rainy",
                 "AccidentCount_lag1", "AccidentCount_7d_ma"]

SKEWNESS_SQL = _on_city_day(" UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n,
       CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0
            THEN sqrt(count({c}) * (count({c}) - 1.0)) / (count({c}) - 2.0)
                 * (avg(power({c} - m, 3)) / power(var_pop({c}), 1.5)) END AS skew
FROM cd, (SELECT avg({c}) AS m FROM cd)""" for c in _SKEW_COLUMNS))

MONTHLY_TREND_SQL = _on_incidents("""
SELECT year(Date) AS Year, month(Date) AS Month, count(*) AS incidents FROM inc
GROUP BY ROLLUP (year(Date), month(Date))""")

HOURLY_PROFILE_SQL = _on_incidents("""
SELECT isodow(Date) - 1 AS DayOfWeek, hour(Start_Time) AS Hour, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM inc GROUP BY ALL""")

SEVERITY_BY_HOUR_WEATHER_SQL = f"""
WITH inc AS ({LOAD_ACCIDENTS_SQL}), w AS ({LOAD_WEATHER_SQL}),
i AS (SELECT hour(Start_Time) AS Hour, Severity,
             CASE WHEN (City, State, Date) IN (SELECT (City, State, Date) FROM w WHERE Precipitation > 0
                                               AND City IS NOT NULL AND State IS NOT NULL)
                  THEN 1 ELSE 0 END AS is_rainy FROM inc)
SELECT Hour, is_rainy, count(*) AS incidents, count(*) FILTER (Severity >= 3) AS high_severity,
       count(*) FILTER (Severity >= 3) / count(*) AS high_share
FROM i GROUP BY Hour, is_rainy"""

INCIDENT_DURATION_STATS_SQL = f"""
WITH a AS (SELECT {_parse_ts_sql('Start_Time')} AS st, {_parse_ts_sql('End_Time')} AS et, City, State, Severity
           FROM accidents),
k AS (SELECT * FROM a WHERE st IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL AND Severity IS NOT NULL
        AND year(st) BETWEEN 2016 AND 2021
        AND City IN (SELECT City FROM stations) AND State IN (SELECT State FROM stations)
        AND et IS NOT NULL AND et >= st),
d AS (SELECT City, State, (epoch_us(et) - epoch_us(st)) / 60000000.0 AS m FROM k)
SELECT City, State, count(*) AS n, avg(m) AS mean_minutes, quantile_cont(m, 0.5) AS median_minutes,
       max(m) AS max_minutes FROM d GROUP BY City, State"""

WEATHER_COVERAGE_SQL = _on_city_day("""
SELECT City, State, Year, count(*) AS rows,
       count(*) FILTER (WHERE Temperature IS NOT NULL OR Precipitation IS NOT NULL) AS with_weather,
       count(*) FILTER (WHERE is_rainy = 1) AS rainy,
       count(*) FILTER (WHERE Temperature IS NOT NULL OR Precipitation IS NOT NULL) / count(*) AS share
FROM cd GROUP BY City, State, Year""")

CITY_RATE_RANKING_SQL = _on_incidents("""
, c AS (SELECT City, State, count(*) AS incidents FROM inc GROUP BY City, State),
d AS (SELECT City, max(Population) AS Population FROM demographics GROUP BY City
      HAVING count(*) = 1 AND max(Population) > 0),
r AS (SELECT c.City, c.State, c.incidents, d.Population, c.incidents / d.Population * 100000.0 AS rate
      FROM c JOIN d USING (City))
SELECT CAST(row_number() OVER (ORDER BY rate DESC, City, State) AS INTEGER) AS rank, City, State, incidents,
       Population, rate FROM r ORDER BY rate DESC, City, State LIMIT 10""")

KEEP_TOP_CITIES_SQL = _on_incidents("""
, top AS (SELECT City, State FROM inc GROUP BY City, State ORDER BY count(*) DESC, City, State LIMIT 10)
SELECT inc.* FROM inc SEMI JOIN top USING (City, State)""")

APPROX_DISTINCT_INCIDENTS_EXACT_SQL = _on_incidents("""
SELECT State, year(Date) AS Year, count(*) AS rows, count(DISTINCT ID) AS distinct_ids FROM inc GROUP BY ALL""")

HISTOGRAM_SQL = _on_city_day("""
, v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM cd WHERE {c} IS NOT NULL"
    for c in HISTOGRAM_COLUMNS) + """),
r0 AS (SELECT column_name, min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
g AS (SELECT column_name, lo, hi, b AS bin, lo + (hi - lo) * b / 30.0 AS lower, lo + (hi - lo) * (b + 1) / 30.0 AS upper
      FROM r, range(0, 30) t(b)),
placed AS (SELECT g.column_name, g.bin FROM v JOIN g ON v.column_name = g.column_name
           AND ((v.value >= g.lower AND v.value < g.upper) OR (g.bin = 29 AND v.value >= g.lower)))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper, count(p.bin) AS count
FROM g LEFT JOIN placed p ON p.column_name = g.column_name AND p.bin = g.bin
GROUP BY g.column_name, g.bin, g.lower, g.upper""")

PROFILE_SCHEMA_SQL = _on_city_day(" UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, count(*) AS rows FROM cd"
    for i, f in enumerate(city_day.CITY_DAY_SCHEMA.fields)))

_DESCRIBE_NUMERIC = [f.name for f in city_day.CITY_DAY_SCHEMA.fields
                     if f.dataType.simpleString() in ("int", "bigint", "double")]
_DESCRIBE_TEXT = [f.name for f in city_day.CITY_DAY_SCHEMA.fields if f.dataType.simpleString() == "string"]

PROFILE_DESCRIBE_SQL = _on_city_day(" UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top,
       CAST(NULL AS BIGINT) AS freq FROM cd""" for c in _DESCRIBE_NUMERIC] +
    [f"""SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN count({c}) > 0 THEN count(DISTINCT {c}) END,
       (SELECT {c} FROM cd WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1),
       (SELECT count(*) FROM cd WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)
FROM cd""" for c in _DESCRIBE_TEXT]))
