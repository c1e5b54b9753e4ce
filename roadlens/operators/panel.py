"""The city-day panel: incidents rolled up to one row per place and day, with
calendar, weather-flag and lag features.

Incidents are aggregated before any join (partial aggregation runs map-side,
so a place holding a large share of incidents never sends its raw rows
through a shuffle).  The lag features then need one exchange by City; a
City's partition holds at most one row per day and place, so window state is
bounded by the calendar, not by the incident volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import day_of_week, flag, is_weekend, season


def aggregate_city_day(incidents: DataFrame, keys=("City", "State", "Date"),
                       count_col: str | None = None) -> DataFrame:
    """AccidentCount, AverageSeverity, MaxSeverity and HighSeverityFlag per key.

    AccidentCount counts rows (repeats included) unless ``count_col`` names a
    column whose non-null values are counted instead.  Severity means and
    maxima skip NULLs; HighSeverityFlag is 1 when MaxSeverity >= 3, else 0.
    Rows with a NULL key are dropped first.
    """
    keys = list(keys)
    counted = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    df = incidents.where(present)
    agg = df.groupBy(*keys).agg(
        counted.cast("bigint").alias("AccidentCount"),
        F.avg("Severity").cast("double").alias("AverageSeverity"),
        F.max("Severity").cast("int").alias("MaxSeverity"))
    return agg.withColumn("HighSeverityFlag", flag(F.col("MaxSeverity") >= 3))


def add_calendar_features(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Year, Month, DayOfWeek (Monday 0), is_weekend and Season."""
    return df.withColumns({
        "Year": F.year(date_col).cast("int"),
        "Month": F.month(date_col).cast("int"),
        "DayOfWeek": day_of_week(date_col),
        "is_weekend": is_weekend(date_col).cast("int"),
    }).withColumn("Season", season("Month"))


def add_weather_condition_flags(df: DataFrame) -> DataFrame:
    """is_rainy / is_snowy / low_visibility, each only when its input column exists.

    Unknown weather counts as clear (0).
    """
    rules = {"Precipitation": ("is_rainy", lambda c: c > 0),
             "Snow": ("is_snowy", lambda c: c > 0),
             "Visibility": ("low_visibility", lambda c: c < 5)}
    for source, (name, rule) in rules.items():
        if source in df.columns:
            df = df.withColumn(name, flag(rule(F.col(source))).cast("int"))
    return df


def add_lag_features(df: DataFrame, value_col: str = "AccidentCount", partition_cols=("City",),
                     order_cols=("Date", "State"), tie_breakers=(), include_current: bool = True) -> DataFrame:
    """``<value>_lag1`` (previous row's value) and ``<value>_7d_ma`` (mean of this
    row and up to six rows before) within each partition.

    These count rows, not calendar days: a day without incidents has no row and
    is skipped.  ``include_current=False`` averages the seven previous rows
    instead, so the average never contains the value it is used to predict.
    ``tie_breakers`` settle the order of rows equal on ``order_cols``.
    """
    order = [F.col(c).asc_nulls_first() for c in list(order_cols) + list(tie_breakers)]
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    frame = w.rowsBetween(-6, 0) if include_current else w.rowsBetween(-7, -1)
    return df.withColumns({
        f"{value_col}_lag1": F.lag(F.col(value_col).cast("double"), 1).over(w),
        f"{value_col}_7d_ma": F.avg(F.col(value_col).cast("double")).over(frame),
    })


def day_positions(df: DataFrame, series_cols=("station",), order_cols=("date",), out_col: str = "position") -> DataFrame:
    """Zero-based position of each row in its series, in date order (for
    plotting a series against its row number rather than the calendar)."""
    w = Window.partitionBy(*series_cols).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.withColumn(out_col, (F.row_number().over(w) - 1).cast("int"))
