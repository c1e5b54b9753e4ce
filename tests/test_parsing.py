import datetime as dt

from pyspark.sql import functions as F

from roadlens.functions.calendar import day_of_week, is_weekend, season, season_order
from roadlens.functions.parsing import parse_date, parse_timestamp
from roadlens.operators.panel import add_weather_condition_flags


def test_timestamp_text_shapes(spark):
    df = spark.createDataFrame(
        [("2016-02-08 05:46:00.000000000",), ("2014-7-1",), ("junk",), ("2016",), ("03/05/2019 07:10",),
         ("2019-02-30 01:00:00",), ("2018-7-1 6:41:43",), ("",), (None,), ("2017-06-3l 08:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2016, 2, 8, 5, 46), dt.datetime(2014, 7, 1), None, None, None, None,
                   dt.datetime(2018, 7, 1, 6, 41, 43), None, None, None]


def test_date_text_shapes(spark):
    df = spark.createDataFrame([("2016-1-5",), ("2016-01-05",), ("",), ("2016-13-01",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2016, 1, 5), dt.date(2016, 1, 5), None, None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 7, 4),), (dt.date(2016, 7, 9),), (dt.date(2016, 12, 1),)], "d date")
    got = df.select(day_of_week("d"), is_weekend("d"), season(F.month("d")), season_order(season(F.month("d")))).collect()
    assert [tuple(r) for r in got] == [(0, 0, "Summer", 3), (5, 1, "Summer", 3), (3, 0, "Winter", 1)]


def test_weather_flags_treat_unknown_as_clear(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (None,), (float("nan"),)], "Precipitation double")
    df = df.withColumn("Precipitation", F.when(~F.isnan("Precipitation"), F.col("Precipitation")))
    got = [r.is_rainy for r in add_weather_condition_flags(df).collect()]
    assert got == [0, 1, 0, 0]
