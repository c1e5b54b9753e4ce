import os

from helpers import rows
from pyspark.sql import functions as F

from roadlens.sources import tables
from roadlens.sources.saved import write_csv
from roadlens.operators import enrich, panel
from roadlens.plans import city_day


def test_day_positions(spark):
    import datetime as dt
    df = spark.createDataFrame([("K", dt.date(2016, 1, d)) for d in (5, 1, 3)], "station string, date date")
    got = sorted((r.date.day, r.position) for r in panel.day_positions(df).collect())
    assert got == [(1, 0), (3, 1), (5, 2)]


def test_city_day_table_from_files_takes_city_facts(spark, sf0001, scratch):
    for name in ("accidents", "holidays", "demographics"):
        write_csv(tables.read_table(spark, sf0001, name), f"{scratch}/{name}")
    stations = tables.stations(spark, sf0001)
    code = stations.select("Station").first()[0]
    write_csv(tables.weather_daily(spark, sf0001).where(F.col("station") == code).drop("station").coalesce(1), f"{scratch}/one")
    os.makedirs(f"{scratch}/weather")
    part, = [f for f in os.listdir(f"{scratch}/one") if f.endswith(".csv")]
    os.rename(f"{scratch}/one/{part}", f"{scratch}/weather/{code}.csv")
    got = city_day.city_day_from_csv(spark, f"{scratch}/accidents", f"{scratch}/weather", f"{scratch}/holidays", stations,
                                     f"{scratch}/out", f"{scratch}/demographics")
    weather = enrich.load_weather(tables.weather_daily(spark, sf0001).where(F.col("station") == code), stations)
    want = city_day.city_day_features(city_day.accidents_subset(spark, sf0001), weather,
                                      enrich.distinct_holidays(tables.holidays(spark, sf0001)), tables.demographics(spark, sf0001))
    assert got.columns == want.columns and "AccidentsPer100k" in got.columns and rows(got) == rows(want)
