"""The daily forecast: what it may know, and that it beats the training mean."""

import datetime as dt

from pyspark.sql import functions as F

from roadlens.operators import forecast
from roadlens.plans.forecast import LAST_TRAINING_DAY, daily_risk_forecast, saved_quality
from roadlens.sources import tables


def test_forecast_covers_all_days_and_beats_the_training_mean(spark, sf001):
    out = daily_risk_forecast(spark, sf001)
    places = tables.stations(spark, sf001).select("City", "State").distinct().count()
    days = (dt.date(2021, 12, 31) - dt.date.fromisoformat(LAST_TRAINING_DAY)).days
    assert out.count() == out.select("City", "State", "Date").distinct().count() == places * days
    assert out.where("expected_count is null or high_risk is null or expected_count < 0 "
                     "or high_risk < 0 or high_risk > 1 or isnan(expected_count)").isEmpty()
    counted = forecast.incident_days(tables.accidents(spark, sf001)).join(
        forecast.place_days(tables.stations(spark, sf001), "2016-01-01", "2021-12-31"), ["City", "State", "Date"])
    split = F.col("Date") <= F.lit(LAST_TRAINING_DAY).cast("date")
    before, after = [counted.where(c).agg(F.sum("actual_count")).first()[0] for c in (split, ~split)]
    assert out.agg(F.sum("actual_count")).first()[0] == after
    mean = before / (places * (2192 - days))
    plain = out.agg(F.avg((F.col("actual_count") - mean) ** 2)).first()[0]
    quality = saved_quality(spark, sf001).first()
    # Even with the true rates, counts scatter around them by about their mean.
    assert quality.mse < plain and quality.mse < 1.05 * after / (places * days)
    assert quality.auc > 0.55 and quality.mae <= quality.rmse


def _features(spark, incidents):
    places = spark.createDataFrame([("A", "TX"), ("B", "TX")], "City string, State string")
    days = (forecast.place_days(places, "2020-01-01", "2020-03-31").join(forecast.incident_days(incidents), ["City", "State", "Date"], "left")
            .na.fill(0, ["actual_count", "actual_high"]))
    weather = spark.createDataFrame([], "City string, State string, Date date, is_rainy int, is_snowy int, low_visibility int")
    holidays = spark.createDataFrame([], "Date date, Is_Holiday int")
    people = spark.createDataFrame([("A", 1000), ("A", 3000)], "City string, Population long")
    return forecast.add_features(days, weather, holidays, people)


def test_features_of_a_day_leave_out_its_own_incidents_and_later_ones(spark):
    rows = [(f"I{i}", f"2020-0{1 + i % 3}-{1 + i % 28:02d} 08:00:00", "AB"[i % 2], "TX", 1 + i % 4) for i in range(300)]
    all_rows = spark.createDataFrame(rows, "ID string, Start_Time string, City string, State string, Severity int")
    full, names = _features(spark, all_rows)
    cut, _ = _features(spark, all_rows.where("Start_Time < '2020-02-10'"))
    known = lambda df: sorted(map(tuple, df.where("Date <= '2020-02-10'").select("City", "Date", *names).collect()))
    assert known(full) == known(cut) and len(known(full)) == 2 * 41
    assert None not in [v for row in known(full) for v in row]


def test_an_incident_delivered_twice_counts_once(spark):
    rows = [("I", "2020-01-01 08:00:00", "A", "TX", None), ("I", "2020-01-01 08:00:00", "A", "TX", 3),
            ("J", "2020-01-01 23:59:59", "A", "TX", 1), ("K", "junk", "A", "TX", 1), ("L", "2020-01-01 08:00:00", None, "TX", 1)]
    got = forecast.incident_days(spark.createDataFrame(rows, "ID string, Start_Time string, City string, State string, Severity int"))
    assert [tuple(r) for r in got.collect()] == [("A", "TX", dt.date(2020, 1, 1), 2, 1)]


def test_without_incidents_nothing_is_expected(spark):
    days, names = _features(spark, spark.createDataFrame([], "ID string, Start_Time string, City string, State string, Severity int"))
    got = forecast.fit(days, names).forecast(days)
    assert {(r.expected_count, r.high_risk) for r in got.collect()} == {(0.0, 0.0)}
