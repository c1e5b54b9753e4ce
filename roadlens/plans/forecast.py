"""The daily forecast of incident counts and severe-incident risk, and how good it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import enrich, forecast, metrics
from roadlens.session import input_path
from roadlens.sources import saved, tables

FIRST_DAY, LAST_TRAINING_DAY, LAST_DAY = "2016-01-01", "2020-10-18", "2021-12-31"


def daily_risk_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each station place's forecast for every day of the test period, beside what happened.

    Fits both models on the days up to ``LAST_TRAINING_DAY`` and saves them,
    the forecasts and their errors (see :func:`forecast_quality`) in the job's
    folder.
    """
    root = input_path(spark, "risk_forecast", folder)
    stations = tables.stations(spark, folder)
    days = (forecast.place_days(stations, FIRST_DAY, LAST_DAY)
            .join(forecast.incident_days(tables.accidents(spark, folder)), [*forecast.PLACE, "Date"], "left")
            .na.fill(0, ["actual_count", "actual_high"]))
    panel, features = forecast.add_features(days, enrich.weather_flags(tables.weather_daily(spark, folder), stations),
                                            enrich.distinct_holidays(tables.holidays(spark, folder)),
                                            tables.demographics(spark, folder))
    saved.write_parquet(panel, f"{root}/panel")
    panel = spark.read.parquet(f"{root}/panel")
    models = forecast.fit(panel.where(F.col("Date") <= F.lit(LAST_TRAINING_DAY).cast("date")), features)
    models.save(f"{root}/models")
    found = models.forecast(panel.where(F.col("Date") > F.lit(LAST_TRAINING_DAY).cast("date")))
    saved.write_parquet(found.select("City", "State", "Date", "actual_count", "actual_high", "expected_count", "high_risk"),
                        f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    saved.write_parquet(forecast_quality(forecasts), f"{root}/quality")
    return forecasts


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row: MAE, MSE, RMSE and R^2 of the counts, and ROC AUC of the risk."""
    auc = metrics.roc_auc(forecasts, "actual_high", "high_risk").select("auc").scalar()
    return metrics.regression_metrics(forecasts, "actual_count", "expected_count").withColumn("auc", auc)


def saved_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The errors that the last :func:`daily_risk_forecast` of this input reported."""
    return spark.read.parquet(f"{input_path(spark, 'risk_forecast', folder)}/quality")
