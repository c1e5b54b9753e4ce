"""Forecasting the next day's incidents of every place.

The panel has a row for every place and day, also for days without incidents,
which the city-day table leaves out.  Its features are known before the day's
incidents are: the calendar, the day's weather (at forecast time, the weather
forecast), city facts, and incidents of earlier days.

Counts follow a Poisson regression.  With logarithms of earlier means among the
features, a place's level enters as a factor, so one model serves places of
every size.  The chance of a severe incident follows a logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import flag
from roadlens.functions.parsing import parse_timestamp

PLACE = ["City", "State"]
# Earlier days whose mean count is a feature, and what is added to a mean so that it has a logarithm.
SPANS = (7, 28, 365)
LEAST_MEAN = 0.02
WEATHER = ["is_rainy", "is_snowy", "low_visibility"]


def incident_days(accidents: DataFrame) -> DataFrame:
    """Per place and day: ``actual_count`` distinct incidents, and ``actual_high``, 1 if one was severe.

    An incident counts once, however often it was delivered, on each day that
    its deliveries name.
    """
    day = F.to_date(parse_timestamp("Start_Time"))
    once = (accidents.select(*PLACE, day.alias("Date"), "ID", flag(F.col("Severity") >= 3).alias("high"))
            .where("City is not null and State is not null and Date is not null")
            .groupBy(*PLACE, "Date", "ID").agg(F.max("high").alias("high")))
    return once.groupBy(*PLACE, "Date").agg(F.count("*").alias("actual_count"), F.max("high").alias("actual_high"))


def place_days(places: DataFrame, first: str, last: str) -> DataFrame:
    """Every day from ``first`` to ``last`` for each place."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return places.select(*PLACE).distinct().select(*PLACE, F.explode(days).alias("Date"))


def _log_mean(values: Column) -> Column:
    return F.log(F.coalesce(values, F.lit(0.0)) + LEAST_MEAN)


def add_features(days: DataFrame, flags: DataFrame, holiday_dates: DataFrame, demographics: DataFrame) -> tuple[DataFrame, list[str]]:
    """``days`` with the features of a forecast, and their names.

    ``days`` has every day of each place, with ``actual_count`` and
    ``actual_high``.  No feature of a day depends on these two of that day or
    later.  None is null: unknown weather counts as clear, unknown population
    as its own kind of city.
    """
    weather = flags.groupBy(*PLACE, "Date").agg(*[F.max(c).alias(c) for c in WEATHER])
    people = (demographics.groupBy("City").agg(F.avg("Population").alias("people"))
              .select("City", F.log1p("people").alias("log_people")))
    day = F.weekday("Date")
    season = 2 * F.pi() * F.dayofyear("Date") / 365.25
    place = Window.partitionBy(*PLACE).orderBy("Date")
    known = {f"log_mean_{n}": _log_mean(F.avg("actual_count").over(place.rowsBetween(-n, -1))) for n in SPANS}
    known["log_weekday"] = _log_mean(sum(F.lag("actual_count", 7 * k, 0).over(place) for k in range(1, 5)) / 4)
    known["high_share"] = F.coalesce(F.avg("actual_high").over(place.rowsBetween(-90, -1)), F.lit(0.0))
    calendar = {f"weekday_{k}": flag(day == k) for k in range(1, 7)}
    calendar |= {"season_sin": F.sin(season), "season_cos": F.cos(season)}
    out = (days.withColumns(known | calendar).join(weather, [*PLACE, "Date"], "left")
           .join(holiday_dates.select("Date", "Is_Holiday"), "Date", "left").join(people, "City", "left")
           .withColumn("people_known", flag(F.col("log_people").isNotNull()))
           .na.fill(0, [*WEATHER, "Is_Holiday", "log_people"]))
    return out, [*known, *calendar, *WEATHER, "Is_Holiday", "log_people", "people_known"]


@dataclass
class Forecaster:
    """Fitted models; None where the training days have no incident, or no severe one."""

    count: PipelineModel | None
    risk: PipelineModel | None

    def save(self, path: str) -> None:
        for name in ("count", "risk"):
            if model := getattr(self, name):
                model.write().overwrite().save(f"{path}/{name}")

    def forecast(self, days: DataFrame) -> DataFrame:
        """``days`` with ``expected_count`` and ``high_risk``, neither null."""
        if self.count:
            days = self.count.transform(days).drop("features")
        else:
            days = days.withColumn("expected_count", F.lit(0.0))
        if self.risk:
            return self.risk.transform(days).withColumn("high_risk", vector_to_array("probability")[1])
        return days.withColumn("high_risk", F.lit(0.0))


def fit(train: DataFrame, features: list[str]) -> Forecaster:
    """Fits both models on the rows of ``train``."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    count = GeneralizedLinearRegression(family="poisson", link="log", labelCol="actual_count", regParam=1e-4,
                                        predictionCol="expected_count")
    risk = LogisticRegression(labelCol="actual_high", regParam=1e-4)
    some = train.agg(F.max("actual_count"), F.max("actual_high")).first()
    return Forecaster(*[Pipeline(stages=[assembler, model]).fit(train) if most else None
                        for model, most in zip((count, risk), some)])
