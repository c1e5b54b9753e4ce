import datetime as dt
import math

import numpy as np

from roadlens.operators import features as feat

SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def _table(spark, n=240, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        month = int(rng.integers(1, 13))
        dow = int(rng.integers(0, 7))
        temp = None if i % 17 == 0 else float(rng.normal(60, 15))
        prec = None if i % 13 == 0 else float(max(0.0, rng.normal(0.1, 0.2)))
        season = None if i % 29 == 0 else SEASONS[(month % 12) // 3]
        count = int(1 + rng.poisson(1 + (prec or 0) * 3 + (dow >= 5)))
        lag = None if i % 11 == 0 else float(rng.poisson(2))
        ma = float(rng.uniform(1, 4))
        high = int(rng.random() < 0.25 + 0.1 * (temp or 60) / 60)
        rows.append((f"c{i % 5}", "TX", dt.date(2016, 1, 1) + dt.timedelta(days=i), month, dow, int(dow >= 5),
                     int(i % 31 == 0), season, temp, prec, int((prec or 0) > 0), lag, ma, count, high))
    schema = ("City string, State string, Date date, Month int, DayOfWeek int, is_weekend int, Is_Holiday int, "
              "Season string, Temperature double, Precipitation double, is_rainy int, AccidentCount_lag1 double, "
              "AccidentCount_7d_ma double, AccidentCount long, HighSeverityFlag int")
    return spark.createDataFrame(rows, schema)


def _design(df, prep, names):
    staged = feat.prep_pipeline(prep, features=names).fit(df).transform(df)
    return np.array([r.features.toArray() for r in staged.select("features").collect()])


def test_fill_values_are_train_medians_and_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (4.0, "b"), (10.0, None)], "Temperature double, Season string")
    prep = feat.fit_prep(df, ["Temperature", "Season"])
    assert prep.numeric_fill["Temperature"] == 3.0 and prep.text_fill["Season"] == "b"


def test_unseen_season_encodes_as_zeros(spark):
    train = spark.createDataFrame([("Spring",), ("Winter",)], "Season string")
    test = spark.createDataFrame([("Winter",), ("Spring",), ("Fall",)], "Season string")
    prep = feat.fit_prep(train, ["Season"])
    out = feat.prep_pipeline(prep).getStages()[0].transform(test).collect()
    assert [(r.Season_Winter, r.Season_Spring, r.Season_Fall, r.Season_Summer) for r in out] == \
        [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 0, 0)]
