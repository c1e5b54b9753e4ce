import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadlens.operators import ordering, sampling
from roadlens.operators.features import class_weight_table


def _days(spark, n):
    return spark.createDataFrame([("X", "TX", dt.date(2016, 1, 1) + dt.timedelta(days=i // 2), float(i), None)
                                  for i in range(n)],
                                 "City string, State string, Date date, Temperature double, Precipitation double")


def test_time_split_cut(spark):
    out = sampling.time_split(_days(spark, 7)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 5, "test": 2}


def test_time_split_is_date_ordered(spark):
    out = sampling.time_split(_days(spark, 40))
    last_train = out.where("split = 'train'").agg(F.max("Date")).first()[0]
    first_test = out.where("split = 'test'").agg(F.min("Date")).first()[0]
    assert last_train <= first_test and out.where("split = 'train'").count() == 32


def _labelled(spark, n=500, partitions=1):
    rng = np.random.default_rng(5)
    rows = [(f"c{i % 17}", "TX", dt.date(2016, 1, 1) + dt.timedelta(days=int(i)), int(rng.random() < 0.2), int(i % 5))
            for i in range(n)]
    rows += rows[:10]  # repeated rows stay repeated
    return spark.createDataFrame(rows, "City string, State string, Date date, HighSeverityFlag int, "
                                       "AccidentCount long").repartition(partitions)


def test_stratified_split_exact_and_repeatable(spark):
    a = sampling.stratified_split(_labelled(spark, partitions=1), "HighSeverityFlag", 0.8, seed=7)
    b = sampling.stratified_split(_labelled(spark, partitions=5), "HighSeverityFlag", 0.8, seed=7)
    per = a.groupBy("HighSeverityFlag", "split").count().collect()
    totals = Counter()
    for r in per:
        totals[r.HighSeverityFlag] += r["count"]
    for r in per:
        if r.split == "train":
            assert r["count"] == (totals[r.HighSeverityFlag] * 4) // 5
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_oversample_balances(spark):
    train = _labelled(spark)
    out = sampling.oversample_minority(train, "HighSeverityFlag", seed=3)
    counts = {r.HighSeverityFlag: r["count"] for r in out.groupBy("HighSeverityFlag").count().collect()}
    assert counts[0] == counts[1] == max(Counter(r.HighSeverityFlag for r in train.collect()).values())


def test_sample_per_group_exact_size_and_sub_multiset(spark):
    df = _labelled(spark)
    out = sampling.sample_per_group(df, "HighSeverityFlag", 50, seed=11)
    counts = {r.HighSeverityFlag: r["count"] for r in out.groupBy("HighSeverityFlag").count().collect()}
    assert counts == {0: 50, 1: 50}
    src = Counter(map(tuple, df.collect()))
    got = Counter(map(tuple, out.collect()))
    assert all(src[k] >= v for k, v in got.items())


def test_running_sums_across_buckets(spark):
    rng = np.random.default_rng(2)
    vals = np.unique(rng.normal(size=3000))
    w = rng.integers(1, 5, len(vals))
    df = spark.createDataFrame([(float(v), int(c)) for v, c in zip(vals, w)], "v double, n long")
    out = ordering.running_sums(df, "v", ["n"], buckets=37).orderBy("v").collect()
    expected = np.concatenate([[0], np.cumsum(w)[:-1]])
    assert [r.before_n for r in out] == expected.tolist()


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "HighSeverityFlag int")
    got = {r.HighSeverityFlag: r.weight for r in class_weight_table(df).collect()}
    assert round(got[0], 6) == round(2 / 3, 6) and got[1] == 2.0


def test_exact_quantile_matches_numpy_on_a_hot_group(spark):
    rng = np.random.default_rng(4)
    hot = rng.exponential(30, 20000).round(2)
    cold = rng.integers(1, 50, 7)
    tiny = [5.0]
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("one", v) for v in tiny]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.01):
        got = {r.g: r.quantile for r in ordering.exact_quantile(df, ["g"], "v", q, accuracy=500).collect()}
        for g, vals in (("hot", hot), ("cold", cold), ("one", tiny)):
            assert abs(got[g] - float(np.quantile(np.asarray(vals, float), q))) < 1e-9
