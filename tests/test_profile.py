import math

import numpy as np

from roadlens.operators import profile


def test_quartiles_and_skew(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    d = profile.describe_numeric(df, ["x"]).first()
    assert (d.p25, d.p50, d.p75) == (1.75, 3.0, 5.5)
    assert math.isclose(d.std, np.std([1, 2, 4, 10], ddof=1))
    s = profile.skewness(df, ["x"]).first()
    assert round(s.skew, 6) == 1.469335


def test_skew_null_for_constant_or_short(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "c double, short double")
    got = {r.column_name: r.skew for r in profile.skewness(df, ["c", "short"]).collect()}
    assert got == {"c": None, "short": None}


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4, 10)], "x double")
    got = [r["count"] for r in profile.histogram(df, ["x"], bins=5).orderBy("bin").collect()]
    assert got == [2, 2, 1, 0, 1]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    out = profile.histogram(df, ["x"], bins=30).orderBy("bin").collect()
    assert out[0].lower == 2.5 and out[-1].upper == 3.5
    assert sum(r["count"] for r in out) == 2


def test_box_stats(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 4, 100)], "g int, v double")
    r = profile.box_stats(df, "g", "v").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2, 3, 4, 1, 4, 1)


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0)],
                               "x double, y double, c double")
    got = {(r.col_x, r.col_y): (r.n, r.r) for r in profile.corr_matrix(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")] == (3, 0.5) and got[("y", "x")] == (3, 0.5)
    assert got[("x", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("x", "x")] == (3, 1.0)


def test_describe_text_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "t string")
    r = profile.describe_text(df, ["t"]).first()
    assert (r["count"], r.unique, r.top, r.freq) == (4, 2, "a", 2)


def test_missing_share_ranking(spark):
    df = spark.createDataFrame([(1, None, None), (2, 3, None)], "a int, b int, c int")
    got = [(r.rank, r.column_name, r.null_fraction) for r in profile.profile_missing(df).orderBy("rank").collect()]
    assert got == [(1, "c", 1.0), (2, "b", 0.5), (3, "a", 0.0)]
