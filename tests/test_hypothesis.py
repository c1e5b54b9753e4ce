import math

import numpy as np

from roadlens.operators import hypothesis


def _cohorts(spark, ones, zeros):
    return spark.createDataFrame([(1, float(v)) for v in ones] + [(0, float(v)) for v in zeros], "g int, v double")


def test_welch_known_answer(spark):
    r = hypothesis.welch_ttest(_cohorts(spark, [3, 5, 7, 9], [1, 2, 2, 3, 4]), "v", "g").first()
    assert (round(r.t, 6), round(r.df, 6), round(r.p_value, 6), r.reject) == (2.593577, 3.937147, 0.061416, False)


def test_welch_empty_cohort_is_null(spark):
    r = hypothesis.welch_ttest(_cohorts(spark, [], [1, 2, 3]), "v", "g").first()
    assert r.t is None and r.p_value is None and r.reject is False and r.n1 == 0


def test_spearman_known_answer(spark):
    x = [0, 0, 0.1, 0.5, 2]
    y = [1, 3, 2, 5, 5]
    df = spark.createDataFrame(list(zip(map(float, x), map(float, y))), "x double, y double")
    r = hypothesis.spearman_test(df, "x", "y").first()
    assert (r.n, round(r.rho, 6), round(r.p_value, 6)) == (5, 0.789474, 0.112222)


def test_spearman_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "x double, y double")
    r = hypothesis.spearman_test(df, "x", "y").first()
    assert r.rho is None and r.reject is False


def _mid_ranks(values):
    order = np.argsort(values, kind="mergesort")
    ranks = np.empty(len(values))
    sorted_vals = np.asarray(values)[order]
    i = 0
    while i < len(values):
        j = i
        while j + 1 < len(values) and sorted_vals[j + 1] == sorted_vals[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_mann_whitney_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    ones = rng.integers(0, 6, 40)
    zeros = rng.integers(0, 5, 55)
    r = hypothesis.mann_whitney(_cohorts(spark, ones, zeros), "v", "g").first()
    allv = np.concatenate([ones, zeros]).astype(float)
    ranks = _mid_ranks(allv)
    n1, n0 = len(ones), len(zeros)
    n = n1 + n0
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, counts = np.unique(allv, return_counts=True)
    sigma = math.sqrt(n1 * n0 / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1))))
    z = max(abs(u - n1 * n0 / 2) - 0.5, 0) / sigma
    assert math.isclose(r.u, u) and math.isclose(r.z, z)
    assert math.isclose(r.p_value, math.erfc(z / math.sqrt(2)), rel_tol=1e-9)


def test_anova_statistic(spark):
    groups = {"a": [1, 2, 3, 4], "b": [2, 4, 6], "c": [5, 5, 7, 9, 9]}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    r = hypothesis.one_way_anova(df, "v", "g").first()
    allv = np.concatenate([np.array(v, float) for v in groups.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    assert (r.groups, r.n, r.df_between, r.df_within) == (3, 12, 2, 9)
    assert math.isclose(r.f_stat, f, rel_tol=1e-9)
    assert 0 < r.p_value < 0.05


def test_pearson_perfect_line_has_zero_p(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(6)], "x double, y double")
    r = hypothesis.pearson_test(df, "x", "y").first()
    assert r.r == 1.0 and r.p_value == 0.0 and r.reject is True
