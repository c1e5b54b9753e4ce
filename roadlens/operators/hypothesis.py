"""Hypothesis tests as aggregations.

Every test reduces the rows to a handful of moments or to one row per
distinct value, then computes its statistic and p-value with column
arithmetic (p-values via ``roadlens.functions.distributions``).  Undefined
statistics are NULL and never raise; a NULL p-value never rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.distributions import f_upper_p, normal_two_sided_p, reject, t_two_sided_p
from roadlens.operators.ordering import mid_ranks


def welch_ttest(df: DataFrame, value_col: str, flag_col: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value_col``, flag 1 against flag 0.

    Rows with a NULL value or flag are dropped; all rows are used.
    """
    v = F.col(value_col).cast("double")
    d = df.select(F.col(flag_col).alias("g"), v.alias("v")).where(F.col("g").isNotNull() & F.col("v").isNotNull())
    s = d.agg(
        F.count_if(F.col("g") == 1).alias("n1"), F.count_if(F.col("g") == 0).alias("n0"),
        F.avg(F.when(F.col("g") == 1, F.col("v"))).alias("mean1"),
        F.avg(F.when(F.col("g") == 0, F.col("v"))).alias("mean0"),
        F.var_samp(F.when(F.col("g") == 1, F.col("v"))).alias("var1"),
        F.var_samp(F.when(F.col("g") == 0, F.col("v"))).alias("var0"))
    v1 = F.col("var1") / F.col("n1")
    v0 = F.col("var0") / F.col("n0")
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & ((v1 + v0) > 0)
    s = s.withColumns({
        "t": F.when(ok, (F.col("mean1") - F.col("mean0")) / F.sqrt(v1 + v0)),
        "df": F.when(ok, (v1 + v0) * (v1 + v0) /
                     (v1 * v1 / (F.col("n1") - 1) + v0 * v0 / (F.col("n0") - 1))),
    })
    s = s.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    return s.select(F.col("n1").cast("bigint"), F.col("n0").cast("bigint"), "mean1", "mean0", "t", "df",
                    "p_value", reject(F.col("p_value"), alpha).alias("reject"))


def _pearson_from_sums(n, sx, sy, sxx, syy, sxy):
    """Pearson r from raw sums (used on ranks, whose sums are exact in double)."""
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((n >= 3) & (vx > 0) & (vy > 0),
                  F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))


def _correlation_p(r, n):
    t = r * F.sqrt((n - 2) / (1 - r * r))
    return F.when(r.isNull(), None).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(t_two_sided_p(t, n - 2))


def spearman_test(df: DataFrame, x_col: str, y_col: str, alpha: float = 0.05) -> DataFrame:
    """Spearman's rho (average ranks for ties) with a two-sided t-based p-value.

    Rows are counted per distinct x, per distinct y and per distinct (x, y)
    pair; ranks are computed on the distinct-value tables and the rank
    correlation from count-weighted sums, so raw rows are never sorted.
    """
    d = df.select(F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    pairs = d.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
    rx = mid_ranks(pairs.groupBy("x").agg(F.sum("c").alias("n")), "x").select("x", F.col("mid_rank").alias("rx"))
    ry = mid_ranks(pairs.groupBy("y").agg(F.sum("c").alias("n")), "y").select("y", F.col("mid_rank").alias("ry"))
    ranked = pairs.join(rx, "x").join(ry, "y")
    s = ranked.agg(
        F.sum("c").cast("double").alias("n"), F.sum(F.col("c") * F.col("rx")).alias("sx"),
        F.sum(F.col("c") * F.col("ry")).alias("sy"), F.sum(F.col("c") * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(F.col("c") * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(F.col("c") * F.col("rx") * F.col("ry")).alias("sxy"))
    n = F.coalesce(F.col("n"), F.lit(0.0))
    rho = _pearson_from_sums(n, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    s = s.withColumn("rho", rho).withColumn("p_value", _correlation_p(F.col("rho"), n))
    return s.select(n.cast("bigint").alias("n"), "rho", "p_value", reject(F.col("p_value"), alpha).alias("reject"))


def pearson_test(df: DataFrame, x_col: str, y_col: str, alpha: float = 0.05) -> DataFrame:
    """Pearson's r over complete pairs with a two-sided t-based p-value."""
    x = F.col(x_col).cast("double")
    y = F.col(y_col).cast("double")
    d = df.select(x.alias("x"), y.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    s = d.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
              F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    n = F.col("n").cast("double")
    r = F.when((F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.greatest(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")), F.lit(-1.0)), F.lit(1.0)))
    s = s.withColumn("r", r).withColumn("p_value", _correlation_p(F.col("r"), n))
    return s.select(F.col("n").cast("bigint"), "r", "p_value", reject(F.col("p_value"), alpha).alias("reject"))


def mann_whitney(df: DataFrame, value_col: str, flag_col: str, alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney U of cohort 1 against cohort 0 with the normal
    approximation, tie correction and continuity correction."""
    d = df.select(F.col(value_col).cast("double").alias("v"), F.col(flag_col).alias("g")) \
        .where(F.col("v").isNotNull() & F.col("g").isin(0, 1))
    per_value = d.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("g") == 1).alias("n1"))
    ranked = mid_ranks(per_value, "v")
    s = ranked.agg(F.sum("n").cast("double").alias("N"), F.sum("n1").cast("double").alias("n1"),
                   F.sum(F.col("n1") * F.col("mid_rank")).alias("r1"),
                   F.sum(F.col("n").cast("double") ** 3 - F.col("n")).alias("ties"))
    N = F.coalesce(F.col("N"), F.lit(0.0))
    n1 = F.coalesce(F.col("n1"), F.lit(0.0))
    n0 = N - n1
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    mu = n1 * n0 / 2.0
    sigma = F.sqrt(n1 * n0 / 12.0 * ((N + 1) - F.col("ties") / (N * (N - 1))))
    ok = (n1 > 0) & (n0 > 0) & (sigma > 0)
    s = s.withColumns({"u": F.when(ok, u),
                       "z": F.when(ok, F.greatest(F.abs(u - mu) - 0.5, F.lit(0.0)) / sigma)})
    s = s.withColumn("p_value", normal_two_sided_p(F.col("z")))
    return s.select(n1.cast("bigint").alias("n1"), n0.cast("bigint").alias("n0"), "u", "z", "p_value",
                    reject(F.col("p_value"), alpha).alias("reject"))


def one_way_anova(df: DataFrame, value_col: str, group_col: str, alpha: float = 0.05) -> DataFrame:
    """F test of equal means across the non-empty groups of ``group_col``."""
    d = df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v")) \
        .where(F.col("g").isNotNull() & F.col("v").isNotNull())
    groups = d.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"),
                                (F.var_pop("v") * F.count(F.lit(1))).alias("ss"))
    s = groups.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                   (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
                   F.sum("ss").alias("ssw"),
                   F.sum(F.col("n") * F.col("m") * F.col("m")).alias("snm2"))
    k = F.col("k").cast("double")
    N = F.col("N").cast("double")
    ssb = F.greatest(F.col("snm2") - N * F.col("grand") * F.col("grand"), F.lit(0.0))
    ok = (F.col("k") >= 2) & (F.col("N") > F.col("k")) & (F.col("ssw") > 0)
    s = s.withColumn("f_stat", F.when(ok, (ssb / (k - 1)) / (F.col("ssw") / (N - k))))
    s = s.withColumn("p_value", f_upper_p(F.col("f_stat"), k - 1, N - k))
    return s.select(F.coalesce("k", F.lit(0)).cast("int").alias("groups"), F.coalesce("N", F.lit(0)).cast("bigint").alias("n"),
                    "f_stat", (F.coalesce("k", F.lit(0)) - 1).cast("int").alias("df_between"),
                    (F.coalesce("N", F.lit(0)) - F.coalesce("k", F.lit(0))).cast("bigint").alias("df_within"),
                    "p_value", reject(F.col("p_value"), alpha).alias("reject"))
