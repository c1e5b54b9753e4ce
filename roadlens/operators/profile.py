"""Profiling and summary statistics as distributed aggregations.

Every profile is one or two aggregation passes whose results are small tables
(one row per column, group or bin).  Exact quantiles use Spark's ``percentile``
aggregate, which keeps one counter per distinct value of a group and combines
partial results map-side, so memory follows the number of distinct values,
not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

NUMERIC_KINDS = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def group_mean(df: DataFrame, group_col: str, value_col: str, mean_name: str = "MeanAccidentCount") -> DataFrame:
    """Mean of ``value_col`` and the number of rows, per value of ``group_col``."""
    return df.groupBy(group_col).agg(F.avg(F.col(value_col).cast("double")).alias(mean_name),
                                     F.count(F.lit(1)).alias("rows"))


def group_mean_median_count(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Mean, exact median (middle pair averaged) and row count per group."""
    v = F.col(value_col).cast("double")
    return (df.where(F.col(group_col).isNotNull()).groupBy(group_col)
            .agg(F.avg(v).alias("mean"), F.percentile(v, 0.5).alias("median"),
                 F.count(F.lit(1)).alias("count")))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge
    of at most k rows per partition; the rank is numbered over those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def profile_schema(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null, rows for every column (one pass)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn{i}")
                                                  for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                        F.lit(kind).alias("data_type"), F.col(f"__nn{i}").cast("bigint").alias("non_null"),
                        F.col("__rows").cast("bigint").alias("rows"))
               for i, (name, kind) in enumerate(df.dtypes)]
    return stats.select(F.inline(F.array(*entries)))


def profile_missing(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the highest share of NULLs, ties by name."""
    aggs = [F.avg(F.col(c).isNull().cast("double")).alias(f"__m{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("null_fraction"))
               for i, c in enumerate(df.columns)]
    long = stats.select(F.inline(F.array(*entries)))
    ranked = top_k(long, k, [F.col("null_fraction").desc(), F.col("column_name").asc()])
    return ranked.select("rank", "column_name", "null_fraction")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}")]
    stats = df.agg(*aggs)
    entries = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"mean{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
        F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
        F.col(f"q{i}")[2].alias("p75"), F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)]
    return stats.select(F.inline(F.array(*entries)))


def describe_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its
    frequency per text column.

    The columns are unpivoted to (column_name, value) and counted per value in
    one aggregation, so every column shares a single shuffle.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                          for c in cols])).alias("e")).select("e.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(best, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.when(F.col("count") > 0, F.col("unique")).alias("unique"),
                    F.col("top.value").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq")))


def profile_describe(df: DataFrame, exclude=("Date",)) -> DataFrame:
    """Column summary: numeric moments and quartiles, text counts and top value."""
    num = [c for c in numeric_columns(df) if c not in exclude]
    txt = [c for c in text_columns(df) if c not in exclude]
    numeric = describe_numeric(df, num).select(
        "*", F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"))
    text = describe_text(df, txt).select(
        "column_name", "count", *[F.lit(None).cast("double").alias(c)
                                  for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        "unique", "top", "freq")
    return numeric.unionByName(text)


def unpivot_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value as double) for the non-null values of ``cols``."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).cast("double").alias("value"))
                                         for c in cols])).alias("e")).select("e.*")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms over [min, max] of each column's non-null values.

    A constant column gets the range [v - 0.5, v + 0.5].  Bin i covers
    [lower, upper); the last bin also holds the maximum.  Empty bins appear
    with count 0.  The per-column ranges are a table of one row per column,
    joined to the values on the column name.
    """
    values = unpivot_values(df, cols)
    ranges = (values.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
              .select("column_name",
                      F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                      F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi")))
    nb = F.lit(bins)

    def edge(i: Column) -> Column:
        return F.col("lo") + (F.col("hi") - F.col("lo")) * i.cast("double") / float(bins)

    located = values.join(F.broadcast(ranges), "column_name")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * nb),
                               F.lit(0)), nb - 1).cast("int")
    # Settle values that sit on a rounded edge so each lands in the bin whose
    # reported [lower, upper) contains it.
    located = located.withColumn("g", guess)
    located = located.withColumn("bin", F.when((F.col("value") < edge(F.col("g"))) & (F.col("g") > 0), F.col("g") - 1)
                                 .when((F.col("value") >= edge(F.col("g") + 1)) & (F.col("g") < nb - 1), F.col("g") + 1)
                                 .otherwise(F.col("g")))
    counts = located.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), edge(F.col("bin")).alias("lower"),
                    edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group (two passes:
    quartiles per group, then whiskers against the joined-back fences)."""
    v = F.col(value_col).cast("double")
    data = df.select(group_col, v.alias("v")).where(F.col(group_col).isNotNull() & F.col("v").isNotNull())
    q = data.groupBy(group_col).agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select(group_col, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = data.join(q, group_col)
    out = joined.groupBy(group_col, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"))
    return out.select(group_col, F.col("n").cast("bigint"), "q1", "median", "q3", "iqr",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over the rows where both exist.

    One aggregation computes the co-moments of all pairs.  r is NULL with
    fewer than two rows or when either column is constant over those rows.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        x = F.col(cols[i]).cast("double")
        y = F.col(cols[j]).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n_{i}_{j}"), F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                 F.regr_syy(y, x).alias(f"syy_{i}_{j}"), F.regr_sxy(y, x).alias(f"sxy_{i}_{j}")]
    stats = df.agg(*aggs)
    entries = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            a, b = min(i, j), max(i, j)
            n, sxx, syy, sxy = (F.col(f"{p}_{a}_{b}") for p in ("n", "sxx", "syy", "sxy"))
            # Clamp rounding noise into [-1, 1]; the clamp sits inside the
            # condition because least/greatest would turn a NULL into a bound.
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0),
                       F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
            entries.append(F.struct(F.lit(cols[i]).alias("col_x"), F.lit(cols[j]).alias("col_y"),
                                    F.coalesce(n, F.lit(0)).cast("bigint").alias("n"), r.alias("r")))
    return stats.select(F.inline(F.array(*entries)))


def skewness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-adjusted sample skewness: sqrt(n(n-1))/(n-2) * m3 / m2^1.5."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g{i}"), F.var_pop(v).alias(f"m2{i}")]
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}").cast("double")
        adj = F.sqrt(n * (n - 1)) / (n - 2)
        skew = F.when((F.col(f"n{i}") >= 3) & (F.col(f"m2{i}") > 0), F.col(f"g{i}") * adj)
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
                                skew.alias("skew")))
    return stats.select(F.inline(F.array(*entries)))
