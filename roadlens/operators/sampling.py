"""Train/test splits and seeded samples with exact sizes.

Every selection here is "the first k rows in some total order".  The order is
either the data's own (date order for the time split) or a seeded hash of the
row content (samples, stratified split), so a result never depends on row
order, partitioning or retries.  ``ordering.mark_first_k`` resolves the cut
per bucket, so no group is ever gathered into one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.ordering import mark_first_k, uniform_key

HASH_BUCKETS = 1024


def _floor_fraction(n: Column, fraction: float) -> Column:
    """floor(n * fraction) in exact integer arithmetic."""
    f = Fraction(fraction).limit_denominator(1_000_000)
    return F.floor((n * F.lit(f.numerator)) / F.lit(f.denominator)).cast("bigint")


def time_split(df: DataFrame, train_fraction: float = 0.8,
               order_cols=("Date", "City", "State", "Temperature", "Precipitation"),
               split_col: str = "split") -> DataFrame:
    """The first floor(fraction * n) rows in date order are 'train', the rest 'test'.

    Ties are ordered by the remaining ``order_cols`` (nulls first); the cut may
    fall inside a date.  Rows are counted per date, so only the rows of the
    one date holding the cut are ordered individually.
    """
    date_col = order_cols[0]
    k = df.agg(_floor_fraction(F.count(F.lit(1)), train_fraction).alias("k"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    marked = mark_first_k(df, [], date_col, order, k)
    return marked.withColumn(split_col, F.when(F.col("_first"), "train").otherwise("test")).drop("_first")


def stratified_split(df: DataFrame, label_col: str, train_fraction: float = 0.8, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Within each label value with m rows, exactly floor(fraction * m) rows are
    'train', chosen by a seeded hash of the row content."""
    cols = df.columns
    keyed = df.withColumn("_key", uniform_key(seed, cols)).withColumn(
        "_bucket", F.floor(F.col("_key") * HASH_BUCKETS).cast("int"))
    k = keyed.groupBy(label_col).agg(_floor_fraction(F.count(F.lit(1)), train_fraction).alias("k"))
    order = [F.col("_key")] + [F.col(c).asc_nulls_first() for c in cols]
    marked = mark_first_k(keyed, [label_col], "_bucket", order, k)
    return (marked.withColumn(split_col, F.when(F.col("_first"), "train").otherwise("test"))
            .drop("_first", "_key", "_bucket"))


def sample_per_group(df: DataFrame, group_col: str, size: int, seed: int = 42) -> DataFrame:
    """Exactly min(size, group rows) rows per group, uniformly without
    replacement, repeatable for a seed."""
    cols = df.columns
    keyed = df.withColumn("_key", uniform_key(seed, cols)).withColumn(
        "_bucket", F.floor(F.col("_key") * HASH_BUCKETS).cast("int"))
    k = keyed.groupBy(group_col).agg(F.least(F.count(F.lit(1)), F.lit(size)).alias("k"))
    order = [F.col("_key")] + [F.col(c).asc_nulls_first() for c in cols]
    marked = mark_first_k(keyed, [group_col], "_bucket", order, k)
    return marked.where(F.col("_first")).drop("_first", "_key", "_bucket")


def oversample_minority(df: DataFrame, label_col: str, seed: int = 42) -> DataFrame:
    """Repeat minority-class rows until both classes have the majority's count.

    Each minority row appears floor(M/m) times and M mod m of them, chosen by a
    seeded hash, once more.  Equal classes or a single class: unchanged.
    """
    counts = {r[label_col]: r["n"] for r in
              df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) != 2 or len(set(counts.values())) == 1:
        return df
    (minority, m), (majority, big) = sorted(counts.items(), key=lambda kv: (kv[1], str(kv[0])))
    base, extra = divmod(big, m)
    cols = df.columns
    minor = df.where(F.col(label_col) == F.lit(minority))
    keyed = minor.withColumn("_key", uniform_key(seed, cols)).withColumn(
        "_bucket", F.floor(F.col("_key") * HASH_BUCKETS).cast("int"))
    k = df.sparkSession.createDataFrame([(extra,)], "k long")
    order = [F.col("_key")] + [F.col(c).asc_nulls_first() for c in cols]
    marked = mark_first_k(keyed, [], "_bucket", order, k)
    copies = F.lit(base) + F.when(F.col("_first"), 1).otherwise(0)
    repeated = (marked.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
                .select(*cols))
    return df.where(F.col(label_col) != F.lit(minority)).unionByName(repeated)
