"""Order-dependent computations without a global sort of the rows.

Ranks, running totals and "the first k rows" need a total order.  A window
with no partition key would pull every row into one task, so these helpers
work in two levels instead:

* rows are first reduced to one row per distinct value (or per bucket), which
  is where the volume goes away;
* order is resolved per bucket in parallel, and bucket offsets come from a
  table with one row per bucket.

Only a bounded number of bucket boundaries ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNNING_BUCKETS = 256


def _bucket_of(value: Column, bounds: list[float]) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < value))


def running_sums(df: DataFrame, order_col: str, value_cols: list[str], buckets: int = RUNNING_BUCKETS) -> DataFrame:
    """For a table with one row per distinct ``order_col`` value, add
    ``before_<c>``: the sum of ``c`` over rows with a smaller ``order_col``.

    Boundaries of ``buckets`` value ranges come from an approximate quantile
    sketch (a short list that reaches the driver); running sums are taken
    inside each range in parallel and shifted by the totals of earlier ranges.
    """
    probs = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)).first()[0]
    bounds = sorted({b for b in (found or []) if b is not None})
    d = df.withColumn("_rb", _bucket_of(F.col(order_col).cast("double"), bounds))
    before = Window.partitionBy("_rb").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = d.withColumns({f"_w_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in value_cols})
    totals = d.groupBy("_rb").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    # One row per bucket: a bounded table, so its running sum runs in one task.
    earlier = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rb", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
                                     for c in value_cols])
    out = within.join(F.broadcast(offsets), "_rb")
    for c in value_cols:
        out = out.withColumn(f"before_{c}", F.col(f"_w_{c}") + F.col(f"_o_{c}"))
    return out.drop("_rb", *[f"_w_{c}" for c in value_cols], *[f"_o_{c}" for c in value_cols])


def mid_ranks(df: DataFrame, value_col: str, count_col: str = "n") -> DataFrame:
    """For one row per distinct value with its row count, the average rank
    (1-based) that tied rows of that value share."""
    r = running_sums(df, value_col, [count_col])
    return r.withColumn("mid_rank", F.col(f"before_{count_col}") + (F.col(count_col) + 1) / 2.0)


def uniform_key(seed: int, cols: list[str]) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the row's values.

    It depends only on the seed and the row content, never on row order or
    partitioning.  Identical rows share a key, which is harmless: they are
    interchangeable.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def mark_first_k(df: DataFrame, group_cols: list[str], bucket_col: str, order_cols: list[Column],
                 k_table: DataFrame, flag_col: str = "_first") -> DataFrame:
    """Flag the first k rows of each group in a total order, k from ``k_table``
    (``group_cols`` + ``k``).

    ``bucket_col`` must be a coarse, order-preserving key of the row order
    (for example the date when rows are ordered by date first, or a hash
    bucket when rows are ordered by that hash).  Rows are counted per bucket,
    the buckets wholly inside or outside the first k follow from running
    counts over that small table, and only the one bucket per group that the
    cut falls in is ordered row by row.
    """
    if not group_cols:
        # One group: a constant key keeps every join an equi-join.
        marked = mark_first_k(df.withColumn("_g", F.lit(0)), ["_g"], bucket_col, order_cols,
                              k_table.withColumn("_g", F.lit(0)), flag_col)
        return marked.drop("_g")
    counts = df.groupBy(*group_cols, bucket_col).agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    plan = (counts.withColumn("_before", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
            .join(k_table, group_cols)
            .withColumn("_state", F.when(F.col("_before") + F.col("_bn") <= F.col("k"), F.lit("all"))
                        .when(F.col("_before") >= F.col("k"), F.lit("none")).otherwise(F.lit("cut")))
            .withColumn("_need", F.col("k") - F.col("_before"))
            .select(*group_cols, bucket_col, "_state", "_need"))
    rows = df.join(plan, group_cols + [bucket_col])
    settled = rows.where(F.col("_state") != "cut").withColumn(flag_col, F.col("_state") == "all")
    cut = rows.where(F.col("_state") == "cut")
    pos = F.row_number().over(Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols))
    cut = cut.withColumn(flag_col, pos <= F.col("_need"))
    return settled.unionByName(cut).select(*df.columns, flag_col)


def exact_quantile(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                   accuracy: int = 10_000, out_col: str = "quantile") -> DataFrame:
    """Exact quantile per group (linear interpolation at position q(n-1)),
    with memory bounded even for a group holding most rows.

    Pass 1 sketches each group (``percentile_approx``, rank error at most
    n/accuracy) to find a value window [lo, hi] that must contain the two
    order statistics around position q(n-1), and counts the rows below it.
    Pass 2 keeps only rows inside the window, counts them per distinct value,
    and walks that short list to the exact order statistics.  A large group's
    window holds about 4n/accuracy rows, and a group of at most 4 * accuracy
    rows is ordered whole, so no task holds more than that of any group.
    """
    v = F.col(value_col).cast("double")
    data = df.select(*group_cols, v.alias("_v")).where(F.col("_v").isNotNull())
    delta = 2.0 / accuracy
    lo_q, hi_q = max(0.0, q - delta), min(1.0, q + delta)
    sketch = data.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    # A group of at most 4 * accuracy rows is small enough to order whole, and
    # beyond that size the window margin exceeds the sketch's rank error.
    small = F.col("_n") <= 4 * accuracy
    sketch = sketch.select(*group_cols, "_n",
                           F.when(small | F.lit(lo_q == 0.0), F.col("_min")).otherwise(F.col("_b")[0]).alias("_lo"),
                           F.when(small | F.lit(hi_q == 1.0), F.col("_max")).otherwise(F.col("_b")[1]).alias("_hi"))
    joined = data.join(sketch, group_cols)
    below = joined.groupBy(*group_cols).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = (joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
              .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    pos = (F.col("_n") - 1) * q
    ranked = (inside.join(sketch.select(*group_cols, "_n"), group_cols).join(below, group_cols)
              .withColumn("_k", F.floor(pos).cast("long")).withColumn("_frac", pos - F.floor(pos)))
    # Running counts over the window's distinct values (a short list per group).
    running = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_upto", F.col("_below") + F.sum("_c").over(running))
    picked = ranked.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_upto") > F.col("_k"), F.col("_v"))).alias("_lower"),
        F.min(F.when(F.col("_upto") > F.col("_k") + 1, F.col("_v"))).alias("_upper"),
        F.first("_frac").alias("_frac"))
    upper = F.when(F.col("_frac") > 0, F.col("_upper")).otherwise(F.col("_lower"))
    return picked.select(*group_cols, (F.col("_lower") + (upper - F.col("_lower")) * F.col("_frac")).alias(out_col))
