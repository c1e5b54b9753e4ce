"""Keeping the city-day feature table current as incident batches arrive.

Each micro-batch of arriving reports is cleaned and added to an incident store
(one folder per batch, so a replayed batch overwrites itself).  Store and
table lie in buckets by City.  Only the buckets of the batch's places are read
and written.  In them, each touched place is rebuilt from its first touched
day onward, with its seven stored rows before that day as context for the lag
and moving-average values.  A batch is committed as a whole: a stop mid-batch
leaves the last committed table in force, and the stream resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import clean, panel
from roadlens.plans.city_day import LAG_COLUMNS, city_day_base, city_day_features, lag_tie_breakers
from roadlens.sources.buckets import BUCKETS, BucketTable
from roadlens.streaming.incidents import read_arrivals


def maintain_city_day(spark: SparkSession, landing: str, out: str, stations: DataFrame, weather: DataFrame,
                      holiday_dates: DataFrame, demographics: DataFrame | None,
                      first_year: int = 2016, last_year: int = 2021, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run the incremental job over everything available and return the current table."""
    arrivals = read_arrivals(spark, landing, pattern, max_files_per_trigger)
    store = f"{out}/incidents"
    table = BucketTable(spark, f"{out}/city_day", ["City"], buckets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean.load_accidents(batch, stations, first_year, last_year)
        (cleaned.withColumn("_bucket", table.bucket()).hint("rebalance", "_bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("_bucket").parquet(f"{store}/batch_id={batch_id}"))
        added = spark.read.schema(cleaned.schema).parquet(f"{store}/batch_id={batch_id}")
        touched = added.groupBy("City").agg(F.min("Date").alias("_from"))
        changed = table.touched(touched)
        if not changed:
            return
        stored = (spark.read.option("basePath", store).parquet(store)
                  .where(F.col("_bucket").isin(changed) & (F.col("batch_id") <= batch_id)).drop("batch_id", "_bucket"))
        previous = table.read(changed, before=batch_id)
        recent = stored.join(touched, "City").where(F.col("Date") >= F.col("_from")).drop("_from")
        rebuilt, demo_cols = city_day_base(recent, weather, holiday_dates, demographics)
        ties = lag_tie_breakers(demo_cols)
        if previous is not None:
            # The seven stored rows just before each place's first touched day.
            before = (previous.join(touched, "City").where(F.col("Date") < F.col("_from"))
                      .select(*rebuilt.columns))
            last_first = Window.partitionBy("City").orderBy(
                *[F.col(c).desc_nulls_last() for c in ["Date", "State"] + ties])
            context = (before.withColumn("_r", F.row_number().over(last_first)).where(F.col("_r") <= 7)
                       .drop("_r").withColumn("_context", F.lit(True)))
            frame = rebuilt.withColumn("_context", F.lit(False)).unionByName(context)
        else:
            frame = rebuilt.withColumn("_context", F.lit(False))
        lagged = panel.add_lag_features(frame, tie_breakers=ties).where(~F.col("_context")).drop("_context")
        lagged = lagged.select(*rebuilt.columns, *LAG_COLUMNS)
        current = lagged
        if previous is not None:
            kept = (previous.join(touched, "City", "left")
                    .where(F.col("_from").isNull() | (F.col("Date") < F.col("_from"))).drop("_from"))
            current = kept.select(*lagged.columns).unionByName(lagged)
        table.replace(current, changed, batch_id)

    query = (arrivals.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    latest = table.read()
    if latest is None:
        empty = clean.load_accidents(spark.read.option("pathGlobFilter", pattern).parquet(landing).where(F.lit(False)),
                                     stations, first_year, last_year)
        return city_day_features(empty, weather, holiday_dates, demographics)
    return latest
