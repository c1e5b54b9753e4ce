"""Structured Streaming jobs over arriving incident reports.

Reports arrive as Parquet files in a landing folder, in arrival (Ingested_At)
order.  Every job checkpoints its progress in the shared work folder, so a
stopped job resumes where it left off without losing or double-counting rows,
and its result never depends on how arrivals are grouped into micro-batches.

``city_day_counts``  per place and day, incidents reported within the lateness
                     limit (before midnight starting the third day after the
                     incident's date); a city-day is appended once final.
``first_arrivals``   the first delivery of every incident ID.
``late_arrivals``    per arrival day: rows, unreadable rows, late rows, delay.

A job's ``result`` is its output table plus the groups still open in the
state store (groups whose limit has not passed yet), read with Spark's
state-store reader, so a finished input gives the complete answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.parsing import micros_between, parse_timestamp, wall_clock_instant
from roadlens.session import path_exists

LATENESS_DAYS = 3


def read_arrivals(spark: SparkSession, landing: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of incident reports from Parquet files dropped into ``landing``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(landing).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _open_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    return spark.read.format("statestore").load(checkpoint)


def counted_incidents(arrivals: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows that count for their city-day: parsed start, known place, and
    delivered before midnight starting the ``lateness_days``-th day after it."""
    start = parse_timestamp("Start_Time")
    df = arrivals.select("City", "State", "Severity", "Ingested_At", F.to_date(start).alias("Date"))
    close = F.date_add("Date", lateness_days).cast("timestamp_ntz")
    df = df.where(F.col("Date").isNotNull() & F.col("City").isNotNull() & F.col("State").isNotNull())
    return df.withColumn("close_at", close.cast("timestamp")).where(F.col("Ingested_At") < close)


def city_day_counts(spark: SparkSession, landing: str, out: str, pattern: str = "*.parquet",
                    lateness_days: int = LATENESS_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append final (City, State, Date, incidents, max_severity) rows to ``out``.

    The watermark runs on each city-day's closing time with a delay of the
    lateness limit: a city-day closes once a report dated more than the limit
    after it has arrived.  Reports never start after they arrive, so by then
    no report that could still count for it is outstanding.
    """
    rows = counted_incidents(read_arrivals(spark, landing, pattern, max_files_per_trigger), lateness_days)
    agg = (rows.withWatermark("close_at", f"{lateness_days} days")
           .groupBy("City", "State", "Date", "close_at")
           .agg(F.count(F.lit(1)).alias("incidents"), F.max("Severity").alias("max_severity")))
    writer = agg.writeStream.format("parquet").option("path", f"{out}/final").outputMode("append")
    _run(writer, f"{out}/_checkpoint")
    return city_day_counts_result(spark, out)


def city_day_counts_result(spark: SparkSession, out: str) -> DataFrame:
    cols = ["City", "State", "Date", "incidents", "max_severity"]
    final = spark.read.parquet(f"{out}/final").select(*cols)
    state = _open_state(spark, f"{out}/_checkpoint")
    if state is None:
        return final
    open_rows = state.select("key.City", "key.State", "key.Date",
                             F.col("value").getField("count").alias("incidents"),
                             F.col("value").getField("max").alias("max_severity"))
    return final.unionByName(open_rows)


def late_arrivals(spark: SparkSession, landing: str, out: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival day: rows, rows whose start time does not parse, rows more
    than 24 hours late, and the largest delay in hours."""
    arrivals = read_arrivals(spark, landing, pattern, max_files_per_trigger)
    start = parse_timestamp("Start_Time")
    delay = micros_between(start, F.col("Ingested_At")) / 3.6e9
    df = arrivals.select(wall_clock_instant("Ingested_At").alias("arrived_at"), start.alias("_start"),
                         delay.alias("delay_hours"))
    agg = (df.withWatermark("arrived_at", "0 seconds")
           .groupBy(F.window("arrived_at", "1 day").alias("day"))
           .agg(F.count(F.lit(1)).alias("arrived"),
                F.count(F.when(F.col("_start").isNull(), 1)).alias("unparsed"),
                F.count(F.when(F.col("delay_hours") > 24.0, 1)).alias("late"),
                F.max("delay_hours").alias("max_delay_hours")))
    writer = agg.writeStream.format("parquet").option("path", f"{out}/final").outputMode("append")
    _run(writer, f"{out}/_checkpoint")
    return late_arrivals_result(spark, out)


def late_arrivals_result(spark: SparkSession, out: str) -> DataFrame:
    def shape(day: Column, arrived: Column, unparsed: Column, late: Column, max_delay: Column) -> list[Column]:
        # Window starts are wall-clock instants read in UTC (see wall_clock_instant).
        start_day = F.date_from_unix_date(F.floor(F.unix_micros(day.getField("start")) / 86_400_000_000).cast("int"))
        return [start_day.alias("arrival_date"), arrived.alias("arrived"),
                unparsed.alias("unparsed"), late.alias("late"), max_delay.alias("max_delay_hours")]

    f = spark.read.parquet(f"{out}/final")
    final = f.select(*shape(F.col("day"), F.col("arrived"), F.col("unparsed"), F.col("late"),
                            F.col("max_delay_hours")))
    state = _open_state(spark, f"{out}/_checkpoint")
    if state is None:
        return final
    # Aggregation buffers are stored in the order of the aggregates above,
    # under repeated names; a cast to a struct renames them by position.
    buffers = state.select(
        F.col("key").cast("struct<day:struct<start:timestamp,end:timestamp>>").getField("day").alias("day"),
        F.col("value").cast("struct<a:bigint,b:bigint,c:bigint,d:double>").alias("v")).select("day", "v.*")
    open_rows = buffers.select(*shape(F.col("day"), F.col("a"), F.col("b"), F.col("c"), F.col("d")))
    return final.unionByName(open_rows)


def first_arrivals(spark: SparkSession, landing: str, out: str, columns: list[str], pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Write the first delivery of each incident ID once.

    Spark's keyed state holds the IDs seen so far, each with its first row and
    the times of the micro-batches that brought it first and last.  The two are
    equal just for an ID that is new in a batch, so a batch reads nothing that
    earlier ones wrote.  Output is partitioned by batch id and a batch
    overwrites only its own partition, so replaying a batch after a stop
    rewrites the same rows instead of adding copies.
    """
    arrivals = read_arrivals(spark, landing, pattern, max_files_per_trigger)
    target = f"{out}/first"
    # The time is fixed for a whole micro-batch and logged with it.
    seen = (arrivals.withColumn("_batch_time", F.current_timestamp()).groupBy("ID")
            .agg(F.min_by(F.struct(*columns), "Ingested_At").alias("row"),
                 F.min("_batch_time").alias("first_time"), F.max("_batch_time").alias("last_time")))

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        (updated.where("first_time = last_time").select("row.*")
         .write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))

    _run(seen.writeStream.outputMode("update").foreachBatch(write_batch), f"{out}/_checkpoint")
    if not path_exists(spark, target):
        return spark.createDataFrame([], arrivals.select(*columns).schema)
    return spark.read.parquet(target).select(*columns)
