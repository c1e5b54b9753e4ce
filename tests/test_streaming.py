import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, rows
from roadlens.plans import streams
from roadlens.plans.streams import DEDUPE_COLUMNS, STREAM_CITY_DAY_COUNTS_SQL, STREAM_LATE_ARRIVALS_SQL
from roadlens.plans.city_day import CITY_DAY_DATASET_SQL, city_day_features
from roadlens.sources import tables
from roadlens.sources.buckets import BucketTable
from roadlens.operators import clean, enrich
from roadlens.streaming import incidents, incremental


def _land(spark, folder, landing, parts):
    """Split the accidents table by arrival time into ``parts`` files (arrival order)."""
    acc = tables.accidents(spark, folder)
    cuts = sorted(r[0] for r in acc.select(F.percentile(F.unix_micros(F.col("Ingested_At").cast("timestamp")),
                                                        [i / parts for i in range(1, parts)]).alias("q"))
                  .select(F.explode("q")).collect())
    t = F.unix_micros(F.col("Ingested_At").cast("timestamp"))
    edges = [None] + cuts + [None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (t > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (t <= edges[i + 1])
        files.append(acc.where(cond))
    return files


def _drop(df, landing, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/tmp{i}")
    part = [f for f in os.listdir(f"{landing}/tmp{i}") if f.endswith(".parquet")][0]
    os.rename(f"{landing}/tmp{i}/{part}", f"{landing}/batch{i:03d}.parquet")


def test_streams_survive_restarts_and_match_batch(spark, odd, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = _land(spark, odd, landing, 4)
    out_counts, out_late, out_first = f"{scratch}/counts", f"{scratch}/late", f"{scratch}/first"
    for i, f in enumerate(files):
        _drop(f, landing, i)
        if i in (1, 3):  # run after the second and the last file: a stop and a restart
            counts = incidents.city_day_counts(spark, landing, out_counts, pattern="batch*.parquet")
            late = incidents.late_arrivals(spark, landing, out_late, pattern="batch*.parquet")
            first = incidents.first_arrivals(spark, landing, out_first, DEDUPE_COLUMNS, pattern="batch*.parquet",
                                             max_files_per_trigger=1)
    _, expected = duck_rows(odd, STREAM_CITY_DAY_COUNTS_SQL)
    assert rows(counts) == expected
    _, expected = duck_rows(odd, STREAM_LATE_ARRIVALS_SQL)
    assert rows(late) == expected
    got = first.collect()
    assert len(got) == len({r.ID for r in got})
    acc = tables.accidents(spark, odd)
    firsts = {r.ID: r.t for r in acc.groupBy("ID").agg(F.min("Ingested_At").alias("t")).collect()}
    assert len(got) == len(firsts) and all(r.Ingested_At == firsts[r.ID] for r in got)


def test_incremental_city_day_matches_full_build(spark, odd, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, f in enumerate(_land(spark, odd, landing, 3)):
        _drop(f, landing, i)
    st = tables.stations(spark, odd)
    weather = enrich.load_weather(tables.weather_daily(spark, odd), st)
    hol = enrich.distinct_holidays(tables.holidays(spark, odd))
    out = incremental.maintain_city_day(spark, landing, f"{scratch}/inc", st, weather, hol,
                                        tables.demographics(spark, odd), pattern="batch*.parquet",
                                        max_files_per_trigger=1)
    _, expected = duck_rows(odd, CITY_DAY_DATASET_SQL)
    assert rows(out) == expected


def _files(spark, table, bucket):
    return set(table.read([bucket]).inputFiles())


def test_a_small_batch_leaves_other_buckets_files(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    st = tables.stations(spark, sf0001)
    weather = enrich.load_weather(tables.weather_daily(spark, sf0001), st)
    hol = enrich.distinct_holidays(tables.holidays(spark, sf0001))
    acc = tables.accidents(spark, sf0001)
    place = acc.join(st, ["City", "State"]).where("Start_Time like '2019-%'").select("City").first().City
    first = acc.where((F.col("City") == place) & F.col("Start_Time").like("2019-%")).first()
    late = spark.createDataFrame([first], acc.schema)
    table = BucketTable(spark, f"{scratch}/inc/city_day", ["City"], 16)
    bucket, = table.touched(late)
    for i, batch in enumerate([acc, late]):
        _drop(batch, landing, i)
        before = {b: _files(spark, table, b) for b in range(16)} if i else {}
        out = incremental.maintain_city_day(spark, landing, f"{scratch}/inc", st, weather, hol, None,
                                            pattern="batch*.parquet", buckets=16)
    changed = [b for b in before if before[b] != _files(spark, table, b)]
    assert changed == [bucket] and sum(map(bool, before.values())) > 4
    whole = city_day_features(clean.load_accidents(acc.union(late), st, 2016, 2021), weather, hol)
    assert rows(out) == rows(whole)


@pytest.fixture(scope="module")
def many_files(spark, sf0001):
    """The small tables, with accidents as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="roadlens-case-", dir="/tmp")
    for name in tables.TABLES:
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["city_day_incremental", "stream_city_day_counts", "stream_incident_dedupe",
                                  "stream_late_arrivals"])
def test_streams_read_a_table_of_many_files(spark, sf0001, many_files, name):
    job = getattr(streams, name)
    key = ["ID", "Ingested_At"] if name == "stream_incident_dedupe" else "*"    # which copy is passed on is open
    expected = rows(job(spark, sf0001).select(key))
    assert expected and rows(job(spark, many_files).select(key)) == expected
