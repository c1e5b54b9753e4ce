import datetime as dt

from pyspark.sql import functions as F

from roadlens.operators import clean, merge
from roadlens.sources.buckets import BucketTable

COLS = ("ID string, Severity int, Start_Time string, End_Time string, Start_Lat double, Start_Lng double, "
        "City string, State string, Ingested_At timestamp_ntz")


def test_quarantine_reasons_in_order(spark):
    # Made-up incident rows, each broken in a known way.
    t = dt.datetime(2020, 1, 1, 12)
    rows = [("ok", 2, "2020-01-01 08:00:00", "2020-01-01 09:00:00", 30.0, -90.0, "Town", "TX", t),
            ("bad", 7, "junk", "2020-01-01 09:00:00", 95.0, 0.0, " Town", "tx", t),
            ("blank", None, "2020-1-1 08:00:00", "2020-01-01 07:00:00", None, 10.0, "   ", "TX", t)]
    out = {r.ID: r for r in clean.incident_problems(spark.createDataFrame(rows, COLS)).collect()}
    assert out["ok"].valid and out["ok"].reasons == []
    assert out["bad"].reasons == ["bad_start_time", "untrimmed_city", "bad_state", "bad_severity", "bad_coordinates"]
    assert out["blank"].reasons == ["missing_city", "untrimmed_city", "bad_severity", "bad_coordinates",
                                    "end_before_start"]


def _deliveries(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [("A", 2, "2020-01-01 08:00:00", None, 1.0, 1.0, "X", "TX", t),
            ("A", 3, "2020-01-01 08:00:00", "2020-01-01 09:00:00", 1.0, 1.0, "X", "TX", t + dt.timedelta(days=2)),
            ("A", 3, "2020-01-01 08:00:00", "2020-01-01 09:00:00", 1.0, 1.0, "X", "TX", t + dt.timedelta(days=2)),
            ("B", None, "2020-01-02 08:00:00", None, 1.0, 1.0, "X", "TX", t),
            ("B", 1, "2020-01-02 08:00:00", None, 1.0, 1.0, "X", "TX", t)]
    return spark.createDataFrame(rows, COLS)


def test_merge_keeps_latest_and_is_idempotent(spark, scratch):
    table = BucketTable(spark, f"{scratch}/current", ["ID"])
    d = _deliveries(spark)
    newer = d.where(F.col("Ingested_At") > dt.datetime(2020, 1, 1))
    older = d.where(F.col("Ingested_At") == dt.datetime(2020, 1, 1))
    merge.merge_latest(table, newer, ["Ingested_At", "Severity", "End_Time"])
    merge.merge_latest(table, older, ["Ingested_At", "Severity", "End_Time"])
    first = sorted(map(tuple, table.read().collect()))
    merge.merge_latest(table, d, ["Ingested_At", "Severity", "End_Time"])
    again = sorted(map(tuple, table.read().collect()))
    at_once = sorted(map(tuple, merge.latest_per_key(d, ["ID"], ["Ingested_At", "Severity", "End_Time"]).collect()))
    assert first == again == at_once
    got = {r[0]: r for r in first}
    assert got["A"][1] == 3 and got["A"][3] == "2020-01-01 09:00:00"
    assert got["B"][1] == 1
