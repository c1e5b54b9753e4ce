import os

import pytest

from roadlens.operators import clean
from roadlens.sources import saved


def test_reuse_only_complete_copies(spark, scratch):
    path = f"{scratch}/t"
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    saved.reuse_or_build(spark, path, build)
    saved.reuse_or_build(spark, path, build)
    assert len(calls) == 1
    os.remove(f"{path}/_SUCCESS")  # as a stopped run would leave it
    assert saved.reuse_or_build(spark, path, build).count() == 5 and len(calls) == 2
    saved.reuse_or_build(spark, path, build, refresh=True)
    assert len(calls) == 3


def test_empty_subset_fails_and_writes_nothing(spark, scratch):
    acc = spark.createDataFrame([("A-1", "2019-01-01 00:00:00", "X", "TX", 2)],
                                "ID string, Start_Time string, City string, State string, Severity int")
    st = spark.createDataFrame([("KAAAA", "X", "TX")], "Station string, City string, State string")
    with pytest.raises(saved.EmptyResultError):
        saved.reuse_or_build(spark, f"{scratch}/subset", lambda: clean.accidents_subset(acc, st), require_rows=True)
    assert not os.path.exists(f"{scratch}/subset")


def test_subset_uses_year_set_and_separate_place_tests(spark):
    rows = [(f"A-{y}", f"{y}-05-01 10:00:00", c, s, None) for y in (2015, 2016, 2018, 2021, 2022)
            for c, s in (("X", "TX"), ("Y", "TX"), ("X", "FL"))]
    acc = spark.createDataFrame(rows, "ID string, Start_Time string, City string, State string, Severity int")
    st = spark.createDataFrame([("K1", "X", "TX"), ("K2", "Y", "GA"), ("K3", "Z", "FL")],
                               "Station string, City string, State string")
    got = sorted((r.ID, r.City, r.State) for r in clean.accidents_subset(acc, st).collect())
    years = sorted({i for i, _, _ in got})
    assert years == ["A-2016", "A-2021"] and len(got) == 6
    ranged = clean.load_accidents(acc.fillna({"Severity": 1}), st)
    assert sorted({r.ID for r in ranged.collect()}) == ["A-2016", "A-2018", "A-2021"]
