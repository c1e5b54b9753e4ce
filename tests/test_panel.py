import datetime as dt


from roadlens.operators import enrich, panel


def test_city_day_aggregate_and_flag(spark):
    rows = [("a", 2), ("b", 3), ("c", None)]
    inc = spark.createDataFrame([(i, "X", "TX", dt.date(2016, 1, 1), s) for i, s in rows],
                                "ID string, City string, State string, Date date, Severity int")
    r = panel.aggregate_city_day(inc).first()
    assert (r.AccidentCount, r.AverageSeverity, r.MaxSeverity, r.HighSeverityFlag) == (3, 2.5, 3, 1)


def test_all_null_severity_gives_flag_zero(spark):
    inc = spark.createDataFrame([("a", "X", "TX", dt.date(2016, 1, 1), None)],
                                "ID string, City string, State string, Date date, Severity int")
    r = panel.aggregate_city_day(inc).first()
    assert r.AverageSeverity is None and r.MaxSeverity is None and r.HighSeverityFlag == 0


def test_lag_and_moving_average_count_rows_not_days(spark):
    counts = [2, 4, 6, 1, 3, 5, 7, 9]
    days = [1, 2, 5, 6, 9, 10, 20, 21]
    df = spark.createDataFrame([("X", "TX", dt.date(2016, 1, d), c) for d, c in zip(days, counts)],
                               "City string, State string, Date date, AccidentCount long")
    out = panel.add_lag_features(df).orderBy("Date").collect()
    assert [r.AccidentCount_lag1 for r in out] == [None, 2, 4, 6, 1, 3, 5, 7]
    assert [round(r.AccidentCount_7d_ma, 6) for r in out] == [2, 3, 4, 3.25, 3.2, 3.5, 4, 5]


def test_lag_partitions_by_city_with_state_tie_break(spark):
    # A city name shared by two states interleaves in State order on the same date.
    df = spark.createDataFrame([("M", "FL", dt.date(2016, 1, 1), 1), ("M", "GA", dt.date(2016, 1, 1), 5),
                                ("M", "FL", dt.date(2016, 1, 2), 2)],
                               "City string, State string, Date date, AccidentCount long")
    out = panel.add_lag_features(df).orderBy("Date", "State").collect()
    assert [r.AccidentCount_lag1 for r in out] == [None, 1, 5]


def test_holiday_list_one_flag_per_date(spark):
    hol = spark.createDataFrame([("2016-03-27", 0), ("2016-3-27", 1), ("2016-07-04", None), ("bad", 1)],
                                "Date string, Is_Holiday int")
    got = {r.Date: r.Is_Holiday for r in enrich.distinct_holidays(hol).collect()}
    assert got == {dt.date(2016, 3, 27): 1, dt.date(2016, 7, 4): 1}


def test_rate_per_100k_guards_zero_and_null(spark):
    df = spark.createDataFrame([("A", 5), ("B", 5), ("C", 5)], "City string, AccidentCount long")
    demo = spark.createDataFrame([("A", 250000), ("B", 0), ("C", None)], "City string, Population long")
    got = {r.City: r.AccidentsPer100k for r in enrich.add_demographics(df, demo).collect()}
    assert got == {"A": 2.0, "B": None, "C": None}


def test_unknown_station_keeps_code_as_city(spark):
    w = spark.createDataFrame([("KXXXX", "2016-1-1", 50, 0.1)],
                              "station string, date string, actual_mean_temp int, actual_precipitation double")
    st = spark.createDataFrame([("KAAAA", "A", "AR")], "Station string, City string, State string")
    r = enrich.load_weather(w, st).first()
    assert (r.City, r.State, r.Temperature) == ("KXXXX", None, 50.0)
