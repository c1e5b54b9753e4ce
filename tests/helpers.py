"""Comparing Spark results with DuckDB statements over the same tables."""

import datetime as dt
import math

import duckdb

TABLES = ("accidents", "stations", "weather_daily", "weather_pages", "holidays", "demographics")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=_key)


def assert_same(df, folder, sql):
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows(df)
    assert len(got) == len(expected)
    assert got == expected
