"""Row comparison helpers: a query's rows against SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEED_TABLES = ("circuits", "constructors", "races", "drivers", "results",
               "pit_stops", "lap_times", "qualifying")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(folder: str, sql: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in data]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(actual, expected):
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
