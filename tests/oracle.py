"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = bag(df.collect())
    want = bag(expected)
    if got != want:
        from collections import Counter

        extra = list((Counter(got) - Counter(want)).elements())[:5]
        missing = list((Counter(want) - Counter(got)).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; unexpected {extra}; missing {missing}")
