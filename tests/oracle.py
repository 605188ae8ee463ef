"""Comparison of a Spark result with independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["business", "reviewer", "review", "tip", "checkin", "photo", "photo_file", "ingest_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str, digits: int = 6):
    """Same columns (by name) and the same multiset of rows, floats compared at ``digits`` decimals."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert set(spark_df.columns) == set(names), (sorted(spark_df.columns), sorted(names))
    got = [tuple(r[c] for c in names) for r in spark_df.collect()]
    g, e = normalized(got, digits), normalized(expected, digits)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
