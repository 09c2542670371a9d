"""Comparing Spark results with DuckDB results value by value."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("feed_log", "api_responses", "price_history", "offset_commits", "watchlist")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    """A comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(type(x)), x if x is not None else 0) for x in row)


def rows_of(spark_rows, columns):
    return [tuple(norm(r[c]) for c in columns) for r in spark_rows]


def same_rows(left, right, ordered: bool = False, rel: float = 0.0):
    """Assert two lists of tuples are equal (as multisets unless ``ordered``)."""
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if rel and len(a) == len(b):
            ok = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel))
                for x, y in zip(a, b)
            )
        else:
            ok = a == b
        assert ok, f"row {i} differs:\n spark  {a}\n duckdb {b}"
