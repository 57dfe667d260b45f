"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("gym_competitors", "free_trials", "house_sales", "subscriber_views", "course_views")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t + '.parquet')}'")
    return con


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (3, 0)
        return (2, float(f"{float(v):.9g}"))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_key(x) for x in v))
    if isinstance(v, dict):
        return (4, tuple(_key(x) for x in v.values()))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (5, v.isoformat())
    return (6, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return _close(list(a.values()), list(b.values()))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _plain(v):
    if hasattr(v, "asDict"):
        return _plain(list(v.asDict().values()))
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def assert_same(df, sql: str, folder: str) -> None:
    """Assert the Spark DataFrame equals the SQL result as a multiset, doubles within 1e-7."""
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(_plain(list(r))) for r in rel.fetchall()]
    assert df.columns == names, f"columns {df.columns} != {names}"
    actual = [tuple(_plain(list(r))) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    actual.sort(key=lambda r: tuple(_key(v) for v in r))
    expected.sort(key=lambda r: tuple(_key(v) for v in r))
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), f"{a} != {e}"
