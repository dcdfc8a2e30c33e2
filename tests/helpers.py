"""Comparison helpers for tests: rows from Spark versus rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["businesses", "reviewers", "reviews", "book_lines"]


def norm(v):
    """A hashable, comparable form of a value (floats rounded, arrays as tuples)."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple(
        (0, "") if x is None else (1, repr(round(x, 4) if isinstance(x, float) else x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, bad[:3]
