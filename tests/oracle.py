"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_sql(folder: str, sql: str, digits: int = 6) -> Counter:
    con = duck(folder)
    try:
        return Counter(tuple(_norm(v, digits) for v in row) for row in con.sql(sql).fetchall())
    finally:
        con.close()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 2)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(df, folder: str, sql: str, digits: int = 9) -> None:
    """Multiset equality of rows; floats match within a relative 1e-9 or an absolute 1e-6."""
    got = sorted(rows_of_spark(df, digits).elements(), key=_key)
    want = sorted(rows_of_sql(folder, sql, digits).elements(), key=_key)
    exact_missing = Counter(want) - Counter(got)
    exact_extra = Counter(got) - Counter(want)
    if not exact_missing and not exact_extra:
        return
    missing = sorted(exact_missing.elements(), key=_key)
    extra = sorted(exact_extra.elements(), key=_key)
    ok = len(missing) == len(extra) and all(_close(a, b) for a, b in zip(missing, extra))
    assert ok, (
        f"{len(got)} rows vs {len(want)} expected; {len(missing)} missing, {len(extra)} extra; "
        f"missing e.g. {missing[:3]}, extra e.g. {extra[:3]}"
    )
