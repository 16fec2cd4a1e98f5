"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in os.listdir(folder):
        name, path = file.removesuffix(".parquet"), os.path.join(folder, file)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, v)
                 for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> int:
    """The Spark DataFrame and the SQL give the same rows (as a multiset
    unless ``ordered``); returns the row count."""
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
    return len(got)
