"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("txns", "customer_profiles", "feed_lines", "score_requests", "holdout_scores", "loans", "instalments", "repayments")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool) and not isinstance(v, int):
        return float(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def assert_same_rows(spark_df, sql: str, data_dir: str, key: list[str] | None = None, tol: float = 1e-9):
    """The Spark frame and the SQL result hold the same rows (same columns, any order)."""
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    want = rows_of(want_raw, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"

    def sort_key(row):
        idx = [cols.index(k) for k in key] if key else range(len(cols))
        return tuple((row[i] is None, str(row[i]) if not isinstance(row[i], (int, float)) else row[i])
                     for i in idx)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
