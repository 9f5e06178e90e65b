"""Helpers to compare a Spark result with a DuckDB expected-result statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW = ("borrowers", "loan_accounts", "installments", "account_summaries")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else
                 (1, f"{float(v):.6e}" if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v))
                 for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = sorted(rows_of(got), key=_key), sorted(rows_of(want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y, col in zip(a, b, got.columns):
            if x is None or y is None:
                assert x is None and y is None, (col, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, a, b)
            else:
                assert x == y, (col, a, b)
