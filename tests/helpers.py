"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(store_path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``store_path``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(store_path)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{store_path}/{f}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=str)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """``df`` and the SQL result hold the same rows, columns in the same order."""
    rel = con.sql(sql)
    expected_cols = [c[0] for c in rel.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols]
    got, want = rows(df.collect()), rows(rel.fetchall())
    if got != want:
        only_got = sorted(set(got) - set(want), key=str)[:5]
        only_want = sorted(set(want) - set(got), key=str)[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only Spark: {only_got}; only SQL: {only_want}")
