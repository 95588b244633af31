"""Comparison of query results as multisets of rows, doubles rounded to 9 places."""

from __future__ import annotations

from collections import Counter

import duckdb
import pandas as pd


def _cell(value):
    if value is None or (not isinstance(value, (list, tuple)) and pd.isna(value)):
        return None
    if hasattr(value, "item") and not isinstance(value, pd.Timestamp):
        value = value.item()
    if isinstance(value, float):
        return round(value, 9) + 0.0
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, type(v).__name__, v if v is not None else 0) for v in r))


def duckdb_views(tables_dir: str, names=("outcomes", "agencies", "facts")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = normalise(got), normalise(want)
    if g != w:
        cg, cw = Counter(g), Counter(w)
        only_got = list((cg - cw).elements())[:3]
        only_want = list((cw - cg).elements())[:3]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; only in query: {only_got}; only in SQL: {only_want}")
