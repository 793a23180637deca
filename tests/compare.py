"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "web_clicks",
    "app_clicks",
    "click_log_lines",
    "word_lines",
    "shop_orders",
    "app_payments",
    "gateway_payments",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if value is pd.NaT:
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    columns = sdf.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=columns, dtype=object)
    return columns, rows_of(pdf, columns)


def assert_same(sdf, data_dir: str, sql: str) -> None:
    columns, got = spark_rows(sdf)
    expected_df = duckdb_result(data_dir, sql)
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    expected_df = expected_df.astype(object).where(expected_df.notna(), None)
    expected = rows_of(expected_df, columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"first difference: got {g}, expected {e}"
