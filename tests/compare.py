"""Comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["gate_taps", "tap_messages", "station_master", "fare_stations", "track_sections",
          "stop_calls", "rolling_stock"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, dt.date):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalised_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].astype(object).itertuples(index=False):
        rows.append(tuple(_norm_value(pd.Timestamp(v) if hasattr(v, "year") and hasattr(v, "hour") else v)
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Assert a Spark DataFrame holds the same rows as the SQL (any order)."""
    got = spark_df.toPandas()
    want = duckdb_result(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a = normalised_rows(got, list(got.columns))
    b = normalised_rows(want, list(want.columns))
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
    return len(a)
