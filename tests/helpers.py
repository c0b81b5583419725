"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("raw_orders", "web_orders", "daily_sales")


def norm(value):
    """A value in a form that compares equal across engines."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> collections.Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return collections.Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> None:
    got, want = rows_of(df), duckdb_rows(sql, tables_dir)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}"
    )
