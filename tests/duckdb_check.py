"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("reports", "patients", "drugs", "reactions", "outcomes", "manifest_partitions",
          "staged_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> list[tuple]:
    if isinstance(df, DataFrame):
        rows = [tuple(r) for r in df.collect()]
    else:
        rows = [tuple(r) for r in df.itertuples(index=False, name=None)]
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    res = con.execute(sql).fetchall()
    out = [tuple(_norm(x) for x in r) for r in res]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
