"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pandas as pd

RAW_TABLES = ("circuits", "constructors", "drivers", "races", "results", "pit_stops",
              "lap_times", "qualifying")


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, date) and not isinstance(v, datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns=None) -> list[tuple]:
    columns = columns or sdf.columns
    return rows(sdf.select(*columns).toPandas(), columns)


def assert_same(sdf, con, sql: str, columns=None) -> int:
    columns = columns or sdf.columns
    expected = rows(con.sql(sql).df(), columns)
    got = spark_rows(sdf, columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"{g} != {e}"
    return len(got)
