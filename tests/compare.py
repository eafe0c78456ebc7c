"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=v.microsecond)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def sql_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty when the multisets agree; otherwise a short description of the difference."""
    got = spark_rows(spark_df)
    want = sql_rows(con, sql, spark_df.columns)
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n only in spark: {extra}\n only in sql: {missing}"
