"""Compare a Spark result with DuckDB running the oracle SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

from forgelens.operators.sql import load_sql
from forgelens.sources.tables import SCHEMAS


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def compare(spark_df, root: str, name: str, sql: str | None = None):
    """Return (missing_in_spark, extra_in_spark) row multisets; both empty when equal."""
    con = duck_connection(root)
    expected = rows_of_duck(con, sql or load_sql(name), spark_df.columns)
    got = rows_of_spark(spark_df)
    return expected - got, got - expected
