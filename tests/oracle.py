"""Runs expected-result SQL in DuckDB over the Parquet tables and compares it with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["page_view_records", "page_view_lines", "page_view_archive", "offset_commits"]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("f", float(value)) if abs(value) < 2**53 else ("i", value)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    return value


def same_rows(spark_rows, sql_rows) -> tuple[int, int]:
    """(rows only in Spark, rows only in SQL) as multisets."""
    from collections import Counter

    a = Counter(normal(tuple(r)) for r in spark_rows)
    b = Counter(normal(tuple(r)) for r in sql_rows)
    return sum((a - b).values()), sum((b - a).values())
