"""Run reference SQL in DuckDB over the same tables and compare results."""

from __future__ import annotations

import datetime
import math

import duckdb


def duck(folder: str, query: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("speeches", "stop_words", "parties"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.sql(query).fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_rows, duck_rows):
    a, b = rows(spark_rows), rows(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:3]}; "
            f"only in DuckDB: {list(sb - sa)[:3]}")
