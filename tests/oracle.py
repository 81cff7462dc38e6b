"""Compares a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb

LINE_TABLES = [
    "id_lines",
    "post_lines",
    "access_lines",
    "user_lines",
    "ip_region_lines",
    "link_lines",
    "view_messages",
    "movie_lines",
    "rating_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LINE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = duckdb_rows(data_dir, sql)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        assert normalise(got) == normalise(want)
