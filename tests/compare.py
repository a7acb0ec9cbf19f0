"""Helpers that compare a Spark result with rows from DuckDB or from Python."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("house_members", "house_motions", "house_votes", "senate_members", "senate_votes",
          "senate_menu_lines", "donations", "fetched_pages", "posts", "state_requests",
          "house_parties", "house_bills", "roster_archive")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=sort_key)


def assert_same_rows(spark_df, other_rows, columns=None):
    got = as_multiset(spark_rows(spark_df))
    want = as_multiset(other_rows)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"


def duck_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
