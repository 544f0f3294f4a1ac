"""Comparing a DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of a folder registered as a view under its name."""
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def canon(value):
    """A hashable, order-insensitive form of a collected value."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canon(value.asDict())
    return value


def multiset(rows) -> list:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = multiset(df.collect())
    want = multiset(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
