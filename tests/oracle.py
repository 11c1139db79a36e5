"""Comparing a Spark result with a SQL statement run in DuckDB over the same
input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ("txn_raw", "customers", "customer_orders", "txn_types", "fx_rates")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, res.fetchall()


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_key)


def assert_same(df, sql: str, data_dir: str) -> None:
    """Same column names and the same rows as a multiset."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols
    got = as_bag(df.collect())
    want = as_bag(expected)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only spark {only_got}; only sql {only_want}")
