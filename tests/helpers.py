"""Comparison helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["raw_accounts", "raw_subscriptions", "raw_invoices", "raw_exchange_rates"]


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        extra = list((actual - expected).items())[:5]
        missing = list((expected - actual).items())[:5]
        raise AssertionError(f"{label}: unexpected rows {extra}; missing rows {missing}")
