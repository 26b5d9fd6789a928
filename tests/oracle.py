"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb

TABLES = [
    "companies", "accounts", "account_texts", "customer_master", "journal_headers",
    "journal_lines", "gl_balances", "open_items", "goods_movements", "invoice_headers",
    "invoice_lines", "assets", "open_vendor_items",
    "service_schedules", "exchange_rates",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.000001")), "f")
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return format(Decimal(v).quantize(Decimal("0.000001")), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(data_dir: str, sql: str, columns: list[str]):
    con = duck(data_dir)
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    assert got == columns, f"SQL columns {got} != {columns}"
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df, data_dir: str, sql: str):
    expected = rows_of_sql(data_dir, sql, df.columns)
    actual = rows_of_spark(df)
    if actual != expected:
        a, e = set(actual), set(expected)
        only_spark = sorted(a - e, key=_key)[:5]
        only_sql = sorted(e - a, key=_key)[:5]
        raise AssertionError(
            f"{len(actual)} Spark rows vs {len(expected)} SQL rows; "
            f"only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
