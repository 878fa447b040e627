"""Comparison of Spark results with DuckDB results, value by value."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW = (
    "purchase_orders", "order_items", "shop_customers", "sellers", "products",
    "category_translation", "order_reviews", "order_payments", "geolocation",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp = rows_of(expected.fetchall())
    got = rows_of(r for r in spark_df.collect())
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in exp_cols], (spark_df.columns, exp_cols)
    if not ordered:
        exp, got = sorted(exp, key=sort_key), sorted(got, key=sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"got {g}\nexpected {e}"
