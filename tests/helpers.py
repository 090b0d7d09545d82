"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["daily_sales", "product_catalog", "store_master", "store_weather", "promo_calendar", "spec_grid",
          "model_versions", "fit_metrics", "forecast_requests"]


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(rows, digits: int = 6):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, duck_rows, digits: int = 6):
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    if a != b:
        set_a, set_b = set(a), set(b)
        only_a = [r for r in a if r not in set_b][:3]
        only_b = [r for r in b if r not in set_a][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in SQL: {only_b}")
