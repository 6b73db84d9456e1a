"""Comparing Spark results with DuckDB reference SQL: views over raw tables, value normalisation."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "stations", "batteries", "vehicles", "swap_events", "battery_readings", "daily_demand_forecasts",
    "anomaly_records", "inventory_transfers", "what_if_scenarios",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(_py(v)) for v in r) for r in df.collect()]


def _py(v):
    if hasattr(v, "asDict"):
        return {k: _py(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _py(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_py(x) for x in v]
    return v


def rows_of_duck(con, sql: str) -> list[tuple]:
    res = con.execute(sql).fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_sort_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        assert _close(x, y), f"\nspark: {x}\nduck:  {y}"


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return f"{v:.4f}"
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return v
    return repr(tuple(k(v) for v in row))


def _close(x, y):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return abs(x - y) <= 1e-6 * max(1.0, abs(x))
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return abs(x - y) <= 1e-6 * max(1.0, abs(y))
    if x is None or y is None:
        return x is None and y is None
    return x == y
