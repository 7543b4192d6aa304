"""Compare a Spark result with the same query run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

PROJECT_TABLES = (
    "person", "customer_role", "employee_role", "signups", "role_grants", "person_patches",
    "loyalty_adjustments", "person_removals", "person_rekeys", "legacy_customers",
    "legacy_employees", "bench_timings",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = got if ordered else sorted(got, key=_key)
    w = want if ordered else sorted(want, key=_key)
    for i, (x, y) in enumerate(zip(g, w)):
        if len(x) != len(y) or not all(close(a, b) for a, b in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
