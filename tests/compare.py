"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from cargowatch.model import DOMAIN_TABLES


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4f}")
        if isinstance(v, tuple):
            return (2, str([k(x) for x in v]))
        return (3, str(v))
    return [k(v) for v in row]


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*DOMAIN_TABLES, "audit_logs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(v) for v in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(canon(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_result, duck_result, label=""):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{label}: columns differ\n{s_cols}\n{d_cols}"
    assert len(s_rows) == len(d_rows), f"{label}: {len(s_rows)} rows from Spark, {len(d_rows)} from DuckDB"
    s_sorted = sorted(s_rows, key=sort_key)
    d_sorted = sorted(d_rows, key=sort_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not same(a, b)]
    assert not bad, f"{label}: {len(bad)} rows differ, first:\n{bad[0][0]}\n{bad[0][1]}"
