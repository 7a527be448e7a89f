"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "landing_customers",
    "landing_orders",
    "landing_order_items",
    "landing_payments",
    "landing_returns",
    "landing_pdf_manifest",
    "invoice_files",
    "pdf_index",
    "audit_log",
    "dq_failures",
    "step_outcomes",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):  # a struct from DuckDB; Spark returns a Row, which is a tuple
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return str(v)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in con.sql(sql).fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    a, b = rows_of_spark(spark_df), rows_of_duck(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}; "
        f"only in spark: {list(only_a.elements())[:limit]}; only in reference: {list(only_b.elements())[:limit]}"
    )
