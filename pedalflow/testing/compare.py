"""Compare a Spark result with the same result computed by DuckDB SQL.

Both sides are brought to plain Python values (timestamps without zone,
dates, decimals as exact text, floats rounded) and compared as multisets of
rows, optionally ignoring some columns.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("trip_feed", "ride_store", "station_feed", "station_store", "period_requests")


def duckdb_result(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def compare(df: DataFrame, sql: str, tables_dir: str, *, ignore=(), digits: int = 6) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, rows = duckdb_result(sql, tables_dir)
    spark_cols = [c for c in df.columns if c not in ignore]
    if [c.lower() for c in cols if c not in ignore] != [c.lower() for c in spark_cols]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.select(*spark_cols).collect())
    want = Counter(tuple(_norm(r[i], digits) for i in keep) for r in rows)
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}"
