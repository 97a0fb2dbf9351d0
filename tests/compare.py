"""Helpers for comparing Spark results with DuckDB results as
multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table of ``folder`` as a view."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v.asDict().values()))
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("v", v)


def rows_key(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare by column name: the SQL result is reordered to the Spark columns."""
    cols = spark_df.columns
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"missing columns in SQL result: {missing}"
    ref = [tuple(r[names.index(c)] for c in cols) for r in rel.fetchall()]
    got = [tuple(r) for r in spark_df.collect()]
    a, b = rows_key(got), rows_key(ref)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, sql {len(b)} rows; e.g. only spark {list(sa - sb)[:2]} only sql {list(sb - sa)[:2]}"
