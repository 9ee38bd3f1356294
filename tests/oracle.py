"""Comparing a Spark result with a DuckDB statement over the same tables.

Both sides are compared as multisets of plain Python rows: nulls are None,
NaN is NaN, doubles agree within a relative tolerance, timestamps in UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "class_names",
    "media_files",
    "frames",
    "detector_boxes",
    "staging_files",
    "checkpoint_lines", "recordings",
    "staged_detections",
    "detections",
)


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _sort_key(row: tuple) -> tuple:
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        return (2, repr(v))

    return tuple(one(v) for v in row)


def _close(a, b, tol: float) -> bool:
    numeric = (int, float)
    if (
        isinstance(a, numeric)
        and isinstance(b, numeric)
        and not isinstance(a, bool)
        and not isinstance(b, bool)
    ):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, table_dir: str, sql: str, tol: float = 1e-9) -> tuple[bool, str]:
    """True when both results hold the same rows as multisets."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    want_cols, want_raw = duckdb_rows(table_dir, sql)
    if sorted(cols) != sorted(want_cols):
        return False, f"columns differ: {cols} vs {want_cols}"
    index = [want_cols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in index) for r in want_raw]
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for x, y in zip(got, want):
        if not _close(x, y, tol):
            diff = {c: (p, q) for c, p, q in zip(cols, x, y) if not _close(p, q, tol)}
            return False, f"first difference: {diff}"
    return True, f"{len(got)} rows match"
