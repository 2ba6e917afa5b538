"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", float(f"{v:.6g}") if math.isfinite(v) else v))
        elif isinstance(v, tuple):
            out.append(("t", tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in v)))
        else:
            out.append(("o", str(v)))
    return out


def _close(a, b, rel: float, scale: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, scale) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), scale)
    return a == b


def compare(spark_rows, duck_rows, rel: float = 1e-9, scale: float = 0.0):
    """Returns a list of mismatch descriptions (empty when the multisets agree)."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs duckdb {len(exp)}")
    for a, b in zip(got, exp):
        if not (len(a) == len(b) and all(_close(x, y, rel, scale) for x, y in zip(a, b))):
            problems.append(f"spark {a!r} != duckdb {b!r}")
            if len(problems) > 5:
                break
    return problems
