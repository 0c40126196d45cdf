"""Comparing a Spark result with rows from DuckDB (or any list of tuples).

Rows are matched as multisets: both sides are sorted by their non-float values, then
compared value by value, floats within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "transactions",
    "process_states",
    "payments",
    "payment_arrivals",
    "people",
    "employees",
    "corpus_lines",
    "raw_files",
    "dataset_specs",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duck(sf_dir)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "toArray"):
        return [float(x) for x in v.toArray()]
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, ""))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    g = sorted([[_norm(v) for v in r] for r in got], key=_sort_key)
    w = sorted([[_norm(v) for v in r] for r in want], key=_sort_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"got {a}\nwant {b}")
            if len(problems) > 5:
                break
    return problems


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
