"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "sensor_readings",
    "topic_messages",
    "latest_pages",
    "location_pages",
    "sensor_pages",
    "measurement_pages",
)


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _key(row: tuple) -> tuple:
    """Sort key that is stable under tiny floating-point differences."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, 1, 0.0) if math.isnan(v) else (1, 0, round(v, 4)))
        elif v is None:
            out.append((0, 0, 0.0))
        else:
            out.append((2, 0, str(v)))
    return tuple(out)


def _same(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    return x == y


def diff(spark_rows, duck_rows, tol: float = 1e-9, ordered: bool = False) -> str:
    """Empty text when both row lists agree (as multisets unless ``ordered``);
    doubles agree within a relative tolerance ``tol``."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return f"lengths differ: spark {len(a)}, duckdb {len(b)}; first spark {a[:3]}; first duckdb {b[:3]}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same(p, q, tol) for p, q in zip(x, y)):
            return f"row {i}: spark {x} != duckdb {y}"
    return ""
