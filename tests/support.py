"""Helpers for comparing Spark results with DuckDB reference SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bronze_events", "topic_messages", "landing_lines", "driver_roster")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", "nan") if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def _sort_key(row):
    return tuple(str(_norm(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list, expected: list, tol: float = 1e-9, label: str = ""):
    """Multiset equality of row tuples, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: width {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, tol), f"{label}: row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"


def assert_matches_sql(df, con, sql: str, tol: float = 1e-9, label: str = ""):
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], label
    assert_same_rows(rows_of(df), expected, tol, label)


def write_chunks(spark, df, folder: str, parts: int) -> str:
    """Write ``df`` (in its row order) as ``parts`` consecutive single-file chunks; returns folder."""
    import time as _time

    from pyspark.sql import functions as F

    rows = df.select("*", F.monotonically_increasing_id().alias("_pos"))
    n = rows.count()
    order = rows.select("_pos").orderBy("_pos").collect()
    bounds = [order[(n * i) // parts]["_pos"] if (n * i) // parts < n else None for i in range(parts)] + [None]
    for i in range(parts):
        part = rows
        if bounds[i] is not None:
            part = part.where(F.col("_pos") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_pos") < bounds[i + 1])
        part.orderBy("_pos").drop("_pos").coalesce(1).write.parquet(f"{folder}/chunk={i:03d}")
        _time.sleep(0.05)
    return folder


def write_objects(root: str, objects: dict[str, list[str]]) -> None:
    """Write landing objects (key -> lines) under a local root, lines joined by newlines."""
    for key, lines in objects.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
