"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["property_register", "inspection_logs", "inspection_logs_issues", "image_raw",
          "image_issues", "stage_files", "defect_weights"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", round(float(v), 6))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    return ("v", v)


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(root: str, sql: str) -> list:
    return duck(root).execute(sql).fetchall()


def assert_matches(df, root: str, sql: str) -> None:
    got = normalise(df.collect())
    want = normalise(duck_rows(root, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
