"""Shared test helpers: DuckDB oracle runs and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sightings", "uploads", "sightings_v1", "device_names", "environment_rules",
          "registry_lines", "threshold_changes", "motion_labels"]


def duck(tables_dir: str, sql: str, time_zone: str = "UTC") -> pd.DataFrame:
    """Run oracle SQL with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{time_zone}'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame) -> list[tuple]:
    """Rows of a Spark DataFrame or pandas frame (or a list of rows) as normalized tuples."""
    if isinstance(frame, list):
        return [tuple(_norm(x) for x in r) for r in frame]
    if hasattr(frame, "toPandas"):
        rows = [tuple(r) for r in frame.collect()]
    else:
        rows = [tuple(r) for r in frame.itertuples(index=False, name=None)]
    return [tuple(_norm(x) for x in r) for r in rows]


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(r):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in r)


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert equal multisets (or sequences) of rows, floats within tolerance."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel, abs_), f"row {i}: {x} != {y}"
