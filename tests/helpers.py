"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd

from tidepool.sources.tables import ARCHIVE_TABLES


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ARCHIVE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm_scalar(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        return _norm_scalar(ts)
    if isinstance(v, dict):
        return tuple((k, _norm_scalar(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm_scalar(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_scalar(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_scalar(v) for v in rec))
    return out


def _key_of(row, key_idx):
    return tuple("\0" if row[i] is None else repr(row[i]) for i in key_idx)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: Iterable[str],
                   rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``key``; an empty list means equal."""
    columns = list(spark_pdf.columns)
    problems = []
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return [f"columns missing in the duckdb result: {missing}"]
    key = list(key)
    key_idx = [columns.index(k) for k in key]
    left = {}
    for r in _rows(spark_pdf, columns):
        left.setdefault(_key_of(r, key_idx), []).append(r)
    right = {}
    for r in _rows(duck_pdf, columns):
        right.setdefault(_key_of(r, key_idx), []).append(r)
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: spark {len(spark_pdf)} vs duckdb {len(duck_pdf)}")
    for k in list(left)[:]:
        if k not in right:
            problems.append(f"only in spark: {left[k][0]}")
        else:
            a, b = sorted(left[k], key=repr), sorted(right[k], key=repr)
            if len(a) != len(b):
                problems.append(f"duplicate count differs at {k}")
                continue
            for x, y in zip(a, b):
                for c, xv, yv in zip(columns, x, y):
                    if not _close(xv, yv, rel, abs_tol):
                        problems.append(f"{c} differs at {k}: spark {xv!r} vs duckdb {yv!r}")
        if len(problems) > 20:
            break
    for k in right:
        if k not in left:
            problems.append(f"only in duckdb: {right[k][0]}")
            if len(problems) > 20:
                break
    return problems
