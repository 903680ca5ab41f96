"""Comparison of query results with reference results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("alarm_log", "alarm_late_export", "alarm_archive", "accident_register", "model_evaluations")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return dt.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9) -> None:
    """Same columns (names and order), same rows; doubles equal within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, actual.columns[j], ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (i, actual.columns[j], x, y)
            else:
                assert x == y, (i, actual.columns[j], ra, re_)
