"""Comparing a Spark result with a DuckDB result row by row, floats with a tolerance."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        # DuckDB hands DATE columns to pandas as midnight timestamps
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, list):
            out.append((2, str([round(x, 6) if isinstance(x, float) else x for x in v])))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    cols = spark_df.columns
    left = [[_norm(v) for v in r] for r in spark_df.select(*cols).collect()]
    right = [[_norm(v) for v in r] for r in duck_df[cols].itertuples(index=False, name=None)]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rtol, atol), f"row {i} column {c}: spark {x!r} vs sql {y!r}"
