"""Values at the edges: missing ones in pair grids, long or oddly ended sparse lines, close timestamps."""

from datetime import datetime

from tablelearn.operators.distributions import pair_grid
from tablelearn.plans.shoppers import _row_fingerprint


def test_pair_grid_counts_only_rows_with_both_values(spark):
    nan = float("nan")
    rows = [(0.0, 1.0), (1.0, None), (None, 3.0), (nan, 2.0), (4.0, nan), (4.0, 3.0)]
    df = spark.createDataFrame([(*r, "g") for r in rows], "x double, y double, g string")
    found = {(r.x_col, r.y_col, r.bx, r.by): r.rows for r in pair_grid(df, ["x", "y"], 2, "g").collect()}
    assert found == {("x", "x", 0, 0): 2, ("x", "x", 1, 1): 2, ("y", "y", 0, 0): 1, ("y", "y", 1, 1): 3,
                     ("x", "y", 0, 0): 1, ("x", "y", 1, 1): 1}


def test_rows_a_microsecond_apart_differ(spark):
    rows = [(datetime(2026, 1, 1, 0, 0, 0, k), "a") for k in (1, 2, 2)]
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.createDataFrame(rows, f"at {kind}, who string")
        assert df.select(_row_fingerprint(["at", "who"])).distinct().count() == 2
