"""Physical plans of the declarative jobs: no row-at-a-time Python UDF, and scans read only
the columns they use."""

import contextlib
import io
import os
import re

import pytest

from test_sql_checks import CASES


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_row_at_a_time_python(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name,width", [
    ("session_top_sources", 4), ("session_country_day_profile", 7), ("voyager_fare_histogram", 1),
    ("housing_corr_matrix", 6), ("kernel_scatter_sample", 4), ("cruise_line_counts", 1),
])
def test_scans_are_pruned(spark, data_root, name, width):
    job = next(c[0] for c in CASES if c[0].__name__ == name)
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    widths = [int(n) for n in re.findall(r"\(\d+\) Scan parquet[^\n]*\nOutput \[(\d+)\]", plan)]
    assert widths, plan
    assert all(w <= width for w in widths), widths
