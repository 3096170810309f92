"""The command line finds every job and runs one."""

import os

from tablelearn.__main__ import main


def test_runs_a_job_into_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "lines")
    assert main(["cruise.cruise_line_counts", os.path.join(data_root, "sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
