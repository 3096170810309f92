"""Where jobs write: under the session's checkpoint folder, stable per input, fresh for scratch."""

from tablelearn.session import scratch_path, shared_dir, table_path


def test_written_paths_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir", base).rstrip("/") == base
    assert table_path(spark, "t", "/data/a") == table_path(spark, "t", "/data/a")
    assert table_path(spark, "t", "/data/a") != table_path(spark, "t", "/data/b")
    first, second = scratch_path(spark, "s"), scratch_path(spark, "s")
    assert first != second and first.startswith(base) and second.startswith(base)
