"""Session and work-folder helpers.

Jobs that must write something (landed tables, exported text, saved models,
streaming progress) put it under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is visible to every executor, so a lost
executor never loses a written table.  A session without that setting may only
be a local one; it then gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tablelearn", driver_memory: str = "8g") -> SparkSession:
    """A session tuned for small local runs: AQE on, UI off, few shuffle partitions."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder (``spark.checkpoint.dir``).

    When the setting is missing the session must be local; a private folder is
    then created and registered as the checkpoint folder for the rest of the
    session.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "jobs write their tables and progress there")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelearn-"))
    return spark.sparkContext.getCheckpointDir()


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """Stable location of a named output table derived from ``source``.

    Re-running a job on the same input lands at the same path, so a re-run
    replaces the table rather than adding a second copy.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return _join(shared_dir(spark), "tablelearn", "tables", name, tag)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used location for one run's intermediate files."""
    return _join(shared_dir(spark), "tablelearn", "scratch", name, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs one task, not
    the whole lineage, and no memory is held for them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
