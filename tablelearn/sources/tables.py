"""Reading the raw Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_location(folder: str, name: str) -> str:
    if "://" in folder:
        return f"{folder.rstrip('/')}/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Nothing is selected here on purpose: every job projects the columns it
    needs, and Catalyst prunes the Parquet read to those columns and pushes its
    filters into the scan.
    """
    return spark.read.parquet(table_location(folder, name))
