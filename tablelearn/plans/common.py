"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def items_frame(spark: SparkSession, items: list[tuple[str, float | None]]) -> DataFrame:
    """A report of named numbers (item, value); the values are model-sized results."""
    rows = [(k, None if v is None else float(v)) for k, v in items]
    return spark.createDataFrame(rows, "item string, value double")

