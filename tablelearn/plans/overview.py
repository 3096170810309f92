"""First look at every raw table before any modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.profile import profile_columns
from tablelearn.sources.tables import read_table

TABLES = ["net_sessions", "shoppers", "housing_listings", "cruise_ships", "churn_accounts", "prospects", "voyagers",
          "colleges", "feed_batches", "grain_kernels", "anon_measurements", "sparse_lines"]


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, distinct values and spread of every column of the raw tables, rows as stored."""
    return reduce(DataFrame.unionByName, (
        profile_columns(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*") for name in TABLES))
