"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import written

__all__ = ["bounded_sample", "finite_vector", "fold", "table", "unused", "with_groups", "written"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has such a column."""
    taken = {x.lower() for x in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, folds: int) -> Column:
    """Repeatable fold of a row: crc32 of the key as text, modulo ``folds``.  A null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them picked by a hash of ``key`` where there are more."""
    share = max_rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def finite_vector(name: str) -> Column:
    """Whether the array column is present and holds only finite numbers."""
    return F.coalesce(F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Add to every row the columns of its group; null keys form a group too.

    ``groups`` has one row per ``key`` with the number of its rows in ``size``.
    Groups holding over a thousandth of all rows, so fewer than a thousand,
    are broadcast and never meet in one task; all others are joined by key.
    """
    share = rows.count() / 1000
    groups = groups.withColumnRenamed(key, "_group")
    large, small = groups.filter(F.col(size) > share), groups.filter(F.col(size) <= share)
    same = F.col(key).eqNullSafe(F.col("_group"))
    return (rows.join(F.broadcast(large), same)
            .union(rows.join(F.broadcast(large.select("_group")), same, "left_anti").join(small, same))
            .drop("_group"))
