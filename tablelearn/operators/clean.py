"""Cleaning: dropping incomplete rows, missing-value masks, imputation,
deduplication and key-aligned concatenation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import is_missing, nan_to_null
from tablelearn.operators.profile import q


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns, in the given order (names may hold dots or spaces)."""
    return df.select(*[q(c) for c in cols])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep every other column; an unknown name is an error, not a no-op."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*cols)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows missing (null, or NaN for floats) any value of ``subset``."""
    subset = subset or df.columns
    keep = None
    for c in subset:
        present = ~is_missing(df, c)
        keep = present if keep is None else keep & present
    return df.filter(keep) if keep is not None else df


def null_mask(df: DataFrame, key: str, cols: list[str], suffix: str = "_missing") -> DataFrame:
    """One boolean per cell: true when null (or NaN for floats)."""
    return df.select(q(key), *[is_missing(df, c).alias(f"{c}{suffix}") for c in cols])


def impute_by_group(df: DataFrame, col: str, by: str, values: dict, default,
                    flag: str | None = None) -> DataFrame:
    """Fill a missing value with a constant chosen by the group's value.

    ``values`` maps group values to fills; other groups (and a null group) get
    ``default``.  Present values are kept.  Written as one CASE expression, so
    Catalyst folds it into the projection; no Python runs per row.
    """
    fill = F.lit(default)
    for g, v in reversed(list(values.items())):
        fill = F.when(q(by) == F.lit(g), F.lit(v)).otherwise(fill)
    missing = is_missing(df, col)
    filled = F.when(missing, fill.cast(df.schema[col].dataType)).otherwise(q(col))
    cols = [filled.alias(c) if c == col else q(c) for c in df.columns]
    if flag:
        cols.append(missing.alias(flag))
    return df.select(*cols)


def concat_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Frames side by side, matched on ``key``; rows of either side are kept."""
    return left.join(right, key, "full")


def latest_per_key(df: DataFrame, key: Column, order: list[Column], name: str = "__key") -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A max over a struct whose leading fields are the ordering and whose last
    field is the whole row; it aggregates partially on each partition, so a key
    with many rows never gathers them in one place.
    """
    cols = df.columns
    payload = F.struct(*[q(c) for c in cols])
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], payload.alias("__row")))
    agg = df.groupBy(key.alias(name)).agg(best.alias("__best"), F.count(F.lit(1)).alias("__n"))
    return agg.select(name, "__n", *[F.col("__best.__row").getField(c).alias(c) for c in cols])


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (see ``latest_per_key``)."""
    cols = df.columns
    payload = F.struct(*[q(c) for c in cols])
    best = F.min(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], payload.alias("__row")))
    agg = df.groupBy(q(key).alias("__key")).agg(best.alias("__best"))
    return agg.select(*[F.col("__best.__row").getField(c).alias(c) for c in cols])


__all__ = ["impute_group_median", "select_columns", "drop_columns", "drop_nulls", "null_mask", "impute_by_group",
           "concat_by_key", "latest_per_key", "first_per_key", "nan_to_null"]


def impute_group_median(df: DataFrame, col: str, by: str, flag: str | None = None) -> DataFrame:
    """Fill a missing value with the exact median of its group, else of the whole column.

    The median is interpolated at position (n - 1)/2 of the group's sorted
    present values (see ``exact_quantiles``, which never gathers a group into
    one task).  The medians are joined back on the group (null a group of its
    own); Spark picks the join by their measured size.
    """
    from tablelearn.operators.profile import exact_quantiles

    present = df.select(q(by).alias("__g"), nan_to_null(q(col)).alias("__v"))
    per_group = exact_quantiles(present, ["__g"], "__v", [0.5])
    overall_row = exact_quantiles(present.select(F.lit(0).alias("__all"), "__v"), ["__all"], "__v",
                                  [0.5]).first()
    overall = F.lit(None if overall_row is None else overall_row["q0"]).cast("double")
    missing = is_missing(df, col)
    joined = df.join(per_group.select("__g", F.col("q0").alias("__med")),
                     q(by).eqNullSafe(F.col("__g")), "left")
    filled = F.when(missing, F.coalesce(F.col("__med"), overall)).otherwise(q(col))
    cols = [filled.cast(df.schema[col].dataType).alias(c) if c == col else q(c) for c in df.columns]
    return joined.select(*cols, *([missing.alias(flag)] if flag else []))

