"""Feature encoding and scaling.

Means, deviations and components are small and found by one aggregate; applying
them is a projection with literal values, so the transform stays inside
generated code and needs no shuffle.  The levels of a text column can be many:
they stay a table that rows are joined with.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import nan_to_null
from tablelearn.operators.ordering import with_global_rank
from tablelearn.operators.profile import q

def level_index(df: DataFrame, col: str, count_name: str = "count",
                index_name: str = "index") -> DataFrame:
    """Distinct non-null values with their counts and a 0-based index.

    Index 0 is the most frequent value; ties go to the smaller text (code point
    order).  The levels stay a table, ranked across partitions, however many
    there are; ``with_level_index`` gives every row its index.
    """
    levels = df.filter(q(col).isNotNull()).groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias(count_name))
    ranked = with_global_rank(levels, [-F.col(count_name), q(col)], rank_col="__rank")
    return ranked.withColumn(index_name, (F.col("__rank") - 1).cast("int")).drop("__rank")


def with_level_index(df: DataFrame, col: str, levels: DataFrame, index_name: str = "index") -> DataFrame:
    """Add ``index_name`` of ``levels`` (see ``level_index``) to every row; null for null and unknown values."""
    known = levels.select(q(col).alias("__level"), q(index_name))
    return df.join(known, q(col) == F.col("__level"), "left").drop("__level")


def one_hot_array(index: Column, k: int) -> Column:
    """Array of k - 1 doubles with 1.0 at ``index``; the last level and unseen are all zeros."""
    zero, slots = F.lit(0.0), max(k - 1, 0)
    return F.when((index >= 0) & (index < slots), F.concat(
        F.array_repeat(zero, index), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(slots - 1) - index))
    ).otherwise(F.array_repeat(zero, slots))


def fit_frequency_levels(df: DataFrame, col: str) -> list:
    """Levels of ``col`` in frequency order (most frequent first, ties by text), for a model that holds them."""
    return [r[0] for r in level_index(df, col).orderBy("index").select(q(col)).collect()]


def sorted_levels(df: DataFrame, col: str) -> list:
    """Distinct non-null values sorted by code point."""
    return [r[0] for r in df.filter(q(col).isNotNull()).select(q(col)).distinct().orderBy(q(col)).collect()]


def dummy_long(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(key, indicator, value): one 0/1 per row and sorted level, first level omitted.

    indicator = column || '_' || level; a null value gives 0.
    """
    # One row that holds the levels of every column.
    levels = df.agg(*[F.array_sort(F.collect_set(q(c))).alias(f"__l{i}") for i, c in enumerate(cols)])
    rows = df.select(q(key), *[q(c).alias(f"__c{i}") for i, c in enumerate(cols)]).crossJoin(F.broadcast(levels))

    def indicators(i: int, c: str) -> Column:
        others = F.slice(f"__l{i}", F.lit(2), F.greatest(F.size(f"__l{i}") - 1, F.lit(0)))
        return F.transform(others, lambda level: F.struct(
            F.concat(F.lit(f"{c}_"), level.cast("string")).alias("indicator"),
            F.coalesce((F.col(f"__c{i}") == level).cast("int"), F.lit(0)).alias("value")))

    return rows.select(q(key), F.inline(F.concat(*[indicators(i, c) for i, c in enumerate(cols)])))


def dummy_columns(df: DataFrame, cols: list[str], levels: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Wide 0/1 columns ``c_level`` for every sorted level but the first.

    ``levels`` fixes the levels (learned on training rows); otherwise they are
    found on ``df``.  Returns the frame and the new column names.  A column with
    thousands of levels is better encoded as one sparse vector, by
    ``pipeline.FrequencyOneHot``.
    """
    found = {f"{c}_{level}": F.coalesce((q(c) == F.lit(level)).cast("int"), F.lit(0))
             for c in cols for level in ((levels or {}).get(c) or sorted_levels(df, c))[1:]}
    return df.withColumns(found), list(found)


def feature_array(cols: list[str]) -> Column:
    """The columns as one array<double>, in order."""
    return F.array(*[q(c).cast("double") for c in cols])


def assemble(df: DataFrame, cols: list[str], out: str = "features", handle_invalid: str = "skip") -> DataFrame:
    """MLlib vector of the columns, in order, added as ``out``.

    MLlib's assembler cannot read names holding dots, so the inputs are
    aliased to plain names around it and dropped afterwards.  Rows with a
    missing value are skipped by default (``handle_invalid="error"`` raises).
    """
    plain = [f"__in{i}" for i in range(len(cols))]
    staged = df.select("*", *[q(c).alias(p) for c, p in zip(cols, plain)])
    vec = VectorAssembler(inputCols=plain, outputCol=out, handleInvalid=handle_invalid).transform(staged)
    return vec.drop(*plain)


def vector_to_columns(df: DataFrame, col: str, names: list[str], keep: list[str]) -> DataFrame:
    """Vector (or array) slots spread into named double columns."""
    arr = F.col(col)
    if isinstance(df.schema[col].dataType, VectorUDT):
        arr = vector_to_array(arr)
    tmp = df.select(*[q(k) for k in keep], arr.alias("__a"))
    return tmp.select(*[q(k) for k in keep],
                      *[F.element_at("__a", i + 1).alias(n) for i, n in enumerate(names)])


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """mean, population and sample deviation of each column (NaN as missing), one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(q(c).cast("double"))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"p{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: {"mean": row[f"m{i}"], "std_pop": row[f"p{i}"], "std_samp": row[f"s{i}"]}
            for i, c in enumerate(cols)}


def _usable(s) -> bool:
    return s is not None and s == s and s != 0.0


def scale_unit_std(df: DataFrame, cols: list[str], keep: list[str],
                   stats: dict | None = None) -> DataFrame:
    """x / sample deviation, not centred; 0 where the deviation is 0 or undefined."""
    st = stats or column_stats(df, cols)
    exprs = []
    for c in cols:
        s = st[c]["std_samp"]
        exprs.append((q(c) / F.lit(s) if _usable(s) else F.lit(0.0)).alias(c))
    return df.select(*[q(k) for k in keep], *exprs)


def standardize(df: DataFrame, cols: list[str], keep: list[str],
                stats: dict | None = None) -> DataFrame:
    """(x - mean) / population deviation; 0 where the deviation is 0."""
    st = stats or column_stats(df, cols)
    exprs = []
    for c in cols:
        m, s = st[c]["mean"], st[c]["std_pop"]
        exprs.append(((q(c) - F.lit(m)) / F.lit(s) if _usable(s) else F.lit(0.0)).alias(c))
    return df.select(*[q(k) for k in keep], *exprs)


def pca_components(df: DataFrame, cols: list[str], k: int) -> np.ndarray:
    """The ``k`` leading principal axes (columns) of ``cols``, fitted by MLlib.

    Signs are fixed so each axis's entry of largest magnitude is positive.
    """
    vec = assemble(df, cols, "__v")
    model = PCA(k=k, inputCol="__v", outputCol="__pc").fit(vec.select("__v"))
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        col = pc[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            pc[:, j] = -col
    return pc


def project(df: DataFrame, cols: list[str], components: np.ndarray, keep: list[str],
            names: list[str]) -> DataFrame:
    """Dot products of each row with each component, as column arithmetic."""
    exprs = []
    for j, name in enumerate(names):
        terms = [q(c) * F.lit(float(components[i, j])) for i, c in enumerate(cols)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        exprs.append(total.alias(name))
    return df.select(*[q(k) for k in keep], *exprs)
