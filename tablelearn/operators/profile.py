"""Profiling: schema listing, summary statistics, counts, correlations, quantiles.

Every summary is one aggregate over the table (partial aggregation on each
partition, then one small merge), however many columns it covers.  Results
are long-form frames whose size depends on the number of columns or groups,
never on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from tablelearn.functions.cleaning import is_missing, nan_to_null, q
from tablelearn.operators.ordering import running_totals, values_at_ranks


def _long_form(agg_row_df: DataFrame, items: list[Column]) -> DataFrame:
    """Turn the single row of a wide aggregate into one row per item."""
    return agg_row_df.select(F.inline(F.array(*items)))


def column_info(df: DataFrame) -> DataFrame:
    """Name, short type name, present values and total rows per column, in table order.

    A value is present when it is neither null nor NaN.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~is_missing(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    items = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").cast("bigint").alias("non_null"),
                 F.col("__rows").cast("bigint").alias("rows"))
        for i, f in enumerate(fields)
    ]
    return _long_form(wide, items)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample deviation, min and max of each column, as doubles.

    NaN counts as missing.  The deviation is null below two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(q(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    items = [
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("count"),
                 F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ]
    return _long_form(wide, items)


def profile_columns(df: DataFrame) -> DataFrame:
    """Every column at a glance, text and times included, from one pass over the table.

    One row per column: ``column``, ``data_type``, ``rows``, ``present`` (neither
    null nor NaN), ``distinct_values`` (a mergeable sketch: exact for small
    counts, else within about one percent), and over the present values
    ``mean``, ``stddev``, ``min_number``, ``max_number`` of numbers, ``min_text``,
    ``max_text`` by code point, ``min_time``, ``max_time``.  Columns of other
    types are only counted.
    """
    aggs, items = [F.count(F.lit(1)).alias("rows")], []
    present = df.select(*[F.when(~is_missing(df, c), q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    for i, field in enumerate(df.schema.fields):
        x = F.col(f"c{i}")
        is_a = lambda *kinds: isinstance(field.dataType, kinds)
        number, text, time = is_a(NumericType), is_a(StringType), is_a(TimestampType, TimestampNTZType)
        # Zero and minus zero are one value.
        hashed = F.xxhash64(x + F.lit(0).cast(field.dataType) if number else x)
        aggs += [F.count(x).alias(f"n{i}"), F.hll_sketch_agg(F.when(x.isNotNull(), hashed), 14).alias(f"d{i}")]
        if number:
            aggs += [F.avg(x.cast("double")).alias(f"m{i}"), F.stddev_samp(x.cast("double")).alias(f"s{i}")]
        if number or text or time:
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        end = lambda side, wanted, kind: (F.col(f"{side}{i}") if wanted else F.lit(None)).cast(kind)
        items.append(F.struct(
            F.lit(field.name).alias("column"), F.lit(field.dataType.simpleString()).alias("data_type"), F.col("rows"),
            F.col(f"n{i}").alias("present"), F.coalesce(F.hll_sketch_estimate(f"d{i}"), F.lit(0)).alias("distinct_values"),
            end("m", number, "double").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, end("s", number, "double")).alias("stddev"),
            end("lo", number, "double").alias("min_number"), end("hi", number, "double").alias("max_number"),
            end("lo", text, "string").alias("min_text"), end("hi", text, "string").alias("max_text"),
            end("lo", time, "timestamp_ntz").alias("min_time"), end("hi", time, "timestamp_ntz").alias("max_time")))
    return _long_form(present.agg(*aggs), items)


def distribution_gaps(one: DataFrame, two: DataFrame, cols: list[str]) -> DataFrame:
    """How far the distributions of the numeric columns ``cols`` differ between two tables.

    One row per column: ``column``, ``n1``, ``n2``, ``mean1``, ``mean2``, ``gap``
    (the largest difference between the shares of both tables at or below a
    value, from 0 to 1) and ``outside_share`` (share of ``two`` beyond the
    extremes of ``one``).  Missing values are left out.  Both shares are null
    where a table has no values.
    """
    rows = [stack_columns(df, cols).filter(F.col("value").isNotNull())
            .select("column", "value", F.lit(a).alias("upto1"), F.lit(b).alias("upto2")) for df, a, b in ((one, 1, 0), (two, 0, 1))]
    sides = [describe(df, cols).select("column", F.col("count").alias(f"n{i}"), F.col("mean").alias(f"mean{i}"))
             for i, df in ((1, one), (2, two))]
    whole = sides[0].join(sides[1], "column")
    share = [F.col(f"upto{i}") / F.nullif(F.col(f"n{i}"), F.lit(0)) for i in (1, 2)]
    # ``whole`` has one row per column.  Before the first value of ``one`` its count is 0; from its last one on it is n1.
    gaps = running_totals(rows[0].union(rows[1]), ["column"], "value", ["upto1", "upto2"]).join(F.broadcast(whole), "column").groupBy(
        "column").agg(F.max(F.abs(share[0] - share[1])).alias("gap"),
                      (F.coalesce(F.max(F.when(F.col("upto1") == 0, share[1])), F.lit(0.0))
                       + 1 - F.min(F.when(F.col("upto1") == F.col("n1"), share[1]))).alias("outside_share"))
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    return whole.join(gaps, "column", "left").select(
        "column", "n1", "n2", "mean1", "mean2", *[F.when(both, F.col(c)).alias(c) for c in ("gap", "outside_share")])


def stack_columns(df: DataFrame, cols: list[str], keep: list[str] | None = None,
                  name: str = "column", value: str = "value") -> DataFrame:
    """Long form (keep..., column, value) of the numeric columns ``cols``; NaN becomes null."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias(name), nan_to_null(q(c).cast("double")).alias(value))
                      for c in cols])
    return df.select(*[q(k) for k in keep], F.inline(pairs))


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value: str,
                    probs: list[float]) -> DataFrame:
    """Interpolated quantiles per group: position (n - 1)·p of the sorted values.

    The two values around each position come from ``values_at_ranks``: no sort,
    and no group gathered into one task.  Returns (group..., n, q0, q1, ...).
    """
    spots = [lambda n, p=float(p): (n - 1) * F.lit(p) for p in probs]
    found = values_at_ranks(long_df, group_cols, value, lambda n: F.array(
        *[(end(at(n)) + 1).cast("bigint") for at in spots for end in (F.floor, F.ceil)]))
    sides = found.groupBy(*[q(g) for g in group_cols], "n").agg(*[
        F.max(F.when(F.col("pos") == i, F.col("value").cast("double"))).alias(f"__v{i}") for i in range(2 * len(probs))])
    between = [(F.col(f"__v{2 * i}") + (at(F.col("n")) - F.floor(at(F.col("n")))) * (F.col(f"__v{2 * i + 1}") - F.col(f"__v{2 * i}")))
               .alias(f"q{i}") for i, at in enumerate(spots)]
    return sides.select(*[q(g) for g in group_cols], "n", *between)


def describe_quartiles(df: DataFrame, cols: list[str], exact: bool = True,
                       accuracy: int = 10000) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are interpolated exactly by default; with ``exact=False`` they
    come from ``percentile_approx`` (actual values within rank error
    n / ``accuracy``), one sketch per column in a single pass.
    """
    basic = describe(df, cols).withColumnRenamed("stddev", "std")
    if exact:
        quart = exact_quantiles(stack_columns(df, cols), ["column"], "value", [0.25, 0.5, 0.75])
    else:
        qs = stack_columns(df, cols).filter(F.col("value").isNotNull()).groupBy("column").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"))
        quart = qs.select("column", *[F.col("__q")[i].alias(f"q{i}") for i in range(3)])
    joined = basic.join(quart.select("column", "q0", "q1", "q2"), "column", "left")
    return joined.select("column", "count", "mean", "std", "min",
                         F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                         F.col("q2").alias("q75"), "max")


def group_count(df: DataFrame, by: list[str], name: str = "count") -> DataFrame:
    """Rows per combination of ``by`` values; null is a value of its own."""
    return df.groupBy(*[q(b) for b in by]).agg(F.count(F.lit(1)).alias(name))


def pearson_stats(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates behind a guarded Pearson correlation over rows where both are present."""
    return [F.regr_count(y, x).alias(f"{prefix}n"), F.regr_sxy(y, x).alias(f"{prefix}sxy"),
            F.regr_sxx(y, x).alias(f"{prefix}sxx"), F.regr_syy(y, x).alias(f"{prefix}syy")]


def pearson_from_stats(prefix: str) -> Column:
    """r = Sxy / sqrt(Sxx·Syy), null when fewer than two rows or a constant side."""
    sxx, syy, sxy = F.col(f"{prefix}sxx"), F.col(f"{prefix}syy"), F.col(f"{prefix}sxy")
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    valid = (F.col(f"{prefix}n") >= 2) & (sxx > 0) & (syy > 0)
    return F.when(valid, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson_corr(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n (rows where both are present) and r."""
    wide = df.agg(*pearson_stats(nan_to_null(q(x)), nan_to_null(q(y)), "p"))
    return wide.select(F.col("pn").cast("bigint").alias("n"), pearson_from_stats("p").alias("r"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every ordered pair (x, y), diagonal included, each over rows where both are present.

    Each unordered pair is aggregated once and reported in both orders, so the
    matrix is exactly symmetric; the diagonal is exactly 1 unless undefined.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            tag = f"c{i}_{j}_"
            aggs += pearson_stats(nan_to_null(q(a)), nan_to_null(q(b)), tag)
            pairs.append((i, j, tag))
    wide = df.agg(*aggs)
    items = []
    for i, j, tag in pairs:
        r = pearson_from_stats(tag)
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        for x, y in {(cols[i], cols[j]), (cols[j], cols[i])}:
            items.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                  F.col(f"{tag}n").cast("bigint").alias("n"), r.alias("r")))
    return _long_form(wide, items)


def head(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a global sort)."""
    if order_by:
        return df.orderBy(*[q(c) for c in order_by]).limit(n)
    return df.limit(n)
