"""The numbers behind exploratory charts, computed as aggregates.

Nothing is drawn.  Each operator returns the table a chart would plot; its
size depends on bins, grid points and groups, never on the number of rows.
Bounds such as minimum and maximum are found by one aggregate first; the
second pass uses them as literals, so both passes are plain scans with
partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import is_missing, nan_to_null
from tablelearn.functions.keys import hash_unit
from tablelearn.operators.ordering import values_at_ranks
from tablelearn.operators.profile import exact_quantiles, q


def _bounds(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(nan_to_null(q(c))).alias(f"lo{i}"), F.max(nan_to_null(q(c))).alias(f"hi{i}")]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("n")).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)} | {"__n": row["n"]}


def equal_width_bin(x: Column, lo, hi, bins: int) -> Column:
    """Bin 0..bins-1 of equal width between lo and hi, with hi in the last bin.

    A constant column (hi == lo) puts every value in bin 0.  A null has no bin (null).
    """
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    width = (hi - lo) / bins
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int"))


def data_driven_bins(df: DataFrame, col: str, most: int = 50) -> int:
    """Number of equal-width bins that suits the column's spread, at most ``most``.

    The width is 2 * IQR / n^(1/3); where half of the values are equal, sqrt(n)
    bins are taken.
    """
    row = df.agg(F.min(nan_to_null(q(col))).alias("lo"), F.max(nan_to_null(q(col))).alias("hi")).first()
    if row["lo"] is None or row["lo"] == row["hi"]:
        return 1
    found = exact_quantiles(df.select(nan_to_null(q(col)).alias("x")), [], "x", [0.25, 0.75]).first()
    spread, n = found["q1"] - found["q0"], found["n"]
    if spread == 0:
        return min(math.isqrt(n), most)
    return min(math.ceil(min((row["hi"] - row["lo"]) / (2 * spread / n ** (1 / 3)), most)), most)


def histogram(df: DataFrame, col: str, bins: int | None = None, by: Column | None = None) -> DataFrame:
    """Equal-width counts and densities; empty bins are kept.

    Columns: bin, lower, upper, rows, density (rows / (n·width)).  Without
    ``bins`` their number follows from the data.  With ``by`` each of its values
    (null is one) has its own rows and density over the same bins, and comes
    first as column ``by``.
    """
    bins = bins or data_driven_bins(df, col)
    values = df.select(nan_to_null(q(col)).alias("x"), (F.lit(0) if by is None else by).alias("by")).filter(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    constant = lo is None or hi == lo
    lo, width = float(lo or 0), 0.0 if constant else (hi - lo) / bins
    # One row per group and occupied bin, then one per group with all of its bins.
    counts = values.groupBy("by", equal_width_bin(F.col("x"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    groups = counts.groupBy("by").agg(F.sum("rows").alias("n"), F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("filled"))
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    out = groups.select("by", "n", "filled", F.explode(F.sequence(F.lit(0), F.lit(0 if constant else bins - 1))).alias("bin")).select(
        "by", "bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"),
        F.coalesce(F.try_element_at("filled", F.col("bin")), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.try_element_at("filled", F.col("bin")), F.lit(0)) / F.nullif(F.col("n") * F.lit(width), F.lit(0.0))).alias("density"))
    return out.drop("by") if by is None else out


def density_curve(df: DataFrame, col: str, grid: int = 100, by: Column | None = None) -> DataFrame:
    """Gaussian kernel density on ``grid`` equally spaced points, Scott's bandwidth.

    h = s·n^(-1/5) with s the sample deviation; without spread the density is
    null.  All grid points are summed in one pass: the aggregate carries one
    running sum per grid point.  With ``by`` each of its values (null is one) has
    a curve of its own, between its own extremes, and comes first as column ``by``.
    """
    values = df.select(nan_to_null(q(col)).alias("x"), (F.lit(0) if by is None else by).alias("by")).filter(F.col("x").isNotNull())
    stats = [F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
             ((F.max("x") - F.min("x")) / max(grid - 1, 1)).alias("step"),
             F.nullif(F.stddev_samp("x") * F.pow(F.count(F.lit(1)), F.lit(-0.2)), F.lit(0.0)).alias("h")]
    if by is None:
        rows = values.crossJoin(F.broadcast(values.agg(*stats)))  # one row
    else:
        groups = values.groupBy(F.col("by").alias("__by")).agg(*stats)
        rows = values.join(groups, F.col("by").eqNullSafe(F.col("__by")))
    at = lambda j: F.col("lo") + j * F.col("step")
    sums = rows.groupBy("by", "n", "lo", "step", "h").agg(
        *[F.sum(F.exp(-0.5 * F.pow((F.col("x") - at(j)) / F.col("h"), 2))).alias(f"d{j}") for j in range(grid)])
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    out = sums.select("by", F.inline(F.array(*[
        F.struct(F.lit(j).alias("j"), at(j).cast("double").alias("x"), (F.col(f"d{j}") / norm).alias("density")) for j in range(grid)])))
    return out.drop("by") if by is None else out


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group (null is a group).

    Whiskers are the most extreme values within 1.5 IQR of the quartiles.
    """
    values = df.select(q(by).alias("g"), nan_to_null(q(col)).alias("x")).filter(F.col("x").isNotNull())
    quart = exact_quantiles(values, ["g"], "x", [0.25, 0.5, 0.75])
    fenced = quart.select("g", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                          F.col("q2").alias("q3"))
    fenced = fenced.withColumn("lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                   .withColumn("hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per group: AQE broadcasts it when its measured size is small.
    fence = fenced.select(F.col("g").alias("__fg"), "lo_f", "hi_f")
    joined = values.join(fence, values["g"].eqNullSafe(fence["__fg"]))
    inside = (F.col("x") >= F.col("lo_f")) & (F.col("x") <= F.col("hi_f"))
    whiskers = joined.groupBy(F.col("__fg").alias("__wg")).agg(
        F.min(F.when(F.col("x") >= F.col("lo_f"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi_f"), F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    out = fenced.join(whiskers, fenced["g"].eqNullSafe(whiskers["__wg"]))
    return out.select(F.col("g").alias(by), F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("outliers").cast("bigint").alias("outliers"))


def joint_distribution(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Counts per (bx, by) cell plus both marginals, via grouping sets.

    Marginal rows carry null in the other axis.
    """
    both = df.select(nan_to_null(q(x)).alias("x"), nan_to_null(q(y)).alias("y")) \
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    b = _bounds(both, ["x", "y"])
    binned = both.select(equal_width_bin(F.col("x"), *b["x"], bins).alias("bx"),
                         equal_width_bin(F.col("y"), *b["y"], bins).alias("by"))
    out = binned.groupingSets([["bx", "by"], ["bx"], ["by"]], "bx", "by").agg(
        F.count(F.lit(1)).alias("rows"))
    return out.select("bx", "by", F.col("rows").cast("bigint").alias("rows"))


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 30) -> DataFrame:
    """Rows per hexagonal cell; the grid is ``gridsize`` cells across.

    In grid units a row goes to the nearer centre of two offset lattices:
    'a' at whole (i, j) and 'b' at (i + 0.5, j + 0.5), distance du² + 3·dv².
    """
    ny = int(gridsize / math.sqrt(3))
    pts = df.select(nan_to_null(q(x)).alias("x"), nan_to_null(q(y)).alias("y")) \
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    b = _bounds(pts, ["x", "y"])
    (xlo, xhi), (ylo, yhi) = b["x"], b["y"]

    def scaled(c, lo, hi, cells):
        if lo is None or hi == lo:
            return F.lit(0.0)
        return F.lit(float(cells)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)

    u, v = scaled("x", xlo, xhi, gridsize), scaled("y", ylo, yhi, ny)
    grid = pts.select(u.alias("u"), v.alias("v"))
    ai, aj = F.round(F.col("u"), 0), F.round(F.col("v"), 0)
    bi = F.least(F.floor("u"), F.lit(gridsize - 1))
    bj = F.least(F.floor("v"), F.lit(ny - 1))
    da = F.pow(F.col("u") - ai, 2) + 3 * F.pow(F.col("v") - aj, 2)
    db = F.pow(F.col("u") - (bi + 0.5), 2) + 3 * F.pow(F.col("v") - (bj + 0.5), 2)
    cells = grid.select(
        F.when(da <= db, F.lit("a")).otherwise(F.lit("b")).alias("lattice"),
        F.when(da <= db, ai).otherwise(bi).cast("int").alias("i"),
        F.when(da <= db, aj).otherwise(bj).cast("int").alias("j"))
    return cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("rows"))


def pair_grid(df: DataFrame, cols: list[str], bins: int, hue: str) -> DataFrame:
    """Binned counts for every column pair (and the diagonal) per hue value.

    Each row is binned once; an array of (x_col, y_col, bx, by) for all pairs
    is exploded and counted in one aggregate, partially on every partition.  A
    pair counts the rows where both of its values are present (not null or NaN).
    """
    b = _bounds(df, cols)
    binned = df.select(q(hue).alias("__hue"),
                       *[equal_width_bin(nan_to_null(q(c)), *b[c], bins).alias(f"__b{i}")
                         for i, c in enumerate(cols)])
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            pairs.append(F.struct(F.lit(a).alias("x_col"), F.lit(cols[j]).alias("y_col"),
                                  F.col(f"__b{i}").alias("bx"), F.col(f"__b{j}").alias("by")))
    exploded = binned.select("__hue", F.inline(F.array(*pairs))).filter("bx is not null and by is not null")
    out = exploded.groupBy("x_col", "y_col", "bx", "by", "__hue").agg(F.count(F.lit(1)).alias("rows"))
    return out.select("x_col", "y_col", "bx", "by", F.col("__hue").alias(hue), "rows")


def trend_band(df: DataFrame, x: str, y: str, grid: int = 100, z: float = 1.96) -> DataFrame:
    """Least-squares line y = a + b·x with a confidence band on ``grid`` points.

    band = fit ∓ z·s·sqrt(1/n + (g - mean x)²/Sxx), s = sqrt(SSE / (n - 2)).
    """
    xs, ys = nan_to_null(q(x)), nan_to_null(q(y))
    st = df.agg(F.regr_count(ys, xs).alias("n"), F.regr_avgx(ys, xs).alias("mx"),
                F.regr_avgy(ys, xs).alias("my"), F.regr_sxx(ys, xs).alias("sxx"),
                F.regr_sxy(ys, xs).alias("sxy"), F.regr_syy(ys, xs).alias("syy"),
                F.min(F.when(ys.isNotNull(), xs)).alias("lo"),
                F.max(F.when(ys.isNotNull(), xs)).alias("hi")).first()
    spark = df.sparkSession
    schema = "j int, x double, fit double, lower double, upper double"
    n = st["n"] or 0
    if n == 0:
        return spark.createDataFrame([], schema)
    lo, hi = st["lo"], st["hi"]
    step = (hi - lo) / (grid - 1) if grid > 1 else 0.0
    gs = spark.range(grid).select(F.col("id").cast("int").alias("j"))
    gs = gs.withColumn("x", F.lit(lo) + F.col("j") * F.lit(step))
    if n < 3 or not st["sxx"]:
        return gs.select("j", "x", *[F.lit(None).cast("double").alias(c) for c in ("fit", "lower", "upper")])
    slope = st["sxy"] / st["sxx"]
    icpt = st["my"] - slope * st["mx"]
    sse = max(st["syy"] - st["sxy"] * st["sxy"] / st["sxx"], 0.0)
    s = math.sqrt(sse / (n - 2))
    fit = F.lit(icpt) + F.lit(slope) * F.col("x")
    half = F.lit(z * s) * F.sqrt(F.lit(1.0 / n) + F.pow(F.col("x") - F.lit(st["mx"]), 2) / F.lit(st["sxx"]))
    return gs.select("j", "x", fit.alias("fit"), (fit - half).alias("lower"), (fit + half).alias("upper"))


def missingness_map(df: DataFrame, key: str, cols: list[str], blocks: int) -> DataFrame:
    """Share of missing values per column in ``blocks`` consecutive key ranges.

    Rows ordered by key, rank r = 1..n, block = floor((r - 1)·blocks / n).
    Block b starts at rank ceil(b·n / blocks) + 1, so the key at each of those
    ranks is found by counting (``values_at_ranks``) and a row's
    block is the number of starting keys not above its own: no row is ranked,
    sorted or moved.  Keys must be unique, numeric and non-null.
    """
    flags = df.select(q(key), *[is_missing(df, c).cast("int").alias(f"__m{i}") for i, c in enumerate(cols)])

    found = values_at_ranks(flags, [], key, lambda n: F.transform(
        F.sequence(F.lit(1), F.lit(blocks - 1)) if blocks > 1 else F.array().cast("array<int>"),
        lambda b: F.ceil(b * n / F.lit(blocks)) + 1))
    blk = F.lit(0)
    for start in found.select("value").collect():  # at most one for each block
        blk = blk + (q(key) >= F.lit(start["value"])).cast("int")
    agg = flags.groupBy(blk.alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f"__m{i}").alias(f"__s{i}") for i in range(len(cols))])
    items = [F.struct(F.lit(c).alias("column"), (F.col(f"__s{i}") / F.col("rows")).alias("missing_share"))
             for i, c in enumerate(cols)]
    return agg.select(F.col("block").cast("int").alias("block"), F.col("rows").cast("bigint").alias("rows"),
                      F.inline(F.array(*items))).select("block", "column", "rows", "missing_share")


def scatter_sample(df: DataFrame, key: str, cols: list[str], n: int, by: str,
                   seed: int = 101) -> DataFrame:
    """A repeatable sample of at most ``n`` rows per ``by`` value: smallest (u(key), key).

    Planned as a per-group top-k, so each partition keeps at most ``n`` rows per
    group before the shuffle; a dominant group costs no more than any other.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(q(by)).orderBy(hash_unit(q(key), seed), q(key))
    ranked = df.select(q(key), q(by), *[q(c) for c in cols]).withColumn("__rn", F.row_number().over(w))
    return ranked.filter(F.col("__rn") <= n).drop("__rn")
