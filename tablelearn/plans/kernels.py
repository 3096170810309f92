"""Jobs over wheat-kernel measurements (``grain_kernels``): scaling, centres and clusters.

Measurements are divided by their sample deviation (not centred) before any
distance is taken.  Centres are model-sized (three or so vectors of seven
numbers); assignments are column expressions over literal centres.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.cluster import assign, fit_kmeans, renumber
from tablelearn.operators.distributions import pair_grid, scatter_sample
from tablelearn.operators.features import scale_unit_std
from tablelearn.operators.rules import fit_splits, rule_table
from tablelearn.sources.tables import read_table

MEASURES = ["area", "perimeter", "compactness", "kernel_length", "kernel_width", "asymmetry",
            "groove_length"]
MAX_VARIETIES = 1000


def kernels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grain_kernels")


def scaled_kernels(df: DataFrame) -> DataFrame:
    return scale_unit_std(df, MEASURES, keep=["kernel_id", "variety"])


def kernel_unit_std_scale(spark: SparkSession, folder: str) -> DataFrame:
    return scaled_kernels(kernels(spark, folder)).drop("variety")


def variety_centres(scaled: DataFrame) -> tuple[list[int], np.ndarray]:
    """Mean scaled vector per variety, varieties ascending (one small aggregate)."""
    rows = (scaled.groupBy("variety").agg(*[F.avg(m).alias(m) for m in MEASURES])
            .orderBy("variety").limit(MAX_VARIETIES + 1).collect())
    if len(rows) > MAX_VARIETIES:
        raise ValueError("too many varieties")
    return [r["variety"] for r in rows], np.array([[r[m] for m in MEASURES] for r in rows], dtype=float)


def nearest_variety(df: DataFrame) -> DataFrame:
    scaled = scaled_kernels(df).cache()
    varieties, centres = variety_centres(scaled)
    points = scaled.select("kernel_id", "variety", F.array(*MEASURES).alias("x"))
    out = assign(points, "x", centres)
    mapping = F.create_map(*[v for i, var in enumerate(varieties) for v in (F.lit(i), F.lit(var))])
    return out.withColumn("nearest", F.element_at(mapping, F.col("cluster")).cast("int"))


def kernel_nearest_variety_centre(spark: SparkSession, folder: str) -> DataFrame:
    out = nearest_variety(kernels(spark, folder))
    return out.select("kernel_id", "variety", "nearest", F.sqrt("d2").alias("distance"))


def kernel_centre_cost(spark: SparkSession, folder: str) -> DataFrame:
    out = nearest_variety(kernels(spark, folder))
    return out.groupBy(F.col("nearest").alias("centre")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("d2").alias("cost"))


def kmeans_three(df: DataFrame, k: int = 3, seed: int = 1, restarts: int = 3):
    points = scaled_kernels(df).select("kernel_id", "variety", F.array(*MEASURES).alias("x")).cache()
    centres, stats = fit_kmeans(points, "x", k, seed=seed, restarts=restarts)
    centres, stats = renumber(centres, stats, by_size=False)
    return points, centres, stats


def kernel_kmeans_three(spark: SparkSession, folder: str) -> DataFrame:
    _, centres, stats = kmeans_three(kernels(spark, folder))
    rows = [(j, int(stats[j][0]), [float(v) for v in centres[j]], float(stats[j][1]))
            for j in range(len(centres))]
    return spark.createDataFrame(rows, "cluster int, rows bigint, centre array<double>, cost double")


def kernel_cluster_recovery(spark: SparkSession, folder: str) -> DataFrame:
    points, centres, _ = kmeans_three(kernels(spark, folder))
    return assign(points, "x", centres).groupBy(F.col("cluster").cast("int").alias("cluster"), "variety") \
        .agg(F.count(F.lit(1)).alias("rows"))


def kernel_variety_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """How to tell the varieties apart: bounds, rows and purity of each leaf of a depth-3 tree."""
    df = kernels(spark, folder)
    return rule_table(df, fit_splits(df, MEASURES, "variety", depth=3), "variety")


def kernel_pair_grid(spark: SparkSession, folder: str) -> DataFrame:
    return pair_grid(kernels(spark, folder), MEASURES, 10, "variety")


def kernel_scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    return scatter_sample(kernels(spark, folder), "kernel_id", ["area", "groove_length"], 200, "variety") \
        .select("kernel_id", "variety", "area", "groove_length")


# The same results restated in DuckDB SQL over the raw table, used as checks.

_MEASURES_SQL = ["area", "perimeter", "compactness", "kernel_length", "kernel_width", "asymmetry",
                 "groove_length"]

UNIT_DEVIATION_SCALING_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"stddev_samp({m}) AS s_{m}" for m in _MEASURES_SQL)
    + " FROM grain_kernels) SELECT kernel_id, "
    + ", ".join(f"CASE WHEN s_{m} IS NULL OR s_{m} = 0 OR isnan(s_{m}) THEN 0.0 ELSE {m} / s_{m} END AS {m}"
                for m in _MEASURES_SQL)
    + " FROM grain_kernels, s")

HASH_SAMPLE_PER_VARIETY_SQL = """
WITH u AS (SELECT kernel_id, variety, area, groove_length,
                  (('0x' || substr(md5('101:' || CAST(kernel_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE
                    / 4294967296.0 AS u
           FROM grain_kernels)
SELECT kernel_id, variety, area, groove_length FROM u
QUALIFY row_number() OVER (PARTITION BY variety ORDER BY u, kernel_id) <= 200
"""


def _pair_grid_sql() -> str:
    bins = ", ".join(f"min({m}) AS lo_{m}, max({m}) AS hi_{m}" for m in _MEASURES_SQL)
    cols = ", ".join(
        f"CASE WHEN hi_{m} = lo_{m} THEN 0 ELSE CAST(least(floor(({m} - lo_{m}) / ((hi_{m} - lo_{m}) / 10.0)), 9)"
        f" AS INTEGER) END AS b_{m}" for m in _MEASURES_SQL)
    parts = []
    for i, a in enumerate(_MEASURES_SQL):
        for b in _MEASURES_SQL[i:]:
            parts.append(f"SELECT '{a}' AS x_col, '{b}' AS y_col, b_{a} AS bx, b_{b} AS by, variety, "
                         f"count(*) AS rows FROM binned GROUP BY b_{a}, b_{b}, variety")
    return (f"WITH s AS (SELECT {bins} FROM grain_kernels), binned AS (SELECT variety, {cols} "
            f"FROM grain_kernels, s) " + " UNION ALL ".join(parts))


PAIRWISE_BINNED_COUNTS_SQL = _pair_grid_sql()

_SCALED_KERNELS_SQL = UNIT_DEVIATION_SCALING_SQL.replace("SELECT kernel_id, ", "SELECT kernel_id, variety, ")

NEAREST_VARIETY_CENTRE_SQL = f"""
WITH k AS ({_SCALED_KERNELS_SQL}),
c AS (SELECT variety AS centre, {", ".join(f"avg({m}) AS c_{m}" for m in _MEASURES_SQL)} FROM k GROUP BY variety),
d AS (SELECT k.kernel_id, k.variety, c.centre,
             {" + ".join(f"(k.{m} - c.c_{m}) * (k.{m} - c.c_{m})" for m in _MEASURES_SQL)} AS d2
      FROM k, c)
SELECT kernel_id, variety, arg_min(centre, (d2, centre)) AS nearest, sqrt(min(d2)) AS distance
FROM d GROUP BY kernel_id, variety
"""

NEAREST_CENTRE_COST_SQL = f"""
WITH n AS ({NEAREST_VARIETY_CENTRE_SQL})
SELECT nearest AS centre, count(*) AS rows, sum(distance * distance) AS cost FROM n GROUP BY nearest
"""
