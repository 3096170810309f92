"""Jobs over pet-food batches (``feed_batches``): which preservative drives spoilage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.classify import (fit_decision_tree, importance_items, ranked_importances,
                                           vectorize)
from tablelearn.operators.metrics import roc_auc
from tablelearn.sources.tables import read_table

FEATURES = ["a", "b", "c", "d"]


def batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_batches")


def feed_spoilage_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree (depth ≤ 5) on all batches; features ranked by share of impurity decrease."""
    df = batches(spark, folder)
    data = vectorize(df.select(*[F.col(c).cast("double").alias(c) for c in FEATURES],
                               F.col("spoiled").cast("double").alias("__label")), FEATURES, "__features")
    model = fit_decision_tree(data, "__features", "__label", max_depth=5)
    rows = ranked_importances(importance_items(model, FEATURES))
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def feed_preservative_auc(spark: SparkSession, folder: str) -> DataFrame:
    """How well preservative C alone ranks spoiled batches (exact ROC area, ties half)."""
    res = roc_auc(batches(spark, folder), label="spoiled", score="c")
    return spark.createDataFrame([(res["positives"], res["negatives"], res["auc"])],
                                 "positives bigint, negatives bigint, auc double")


# The same result restated in DuckDB SQL over the raw table, used as a check.

PRESERVATIVE_C_AUC_SQL = """
WITH v AS (SELECT c, spoiled FROM feed_batches WHERE spoiled IN (0, 1) AND c IS NOT NULL),
pos AS (SELECT c FROM v WHERE spoiled = 1), neg AS (SELECT c FROM v WHERE spoiled = 0),
pairs AS (SELECT sum(CASE WHEN p.c > n.c THEN 1.0 WHEN p.c = n.c THEN 0.5 ELSE 0.0 END) AS wins
          FROM pos p, neg n)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT wins FROM pairs) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""
