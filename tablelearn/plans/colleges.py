"""Jobs over institution statistics (``colleges``): private or public, by tree models.

All models of a comparison are fitted on one persisted training set and
scored on one held-out set, split by a hash of the college name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keys import hash_fold, hash_unit
from tablelearn.operators.classify import (fit_boosted_trees, fit_decision_tree, fit_random_forest,
                                           out_of_fold_labels, vectorize)
from tablelearn.operators.metrics import accuracy, classification_report, confusion_matrix
from tablelearn.sources.tables import read_table

FEATURES = ["apps", "accept", "enroll", "top10perc", "top25perc", "f_undergrad", "p_undergrad",
            "outstate", "room_board", "books", "personal", "phd", "terminal", "perc_alumni",
            "expend", "grad_rate", "s_f_ratio"]


def colleges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "colleges")


def prepared(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test), both cached, with features assembled and private as 1.0 / 0.0."""
    data = df.withColumn("__label", (F.col("private") == "Yes").cast("double"))
    data = data.withColumn("__test", hash_unit(F.col("college_name")) < 0.3)
    data = vectorize(data.select("private", "__label", "__test",
                                 *[F.col(c).cast("double").alias(c) for c in FEATURES]),
                     FEATURES, "__features").select("private", "__label", "__test", "__features")
    return data.filter(~F.col("__test")).cache(), data.filter(F.col("__test")).cache()


def college_three_models(spark: SparkSession, folder: str) -> DataFrame:
    train, test = prepared(colleges(spark, folder))
    models = [("decision_tree", fit_decision_tree(train, "__features", "__label", max_depth=5)),
              ("random_forest", fit_random_forest(train, "__features", "__label", num_trees=20)),
              ("boosted_trees", fit_boosted_trees(train, "__features", "__label", max_iter=20))]
    rows = []
    for name, model in models:
        n, acc = accuracy(model.transform(test), label="__label", prediction="prediction")
        rows.append((name, acc, n))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, test_rows bigint")


def college_tree_vs_forest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class report (labels 'No' / 'Yes') for a tree and a 100-tree forest."""
    train, test = prepared(colleges(spark, folder))
    models = [("decision_tree", fit_decision_tree(train, "__features", "__label", max_depth=5)),
              ("random_forest", fit_random_forest(train, "__features", "__label", num_trees=100))]
    out = None
    for name, model in models:
        scored = model.transform(test).withColumn(
            "__pred_text", F.when(F.col("prediction") == 1.0, F.lit("Yes")).otherwise(F.lit("No")))
        report = classification_report(confusion_matrix(scored, label="private", prediction="__pred_text"))
        report = report.select(F.lit(name).alias("model"), "*")
        out = report if out is None else out.unionByName(report)
    return out


def college_forest_depth_sweep(spark: SparkSession, folder: str, depths=range(2, 11),
                               num_trees: int = 20) -> DataFrame:
    """Held-out accuracy of a forest for each tree depth, to choose the depth.

    One split (by college name hash) is kept in memory and every depth is
    fitted on the same training rows and scored on the same test rows, so the
    accuracies differ only by depth.  Returns depth, accuracy, test_rows.
    """
    train, test = prepared(colleges(spark, folder))
    rows = []
    try:
        for depth in depths:
            model = fit_random_forest(train, "__features", "__label", num_trees=num_trees, max_depth=int(depth))
            n, acc = accuracy(model.transform(test), label="__label", prediction="prediction")
            rows.append((int(depth), acc, n))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "depth int, accuracy double, test_rows bigint")


def college_label_audit(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Every institution's recorded type beside the one that a forest predicts which never saw it.

    Where they differ, the record is suspect.  Rows of one name share a fold.
    """
    data = colleges(spark, folder).select("college_name", "private", hash_fold("college_name", folds).alias("fold"),
                                          *[F.col(c).cast("double").alias(c) for c in FEATURES])
    data = vectorize(data, FEATURES, "features").drop(*FEATURES)
    return out_of_fold_labels(data, "features", "private", "fold", folds).drop("features")
