"""Classifiers on MLlib: logistic regression (plain or L2) and tree ensembles.

Training rows are given as a vector column plus a 0-based double label.
Everything that is learned is model-sized (weights, trees, importances);
scoring is a map over rows with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.features import assemble
from tablelearn.operators.profile import q


DEFAULT_SEED = 101


def vectorize(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Assemble scalar columns into an MLlib vector; a missing value is an error."""
    return assemble(df, cols, out, handle_invalid="error")


def fit_logistic(train: DataFrame, features: str, label: str, *, l2_c: float | None = None,
                 n_rows: int | None = None, max_iter: int = 1000, tol: float = 1e-12):
    """Binary logistic regression with an intercept.

    Without ``l2_c`` there is no penalty.  With ``l2_c`` = C the objective is
    0.5·|w|² + C·Σ log-loss on the raw (unstandardised) features with the
    intercept unpenalised, which in MLlib's per-row scaling is
    regParam = 1 / (C·n).
    """
    reg = 0.0
    if l2_c is not None:
        n = n_rows if n_rows is not None else train.count()
        reg = 1.0 / (l2_c * n)
    lr = LogisticRegression(featuresCol=features, labelCol="__label", family="binomial",
                            regParam=reg, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, threshold=0.5)
    return lr.fit(train.select(F.col(features), q(label).cast("double").alias("__label")))


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from MLlib's probability vector."""
    return F.element_at(vector_to_array(F.col(col)), 2)


def fit_decision_tree(train: DataFrame, features: str, label: str, max_depth: int = 5,
                      max_bins: int = 32, seed: int = DEFAULT_SEED):
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  maxBins=max_bins, impurity="gini", seed=seed).fit(train)


def fit_random_forest(train: DataFrame, features: str, label: str, num_trees: int = 20,
                      max_depth: int = 5, seed: int = DEFAULT_SEED):
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=num_trees,
                                  maxDepth=max_depth, impurity="gini", seed=seed).fit(train)


def fit_boosted_trees(train: DataFrame, features: str, label: str, max_iter: int = 20,
                      max_depth: int = 5, step_size: float = 0.1, seed: int = DEFAULT_SEED):
    """Gradient-boosted trees with logistic loss (binary labels 0/1)."""
    return GBTClassifier(featuresCol=features, labelCol=label, maxIter=max_iter,
                         maxDepth=max_depth, stepSize=step_size, lossType="logistic", seed=seed).fit(train)


def importance_items(model, names: list[str]) -> list[tuple[str, float]]:
    """(feature, share of total impurity decrease), in feature order."""
    imp = model.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, imp)]


def ranked_importances(items: list[tuple[str, float]]) -> list[tuple[str, float, int]]:
    """Rank 1 = largest importance, ties by feature name."""
    order = sorted(items, key=lambda t: (-t[1], t[0]))
    return [(n, v, i + 1) for i, (n, v) in enumerate(order)]


def out_of_fold_labels(df: DataFrame, features: str, label: str, fold: str, folds: int, num_trees: int = 100,
                       max_depth: int = 5) -> DataFrame:
    """Add each row's most probable label, from a forest that never saw the row's fold.

    ``label`` is text of any number of values; its dictionary is learnt from
    ``df``.  Adds ``predicted`` and ``recorded_probability``, the forest's
    probability of the row's own label (0 if the other folds lack it).  Both
    are null where the other folds are empty.
    """
    index = StringIndexer(inputCol=label, outputCol="__label", stringOrderType="alphabetAsc").fit(df) if not df.isEmpty() else None
    none = df.withColumns({"predicted": F.lit(None).cast("string"), "recorded_probability": F.lit(None).cast("double")})
    if index is None:
        return none
    rows = index.transform(df).cache()
    own = F.get(vector_to_array("probability"), F.col("__label").cast("int"))
    text = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
    parts = []
    for i in range(folds):
        train, held = rows.filter(F.col(fold) != i), rows.filter(F.col(fold) == i)
        if train.isEmpty():
            return none
        if not held.isEmpty():
            model = fit_random_forest(train, features, "__label", num_trees=num_trees, max_depth=max_depth)
            parts.append(text.transform(model.transform(held)).withColumn("recorded_probability", own)
                         .select(*df.columns, "predicted", "recorded_probability"))
    rows.unpersist()
    return reduce(DataFrame.unionByName, parts)
