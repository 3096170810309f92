"""Soft-margin classifier with a Gaussian (RBF) kernel, at scale.

The exact kernel machine needs the n × n kernel matrix.  The Nyström method
(Williams and Seeger, 2001) replaces it by a rank-m approximation: m landmark
rows are chosen repeatably (smallest hash of the key), their m × m kernel
matrix K is factorised on the driver (m is a parameter, not a data size), and
every row is mapped to ``phi(x) = K^(-1/2) · k(x, landmarks)`` in Arrow
batches on the executors.  A linear soft-margin SVM on phi (MLlib LinearSVC,
``regParam = 1 / (C·n)``) then approximates the kernel SVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablelearn.functions.keys import hash_unit


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """exp(-gamma·|a_i - b_j|²) for every pair, squared distances by one matrix product.

    The product form needs a rows × landmarks matrix where differencing needs
    rows × landmarks × features; its rounding (relative 1e-15 or so) is far
    below what the feature map can resolve.
    """
    d2 = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2.0 * (a @ b.T)
    return np.exp(-gamma * np.maximum(d2, 0.0))


def nystroem_map(landmarks: np.ndarray, gamma: float, eps: float = 1e-10) -> np.ndarray:
    """K^(-1/2) of the landmarks' kernel matrix, dropping near-null directions."""
    k = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > eps * max(vals.max(), 1.0)
    return vecs[:, keep] / np.sqrt(vals[keep])


def kernel_gamma(df: DataFrame, cols: list[str], mode: str | float = "scale") -> float:
    """Width of the Gaussian kernel: a number, "auto" (1/d) or "scale" (1 / (d · Var X)).

    Var X is the variance of all feature values pooled together, from one
    aggregate: every column has the same row count, so it is the mean of the
    columns' own (population) variances plus the variance of their means.
    """
    d = len(cols)
    if not isinstance(mode, str):
        return float(mode)
    if mode == "auto":
        return 1.0 / d
    if mode != "scale":
        raise ValueError(f"unknown gamma mode {mode!r}")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c)).alias(f"m{i}"), F.var_pop(F.col(c)).alias(f"v{i}")]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] for i in range(d)]
    if any(m is None for m in means):
        return 1.0
    grand = sum(means) / d
    var = sum(row[f"v{i}"] for i in range(d)) / d + sum((m - grand) ** 2 for m in means) / d
    return 1.0 / (d * var) if var > 0 else 1.0


def choose_landmarks(train: DataFrame, key: str, x: str, m: int, seed: int = 101) -> np.ndarray:
    rows = (train.select(hash_unit(F.col(key), seed).alias("__u"), F.col(key), F.col(x))
            .orderBy("__u", key).limit(m).collect())
    return np.array([r[x] for r in rows], dtype=float)


def feature_map_udf(landmarks: np.ndarray, gamma: float):
    proj = nystroem_map(landmarks, gamma)

    @F.pandas_udf(ArrayType(DoubleType()))
    def phi(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        mat = np.stack(xs.to_numpy())
        mapped = rbf(mat, landmarks, gamma) @ proj
        return pd.Series(list(mapped))
    return phi


def fit_kernel_svm(train: DataFrame, *, key: str, x: str, label: str, c: float = 1.0,
                   gamma: float, landmarks: int = 256, max_iter: int = 200,
                   tol: float = 1e-8):
    """Fit on ``train`` (key, x array<double>, label 0/1); returns a scoring function."""
    lm = choose_landmarks(train, key, x, landmarks)
    phi = feature_map_udf(lm, gamma)
    mapped = train.select(F.col(label).cast("double").alias("__y"),
                          array_to_vector(phi(F.col(x))).alias("__phi")).cache()
    n = mapped.count()
    svm = LinearSVC(featuresCol="__phi", labelCol="__y", regParam=1.0 / (c * max(n, 1)),
                    standardization=False, maxIter=max_iter, tol=tol)
    model = svm.fit(mapped)
    mapped.unpersist()

    def score(df: DataFrame) -> DataFrame:
        feats = df.withColumn("__phi", array_to_vector(phi(F.col(x))))
        return model.transform(feats).withColumn("__pred", F.col("prediction").cast("int")) \
                    .drop("__phi", "rawPrediction", "prediction")
    return score
