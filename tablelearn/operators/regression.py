"""Least-squares regression, fitted from cross-product sums and scored by column arithmetic.

One distributed pass sums the cross-products of features and label (a d x d
matrix, whatever the row count); the small system is solved on the driver.
Where several fits are equally good, the one with the smallest weights is
taken.  Scoring with the fitted weights is a projection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.features import assemble
from tablelearn.operators.profile import q


def _centred_products(rows: DataFrame, arr: str) -> tuple[np.ndarray, np.ndarray]:
    """Means of the array column ``arr`` and the cross-products of its deviations from them.

    Every task sends one row of sums, taken about a common origin so that
    large values lose no digits.  Rows with a missing slot are left out.
    """
    start = rows.filter(~F.exists(arr, lambda x: x.isNull() | F.isnan(x))).select(arr).first()
    if start is None:
        raise ValueError("no complete row to fit")
    origin = np.array(start[0], dtype=float)
    width = len(origin) + 1

    def sums(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                z = np.stack(batch[arr].to_numpy()).astype(float)
                z = z[~np.isnan(z).any(axis=1)] - origin
                z = np.column_stack([np.ones(len(z)), z])
                total += z.T @ z
        yield pd.DataFrame({"sums": [total.ravel()]})

    parts = rows.select(arr).mapInPandas(sums, "sums array<double>").select(F.posexplode("sums").alias("at", "x"))
    total = np.zeros(width * width)
    for at, x in parts.groupBy("at").agg(F.sum("x")).collect():
        total[at] = x
    total = total.reshape(width, width)
    shift = total[0, 1:] / total[0, 0]
    return origin + shift, total[1:, 1:] - total[0, 0] * np.outer(shift, shift)


def minimum_norm_weights(products: np.ndarray, with_label: np.ndarray) -> np.ndarray:
    """Weights w of least squares, products @ w = with_label; the shortest w where many fit.

    Features are brought to one scale first, so a small one is never taken for
    rounding noise of a large one.  What several fits differ by is then removed
    in the features' own units, where the length of w counts.
    """
    spread = np.sqrt(np.diag(products))
    scale = np.where(spread > 0, spread, 1.0)
    scaled = products / np.outer(scale, scale)
    values, axes = np.linalg.eigh(scaled)
    free = values <= 1e-10
    if not free.any():
        return np.linalg.solve(scaled, with_label / scale) / scale
    used = axes[:, ~free]
    w = used @ ((used.T @ (with_label / scale)) / values[~free]) / scale
    # Rounding leaves traces of features that no free direction involves; in their own units these could be large.
    loose = np.where(np.abs(axes[:, free]) > 1e-7, axes[:, free], 0.0) / scale[:, None]
    loose, _ = np.linalg.qr(loose / np.linalg.norm(loose, axis=0))
    return w - loose @ (loose.T @ w)


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable,
                   DefaultParamsWritable):
    """Estimator: least squares with an intercept and no penalty on a vector column."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        rows = dataset.select(F.concat(vector_to_array(q(self.getFeaturesCol())),
                                       F.array(q(self.getLabelCol()).cast("double"))).alias("__z"))
        means, products = _centred_products(rows, "__z")
        w = minimum_norm_weights(products[:-1, :-1], products[:-1, -1])
        return self._copyValues(LeastSquaresModel(coefficients=[float(x) for x in w],
                                                  intercept=float(means[-1] - w @ means[:-1])))


class LeastSquaresModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable,
                        DefaultParamsWritable):
    """Model: intercept + the weighted sum of the vector's slots."""

    coefficients = Param(Params._dummy(), "coefficients", "weight of each slot", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "constant term", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, coefficients: list[float] | None = None, intercept: float | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slots = dataset.withColumn("__slots", vector_to_array(q(self.getFeaturesCol())))
        return slots.withColumn(self.getPredictionCol(), array_prediction(*weights(self), "__slots")).drop("__slots")


def fit_ols(train: DataFrame, label: str, features: list[str] | None = None,
            vector_col: str | None = None) -> LeastSquaresModel:
    """Ordinary least squares with an intercept and no penalty.

    Give either scalar ``features`` (assembled here) or a ready ``vector_col``.
    """
    if vector_col is None:
        train, vector_col = assemble(train, features, "__features", handle_invalid="error"), "__features"
    return LeastSquares(featuresCol=vector_col, labelCol=label).fit(train)


def weights(model: LeastSquaresModel) -> tuple[float, list[float]]:
    return model.getOrDefault(model.intercept), model.getOrDefault(model.coefficients)


def linear_prediction(intercept: float, coefs: list[float], cols: list[str]) -> Column:
    """intercept + Σ wᵢ·xᵢ as a column expression."""
    expr = F.lit(float(intercept))
    for w, c in zip(coefs, cols):
        expr = expr + F.lit(float(w)) * q(c).cast("double")
    return expr


def array_prediction(intercept: float, coefs: list[float], arr: str) -> Column:
    """intercept + Σ wᵢ·arr[i] for a dense array<double> column."""
    expr = F.lit(float(intercept))
    for i, w in enumerate(coefs):
        if w != 0.0:
            expr = expr + F.lit(float(w)) * F.element_at(F.col(arr), i + 1)
    return expr


def coefficient_items(intercept: float, coefs: list[float], names: list[str]) -> list[tuple[str, float]]:
    return [("intercept", float(intercept))] + [(n, float(w)) for n, w in zip(names, coefs)]


def fold_moments(df: DataFrame, features: list[str], label: str, fold: Column) -> dict:
    """Per fold: row count and the sums behind least squares, from one aggregate.

    With z = (1, x1, ..., xd) the sums are Σ z zᵀ (upper triangle), Σ z·y and
    Σ y².  They are the sufficient statistics of least squares, so one pass
    serves every fold's fit and every fold's error.  Returns
    {fold: (n, ZtZ, Zty, yty)} with NumPy arrays; rows with a missing feature
    or label are left out.
    """
    z = [F.lit(1.0)] + [q(c).cast("double") for c in features]
    y = q(label).cast("double")
    d = len(z)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(z[i] * y).alias(f"zy{i}") for i in range(d)]
    aggs += [F.sum(z[i] * z[j]).alias(f"zz{i}_{j}") for i in range(d) for j in range(i, d)]
    complete = df
    for c in [*features, label]:
        complete = complete.filter(q(c).isNotNull() & ~F.isnan(q(c).cast("double")))
    out = {}
    for r in complete.groupBy(fold.alias("__fold")).agg(*aggs).collect():
        ztz = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                ztz[i, j] = ztz[j, i] = r[f"zz{i}_{j}"]
        out[r["__fold"]] = (int(r["n"]), ztz, np.array([r[f"zy{i}"] for i in range(d)]), float(r["yy"]))
    return out


def cross_validated_ols(moments: dict) -> list[dict]:
    """Leave-one-fold-out least squares from ``fold_moments``.

    For each fold the training sums are the totals minus that fold's; the
    weights solve the normal equations (minimum-norm least squares if
    singular), and the fold's squared error follows from its own sums:
    SSE = yᵀy - 2 wᵀZᵀy + wᵀZᵀZ w.  Returns one dict per fold with its
    weights, row counts, RMSE and R² (about the fold's own mean).
    """
    tot_n = sum(m[0] for m in moments.values())
    tot_ztz = sum(m[1] for m in moments.values())
    tot_zty = sum(m[2] for m in moments.values())
    out = []
    for f in sorted(moments):
        n, ztz, zty, yty = moments[f]
        w = np.linalg.lstsq(tot_ztz - ztz, tot_zty - zty, rcond=None)[0]
        sse = max(yty - 2.0 * w @ zty + w @ ztz @ w, 0.0)
        sst = yty - zty[0] ** 2 / n
        out.append({"fold": f, "train_rows": tot_n - n, "test_rows": n, "weights": w,
                    "rmse": float(np.sqrt(sse / n)), "r2": float(1.0 - sse / sst) if sst > 0 else None})
    return out
