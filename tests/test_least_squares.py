"""Least squares against NumPy's minimum-norm answer, and encoders with many levels."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from tablelearn.operators.pipeline import FrequencyOneHot, fit_pipeline
from tablelearn.operators.regression import fit_ols, weights
from tablelearn.plans import cruise


def _shortest(x, y):
    centred = x - x.mean(axis=0)
    w = np.linalg.pinv(centred, rcond=1e-9) @ (y - y.mean())
    return y.mean() - w @ x.mean(axis=0), w


def test_repeated_and_constant_features_share_the_smallest_weights(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(1000, 1, 50), rng.normal(0, 5, 50)
    x = np.column_stack([a, b, a, np.full(50, 7.0)])
    y = 3 * a - b + rng.normal(0, 0.1, 50)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, d double, y double")
    b0, w = weights(fit_ols(df, "y", ["a", "b", "c", "d"]))
    want0, want = _shortest(x, y)
    assert np.allclose(w, want, atol=1e-7) and abs(b0 - want0) < 1e-4


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_ships_match_the_minimum_norm_fit(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    ships = cruise.split_flag(cruise.ships(spark, folder)).toPandas()
    train = ships[~ships["__test"]]
    counts = train["cruise_line"].value_counts()
    levels = sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]

    def matrix(rows):
        return np.column_stack([rows[cruise.NUMERIC].to_numpy(float)] + [(rows["cruise_line"] == v).to_numpy(float) for v in levels])

    b0, w = _shortest(matrix(train), train[cruise.LABEL].to_numpy(float))
    want = sorted(b0 + matrix(ships[ships["__test"]]) @ w)
    got = sorted(r["prediction"] for r in cruise.cruise_encoded_ols_replay(spark, folder).collect())
    assert np.allclose(got, want, atol=1e-6)


def test_encoder_takes_thousands_of_levels_and_reloads(spark, tmp_path):
    df = spark.range(3000).selectExpr("concat('level ', lpad(id, 5, '0')) AS v")
    fit_pipeline(df, [FrequencyOneHot(inputCol="v", outputCol="o")]).write().save(str(tmp_path / "m"))
    model = PipelineModel.load(str(tmp_path / "m"))
    rows = model.transform(df.filter("v IN ('level 00000', 'level 02998', 'level 02999')").union(
        spark.sql("SELECT 'unseen'")).union(spark.sql("SELECT CAST(null AS string)"))).collect()
    hot = {r["v"]: np.flatnonzero(r["o"].toArray()).tolist() for r in rows}
    assert hot == {"level 00000": [0], "level 02998": [2998], "level 02999": [], "unseen": [], None: []}


def test_small_features_survive_beside_large_collinear_ones(spark):
    rng = np.random.default_rng(4)
    large, small = rng.normal(0, 1e5, 60), rng.normal(0, 1e-4, 60)
    y = 2e-5 * large + 3e4 * small
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(large, small, large, y)], "a double, b double, c double, y double")
    b0, w = weights(fit_ols(df, "y", ["a", "b", "c"]))
    assert np.allclose(b0 + w[0] * large + w[1] * small + w[2] * large, y, atol=1e-5)
    assert np.isclose(w[0], w[2]) and np.isclose(w[1], 3e4)


def test_fifty_thousand_levels_stay_sparse(spark):
    df = spark.range(50_000).selectExpr("concat('v', id) AS v").union(spark.sql("SELECT 'v7'"))
    model = fit_pipeline(df, [FrequencyOneHot(inputCol="v", outputCol="o")])
    rows = {r["v"]: r["o"] for r in model.transform(df.filter("v IN ('v7', 'v0', 'v9999')")).collect()}
    assert isinstance(rows["v0"], SparseVector) and rows["v0"].size == 49_999
    assert rows["v7"].indices.tolist() == [0] and rows["v0"].indices.tolist() == [1] and rows["v9999"].indices.tolist() == []
