"""Penalised weights on very wide sparse rows; the lines are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.operators import sparse as sparse_operators
from tablelearn.operators.sparse import principal_components, sparse_vectors

TOP = 2_147_483_647


def objective(x, t, w, b):
    return w @ w / 2 + np.logaddexp(0, -t * (x @ w + b)).sum()


def best(x, t, steps=200):
    """Newton's method on the full problem, in dense NumPy."""
    z = np.column_stack([x, np.ones(len(x))])
    keep = np.diag([1.0] * x.shape[1] + [0.0])
    v = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(t * (z @ v)))
        grad = keep @ v - z.T @ (t * p)
        step = np.linalg.solve(keep + (z.T * (p * (1 - p))) @ z + 1e-12 * np.eye(len(v)), grad)
        size = 1.0
        while size > 1e-9 and objective(x, t, (v - size * step)[:-1], (v - size * step)[-1]) > objective(x, t, v[:-1], v[-1]):
            size /= 2
        v = v - size * step
    return objective(x, t, v[:-1], v[-1])


def written(spark, folder, lines, source="binary"):
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").selectExpr(
        "line_id", f"'{source}' AS source", "line").write.parquet(f"{folder}/sparse_lines.parquet")
    return str(folder)


def scaled(x):
    x = x[:, x.min(axis=0) != x.max(axis=0)]
    return (x - x.mean(axis=0)) / x.std(axis=0)


def test_components_of_a_hundred_thousand_features(spark):
    width = 100_000
    rows = spark.range(3000).selectExpr("id", "transform(sequence(0, 9), i -> cast(pmod(xxhash64(id, i), 10000) + 10000 * i as int)) AS indices",
                                        "transform(sequence(0, 9), i -> double(1 + pmod(xxhash64(i, id), 9))) AS values")
    data = sparse_vectors(rows, np.arange(width, dtype=np.int32), ["id"])
    assert principal_components(data).weights.shape[1] == 2


def test_a_task_works_on_few_stored_values_at_a_time():
    lists = pa.array([[1] * n for n in (0, 150_000, 50_000, 1, 300_000, 0, 7)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), lists], names=["line_id", "indices"])
    assert [x.column("line_id").to_pylist() for x in sparse_operators._pieces([batch])] == [[0, 1, 2], [3], [4], [5, 6]]
