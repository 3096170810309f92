"""Very wide sparse rows: vectors over the features in use, a penalised model with a proof of its quality, principal components.

Feature numbers may be anything up to two billion.  Only those that occur get a
place in the vectors, so a stray huge number costs nothing, and rows are never
widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablelearn.operators.classify import fit_logistic
from tablelearn.session import scratch_path

#: How MLlib's vectors are stored; type 0 is a sparse one.
VECTOR_FIELDS = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
#: Stored values that a task works on at a time.
ENTRIES = 200_000


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``ENTRIES`` stored values, or of one row."""
    for batch in batches:
        lists = batch.column("features").field("indices") if "features" in batch.schema.names else batch.column("indices")
        held = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = held[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(held, before + ENTRIES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def used_indices(rows: DataFrame) -> np.ndarray:
    """Sorted ``indices`` that hold a non-zero value in some row: the features a model has weights for."""
    pairs = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("p")).filter("p.values != 0")
    found = pairs.select(F.col("p.indices").alias("i")).distinct().toPandas()["i"]
    return np.sort(found.to_numpy(dtype=np.int32))


def sparse_vectors(rows: DataFrame, used: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` and ``features``: MLlib sparse vectors whose slot i holds the value at index ``used[i]``.

    Values at other indices are left out.  The vectors are written as Parquet
    in MLlib's own storage layout and read as vectors, so a model that reads
    them many times neither parses nor calls Python again.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            lists = batch.column("indices")
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            index, value = (batch.column(x).flatten().to_numpy(zero_copy_only=False) for x in ("indices", "values"))
            slot = np.searchsorted(used, index)
            known = (slot < len(used)) & (value != 0)
            known[known] = used[slot[known]] == index[known]
            starts = pa.array(np.r_[0, np.cumsum(np.bincount(row[known], minlength=len(batch)))], pa.int32())
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(len(batch), np.int8)), pa.array(np.full(len(batch), len(used), np.int32)),
                 pa.ListArray.from_arrays(starts, pa.array(slot[known], pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(value[known], pa.float64()))],
                names=["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in keep), vectors], names=[*keep, "features"])

    spark = rows.sparkSession
    kept = rows.select(*keep).schema
    stored = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in kept), f"features {VECTOR_FIELDS}"])
    path = scratch_path(spark, "sparse_vectors")
    rows.select(*keep, "indices", "values").mapInArrow(place, stored).write.parquet(path)
    return spark.read.schema(StructType([*kept, StructField("features", VectorUDT())])).parquet(path)


@dataclass
class PenalisedModel:
    """Weights with the value they reach and a value that no weights can go below."""

    intercept: float
    weights: np.ndarray
    rows: int
    lines: np.ndarray  # rows in which each feature is not zero
    objective: float
    lower_bound: float


def _measured(data: DataFrame, model) -> PenalisedModel:
    """Objective of a fitted model, and a lower bound on the best one, from two passes over the rows.

    Every choice of row weights a in [0, 1] whose sums over both classes agree
    bounds the objective from below by sum(H(a)) - |sum(t * a * x)|^2 / 2, with
    H(a) = -a log a - (1 - a) log(1 - a) and t the class as +1 or -1.  At the
    optimum a is each row's error, so the errors of a good model, scaled to
    agree, give a tight bound.
    """
    side = F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    margin = side * vector_to_array("rawPrediction")[1]
    loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    scored = model.transform(data).select("label", "features", loss.alias("loss"), (1 - F.exp(-loss)).alias("a"))
    sums = {r["label"]: r["a"] for r in scored.groupBy("label").agg(F.sum("a").alias("a")).collect()}
    least = min(sums.values())
    share = F.when(F.col("label") == 1, F.lit(least / sums[1.0] if sums[1.0] else 0.0)).otherwise(
        F.lit(least / sums[0.0] if sums[0.0] else 0.0))
    a = F.col("a") * share
    entropy = F.when((a > 0) & (a < 1), -a * F.log(a) - (1 - a) * F.log1p(-a)).otherwise(0.0)
    found = {r["label"]: r for r in scored.groupBy("label").agg(
        Summarizer.sum(F.col("features"), a).alias("pull"), Summarizer.numNonZeros(F.col("features")).alias("lines"),
        F.sum("loss").alias("loss"), F.sum(entropy).alias("entropy"), F.count("*").alias("n")).collect()}
    one, zero = found[1.0], found[0.0]
    weights = model.coefficients.toArray()
    pull = one["pull"].toArray() - zero["pull"].toArray()
    return PenalisedModel(
        model.intercept, weights, one["n"] + zero["n"], (one["lines"].toArray() + zero["lines"].toArray()).astype(np.int64),
        float(weights @ weights) / 2 + one["loss"] + zero["loss"],
        one["entropy"] + zero["entropy"] - float(pull @ pull) / 2)


def fit_penalised(data: DataFrame, within: float = 0.01) -> PenalisedModel | None:
    """Logistic model with the least |w|^2 / 2 + sum of log losses, up to the share ``within``.

    ``data`` has ``label`` (0 or 1) and ``features``; the intercept is not
    penalised.  None if a label is missing, as there is no best model then.
    The fit is repeated with a finer stopping rule until the bound proves that
    no weights are better by more than ``within``.
    """
    if data.select("label").distinct().count() < 2:
        return None
    for digits in (7, 9, 11, 13, 15):
        found = _measured(data, fit_logistic(data, "features", "label", l2_c=1.0, tol=10.0 ** -digits))
        if found.objective <= (1 + within) * found.lower_bound:
            return found
    raise ArithmeticError(f"no model within {within:.1%} of the best: reached {found.objective}, bound {found.lower_bound}")


@dataclass
class Components:
    """Directions of largest variance of the scaled features, one column each."""

    slots: np.ndarray  # slots of the vectors that vary at all
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    variance: np.ndarray

    def scale(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``factor`` by slot and ``shift`` so that x @ factor - shift are the scaled rows times ``weights``."""
        scaled = weights / self.deviation[self.slots, None]
        factor = np.zeros((len(self.mean), weights.shape[1]))
        factor[self.slots] = scaled
        return factor, self.mean[self.slots] @ scaled


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of everything stored in a batch of sparse vectors."""
    vectors = batch.column("features")
    lists, values = vectors.field("indices"), vectors.field("values")
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(batch)), lengths), lists.flatten().to_numpy(), values.flatten().to_numpy()


def _summed(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Rows added up by key, as a ``size``-row table."""
    return np.column_stack([np.bincount(keys, column, size) for column in rows.T])


def _covariance_times(data: DataFrame, n: int, found: Components, block: np.ndarray) -> np.ndarray:
    """Covariance of the scaled rows times ``block``, from one pass that forms neither of the two."""
    factor, shift = found.scale(block)
    names = [f"c{i}" for i in range(block.shape[1])]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more slot holds the sum of the scores.
        total = np.zeros((len(factor) + 1, len(names)))
        for batch in _pieces(batches):
            row, slot, value = _entries(batch)
            scores = _summed(row, value[:, None] * factor[slot], len(batch)) - shift
            total[:-1] += _summed(slot, value[:, None] * scores[row], len(factor))
            total[-1] += scores.sum(axis=0)
        touched = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(touched), *map(pa.array, total[touched].T)], names=["slot", *names])

    sums = data.select("features").mapInArrow(partial, ", ".join(["slot long", *(f"{x} double" for x in names)])).groupBy(
        "slot").agg(*[F.sum(x).alias(x) for x in names]).toPandas()
    total = np.zeros((len(factor) + 1, len(names)))
    total[sums["slot"]] = sums[names]
    return (total[found.slots] - found.mean[found.slots, None] * total[-1]) / found.deviation[found.slots, None] / n


def principal_components(data: DataFrame, k: int = 2, width: int = 6, gain: float = 1e-4, seed: int = 1) -> Components:
    """The ``k`` directions in which the rows of ``features`` vary most, each feature scaled to mean 0 and deviation 1.

    Random directions are multiplied by the covariance again and again, and the
    best combination of all results so far is taken (a block Krylov search),
    until another pass adds less than the share ``gain`` of variance.  The
    covariance itself, which is quadratic in the number of features, is never
    formed: a pass reads the rows once and returns ``width`` numbers a feature.
    Constant features have no weight.  Rows that vary in fewer directions give
    fewer components.
    """
    if data.isEmpty():
        return Components(np.zeros(0, int), *[np.zeros(0)] * 2, np.zeros((0, 0)), np.zeros(0))
    row = data.agg(Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("features")).alias("s")).first()["s"]
    n = row["count"]
    slots = np.flatnonzero(row["min"].toArray() != row["max"].toArray())
    found = Components(slots, row["mean"].toArray(), np.sqrt(row["variance"].toArray() * (n - 1) / n), np.zeros((len(slots), 0)), np.zeros(0))
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(slots), min(width, len(slots)))))[0]
    basis = image = np.zeros((len(slots), 0))
    reached = 0.0
    while block.shape[1]:
        product = _covariance_times(data, n, found, block)
        basis, image = np.hstack([basis, block]), np.hstack([image, product])
        inner = basis.T @ image
        variance, mix = np.linalg.eigh((inner + inner.T) / 2)
        top = np.argsort(-variance)[:k]
        top = top[variance[top] > 1e-9 * variance[top[0]]]
        found.variance, found.weights = variance[top], basis @ mix[:, top]
        if found.variance.sum() <= (1 + gain) * reached:
            break
        reached = found.variance.sum()
        for _ in range(2):  # once more against rounding
            product = product - basis @ (basis.T @ product)
        left, size, _ = np.linalg.svd(product, full_matrices=False)
        block = left[:, size > 1e-9 * reached]
    if found.weights.size:
        largest = found.weights[np.abs(found.weights).argmax(axis=0), np.arange(found.weights.shape[1])]
        found.weights = found.weights * np.sign(largest)
    return found


def component_scores(data: DataFrame, found: Components, key: str) -> DataFrame:
    """``key`` and ``scores``: each row's position along every component."""
    factor, shift = found.scale(found.weights)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            row, slot, value = _entries(batch)
            scores = _summed(row, value[:, None] * factor[slot], len(batch)) - shift if len(shift) else np.zeros((len(batch), 0))
            starts = pa.array(np.arange(len(batch) + 1) * scores.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(starts, pa.array(scores.ravel()))],
                                             names=[key, "scores"])

    kind = data.schema[key].dataType.simpleString()
    return data.select(key, "features").mapInArrow(place, f"`{key}` {kind}, scores array<double>")
