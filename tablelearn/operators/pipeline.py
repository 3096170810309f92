"""Learned encoders as MLlib stages, and fitting a chain of stages on training rows.

``FrequencyOneHot`` learns a column's levels in descending frequency (ties by
code-point order) and encodes each row as a vector of k - 1 slots: level i
sets slot i, the last level and any level unseen in training give all zeros.
MLlib's ``StringIndexer`` + ``OneHotEncoder`` cannot express that last rule
(with ``handleInvalid="keep"`` the unseen level gets the zero vector but the
last real level keeps a slot of its own), so the encoder is a small
Estimator/Model pair.  Its fitted model joins rows with the levels and writes
sparse vectors, so tens of thousands of levels cost no more memory a row than
two.  It composes in a ``Pipeline`` with ``VectorAssembler`` and any MLlib
model, is saved and loaded with the pipeline, and replays on new rows with no
Python per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.features import fit_frequency_levels
from tablelearn.operators.profile import q


class _HasLevels(Params):
    levels = Param(Params._dummy(), "levels", "levels in index order, most frequent first",
                   typeConverter=TypeConverters.toListString)

    def getLevels(self) -> list[str]:
        return self.getOrDefault(self.levels)


class FrequencyOneHot(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: learn the levels of ``inputCol`` on the rows it is fitted on."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FrequencyOneHotModel":
        levels = [str(v) for v in fit_frequency_levels(dataset, self.getInputCol())]
        return self._copyValues(FrequencyOneHotModel(levels=levels))


class FrequencyOneHotModel(Model, HasInputCol, HasOutputCol, _HasLevels, DefaultParamsReadable,
                           DefaultParamsWritable):
    """Model: the k - 1 slot vector of each row's level (last and unseen levels all zeros)."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None,
                 levels: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels, out = self.getLevels(), self.getOutputCol()
        slots = len(levels) - 1
        if slots < 1:
            return dataset.withColumn(out, array_to_vector(F.array().cast("array<double>"))).withMetadata(
                out, {"ml_attr": {"num_attrs": 0}})
        # A local table with a known size: Spark broadcasts it only where it is small.
        known = dataset.sparkSession.createDataFrame(pa.table({"__level": levels, "__slot": np.arange(len(levels), dtype=float)}))
        rows = dataset.join(known, q(self.getInputCol()).cast("string") == F.col("__level"), "left").drop("__level")
        # The encoder gives its last value no slot of its own.
        rows = rows.withColumn("__slot", F.coalesce("__slot", F.lit(float(slots)))).withMetadata(
            "__slot", {"ml_attr": {"type": "nominal", "num_vals": len(levels)}})
        hot = OneHotEncoder(inputCol="__slot", outputCol=out).fit(rows).transform(rows).drop("__slot")
        # The vector's size is all that later stages need to know about it.
        return hot.withMetadata(out, {"ml_attr": {"num_attrs": slots}})


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    """Fit every stage, in order, on the training rows only; the result replays on any rows."""
    return Pipeline(stages=stages).fit(train)


def replay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted chain unchanged to other rows (no refitting, no shuffle for MLlib stages)."""
    return model.transform(rows)


__all__ = ["FrequencyOneHot", "FrequencyOneHotModel", "fit_pipeline", "replay"]
