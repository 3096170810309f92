"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import bounded_sample, fold, table
from tablelearn.llm.ngrams import hashed_grams

ORDERS, BITS = range(4, 7), 20
#: Labels that a model is fitted on; more are thinned to about this many by a hash of their doc_id.
MAX_TRAINING_DOCS = 20_000
#: N-gram buckets that a model keeps: those whose log-count ratios are clearest.
FEATURES = 2048
TOXIC_SCORE = 0.7


@dataclass
class ToxicityModel:
    """``slots`` maps an n-gram bucket to its feature or -1; ``weights`` include the log-count ratios."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _found(texts: list[str | None], slots: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, as two arrays."""
    pairs = [np.zeros(0, dtype=np.int64)]
    for rows, starts, grams in hashed_grams(texts, ORDERS, BITS):
        for found in grams:
            feature = slots[found]
            at = np.flatnonzero(feature >= 0)
            pairs.append(np.unique(rows[np.searchsorted(starts, at, side="right") - 1] * width + feature[at]))
    return np.divmod(np.unique(np.concatenate(pairs)), width)


def _fit_weights(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
                 penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on sparse rows; toxic and other rows weigh the same in total."""
    weigh = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    values = ratios[features]
    norm = np.bincount(rows, values ** 2, len(labels)).max(initial=1) + 1
    beta, bias, last, last_bias = np.zeros(len(ratios)), 0.0, np.zeros(len(ratios)), 0.0
    for step in range(steps):
        push = step / (step + 3)
        at, at_bias = beta + push * (beta - last), bias + push * (bias - last_bias)
        score = np.bincount(rows, values * at[features], len(labels)) + at_bias
        error = weigh * (1 / (1 + np.exp(-score.clip(-30, 30))) - labels)
        slope = np.bincount(features, values * error[rows], len(ratios)) + penalty * at
        last, last_bias = beta, bias
        beta, bias = at - 4 / norm * slope, at_bias - 4 / norm * error.sum()
    return beta * ratios, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS,
                 max_features: int = FEATURES) -> ToxicityModel:
    """Fit on the texts of ``docs`` whose doc_id ``labels`` marks as toxic (1) or not (0).

    Without examples of both kinds the model gives every text a score of 0.
    Only features and the bounded sample's hits on them reach the driver.  The
    sample is drawn from ``labels``, so give only those whose texts are in
    ``docs``; texts are not moved to meet them.
    """
    marks = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # About ``max_docs`` rows of two numbers.
    known = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(bounded_sample(marks, "doc_id", max_docs)), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    none = ToxicityModel(np.full(1, -1, dtype=np.int32), np.zeros(1), -30.0)
    if len(sizes) < 2:
        return none

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 << BITS), dtype=np.int32)
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                seen = [np.unique(g) for _, _, grams in hashed_grams([text], ORDERS, BITS) for g in grams]
                if seen:
                    sums[int(toxic), np.unique(np.concatenate(seen))] += 1
        sums[:, 0] = 0
        seen = np.flatnonzero(sums.any(axis=0))
        yield pd.DataFrame({"gram": seen, "clean": sums[0, seen], "toxic": sums[1, seen]})

    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2))
    clear = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    chosen = (known.select("toxic", "text").mapInPandas(count, "gram int, clean long, toxic long")
              .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .withColumn("ratio", ratio).orderBy(clear.desc(), "gram").limit(max_features).select("gram", "ratio").toPandas())
    if not len(chosen):
        return none
    slots = np.full(1 << BITS, -1, dtype=np.int32)
    slots[chosen["gram"].to_numpy()] = np.arange(len(chosen))
    shared, width = docs.sparkSession.sparkContext.broadcast(slots), len(chosen)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, features = _found(list(batch["text"]), shared.value, width)
            split = np.searchsorted(rows, np.arange(1, len(batch)))
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(), "features": np.split(features.astype(np.int32), split)}) if len(batch) else pd.DataFrame({"toxic": [], "features": []})

    sample = known.select("toxic", "text").mapInPandas(hits, "toxic int, features array<int>").toPandas()
    rows = np.repeat(np.arange(len(sample)), sample["features"].map(len))
    weights, bias = _fit_weights(rows, np.concatenate(list(sample["features"])).astype(np.int64),
                                 sample["toxic"].to_numpy(float), chosen["ratio"].to_numpy())
    return ToxicityModel(slots, weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1; null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for texts in batches:
            sums = np.full(len(texts), fitted.bias)
            if len(fitted.slots) > 1:
                rows, features = _found(list(texts), fitted.slots, len(fitted.weights))
                sums += np.bincount(rows, fitted.weights[features], len(texts))
            yield pd.Series(1 / (1 + np.exp(-sums.clip(-30, 30))))

    return docs.withColumn(score, judge("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from fitting."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = fit_toxicity(docs.filter(~held_out), table(spark, folder, "labels").filter(~held_out))
    return (with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model, "score").drop("text")
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))
