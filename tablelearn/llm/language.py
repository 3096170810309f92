"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import bounded_sample, fold, table, unused
from tablelearn.llm.ngrams import hashed_grams

ORDERS, BITS = range(1, 4), 16
#: Labelled documents that a model is fitted on; more are thinned to about this many by a hash of their key.
MAX_TRAINING_DOCS = 20_000
#: Weight of an n-gram that a language has not shown.
SMOOTHING = 0.1
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of each n-gram bucket (rows) in each language (columns)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def fit_languages(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``docs``; rows without either are ignored."""
    known = bounded_sample(docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null"),
                           "doc_id", max_docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = sums.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                for _, _, grams in hashed_grams(list(texts), ORDERS, BITS):
                    for found in grams:
                        total += np.bincount(found, minlength=1 << BITS)
        for lang, total in sums.items():
            total[0] = 0
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})

    counts = known.select("text", "lang").mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    docs_of = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(set(counts["lang"]))
    sums = np.full((1 << BITS, len(languages)), SMOOTHING)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        sums[own["gram"].to_numpy(), k] += own["n"].to_numpy()
    weights = np.log(sums / sums.sum(axis=0))
    weights[0] = 0
    share = np.array([docs_of[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.log(share / max(share.sum(), 1)), weights.astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the likeliest language and its probability.

    Texts that are null or have no letter, and all texts under a model without
    languages, are ``und`` with probability 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for texts in batches:
            fits = np.tile(fitted.prior, (len(texts), 1))
            some = np.zeros(len(texts), dtype=bool)
            for rows, starts, grams in hashed_grams(list(texts), ORDERS, BITS) if fitted.languages else ():
                some[rows] = True
                for found in grams:
                    np.add.at(fits, rows, np.add.reduceat(fitted.weights[found], starts, axis=0, dtype=np.float64))
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if fitted.languages:
                best = fits.argmax(axis=1)
                chance = 1 / np.exp(fits - fits.max(axis=1, keepdims=True)).sum(axis=1)
                names[some], scores[some] = np.array(fitted.languages, dtype=object)[best][some], chance[some]
            yield pd.DataFrame({"lang": names, "score": scores})

    both = unused(docs, "_language")
    return (docs.withColumn(both, judge("text"))
            .withColumns({lang: F.col(f"{both}.lang"), score: F.col(f"{both}.score")}).drop(both))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from fitting."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model, "lang_pred", "score").drop("text")
