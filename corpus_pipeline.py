"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import fold, table, unused, written
from tablelearn.llm.language import UNKNOWN, fit_languages, with_language
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.packing import packed_ids
from tablelearn.llm.toxicity import TOXIC_SCORE, fit_toxicity, with_toxicity


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is known; texts without letters go."""
    model = fit_languages(docs.filter(fold("doc_id", 4) != 2))
    lang = unused(docs, "_lang")
    return with_language(docs, model, lang, unused(docs, "_chance")).filter(F.col(lang) != UNKNOWN).select(*_columns(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the labels in ``folder``, does not find toxic."""
    learn = fold("doc_id", 3) != 1
    model = fit_toxicity(docs.filter(learn), table(spark, folder, "labels").filter(learn))
    score = unused(docs, "_toxicity")
    return with_toxicity(docs, model, score).filter(F.col(score) < TOXIC_SCORE).select(*_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each near-duplicate group.

    Rows without a doc_id are kept only where they resemble no other document.
    Where a kept doc_id has several rows, equal ones become one.
    """
    groups = written(near_duplicates(docs).groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")), "groups")
    gone, repeated = groups.filter("not kept"), groups.filter("kept and rows > 1")
    same = lambda ids: docs["doc_id"].eqNullSafe(ids["doc_id"])
    kept = docs.join(gone, same(gone), "left_anti")
    once = kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]), "left_anti")
    again = kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: the token ids of each remaining document and where they lie."""
    return packed_ids(docs)


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{x.replace('`', '``')}`" for x in docs.columns]


STAGES = [("language", identify_language), ("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
