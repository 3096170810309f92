"""Jobs that must leave something behind: landed tables, quarantines, saved models and reports."""

import glob
import os

from pyspark.ml import PipelineModel

from tablelearn.plans import churn, sessions, voyagers
from tablelearn.session import table_path


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_landed_sessions_are_partitioned_by_day(spark, sf001):
    landed = sessions.session_ingest_dedup(spark, sf001)
    path = _local(table_path(spark, "session_ingest_dedup", sf001))
    days = glob.glob(os.path.join(path, "start_day=*"))
    assert len(days) == landed.select("start_day").distinct().count() > 1


def test_churn_pipeline_and_reports_are_saved(spark, sf001):
    scored = churn.churn_fit_and_score(spark, sf001)
    base = table_path(spark, "churn_model", sf001)
    model = PipelineModel.load(f"{base}/model")
    again = model.transform(churn.scoreable_prospects(churn.prospects(spark, sf001)))
    assert again.count() == scored.count()
    report = {r["item"]: r["value"] for r in spark.read.parquet(f"{base}/report").collect()}
    assert 0.5 < report["holdout_auc"] <= 1.0

    voyagers.voyager_survival_chain(spark, sf001)
    auc = spark.read.parquet(f"{table_path(spark, 'voyager_survival_chain', sf001)}/report").collect()
    assert auc[0]["item"] == "test_auc" and auc[0]["value"] > 0.5
