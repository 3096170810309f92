"""Scoring prospects as they arrive, with the saved churn model.

The model is loaded once when the query starts (never refitted per batch);
scoring is a projection inside the streaming plan.  Exact repeated rows are
dropped with streaming deduplication, and the Parquet file sink commits each
batch exactly once, so a restart never writes a score twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators.clean import drop_nulls
from tablelearn.plans.churn import FEATURES, prospect_scores


def scored_prospects_stream(stream: DataFrame, model_path: str) -> DataFrame:
    model = PipelineModel.load(model_path)
    complete = drop_nulls(stream, FEATURES).dropDuplicates()
    return prospect_scores(model, complete)


def start_prospect_scoring(stream: DataFrame, model_path: str, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    writer = (scored_prospects_stream(stream, model_path).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint).option("path", output))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
