"""Structured Streaming jobs over the session log as it arrives.

Both jobs read Parquet files dropped into a landing folder, record their
progress in a checkpoint folder at every micro-batch, and can be stopped and
restarted at any point: the restarted query resumes from the saved offsets
and state, and the sinks are exactly-once (the file sink's commit log, or
per-batch overwrites keyed by batch id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablelearn.functions.cleaning import instant_to_ntz, ntz_to_instant
from tablelearn.plans.sessions import SESSION_COLUMNS, clean_session_row

STREAM_COLUMNS = ["session_id", "source_ip", "started_at", "logged_at", "location", "bytes_transferred",
                  "start_day"]


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Files of the landing folder as a stream, oldest first.

    ``files_per_batch`` caps the files of one micro-batch (all new files when
    None), to bound a batch after a long pause.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def dedup_sessions_stream(stream: DataFrame, copy_window: str = "1 day") -> DataFrame:
    """Each session_id once, at its first arrival; later deliveries are dropped.

    Repeated deliveries carry the same logged_at, so the key only has to be
    remembered for ``copy_window`` of log time; state older than the
    watermark is purged, keeping it bounded.  The log arrives in log-time
    order, so no row is older than the watermark; a row logged more than
    ``copy_window`` before the newest one seen would be treated as late and
    dropped, so widen the window if files can arrive that far out of order.
    """
    cleaned = clean_session_row(stream.select(*SESSION_COLUMNS)).withColumn(
        "__logged", ntz_to_instant("logged_at"))
    return (cleaned.withWatermark("__logged", copy_window)
            .dropDuplicatesWithinWatermark(["session_id"])
            .select(*STREAM_COLUMNS))


def start_dedup_ingest(stream: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append first deliveries to the Parquet table at ``output`` (exactly-once file sink)."""
    writer = (dedup_sessions_stream(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts_stream(stream: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Distinct sessions and bytes per hour of start time and country, as running totals.

    A repeated delivery is dropped before counting.  The watermark on
    started_at bounds both the deduplication state and the window state by
    the lateness allowance.
    """
    cleaned = clean_session_row(stream.select(*SESSION_COLUMNS)).withColumn(
        "__started", ntz_to_instant("started_at"))
    unique = (cleaned.withWatermark("__started", lateness)
              .dropDuplicatesWithinWatermark(["session_id"]))
    return (unique.groupBy(F.window("__started", "1 hour").alias("w"), "location")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("bytes_transferred").alias("bytes"))
            .select(instant_to_ntz(F.col("w.start")).alias("window_start"), "location", "sessions", "bytes"))


def _upsert_batch(output: str):
    """foreachBatch body: write the batch's updated windows under its batch id.

    Re-running a batch after a failure overwrites the same folder, so the log
    of updates stays exactly-once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return run


def start_hourly_counts(stream: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (hourly_counts_stream(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_upsert_batch(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest value of every (window, location) from the update log."""
    log = spark.read.parquet(output)
    # One max_by per column (fixed-width buffers, so a hash aggregate); a window
    # appears once per batch, so the batch id picks the same row for both.
    return log.groupBy("window_start", "location").agg(
        F.max_by("sessions", "batch_id").alias("sessions"), F.max_by("bytes", "batch_id").alias("bytes"))
