"""Streaming jobs on small made-up session files: copies across batches and across a restart,
late rows, and hourly counts that equal a batch computation."""

import datetime as dt

from pyspark.sql import functions as F

from tablelearn.plans.sessions import SESSION_COLUMNS
from tablelearn.session import scratch_path
from tablelearn.streaming.sessions import (current_hourly_counts, landing_stream, start_dedup_ingest,
                                           start_hourly_counts)

SCHEMA = ("session_id bigint, source_ip string, started_at timestamp_ntz, logged_at timestamp_ntz, "
          "session_connection_time double, bytes_transferred double, kali_trace_used int, "
          "servers_corrupted double, pages_corrupted double, location string, wpm_typing_speed double, "
          "client_banner string")


def _row(sid, start_h, delay_h, loc, nbytes):
    # made-up session rows for the test
    start = dt.datetime(2026, 1, 1) + dt.timedelta(hours=start_h)
    return (sid, f"198.51.100.{sid % 7}", start, start + dt.timedelta(hours=delay_h), 1.0, nbytes, 0,
            0.0, 0.0, loc, 50.0, "made-up client")


# Files arrive in log order, as the session log is stored; a copy repeats its row exactly.
FILES = [
    [_row(1, 0, 0.1, "us", 10.0), _row(2, 0.5, 0.1, " US", 5.0), _row(3, 1.2, 0.1, None, 1.0)],
    [_row(2, 0.5, 0.1, " US", 5.0), _row(4, 3.0, 0.2, "de", float("nan"))],
    [_row(1, 0, 0.1, "us", 10.0), _row(6, 3.5, 0.1, "DE", 4.0),      # 1 again, after a restart
     _row(5, 2.0, 30.0, "de", 2.0)],                                  # logged 30 hours after it started
]


def _land(spark, landing, files):
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_dedup_ingest_survives_a_restart(spark):
    base = scratch_path(spark, "test_stream_dedup")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    _land(spark, landing, FILES[:2])
    schema = spark.createDataFrame([], SCHEMA).schema
    start_dedup_ingest(landing_stream(spark, landing, schema, files_per_batch=1), out, ckpt).awaitTermination()
    _land(spark, landing, FILES[2:])
    start_dedup_ingest(landing_stream(spark, landing, schema, files_per_batch=1), out, ckpt).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted(r["session_id"] for r in rows) == [1, 2, 3, 4, 5, 6]
    by_id = {r["session_id"]: r for r in rows}
    assert by_id[2]["location"] == "US" and by_id[3]["location"] is None
    assert by_id[4]["bytes_transferred"] is None          # NaN lands as missing
    assert by_id[1]["start_day"] == dt.date(2026, 1, 1)


def test_hourly_counts_match_a_batch_count(spark):
    base = scratch_path(spark, "test_stream_hourly")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    _land(spark, landing, FILES)
    schema = spark.createDataFrame([], SCHEMA).schema
    start_hourly_counts(landing_stream(spark, landing, schema, files_per_batch=1), out, ckpt).awaitTermination()
    got = {(r["window_start"], r["location"]): (r["sessions"], r["bytes"])
           for r in current_hourly_counts(spark, out).collect()}
    distinct = {r[0]: r for rows in FILES for r in rows}
    expected = {}
    for r in distinct.values():
        hour = r[2].replace(minute=0, second=0, microsecond=0)
        loc = (r[9] or "").strip().upper() or None
        n, b = expected.get((hour, loc), (0, None))
        val = None if r[5] != r[5] else r[5]
        expected[(hour, loc)] = (n + 1, b if val is None else (val if b is None else b + val))
    assert got == expected
