"""Jobs over the server-session log (``net_sessions``).

The log is delivered at least once: about 1.4% of rows are repeated
deliveries of the same session.  Every job that counts sessions first reduces
the log to one row per ``session_id`` (a hash-partitioned aggregate on the
session key, which is never skewed), then aggregates by its own keys.  The
connecting address is heavily skewed (one address holds about a tenth of all
rows); grouping by it relies on partial aggregation, so each partition sends
at most one row per address to the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import instant_to_ntz, nan_to_null, normalise_code, ntz_to_instant
from tablelearn.functions.keys import hash_unit
from tablelearn.operators.clean import first_per_key
from tablelearn.operators.cluster import assign, fit_kmeans_many, renumber
from tablelearn.operators.features import column_stats
from tablelearn.operators.intervals import daily_peaks
from tablelearn.operators.profile import column_info, head
from tablelearn.session import shared_dir, table_path
from tablelearn.sources.tables import read_table

DOUBLE_COLUMNS = ["session_connection_time", "bytes_transferred", "servers_corrupted",
                  "pages_corrupted", "wpm_typing_speed"]
SESSION_COLUMNS = ["session_id", "source_ip", "started_at", "logged_at", "session_connection_time",
                   "bytes_transferred", "kali_trace_used", "servers_corrupted", "pages_corrupted",
                   "location", "wpm_typing_speed", "client_banner"]
CLUSTER_FEATURES = ["session_connection_time", "bytes_transferred", "kali_trace_used",
                    "servers_corrupted", "pages_corrupted", "wpm_typing_speed"]


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "net_sessions")


def clean_session_row(df: DataFrame) -> DataFrame:
    """Normalise one row: country code trimmed and upper-cased, NaN as null, start day added.

    Works on any subset of the session columns; start_day is added when
    started_at is present.
    """
    out = df.select(*[
        normalise_code(F.col(c)).alias(c) if c == "location"
        else nan_to_null(F.col(c)).alias(c) if c in DOUBLE_COLUMNS
        else F.col(c)
        for c in df.columns])
    if "started_at" in df.columns:
        out = out.withColumn("start_day", F.to_date("started_at"))
    return out


def distinct_sessions(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One cleaned row per session_id, carrying ``cols`` (all session columns by default).

    Copies are equal, so any may be kept; should copies differ, the one with
    the earliest logged_at wins, then that with the smallest client_banner where
    that column is asked for, else the smallest values of ``cols``.  The Parquet
    scan reads just ``cols``, session_id and logged_at, not the long banners.
    """
    cols = [c for c in SESSION_COLUMNS if c in (cols or SESSION_COLUMNS)]
    keep = [c for c in SESSION_COLUMNS if c in set(cols) | {"session_id", "logged_at"}]
    order = [F.col(c) for c in ("logged_at", "client_banner") if c in keep]
    one = first_per_key(raw.select(*keep), "session_id", order)
    return clean_session_row(one.select(*cols))


def ingest_dedup(raw: DataFrame, path: str) -> None:
    """Land the deduplicated log at ``path``, partitioned by start day.

    Overwrites, so a re-run replaces the table instead of adding to it.  Rows
    are range-partitioned on (start_day, session_id) first, so each write task
    covers a contiguous run of days and a busy day is split across tasks
    rather than every task writing a small file into every day.
    """
    clean = distinct_sessions(raw)
    # No partition count: adaptive execution sizes the ranges from the data, so files stay
    # a sensible size whatever the volume.
    (clean.repartitionByRange("start_day", "session_id")
          .write.mode("overwrite").partitionBy("start_day").parquet(path))


def session_ingest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Landed, deduplicated session table, read back from where it was written."""
    path = table_path(spark, "session_ingest_dedup", folder)
    ingest_dedup(sessions(spark, folder), path)
    return spark.read.parquet(path).select(*SESSION_COLUMNS, "start_day")


def session_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late sessions reach the log, per start day.

    One hash aggregate per session (fixed-width buffers only) collects the
    kept delivery's times and the number of deliveries; a second aggregate
    rolls these up by day.
    """
    raw = sessions(spark, folder)
    per_session = raw.groupBy("session_id").agg(
        F.min("logged_at").alias("logged_at"),
        F.min_by("started_at", "logged_at").alias("started_at"),
        F.count(F.lit(1)).alias("deliveries"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("logged_at"))
    return per_session.groupBy(F.to_date("started_at").alias("start_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(delay_us > F.lit(3600 * 1_000_000)).alias("late_sessions"),
        (F.max(delay_us) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("copies"))


def session_country_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity per normalised country over distinct sessions."""
    s = distinct_sessions(sessions(spark, folder),
                          ["started_at", "location", "session_connection_time", "bytes_transferred", "source_ip"])
    return s.groupBy("start_day", "location").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("session_connection_time").alias("mean_connection_time"),
        F.sum("bytes_transferred").alias("bytes"),
        F.count_distinct("source_ip").alias("sources"))


def source_totals(raw: DataFrame) -> DataFrame:
    s = distinct_sessions(raw, ["source_ip", "bytes_transferred", "started_at", "location", "kali_trace_used"])
    return s.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("bytes_transferred").alias("bytes"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count_distinct("location").alias("countries"),
        F.avg("kali_trace_used").alias("kali_share"))


def session_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: sessions open at any moment, the most open at the same moment, and when that was first.

    A session is open for its connection time, given in minutes; sessions
    without a positive, finite one are left out.
    """
    log = distinct_sessions(sessions(spark, folder), ["session_id", "started_at", "session_connection_time"])
    minutes = F.col("session_connection_time")
    start = F.unix_micros(ntz_to_instant("started_at"))
    found = daily_peaks(log.filter((minutes > 0) & (minutes < float("inf"))), start, start + F.round(minutes * 60_000_000))
    return found.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("intervals").alias("sessions"), "peak",
                        instant_to_ntz(F.timestamp_micros("peak_at")).alias("peak_at"))


def session_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, bytes, time range, countries and tool use per connecting address."""
    return source_totals(sessions(spark, folder)).select(
        "source_ip", "sessions", "bytes", "first_start", "last_start", "countries", "kali_share")


def session_top_sources(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` addresses that moved the most bytes (a top-k, not a full sort)."""
    s = distinct_sessions(sessions(spark, folder), ["source_ip", "bytes_transferred"])
    totals = s.groupBy("source_ip").agg(F.sum("bytes_transferred").alias("bytes"),
                                        F.count(F.lit(1)).alias("sessions"))
    order = [F.col("bytes").desc_nulls_last(), F.col("source_ip").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
              .select("rank", "source_ip", "bytes", "sessions")


def session_source_bursts(spark: SparkSession, folder: str, minutes: int = 10, n: int = 20) -> DataFrame:
    """The ``n`` addresses with the busiest ``minutes``-long window of session starts.

    Distinct sessions are counted per (address, window of started_at); each
    address keeps its busiest window (ties to the earliest), and addresses
    are ranked by that peak (ties by address).  Both steps aggregate
    partially, so the dominant address costs no more than any other; only
    the final top ``n`` is sorted.
    """
    s = distinct_sessions(sessions(spark, folder), ["source_ip", "started_at", "bytes_transferred"])
    per_window = s.groupBy("source_ip", F.window("started_at", f"{minutes} minutes").start.alias("window_start")) \
                  .agg(F.count(F.lit(1)).alias("sessions"), F.sum("bytes_transferred").alias("bytes"))
    # Busiest window first, then the earliest: one long orders (sessions, -window number), so each
    # column is a max_by with fixed-width buffers and the aggregate stays hash-based.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    window_no = F.floor(F.timestamp_diff("MINUTE", epoch, F.col("window_start")) / F.lit(minutes)).cast("bigint")
    rank_key = F.col("sessions") * F.lit(1 << 32) + (F.lit((1 << 32) - 1) - window_no)
    ranked = per_window.withColumn("__key", rank_key)
    peak = ranked.groupBy("source_ip").agg(
        F.max_by("window_start", "__key").alias("window_start"), F.max_by("sessions", "__key").alias("sessions"),
        F.max_by("bytes", "__key").alias("bytes"))
    order = [F.col("sessions").desc(), F.col("source_ip").asc()]
    top = peak.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
              .select("rank", "source_ip", "window_start", "sessions", "bytes")


def session_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test membership per session from a hash of its id (no shuffle beyond the dedup)."""
    ids = sessions(spark, folder).select("session_id").distinct()
    u = hash_unit(F.col("session_id"))
    return ids.select("session_id", u.alias("u")).withColumn(
        "part", F.when(F.col("u") < 0.3, F.lit("test")).otherwise(F.lit("train")))


def session_column_info(spark: SparkSession, folder: str) -> DataFrame:
    return column_info(sessions(spark, folder))


def session_head(spark: SparkSession, folder: str) -> DataFrame:
    return head(sessions(spark, folder), 20, ["session_id"])


def session_approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct sessions and an HLL++ estimate of distinct addresses per day.

    Two aggregates joined on the day: distinct sessions (grouped by day and
    session first, no buffers), and one sketch per day over the raw rows
    (repeated deliveries change no distinct count).  Asking for both in one
    aggregate would make Spark group by (day, session) and carry a sketch per
    session.  The sketch's relative standard deviation is 1%, so a 5% error is
    five standard deviations away; sketches merge across partitions in
    constant memory.
    """
    raw = sessions(spark, folder)
    day = F.to_date("started_at").alias("day")
    counts = raw.groupBy(day).agg(F.count_distinct("session_id").alias("sessions"))
    sources = raw.groupBy(day).agg(F.approx_count_distinct("source_ip", 0.01).alias("sources_estimate"))
    return counts.join(sources, "day").select("day", "sessions", "sources_estimate")


def session_approx_quartiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of bytes and connection time per country from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and partition; its
    rank error is at most n / accuracy, well inside 1% of n.
    """
    s = distinct_sessions(sessions(spark, folder),
                          ["location", "bytes_transferred", "session_connection_time"])
    long = s.select("location", F.inline(F.array(
        F.struct(F.lit("bytes_transferred").alias("measure"), F.col("bytes_transferred").alias("value")),
        F.struct(F.lit("session_connection_time").alias("measure"),
                 F.col("session_connection_time").alias("value")))))
    long = long.filter(F.col("value").isNotNull())
    agg = long.groupBy("location", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    return agg.select("location", "measure", "n", F.col("qs")[0].alias("q25"),
                      F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"))


def scaled_cluster_input(raw: DataFrame) -> DataFrame:
    """Distinct complete sessions with features divided by their sample deviation.

    Checkpointed once to the shared folder: every fit and every report reads
    the same scaled rows, and a lost executor re-reads them instead of
    recomputing the deduplication.
    """
    shared_dir(raw.sparkSession)
    s = distinct_sessions(raw, ["session_id", "source_ip", *CLUSTER_FEATURES])
    complete = s.dropna(subset=CLUSTER_FEATURES)
    stats = column_stats(complete, CLUSTER_FEATURES)
    feats = []
    for c in CLUSTER_FEATURES:
        sd = stats[c]["std_samp"]
        feats.append(F.col(c).cast("double") / F.lit(sd) if sd else F.lit(0.0))
    points = complete.select("session_id", "source_ip", F.array(*feats).alias("x"))
    return points.checkpoint(eager=True)


def session_cluster_fits(points: DataFrame, ks, seed: int = 1) -> dict:
    """Centres and per-cluster (rows, cost) for every k, numbered by size then centre."""
    fits = fit_kmeans_many(points, "session_id", "x", ks, seed=seed)
    return {k: renumber(c, st, by_size=True) for k, (c, st) in fits.items()}


def session_cluster_search(spark: SparkSession, folder: str, ks=range(2, 9)) -> DataFrame:
    """Cluster sizes and within-cluster cost for each k, all fits on one scaled input.

    The scaled rows are checkpointed once; every Lloyd pass then serves all k.
    """
    points = scaled_cluster_input(sessions(spark, folder)).persist()
    rows = []
    try:
        for k, (_, stats) in sorted(session_cluster_fits(points, ks).items()):
            rows += [(int(k), int(j), int(n), float(cost)) for j, (n, cost) in sorted(stats.items())]
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, cluster int, rows bigint, sse double")


def session_cluster_assign(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each distinct complete session with its cluster (of k) and distance to that centre."""
    points = scaled_cluster_input(sessions(spark, folder)).persist()
    centres, _ = session_cluster_fits(points, [k])[k]
    out = assign(points, "x", np.asarray(centres))
    return out.select("session_id", "source_ip", F.col("cluster").cast("int"),
                      F.sqrt("d2").alias("distance"))


__all__ = ["session_ingest_dedup", "session_lateness_profile", "session_country_day_profile",
           "session_source_profile", "session_top_sources", "session_random_split",
           "session_column_info", "session_head", "session_approx_distinct_sources",
           "session_approx_quartiles", "session_cluster_search", "session_cluster_assign",
           "session_source_bursts"]


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw table, used as checks.

DISTINCT_SESSIONS_SQL = """
SELECT DISTINCT ON (session_id) *
FROM net_sessions
ORDER BY session_id, logged_at, client_banner
"""

LATENESS_BY_DAY_SQL = """
WITH s AS (
  SELECT session_id, min(logged_at) AS logged_at, arg_min(started_at, logged_at) AS started_at,
         count(*) AS deliveries
  FROM net_sessions GROUP BY session_id)
SELECT CAST(started_at AS DATE) AS start_day, count(*) AS sessions,
       count(*) FILTER (WHERE date_diff('microsecond', started_at, logged_at) > 3600000000) AS late_sessions,
       max(date_diff('microsecond', started_at, logged_at)) / 3600000000.0 AS max_delay_hours,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS copies
FROM s GROUP BY 1
"""

COUNTRY_DAY_ACTIVITY_SQL = f"""
WITH s AS ({DISTINCT_SESSIONS_SQL})
SELECT CAST(started_at AS DATE) AS start_day, nullif(upper(trim(location)), '') AS location,
       count(*) AS sessions,
       avg(CASE WHEN isnan(session_connection_time) THEN NULL ELSE session_connection_time END)
         AS mean_connection_time,
       sum(CASE WHEN isnan(bytes_transferred) THEN NULL ELSE bytes_transferred END) AS bytes,
       count(DISTINCT source_ip) AS sources
FROM s GROUP BY 1, 2
"""

SOURCE_PROFILE_SQL = f"""
WITH s AS ({DISTINCT_SESSIONS_SQL})
SELECT source_ip, count(*) AS sessions,
       sum(CASE WHEN isnan(bytes_transferred) THEN NULL ELSE bytes_transferred END) AS bytes,
       min(started_at) AS first_start, max(started_at) AS last_start,
       count(DISTINCT nullif(upper(trim(location)), '')) AS countries,
       avg(kali_trace_used) AS kali_share
FROM s GROUP BY source_ip
"""

TOP_SOURCES_BY_BYTES_SQL = f"""
WITH s AS ({DISTINCT_SESSIONS_SQL}),
t AS (SELECT source_ip,
             sum(CASE WHEN isnan(bytes_transferred) THEN NULL ELSE bytes_transferred END) AS bytes,
             count(*) AS sessions
      FROM s GROUP BY source_ip)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC NULLS LAST, source_ip) AS INTEGER) AS rank,
       source_ip, bytes, sessions
FROM t ORDER BY rank LIMIT 20
"""

SESSION_SPLIT_SQL = """
SELECT session_id,
       (('0x' || substr(md5('101:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE
         / 4294967296.0 AS u,
       CASE WHEN (('0x' || substr(md5('101:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE
         / 4294967296.0 < 0.3 THEN 'test' ELSE 'train' END AS part
FROM (SELECT DISTINCT session_id FROM net_sessions)
"""

FIRST_TWENTY_SESSIONS_SQL = """
SELECT * FROM net_sessions ORDER BY session_id LIMIT 20
"""

LANDED_SESSIONS_SQL = f"""
WITH s AS ({DISTINCT_SESSIONS_SQL})
SELECT session_id, source_ip, started_at, logged_at,
       CASE WHEN isnan(session_connection_time) THEN NULL ELSE session_connection_time END
         AS session_connection_time,
       CASE WHEN isnan(bytes_transferred) THEN NULL ELSE bytes_transferred END AS bytes_transferred,
       kali_trace_used,
       CASE WHEN isnan(servers_corrupted) THEN NULL ELSE servers_corrupted END AS servers_corrupted,
       CASE WHEN isnan(pages_corrupted) THEN NULL ELSE pages_corrupted END AS pages_corrupted,
       nullif(upper(trim(location)), '') AS location,
       CASE WHEN isnan(wpm_typing_speed) THEN NULL ELSE wpm_typing_speed END AS wpm_typing_speed,
       client_banner, CAST(started_at AS DATE) AS start_day
FROM s
"""

SESSION_COLUMN_PRESENCE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(session_id) AS c1, count(source_ip) AS c2, count(started_at) AS c3, count(logged_at) AS c4,
         count(*) FILTER (WHERE session_connection_time IS NOT NULL AND NOT isnan(session_connection_time)) AS c5,
         count(*) FILTER (WHERE bytes_transferred IS NOT NULL AND NOT isnan(bytes_transferred)) AS c6,
         count(kali_trace_used) AS c7,
         count(*) FILTER (WHERE servers_corrupted IS NOT NULL AND NOT isnan(servers_corrupted)) AS c8,
         count(*) FILTER (WHERE pages_corrupted IS NOT NULL AND NOT isnan(pages_corrupted)) AS c9,
         count(location) AS c10,
         count(*) FILTER (WHERE wpm_typing_speed IS NOT NULL AND NOT isnan(wpm_typing_speed)) AS c11,
         count(client_banner) AS c12
  FROM net_sessions)
SELECT * FROM (
  SELECT 1 AS position, 'session_id' AS "column", 'bigint' AS data_type, c1 AS non_null, n AS rows FROM c
  UNION ALL SELECT 2, 'source_ip', 'string', c2, n FROM c
  UNION ALL SELECT 3, 'started_at', 'timestamp_ntz', c3, n FROM c
  UNION ALL SELECT 4, 'logged_at', 'timestamp_ntz', c4, n FROM c
  UNION ALL SELECT 5, 'session_connection_time', 'double', c5, n FROM c
  UNION ALL SELECT 6, 'bytes_transferred', 'double', c6, n FROM c
  UNION ALL SELECT 7, 'kali_trace_used', 'int', c7, n FROM c
  UNION ALL SELECT 8, 'servers_corrupted', 'double', c8, n FROM c
  UNION ALL SELECT 9, 'pages_corrupted', 'double', c9, n FROM c
  UNION ALL SELECT 10, 'location', 'string', c10, n FROM c
  UNION ALL SELECT 11, 'wpm_typing_speed', 'double', c11, n FROM c
  UNION ALL SELECT 12, 'client_banner', 'string', c12, n FROM c)
"""

SOURCE_BURSTS_SQL = f"""
WITH s AS ({DISTINCT_SESSIONS_SQL}),
w AS (SELECT source_ip, time_bucket(INTERVAL '10 minutes', started_at) AS window_start, count(*) AS sessions,
             sum(CASE WHEN isnan(bytes_transferred) THEN NULL ELSE bytes_transferred END) AS bytes
      FROM s GROUP BY 1, 2),
p AS (SELECT DISTINCT ON (source_ip) * FROM w ORDER BY source_ip, sessions DESC, window_start)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, source_ip) AS INTEGER) AS rank,
       source_ip, window_start, sessions, bytes
FROM p ORDER BY rank LIMIT 20
"""

PEAK_LOAD_SQL = """
WITH s AS (
  SELECT started_at AS a, started_at + to_microseconds(round(session_connection_time * 60000000)::BIGINT) AS b
  FROM (SELECT DISTINCT session_id, started_at, session_connection_time FROM net_sessions)
  WHERE session_connection_time > 0 AND isfinite(session_connection_time)),
days AS (SELECT a, b, unnest(generate_series(a::DATE, (b - INTERVAL 1 microsecond)::DATE, INTERVAL 1 day))::DATE AS day FROM s WHERE b > a),
moments AS (SELECT day, greatest(a, day::TIMESTAMP) AS t FROM days),
changes AS (SELECT t, sum(k) AS k FROM (SELECT a AS t, 1 AS k FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT t, 0 FROM moments) GROUP BY t),
load AS (SELECT t, sum(k) OVER (ORDER BY t) AS open FROM changes),
peaks AS (SELECT t::DATE AS day, max(open) AS peak FROM load GROUP BY 1)
SELECT p.day, (SELECT count(*) FROM days d WHERE d.day = p.day) AS sessions, p.peak,
       (SELECT min(t) FROM load l WHERE l.t::DATE = p.day AND l.open = p.peak) AS peak_at
FROM peaks p WHERE p.day IN (SELECT day FROM days)
"""
