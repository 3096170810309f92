"""Exact duplicates of texts, within a batch and against everything kept before.

An index on shared storage remembers the digest of every text kept so far.  It
is bucketed and sorted by digest, so a new batch is compared with it by a
sort-merge join that moves only the batch.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import table, with_groups, written
from tablelearn.session import scratch_path


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of the index table at ``path``, which is created where there is none.

    ``buckets`` (by default the session's shuffle partitions) is fixed when the
    index is created and ignored afterwards; choose it for the size the index
    will reach.
    """
    try:
        buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{path}/layout")
    name = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    location = f"{path}/digests".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest binary, keep_id bigint, batch string) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def exact_duplicates(docs: DataFrame, index: str, batch: str) -> DataFrame:
    """Mark the rows of ``docs`` whose text is new, and add their digests to ``index``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Texts are equal when they are identical once A-Z are lower-cased; null
    counts as empty.  Returns one row per row of ``docs``: ``doc_id``,
    ``keep_id`` (the row that stays for this text), ``group_size`` (rows of this
    batch with this text), ``kept`` and ``text_sha256``.

    Of equal texts in one batch the row with the largest doc_id stays, and
    exactly one where rows repeat or have no doc_id.  A text that an earlier
    batch brought is dropped, and ``keep_id`` names the row that stayed then.
    Running a batch again under the same name gives the same answer, also after
    a run that failed half-way.  Only one batch may be added at a time.
    """
    spark = docs.sparkSession
    plain = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(plain, 256)).alias("digest"),
                               F.monotonically_increasing_id().alias("row")), "text_digests")
    groups = written(rows.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("last_id"),
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("last_row")), "text_groups")
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("last_id").alias("keep_id"), F.lit(batch).alias("batch")).write.insertInto(index)
    known = groups.join(spark.table(index).hint("merge"), "digest")
    return with_groups(rows, known, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", ((F.col("row") == F.col("last_row")) & (F.col("batch") == batch)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, as the first batch of a new index."""
    index = open_index(spark, scratch_path(spark, "digest_index"))
    return exact_duplicates(table(spark, folder, "documents"), index, "documents")
