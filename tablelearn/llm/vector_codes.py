"""Compress embeddings to short codes: each part of a vector is named by its nearest codebook entry.

All arithmetic is on whole numbers, so every cluster and every run gives the
same codebooks and codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import finite_vector, table, with_groups, written
from tablelearn.llm.whole_numbers import products, whole_vectors


def nearest_entries(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First nearest codebook entry of every part of every row, and the squared distances.

    ``values`` is rows x parts x numbers, ``books`` parts x entries x numbers.
    """
    best = np.zeros(values.shape[:2], np.int64)
    error = (values ** 2).sum(axis=2)
    for part, book in enumerate(books):
        # |v - c|^2 without |v|^2, which is the same for every entry.
        away = (book ** 2).sum(axis=1) - 2 * products(values[:, part], book)
        best[:, part] = away.argmin(axis=1)
        error[:, part] += away.min(axis=1)
    return best, error


def _refined(rows: DataFrame, books: np.ndarray, factor: int) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    parts, entries, length = books.shape
    sums = [f"s{i}" for i in range(length)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            values = whole_vectors(batch.column("embedding"), parts * length, factor).reshape(-1, parts, length)
            best, _ = nearest_entries(values, books)
            for part in range(parts):
                chosen = (best[:, part] == np.arange(entries)[:, None]).astype(np.int64)
                count[part] += chosen.sum(axis=1)
                total[part] += products(chosen, values[:, part].T)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.arange(parts * entries), count.ravel(), *total.reshape(-1, length).T)],
            names=["entry", "n", *sums])

    found = rows.select("embedding").mapInArrow(collect, ", ".join(f"{x} long" for x in ["entry", "n", *sums]))
    refined = books.copy()
    for row in found.groupBy("entry").agg(F.sum("n").alias("n"), *(
            F.sum(F.col(x).cast("decimal(38,0)")).alias(x) for x in sums)).filter("n > 0").collect():
        refined[row["entry"] // entries, row["entry"] % entries] = [int(row[x]) // row["n"] for x in sums]
    return refined


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, factor: int = 4096) -> DataFrame:
    """Codes of all vectors, with the codebooks learnt from all of them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Numbers become floor(factor * x).  Each of the ``parts`` codebooks
    starts as that part of the ``entries`` vectors with the smallest ids (of all
    vectors where there are fewer) and is refined ``rounds`` times; ties go to
    the first entry.  Returns ``vec_id``, ``code`` (two hex digits a part),
    ``error`` (squared distance to the decoded vector), ``label_error`` (its sum
    over equal labels, null labels together) and ``codebooks_sha256`` (over the
    comma-joined numbers of all codebooks).

    Left out are vectors that are null or empty, hold null or non-finite
    numbers, or differ in length from the one with the smallest id.  Repeated
    rows each count and each get a code.  An empty table gives no rows.  A
    length that ``parts`` does not divide, or numbers so large that squared
    distances leave 64 bits, raise ValueError.

    Every refinement reads the vectors once, and each task sends one row per
    entry.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits a part, so at most 256 entries")
    rows = written(vectors.filter(finite_vector("embedding") & (F.size("embedding") > 0))
                   .select("vec_id", "label", "embedding"), "vectors")
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = rows.orderBy(*order).first()
    width = len(first["embedding"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} numbers cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("embedding") == width)
    start = pa.array([x["embedding"] for x in rows.orderBy(*order).limit(entries).collect()], pa.list_(pa.float64()))
    books = whole_vectors(start, width, factor).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _refined(rows, books, factor)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_vectors(batch.column("embedding"), width, factor).reshape(len(batch), parts, -1)
            best, error = nearest_entries(values, books)
            codes = [x.tobytes().hex() for x in best.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error.sum(axis=1))],
                names=["vec_id", "label", "code", "error"])

    kinds = rows.schema
    coded = written(rows.mapInArrow(
        encode, f"vec_id {kinds['vec_id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, "
                "code string, error long"), "vector_codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_groups(coded, labels, "label", "members").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(table(spark, folder, "embeddings"))
