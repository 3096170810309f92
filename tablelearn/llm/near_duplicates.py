"""Near-duplicate documents by word shingles and SetSketch registers.

Every document becomes the set of its distinct word shingles.  A register
keeps the smallest of the set's hashes under one hash function, truncated to an
exponentially spaced level.  Registers of two sets agree about as often as the
sets overlap, and the registers of a union are the larger of each pair.  Runs
of registers (bands) bring likely pairs together, the joint likelihood of all
registers rules most false pairs out, and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablelearn.llm.common import table, with_groups, written
from tablelearn.llm.components import connected_components

#: Bands x registers per band.  Two sets that overlap by 0.8 miss every band with a chance of 3 in a million.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Base of the register levels; close to 1, so that equal levels nearly always mean equal minima.
BASE = 1.001
#: Buckets up to this size are compared pair by pair, larger ones through their smallest member first.
SMALL_BUCKET = 6
#: Rows that one comparison block holds from either side.
BLOCK = 1024
#: Log-likelihood by which a too small overlap must beat the wanted one before a pair is ruled out by registers.
DOUBT = 10.0

_RNG = np.random.default_rng(20)
_MULTIPLY = _RNG.integers(0, 1 << 31, REGISTERS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _RNG.integers(0, 1 << 32, REGISTERS).astype(np.uint32)


def shingle_set(text: str | None, words: int) -> np.ndarray | None:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words of a text.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A shorter text is one shingle; without a word there is none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return None
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    span = min(words, len(tokens))
    runs = np.full(len(tokens) - span + 1, span, dtype=np.uint64)
    for k in range(span):
        runs = (runs ^ hashes[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _name(hashes: np.ndarray) -> bytes:
    """Equal for equal sets only."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; the larger of two sets' registers describe their union."""
    short = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1 << 14):
        part = (short[at:at + (1 << 14), None] ^ _FLIP) * _MULTIPLY
        np.minimum(least, part.min(axis=0), out=least)
    waiting = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 32)
    return np.floor(1 - np.log(waiting / 25) / np.log(BASE)).clip(0, 65535).astype(np.uint16)


def _sketched(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([0 if x is None else len(x) for x in sets], pa.int64()),
                 pa.array([None if x is None else _name(x) for x in sets], pa.binary()),
                 pa.array([None if x is None else registers(x).tobytes() for x in sets], pa.binary())],
                ["doc_id", "n_shingles", "name", "registers"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([None if x is None else x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                 pa.array([None if x is None else _name(x) for x in sets], pa.binary())],
                ["doc_id", "members", "name"])
    return run


def plausible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether register rows allow an overlap of ``percent``, and how many registers agree.

    The counts of higher, lower and equal registers, with the known set sizes,
    have a likelihood for every overlap J (levels of base b are p(x) =
    -log_b(1 - x (b-1)/b) apart).  A pair is ruled out where its sizes forbid
    the overlap or a smaller J is likelier by more than ``DOUBT``.
    """
    equal = (left == right).sum(axis=-1)
    higher = (left > right).sum(axis=-1)
    lower = left.shape[-1] - equal - higher
    u = n_left / (n_left + n_right)
    v = 1 - u
    top = np.minimum(u, v) / np.maximum(u, v)

    def likelihood(overlap):
        p = lambda x: -np.log1p(-x.clip(0) * (BASE - 1) / BASE) / np.log(BASE)
        up, down = p(u - v * overlap), p(v - u * overlap)
        log = lambda x: np.log(np.maximum(x, 1e-12))
        return higher * log(up) + lower * log(down) + equal * log(1 - up - down)

    limit = percent / 100
    at_limit = likelihood(np.minimum(limit, top))
    below = np.max([likelihood(np.minimum(x, top)) for x in np.linspace(0, limit, 17)], axis=0)
    above = np.max([likelihood(np.minimum(x, top)) for x in np.linspace(limit, 1, 9)], axis=0)
    return (top >= limit - 1e-9) & (np.maximum(above, at_limit) >= below - DOUBT), equal


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, REGISTERS)


def _small_and_first(members: DataFrame) -> DataFrame:
    """Pairs to look at first: all of a small bucket, and every member of a large one with its smallest."""
    small = members.filter(F.col("size") <= SMALL_BUCKET).select("bucket", "node")
    pairs = small.select("bucket", F.col("node").alias("a")).join(
        small.select("bucket", F.col("node").alias("b")), "bucket").filter("a < b")
    first = members.filter((F.col("size") > SMALL_BUCKET) & (F.col("first") != F.col("node")))
    return pairs.select("a", "b").union(first.select("first", "node")).distinct()


def _sets(nodes: DataFrame, docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """The full shingle set (``members``) of each distinct ``node``, read again from one of its documents."""
    needed = nodes.select("node").distinct().join(classes.select("node", "name", F.col("least").alias("doc_id")), "node")
    texts = docs.select("doc_id", "text").join(needed.select("doc_id").distinct(), "doc_id", "left_semi")
    return written(texts.mapInArrow(_full_sets(words), "doc_id long, members array<long>, name binary")
                   .join(needed, ["name", "doc_id"]).dropDuplicates(["node"]).select("node", "members"),
                   "shingle_sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` or more."""
    sets = _sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), docs, classes, words)
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("two")), "b"))
    shared = F.size(F.array_intersect("one", "two"))
    return both.select("a", "b", shared.alias("shared"), (F.size("one") + F.size("two")).alias("sizes")).filter(
        100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _crossing(members: DataFrame, labels: DataFrame, docs: DataFrame, classes: DataFrame, words: int,
              percent: int) -> DataFrame:
    """Links of large buckets between components that their smallest members have not connected.

    Each bucket's most common component is the main side.  Only the rest is
    compared, with everything else in the bucket, in blocks of bounded size.  A
    block checks a plausible pair on the full sets unless the two are connected
    by then, and returns the links that connect.  Two nodes that share several
    buckets are compared only in that of their first equal band.
    """
    placed = members.filter(F.col("size") > SMALL_BUCKET).join(labels, "node", "left").select(
        "bucket", "band", "node", F.coalesce("root", "node").alias("root"))
    sides = (placed.groupBy("bucket", "root").count().groupBy("bucket")
             .agg(F.max_by("root", "count").alias("main"), F.max("count").alias("n_main"),
                  F.sum("count").alias("n")).filter("n > n_main")
             .select("bucket", "main", F.ceil(F.col("n_main") / BLOCK).alias("mains"),
                     F.ceil((F.col("n") - F.col("n_main")) / BLOCK).alias("rests")))
    mixed = written(placed.join(sides, "bucket"), "mixed_buckets")
    rows = (mixed.join(classes.select("node", "registers"), "node")
            .join(_sets(mixed, docs, classes, words), "node"))
    rest, spot = F.col("root") != F.col("main"), F.xxhash64("node")
    keep = ["bucket", "band", "node", "root", "registers", "members"]
    zero = F.lit(0).cast("long")
    asking = rows.filter(rest).select(
        *keep, F.lit(True).alias("asks"), F.pmod(spot, F.col("rests")).alias("i"),
        F.explode(F.sequence(zero, F.col("mains") + F.col("rests") - 1)).alias("j"))
    asked = rows.select(
        *keep, F.lit(False).alias("asks"), F.explode(F.sequence(zero, F.col("rests") - 1)).alias("i"),
        F.when(rest, F.col("mains") + F.pmod(spot, F.col("rests"))).otherwise(F.pmod(spot, F.col("mains"))).alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        one, two = block[block["asks"]], block[~block["asks"]]
        found, joined = [], {}

        def top(x):
            while joined.get(x, x) != x:
                x = joined[x]
            return x

        if len(one) and len(two):
            right, names = _matrix(two["registers"]), two["node"].to_numpy()
            roots, sets = two["root"].to_numpy(), two["members"].to_numpy()
            sizes = two["members"].map(len).to_numpy(float)
            band = one["band"].iloc[0]
            for node, root, own, row in zip(one["node"], one["root"], one["members"], _matrix(one["registers"])):
                met = (row == right)[:, :band * ROWS].reshape(len(two), band, ROWS).all(axis=2).any(axis=1)
                new = np.flatnonzero(~met & (roots != root))
                fits, equal = plausible(row, right[new], np.full(len(new), float(len(own))), sizes[new], percent)
                for k in new[fits][np.argsort(-equal[fits], kind="stable")]:
                    if top(root) == top(roots[k]):
                        continue
                    shared = len(np.intersect1d(own, sets[k], assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(sets[k]) - shared):
                        joined[top(root)] = top(roots[k])
                        found.append((node, names[k]))
        return pd.DataFrame(found, columns=["a", "b"])

    return asking.union(asked).groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    for every row ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest doc_id of its group) and ``kept`` (it is that document).

    Texts with equal sets count as one node with any number of copies, so a
    group of copies never becomes pairs.  Null, empty and blank texts have no
    set and stand alone.  Rows that repeat a doc_id are each returned; a null
    doc_id is returned with its group's smallest doc_id, or null, and not kept
    unless it stands alone.
    """
    rows = written(docs.select("doc_id", "text").mapInArrow(
        _sketched(words), "doc_id long, n_shingles long, name binary, registers binary"), "sketches")
    # The numbers given here are short and, once written, fixed.
    classes = written(rows.filter("name is not null").groupBy("name").agg(
        F.min("doc_id").alias("least"), F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    bands = classes.select("node", F.posexplode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("registers", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)))).alias("band", "bucket"))
    buckets = bands.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("first")).filter("size > 1")
    members = written(with_groups(bands, buckets, "bucket", "size"), "buckets")

    @F.pandas_udf("boolean")
    def fits(one: pd.Series, two: pd.Series, n_one: pd.Series, n_two: pd.Series) -> pd.Series:
        return pd.Series(plausible(_matrix(one), _matrix(two), n_one.to_numpy(float), n_two.to_numpy(float),
                                   percent)[0])

    side = lambda x: classes.select(F.col("node").alias(x), F.col("registers").alias(f"r_{x}"),
                                    F.col("n_shingles").alias(f"n_{x}"))
    pairs = (_small_and_first(members).join(side("a"), "a").join(side("b"), "b")
             .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
             .filter(fits("r_a", "r_b", "n_a", "n_b")).select("a", "b"))
    links = written(_confirmed(written(pairs, "pairs"), docs, classes, words, percent), "confirmed")
    labels = connected_components(links)
    crossing = written(_crossing(members, labels, docs, classes, words, percent), "crossing")
    if not crossing.isEmpty():
        labels = connected_components(links.union(crossing))
    named = classes.join(labels, "node", "left").select("name", "least", F.coalesce("root", "node").alias("root"))
    heads = named.groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = named.join(heads, "root").select("name", "component_id")
    return (rows.select("doc_id", "n_shingles", "name").join(grouped, "name", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=2)
