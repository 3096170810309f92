"""Order statistics and global ranks without a single-task window or a driver sort.

``values_at_ranks`` finds the values at chosen ranks by counting rows in ever
narrower value ranges: one aggregate a round, whatever the number of rows,
groups or repeated values.

``running_totals`` adds up columns along an order, ``with_global_rank`` numbers every row.  ``row_number()`` over an unpartitioned
window moves every row into one task; here the rows are range-partitioned on the
sort key instead, every partition is sorted locally, and a partition's first rank
is the number of rows in the partitions before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import q
from tablelearn.session import scratch_path, shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits

#: Parts that a value range is cut into each round.
FANOUT = 1024
#: Slices that a group's rows are spread over when they meet the group's ranges.
SLICES = 16


def with_global_rank(df: DataFrame, order_by: list, rank_col: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in the order ``order_by``.

    ``order_by`` holds column names or ascending ``Column`` expressions; ties
    are ordered arbitrarily but every rank 1..n is used exactly once.  A hidden
    tie-breaker lets a value repeated in a third of all rows still be split
    across partitions.  The ranked frame is checkpointed so that the partition
    counts and the ranks are taken from the same materialised partitioning.
    Spark sizes the partitions unless ``partitions`` is given.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tie = "__tie"
    ordered = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(*([partitions] if partitions else []), *keys, F.col(tie))
        .sortWithinPartitions(*keys, F.col(tie))
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id()
                    .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop(tie)
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("__part").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["__part"]):
        offsets[row["__part"]] = running
        running += row["count"]
    if offsets:
        offset_map = F.create_map(*[v for p, o in offsets.items() for v in (F.lit(p), F.lit(o))])
        first_rank = F.element_at(offset_map, F.col("__part"))
    else:
        first_rank = F.lit(0)
    return (ordered
            .withColumn(rank_col, (first_rank + F.col("__pos") + F.lit(1)).cast("bigint"))
            .drop("__part", "__pos"))


def _part_of_range(x: Column, lo: Column, hi: Column) -> Column:
    """Which part of [lo, hi] holds x; the two ends are parts of their own, so every round narrows the range."""
    width = F.try_subtract(hi, lo)  # null where whole numbers lie too far apart for their type
    real = lambda c: c.cast("double")
    share = F.when(width.isNull(), (real(x) - real(lo)) / (real(hi) - real(lo))).otherwise(
        real(F.try_subtract(x, lo)) / real(width))
    inner = F.least(F.greatest(F.floor(F.nanvl(share, F.lit(0.5)) * FANOUT), F.lit(0)), F.lit(FANOUT - 1))
    return F.when(x == lo, 0).when(x == hi, FANOUT + 1).otherwise(inner + 1).cast("int")


def values_at_ranks(df: DataFrame, groups: list[str], value: str, ranks: Callable[[Column], Column]) -> DataFrame:
    """Per group, the non-null ``value``s at chosen 1-based ranks of their ascending order.

    ``value`` is numeric.  ``ranks`` turns the column with a group's number of
    values into an array of wanted ranks; those outside 1..n are left out.
    Returns the group columns, ``n``, ``pos`` (place in that array), ``rank``,
    ``value``, and, for callers that order equal values further, ``among`` (rows
    that hold this value) and ``left`` (rank among them).  Null is a group.

    Each round counts the rows in ``FANOUT`` parts of every range that still
    holds a wanted rank and moves on to the part with that rank, narrowed to its
    smallest and largest value.  A search ends when these are equal, so a value
    that fills a third of the table ends it early.  The open ranges are a
    table, written each round; Spark picks their join by measured size.
    """
    spark = df.sparkSession
    keys = [f"g{i}" for i in range(len(groups))]
    rows = (df.select(*[q(g).alias(k) for g, k in zip(groups, keys)], q(value).alias("x"))
            .filter(F.col("x").isNotNull()))
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    wanted = (counted.select("*", F.posexplode(ranks(F.col("n"))).alias("pos", "rank"))
              .filter(F.col("rank").between(F.lit(1), F.col("n")))
              .select(*keys, "n", "pos", F.col("rank").cast("bigint").alias("rank"), "lo", "hi",
                      F.col("rank").cast("bigint").alias("left"), F.col("n").alias("among")))
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("x"), F.lit(SLICES)).cast("int"))
    found = None
    while True:
        path = scratch_path(spark, "ranks")
        wanted.write.parquet(path)
        wanted = spark.read.schema(wanted.schema).parquet(path)
        ended = wanted.filter(F.col("lo") == F.col("hi"))
        found = ended if found is None else found.union(ended)
        still = wanted.filter(F.col("lo") != F.col("hi"))
        if still.isEmpty():
            break
        ranges = still.select(*[F.col(k).alias(f"r{k}") for k in keys], "lo", "hi").distinct()
        spread = ranges.withColumn("rslice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
        inside = (F.col("slice") == F.col("rslice")) & F.col("x").between(F.col("lo"), F.col("hi"))
        for k in keys:
            inside = inside & F.col(k).eqNullSafe(F.col(f"r{k}"))
        whole = [f"r{k}" for k in keys] + ["lo", "hi"]
        parts = (sliced.join(spread, inside)
                 .groupBy(*whole, _part_of_range(F.col("x"), F.col("lo"), F.col("hi")).alias("part"))
                 .agg(F.count(F.lit(1)).alias("size"), F.min("x").alias("first"), F.max("x").alias("last")))
        # At most FANOUT + 2 rows for each range.
        parts = parts.withColumn("upto", F.sum("size").over(Window.partitionBy(*whole).orderBy("part")))
        parts = parts.withColumnsRenamed({"lo": "rlo", "hi": "rhi"})
        same = (F.col("lo") == F.col("rlo")) & (F.col("hi") == F.col("rhi"))
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"r{k}"))
        before = F.col("upto") - F.col("size")
        wanted = still.join(parts, same & (F.col("left") > before) & (F.col("left") <= F.col("upto"))).select(
            *keys, "n", "pos", "rank", F.col("first").alias("lo"), F.col("last").alias("hi"),
            (F.col("left") - before).alias("left"), F.col("size").alias("among"))
    return found.select(*[F.col(k).alias(g) for g, k in zip(groups, keys)], "n", "pos", "rank",
                        F.col("lo").alias("value"), "among", "left")


def running_totals(df: DataFrame, groups: list[str], value: str, sums: list[str]) -> DataFrame:
    """Per group and distinct ``value``, the sums of the columns ``sums`` over all rows up to that value.

    Returns the group columns, ``value``, and each sum under its own name.
    Rows with equal values are added up before anything is sorted.  The values
    are then cut into ranges, each task runs through its own range, and the
    totals of the ranges before it are added: no group needs a single task.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "totals")
    (df.groupBy(*[q(c) for c in [*groups, value]]).agg(*[F.sum(q(c)).alias(c) for c in sums])
     .repartitionByRange(*[q(c) for c in [*groups, value]]).withColumn("__part", F.spark_partition_id())
     .write.parquet(path))
    cut = spark.read.parquet(path)
    inside = Window.partitionBy(*[q(c) for c in groups], "__part").orderBy(q(value))
    before = Window.partitionBy(*[q(c) for c in groups]).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group, however many rows they hold.
    ranges = (cut.groupBy(*[q(c) for c in groups], "__part").agg(*[F.sum(q(c)).alias(c) for c in sums])
              .select(*[q(c).alias(f"__g{i}") for i, c in enumerate(groups)], F.col("__part").alias("__range"),
                      *[F.coalesce(F.sum(q(c)).over(before), F.lit(0)).alias(f"__s{i}") for i, c in enumerate(sums)]))
    same = F.col("__part") == F.col("__range")
    for i, c in enumerate(groups):
        same = same & q(c).eqNullSafe(F.col(f"__g{i}"))
    return (cut.select(*[q(c) for c in [*groups, value]], "__part", *[F.sum(q(c)).over(inside).alias(c) for c in sums])
            .join(ranges, same)
            .select(*[q(c) for c in [*groups, value]], *[(q(c) + F.col(f"__s{i}")).alias(c) for i, c in enumerate(sums)]))
