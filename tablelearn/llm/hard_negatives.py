"""Hard negatives: for an anchor and each of its positives, the other-label vectors that score just as high.

The positives' upper limits cut the score axis into disjoint slots.  Every task
keeps the best few candidates of each slot, and a positive's answer is the best
of its own slot and all lower ones, cut at its lower limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.common import finite_vector, written
from tablelearn.llm.whole_numbers import products, whole_vectors

#: Anchors and rows that meet in one group; larger values move less data and need more memory.
ANCHORS, ROWS = 8192, 131_072
#: Scores computed at a time.
SCORES = 1 << 21

_FOUND = "anchor_id long, slot int, other_id long, score long"


def _best(anchor: np.ndarray, slot: np.ndarray, other: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores of each anchor and slot, ties by smaller id."""
    order = np.lexsort((other, -score, slot, anchor))
    a, s = anchor[order], slot[order]
    starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (s[1:] != s[:-1])]) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < top]


def _column(found: pa.Table, name: str) -> np.ndarray:
    return found.column(name).to_numpy()


def _tiles(anchors: DataFrame, rows: DataFrame, compare) -> DataFrame:
    """Every anchor meets every row of its width in one of many groups of bounded size."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    across = -(-anchors.count() // ANCHORS) or 1
    down = max(4 * cores, -(-rows.count() // ROWS))
    left = anchors.withColumns({
        "i": F.pmod(F.xxhash64("vec_id"), F.lit(across)), "j": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})
    # Both sides stem from one table; cogroup drops columns that they share unless one side renames them.
    right = rows.select(*(F.col(x).alias(x) for x in rows.columns)).withColumns({
        "i": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))),
        "j": F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int")})
    keys = ["width", "i", "j"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, _FOUND)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, factor: int = 256) -> DataFrame:
    """The hardest negatives for every anchor and each of its nearest positives.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` and ``label``; other
    columns are ignored.  ``anchors`` is a condition on them.  Numbers become
    floor(factor * x) and a score is the integer inner product with the anchor;
    higher scores come first, ties by smaller vec_id.  An anchor's positives are
    its first ``positives`` other vectors of the same label.  For each of them
    the first ``negatives`` vectors of other labels are returned whose score
    lies between ``low`` and ``high`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.  Where fewer exist, all are returned.

    Rows take no part if vec_id, label or vector is null or the vector holds null
    or non-finite numbers; vectors of different lengths do not meet.  Of rows
    with the same vec_id only the smallest (label, vector) counts.  An empty
    table gives no rows.  Numbers so large that scores leave 64 bits raise
    ValueError.

    All rows are compared with all anchors, so the work grows with their product.
    """
    whole = vectors.select("vec_id", "label", "embedding", anchors.alias("is_anchor")).filter(
        finite_vector("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = written(whole.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
                   .select(F.col("vec_id").cast("long").alias("vec_id"), "row.*")
                   .withColumn("width", F.size("embedding")), "vectors")
    chosen = rows.filter("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def numbers(found: pa.Table) -> np.ndarray:
        return whole_vectors(found.column("embedding"), found.column("width")[0].as_py(), factor)

    def slices(one: np.ndarray, two: np.ndarray):
        """Starts of slices of ``one`` with their scores against all of ``two``."""
        step = max(SCORES // max(len(two), 1), 1)
        for start in range(0, len(one), step):
            yield start, products(one[start:start + step], two)

    def packed(found: list[tuple[np.ndarray, ...]], top: int) -> pa.Table:
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)] or [np.zeros(0, np.int64)] * 4
        keep = _best(*columns, top)
        return pa.table([pa.array(x[keep], kind) for x, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["anchor_id", "slot", "other_id", "score"])

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            one, two = numbers(left), numbers(right)
            names, others = _column(left, "vec_id"), _column(right, "vec_id")
            kinds, other_kinds = (x.column("label").combine_chunks().dictionary_encode() for x in (left, right))
            place = {x: i for i, x in enumerate(other_kinds.dictionary.to_pylist())}
            for code, kind in enumerate(kinds.dictionary.to_pylist()):
                mine = np.flatnonzero(kinds.indices.to_numpy() == code)
                theirs = np.flatnonzero(other_kinds.indices.to_numpy() == place.get(kind, -1))
                if not len(theirs):
                    continue
                for start, scores in slices(one[mine], two[theirs]):
                    # One more than wanted, as the anchor itself may be among them.
                    last = max(len(theirs) - positives - 1, 0)
                    i, j = np.nonzero(scores >= np.partition(scores, last, axis=1)[:, last, None])
                    score, i, j = scores[i, j], mine[start + i], theirs[j]
                    apart = names[i] != others[j]
                    i, j = i[apart], j[apart]
                    found.append((names[i], np.zeros(len(i), np.int64), others[j], score[apart]))
        return packed(found, positives)

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            one, two = numbers(left), numbers(right)
            names, others = _column(left, "vec_id"), _column(right, "vec_id")
            both = pa.chunked_array([*left.column("label").chunks, *right.column("label").chunks])
            codes = both.combine_chunks().dictionary_encode().indices.to_numpy()
            kinds, other_kinds = codes[:len(left)], codes[len(left):]
            # Missing positives get limits that no score meets.
            upper, lower = np.full((2, len(left), positives), np.iinfo(np.int64).min)
            lower[:] = np.iinfo(np.int64).max
            for i, limits in enumerate(left.column("limits").to_pylist()):
                upper[i, :len(limits)] = [high * x // 100 for x in limits]
                lower[i, :len(limits)] = [-(-low * x // 100) for x in limits]
            for start, scores in slices(one, two):
                these = slice(start, start + len(scores))
                i, j = np.nonzero((scores <= upper[these].max(axis=1)[:, None]) & (scores >= lower[these].min(axis=1)[:, None])
                                  & (kinds[these, None] != other_kinds))
                score, i = scores[i, j], start + i
                slot = (score[:, None] <= upper[i]).sum(axis=1) - 1
                # Limits fall from one positive to the next, so the slot's own lower limit is the widest that counts.
                inside = score >= lower[i, slot]
                i, j = i[inside], j[inside]
                found.append((names[i], slot[inside], others[j], score[inside]))
        return packed(found, negatives)

    def first(found: DataFrame, top: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    near = written(first(_tiles(chosen, rows, same_label), positives, "anchor_id").select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))
    slots = first(_tiles(chosen.join(limits, "vec_id"), rows, other_labels), negatives, "anchor_id", "slot").drop("rank")
    reached = slots.join(near, "anchor_id").filter(
        (F.col("slot") >= F.col("place")) & (100 * F.col("score") >= low * F.col("positive_score")))
    return first(reached, negatives, "anchor_id", "place").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
