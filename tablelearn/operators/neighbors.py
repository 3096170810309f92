"""Exact (and approximate) k-nearest-neighbour search without comparing all pairs.

1. **Cells.**  Pivots are picked among the training rows by key hash and moved
   once to the mean of their members (one Lloyd step); every training row
   belongs to its nearest pivot.  There are as many cells as the square root of
   the number of training rows, so their table and the rows of a cell both stay
   far smaller than the data.
2. **First round.**  Every query searches its nearest cells, enough to hold k
   training rows.  The k-th distance found is an upper bound of the true one.
3. **Second round.**  A training row of another cell can only be that near if
   neither ``d(q, pivot) - radius`` (triangle inequality) nor the distance to the
   plane between that pivot and the query's nearest one is larger, so only such
   cells are searched; the result is exact.
4. **Tiles.**  Neighbouring cells share a block, and a query is sent once to
   every block that holds some of its cells, with one bit per cell.  There are a
   few dozen blocks however many cells there are, so the rows moved grow with
   the data, not with queries times cells.  Blocks and their queries are cut
   into tiles of at most ``block_rows`` rows each; a NumPy kernel compares the
   rows of a tile cell by cell, nearest first, skips cells that can no longer
   hold a neighbour, and returns only rows that are nearer than those known.

The approximate mode's second round covers a fixed share of all cells
(``probe_share``, at least ``probes`` of them); a share, rather than a count,
keeps recall steady as the number of cells grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import written

_SLACK = 1e-9
#: Numbers that a task holds in one table of distances.
_TABLE = 2_000_000
#: Blocks that training rows are cut into at least, and rows from which a cut pays.
_BLOCKS, _LEAST_ROWS = 16, 4096
#: Neighbours that a tile returns at most.
_FOUND = 2_000_000


def _slices(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """The same rows in pieces whose distances to ``width`` others fit one table."""
    step = max(1, _TABLE // width)
    for pdf in batches:
        for s in range(0, len(pdf), step):
            yield pdf.iloc[s:s + step]


def _exact_distances(q: np.ndarray, pivots: np.ndarray, budget: int = 4_000_000) -> np.ndarray:
    """Euclidean distances of every row of ``q`` to every pivot, by differences (no
    cancellation), a slice of rows at a time so memory stays near ``budget`` doubles."""
    out = np.empty((len(q), len(pivots)))
    step = max(1, budget // max(1, pivots.size))
    for s in range(0, len(q), step):
        out[s:s + step] = np.sqrt(((q[s:s + step, None, :] - pivots[None, :, :]) ** 2).sum(axis=2))
    return out


def _nearest_pivot(pivots: np.ndarray, col: str):
    """mapInPandas body: each row's nearest pivot (__cell) and its distance to it (__r)."""

    def run(batches):
        for pdf in _slices(batches, len(pivots)):
            pts = np.stack(pdf[col].to_numpy())
            d2 = (pts * pts).sum(1)[:, None] - 2.0 * pts @ pivots.T + (pivots * pivots).sum(1)[None, :]
            best = d2.argmin(axis=1)
            exact = ((pts - pivots[best]) ** 2).sum(1)
            yield pdf.assign(__cell=best.astype("int32"), __r=np.sqrt(exact))
    return run


def _assign_cells(df: DataFrame, col: str, pivots: np.ndarray) -> DataFrame:
    schema = df.schema.simpleString()[len("struct<"):-1] + ",__cell:int,__r:double"
    return df.mapInPandas(_nearest_pivot(pivots, col), schema)


def _pivots(train: DataFrame, key: str, x: str, cells: int, seed: int) -> np.ndarray:
    """``cells`` pivots: the rows with the smallest key hash, each moved once to the mean of its cell.

    Choosing by hash is one top-k pass with no shuffle of the rows; the single
    Lloyd step spreads the pivots like the data without running k-means.
    """
    from tablelearn.functions.keys import hash_unit

    picked = (train.select(hash_unit(F.col(key), seed).alias("__u"), F.col(key), F.col(x))
              .orderBy("__u", key).limit(cells).collect())
    pivots = np.array([r[x] for r in picked], dtype=float)
    dim = pivots.shape[1]
    assigned = _assign_cells(train.select(x), x, pivots)
    means = assigned.groupBy("__cell").agg(
        *[F.avg(F.element_at(F.col(x), i + 1)).alias(f"m{i}") for i in range(dim)]).collect()
    for r in means:
        pivots[r["__cell"]] = [r[f"m{i}"] for i in range(dim)]
    return pivots


def first_cells(pivots: np.ndarray, counts: np.ndarray, k: int, probes: int):
    """mapInPandas body: each query's nearest ``probes`` cells, and more if they hold fewer than k rows."""

    def run(batches):
        for pdf in _slices(batches, len(pivots)):
            searched = _first(_exact_distances(np.stack(pdf["__qx"].to_numpy()), pivots), counts, k, probes)
            yield pdf.assign(__cells=[np.flatnonzero(row) for row in searched])
    return run


def _first(d: np.ndarray, counts: np.ndarray, k: int, probes: int) -> np.ndarray:
    order = np.argsort(d, axis=1, kind="stable")
    take = np.maximum(probes, (np.cumsum(counts[order], axis=1) < k).sum(axis=1) + 1)
    mask = np.zeros(d.shape, dtype=bool)
    np.put_along_axis(mask, order, np.arange(d.shape[1])[None, :] < take[:, None], axis=1)
    return mask


def _least_distances(d: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Lower bounds of a query's distance to the rows of every cell, from its distances ``d`` to the pivots.

    A row lies within its cell's radius, and it is no nearer to the query's
    nearest pivot than to its own.  So it is on the far side of the plane midway
    between the two, which tells more than the radius in many dimensions.
    Small allowances cover the rounding of squared distances.
    """
    home, of = np.unique(d.argmin(axis=1), return_inverse=True)
    apart = _exact_distances(pivots[home], pivots)[of]
    rounding = 1e-12 * (np.sqrt((pivots * pivots).sum(axis=1)) + radii).max() ** 2
    beyond = d * d * (1 - 1e-12) - d.min(axis=1)[:, None] ** 2 - rounding
    plane = np.divide(beyond, 2 * apart, out=np.zeros_like(d), where=apart > 0)
    return np.maximum(d - radii, plane)


def remaining_cells(pivots: np.ndarray, counts: np.ndarray, radii: np.ndarray, k: int, probes: int, most: int | None = None):
    """mapInPandas body: the other cells that can hold a row within ``__reach`` of the query, among its nearest ``most``."""

    def run(batches):
        for pdf in _slices(batches, len(pivots)):
            d = _exact_distances(np.stack(pdf["__qx"].to_numpy()), pivots)
            reach = pdf["__reach"].to_numpy()[:, None]
            near = (_least_distances(d, pivots, radii) <= reach + _SLACK * np.maximum(1.0, reach)) & (counts > 0)
            near &= ~_first(d, counts, k, probes)
            if most is not None:
                near &= _first(d, counts, k, most)
            yield pdf.assign(__cells=[np.flatnonzero(row) for row in near])
    return run


def _blocks(pivots: np.ndarray, counts: np.ndarray, rows: int) -> list[np.ndarray]:
    """Cells of every block: halves of halves along the longest side, until each holds at most ``rows`` rows or one cell."""
    todo, done = [np.arange(len(pivots))], []
    while todo:
        cells = todo.pop()
        if len(cells) == 1 or counts[cells].sum() <= rows:
            done.append(cells)
            continue
        cells = cells[pivots[cells, np.ptp(pivots[cells], axis=0).argmax()].argsort(kind="stable")]
        held = np.cumsum(counts[cells])
        half = min(max(int(np.searchsorted(held, held[-1] / 2)), 1), len(cells) - 1)
        todo += [cells[:half], cells[half:]]
    return done


def _by_block(choose, blocks: list[np.ndarray]):
    """mapInPandas body: one row per query and block that holds some of its cells, which are set in ``__bits``."""

    def run(batches):
        for pdf in choose(batches):
            wanted = np.zeros((len(pdf), sum(map(len, blocks))), bool)
            for row, cells in zip(wanted, pdf["__cells"]):
                row[cells] = True
            for b, cells in enumerate(blocks):
                some = wanted[:, cells].any(axis=1)
                if some.any():
                    yield pdf.loc[some, ["__qkey", "__qx", "__reach"]].assign(
                        __block=np.int32(b), __bits=[x.tobytes() for x in np.packbits(wanted[some][:, cells], axis=1)])
    return run


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _nearer(q: np.ndarray, t: np.ndarray, within: np.ndarray, k: int, origin: np.ndarray,
            room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, row, distance) among which are each query's k nearest rows ``within`` its distance, ties included.

    One matrix product in single precision gives |t|² - 2 q·t of every pair, which
    is far faster than differencing them.  Points are taken relative to ``origin``,
    a point near the rows, and scaled to at most 1, so the rounding error is small
    and bounded; rows a margin above the limit are candidates too.  The candidates'
    distances are then computed exactly from differences.  The products are put
    into ``room``, as fresh memory for every call takes longer than the products.
    """
    a, b = q - origin, t - origin
    scale = max(np.abs(a).max(), np.abs(b).max()) or 1.0
    a, b = a / scale, b / scale
    an, bn = (a * a).sum(axis=1), (b * b).sum(axis=1)
    margin = (q.shape[1] + 8) * 2.0 ** -22 * (np.sqrt(an) + np.sqrt(bn.max())) ** 2
    approx = np.matmul(np.column_stack([-2 * a, np.ones(len(a))]).astype(np.float32), np.vstack([b.T, bn]).astype(np.float32),
                       out=room[:len(a) * len(b)].reshape(len(a), len(b)))
    limit = ((within / scale) ** 2 * (1 + 1e-12) - an + margin).astype(np.float32)
    if len(t) > k:
        # Without a useful distance yet, the k-th smallest product is the limit.
        many = np.flatnonzero(np.count_nonzero(approx[:, ::8] <= limit[:, None], axis=1) * 8 > k)
        limit[many] = np.minimum(limit[many], np.partition(approx[many], k - 1, axis=1)[:, k - 1] + 2 * margin[many])
    qi, ti = np.divmod(np.flatnonzero(approx <= limit[:, None]), len(t))
    d = np.sqrt(((q[qi] - t[ti]) ** 2).sum(axis=1))
    keep = d <= within[qi]
    return qi[keep], ti[keep], d[keep]


def _tile_kernel(k: int, pivots: np.ndarray, radii: np.ndarray, blocks: list[np.ndarray]):
    """cogroup body: each query's k nearest rows within ``__reach`` in its cells of one tile, by (distance, key)."""
    dim = pivots.shape[1]

    def search(q, reach, wanted, cells, rows_of, t, tkeys):
        """Distance and row of the k nearest, infinite and -1 where there are fewer."""
        room = np.empty(len(q) * _LEAST_ROWS, np.float32)
        best, row = np.full((len(q), k), np.inf), np.full((len(q), k), -1)
        to_pivot = _exact_distances(q, pivots[cells])
        least = _least_distances(to_pivot, pivots[cells], radii[cells])
        for c in to_pivot.mean(axis=0).argsort():
            rows = rows_of[c]
            for s in range(rows.start, rows.stop, _LEAST_ROWS):
                part = slice(s, min(s + _LEAST_ROWS, rows.stop))
                within = np.minimum(reach, best[:, -1])
                asks = np.flatnonzero(wanted[:, c] & (least[:, c] <= within + _SLACK * np.maximum(1.0, within)))
                if not len(asks):
                    continue
                qi, ti, d = _nearer(q[asks], t[part], within[asks], k, pivots[cells[c]], room)
                if not len(qi):
                    continue
                changed, qi = np.unique(asks[qi], return_inverse=True)
                # Known and new rows together; every query has at least the k known ones.
                of = np.concatenate([np.repeat(np.arange(len(changed)), k), qi])
                all_d, all_t = np.concatenate([best[changed].ravel(), d]), np.concatenate([row[changed].ravel(), ti + part.start])
                order = np.lexsort((tkeys[all_t], all_d, of))
                first = order[np.searchsorted(of[order], np.arange(len(changed)))[:, None] + np.arange(k)]
                best[changed], row[changed] = all_d[first], all_t[first]
        return best, row

    def run(train: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(train) and len(queries):
            cells = blocks[queries["__block"][0].as_py()]
            train = train.sort_by("__cell")
            t, tkeys, labels = _matrix(train["__tx"], dim), train["__tkey"].to_numpy(), train["__tlabel"].to_numpy()
            held = train["__cell"].to_numpy()
            rows_of = [slice(*np.searchsorted(held, [c, c + 1])) for c in cells]
            q, qkeys, reach = _matrix(queries["__qx"], dim), queries["__qkey"].to_numpy(), queries["__reach"].to_numpy()
            bits = np.frombuffer(b"".join(queries["__bits"].to_pylist()), np.uint8).reshape(len(q), -1)
            # Queries near the same pivot are searched together, as they need the same cells.
            home = np.concatenate([_exact_distances(q[s:s + _LEAST_ROWS], pivots[cells]).argmin(axis=1) for s in range(0, len(q), _LEAST_ROWS)])
            order = home.argsort(kind="stable")
            for s in range(0, len(q), 512):
                part = order[s:s + 512]
                wanted = np.unpackbits(bits[part], axis=1, count=len(cells)).astype(bool)
                best, row = search(q[part], reach[part], wanted, cells, rows_of, t, tkeys)
                qi, rank = np.nonzero(row >= 0)
                at = row[qi, rank]
                found.append(pa.table({"__qkey": qkeys[part[qi]], "__tkey": tkeys[at], "__d": best[qi, rank], "__tlabel": labels[at]}))
        return pa.concat_tables(found) if found else pa.table({
            "__qkey": pa.array([], pa.int64()), "__tkey": pa.array([], pa.int64()), "__d": pa.array([], pa.float64()), "__tlabel": pa.array([], pa.int64())})
    return run


def _tile_parts(trained: int, asked: int, rows: int, k: int) -> tuple[int, int]:
    """Parts that a block's training rows and queries are cut into, so that a tile's input and its k rows per query stay small."""
    return -(-trained // rows), -(-asked // max(1, min(rows, _FOUND // k)))


def _search(assigned: DataFrame, routed: DataFrame, blocks: list[np.ndarray], counts: np.ndarray, rows: int, kernel, k: int) -> DataFrame:
    """The k nearest training rows (__qkey, __tkey, __d, __tlabel) of every query within its cells."""
    spark = assigned.sparkSession
    routed = written(routed, "routed")
    asked = {r["__block"]: r["count"] for r in routed.groupBy("__block").count().collect()}
    parts = [(b, *_tile_parts(int(counts[blocks[b]].sum()), n, rows, k)) for b, n in asked.items()]
    tiles = F.broadcast(spark.createDataFrame(parts, "__block int, __tparts int, __qparts int"))
    of_cell = F.broadcast(spark.createDataFrame(
        [(int(c), b) for b, cells in enumerate(blocks) for c in cells], "__cell int, __block int"))
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    part = lambda key, parts: F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    t_tiles = assigned.join(of_cell, "__cell").join(tiles, "__block").withColumn(
        "__tsub", part("__tkey", "__tparts")).withColumn("__qsub", each("__qparts"))
    q_tiles = routed.join(tiles, "__block").withColumn("__qsub", part("__qkey", "__qparts")).withColumn("__tsub", each("__tparts"))
    group = ["__block", "__tsub", "__qsub"]
    found = (t_tiles.select(*group, "__cell", "__tkey", "__tlabel", "__tx").groupBy(*group)
             .cogroup(q_tiles.select(*group, "__qkey", "__qx", "__reach", "__bits").groupBy(*group))
             .applyInArrow(kernel, "__qkey bigint, __tkey bigint, __d double, __tlabel bigint"))
    return _first_k(found, k)


def _first_k(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("__qkey").orderBy("__d", "__tkey")
    return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def nearest_neighbours(train: DataFrame, queries: DataFrame, *, key: str, label: str, x: str,
                       k: int, exact: bool = True, cells: int | None = None, probes: int = 3,
                       probe_share: float = 0.25, block_rows: int = 1 << 18, seed: int = 1) -> DataFrame:
    """The k nearest training rows of every query row, by Euclidean distance on ``x``.

    ``train`` has (key, label, x); ``queries`` has (key, x).  Returns
    (query_key, train_key, distance, train_label, rank) with rank 1..k ordered
    by (distance, train key).  Keys must be bigint, labels integers.  Without
    training rows there are no neighbours.
    """
    tr = train.select(F.col(key).cast("bigint").alias("__tkey"), F.col(label).cast("bigint").alias("__tlabel"),
                      F.col(x).alias("__tx"))
    n_train = tr.count()
    if not n_train:
        return train.sparkSession.createDataFrame(
            [], "query_key bigint, train_key bigint, distance double, train_label bigint, rank int")
    pivots = _pivots(tr, "__tkey", "__tx", min(cells or math.isqrt(n_train - 1) + 1, n_train), seed)
    assigned = written(_assign_cells(tr, "__tx", pivots), "cells")
    counts, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for r in assigned.groupBy("__cell").agg(F.count(F.lit(1)).alias("n"), F.max("__r").alias("radius")).collect():
        counts[r["__cell"]], radii[r["__cell"]] = r["n"], r["radius"]

    rows = min(block_rows, max(_LEAST_ROWS, -(-n_train // _BLOCKS)))
    blocks = _blocks(pivots, counts, rows)
    kernel = _tile_kernel(k, pivots, radii, blocks)

    def search(asked: DataFrame, choose) -> DataFrame:
        routed = asked.mapInPandas(_by_block(choose, blocks), "__qkey bigint, __qx array<double>, __reach double, __block int, __bits binary")
        return _search(assigned, routed, blocks, counts, rows, kernel, k)

    qs = queries.select(F.col(key).cast("bigint").alias("__qkey"), F.col(x).alias("__qx"))
    top = written(search(qs.withColumn("__reach", F.lit(float("inf"))), first_cells(pivots, counts, k, probes)), "near")
    # A query that has found fewer than k rows has already met all of them.
    reach = top.filter(F.col("rank") == k).select("__qkey", F.col("__d").alias("__reach"))
    most = None if exact else max(probes, math.ceil(probe_share * len(pivots)))
    rest = search(qs.join(reach, "__qkey").select("__qkey", "__qx", "__reach"), remaining_cells(pivots, counts, radii, k, probes, most))
    top = _first_k(top.drop("rank").union(rest.drop("rank")), k)
    return top.select(F.col("__qkey").alias("query_key"), F.col("__tkey").alias("train_key"),
                      F.col("__d").alias("distance"), F.col("__tlabel").alias("train_label"),
                      F.col("rank").cast("int").alias("rank"))


def majority_votes(neighbours: DataFrame, ks: list[int]) -> DataFrame:
    """Prediction per (query, k): the most frequent label among the k nearest, ties to the smaller.

    Neighbours of one query (at most max(ks) rows) are gathered into one
    ordered array; each k is then a slice of it.  Returns
    (query_key, k, prediction, votes).
    """
    per_query = neighbours.groupBy("query_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "train_label"))).alias("__nb"))
    labels = F.transform("__nb", lambda s: s["train_label"])
    out = per_query.select("query_key", labels.alias("__labels"),
                           F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    window = F.slice("__labels", 1, F.col("k"))
    tallies = F.transform(F.array_distinct(window), lambda c: F.struct(
        F.size(F.filter(window, lambda v: v == c)).alias("votes"), (-c).alias("neg")))
    best = F.array_max(tallies)
    return out.select("query_key", F.col("k").cast("int").alias("k"),
                      (-best["neg"]).cast("int").alias("prediction"),
                      best["votes"].cast("int").alias("votes"))
