"""k-means clustering on MLlib, with stable cluster numbers and exact reports.

MLlib fits the centres (k-means|| starts, Lloyd iterations; every iteration
broadcasts k centres and sums per-cluster partial vectors).  Afterwards the
assignment is recomputed as a column expression over the k literal centres,
and Lloyd steps continue in DataFrame form until no centre moves, so that each
reported centre is the mean of exactly the rows nearest to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keys import hash_unit


def squared_distance(arr: str, centre) -> Column:
    terms = [F.pow(F.element_at(F.col(arr), i + 1) - F.lit(float(c)), 2) for i, c in enumerate(centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(arr: str, centres: np.ndarray) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the smaller cluster number."""
    cands = [F.struct(squared_distance(arr, c).alias("d2"), F.lit(j).alias("cluster"))
             for j, c in enumerate(centres)]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign(points: DataFrame, arr: str, centres: np.ndarray) -> DataFrame:
    """Add cluster (int) and d2 (squared distance to its centre)."""
    best = nearest_centre(arr, centres)
    return points.withColumn("__best", best).withColumn("cluster", F.col("__best.cluster")) \
                 .withColumn("d2", F.col("__best.d2")).drop("__best")


def _cluster_sums(points: DataFrame, arr: str, centres: np.ndarray) -> dict:
    dim = centres.shape[1]
    assigned = assign(points, arr, centres)
    rows = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("d2").alias("cost"),
        *[F.sum(F.element_at(F.col(arr), i + 1)).alias(f"s{i}") for i in range(dim)]).collect()
    return {r["cluster"]: (r["rows"], r["cost"], np.array([r[f"s{i}"] for i in range(dim)]))
            for r in rows}


def lloyd_polish(points: DataFrame, arr: str, centres: np.ndarray, max_steps: int = 100,
                 tol: float = 1e-12) -> tuple[np.ndarray, dict]:
    """Lloyd steps until no centre moves; returns centres and per-cluster (rows, cost)."""
    centres = np.array(centres, dtype=float)
    for _ in range(max_steps):
        sums = _cluster_sums(points, arr, centres)
        new = centres.copy()
        for j, (n, _, s) in sums.items():
            new[j] = s / n
        moved = float(np.max(np.abs(new - centres))) if len(centres) else 0.0
        centres = new
        if moved <= tol * max(1.0, float(np.max(np.abs(centres)))):
            break
    final = _cluster_sums(points, arr, centres)
    stats = {j: (n, cost) for j, (n, cost, _) in final.items()}
    return centres, stats


def fit_kmeans(points: DataFrame, arr: str, k: int, seed: int = 1, restarts: int = 1,
               max_iter: int = 100) -> tuple[np.ndarray, dict]:
    """Fit k centres to the array column ``arr``; keep the cheapest seeded restart.

    ``points`` should be persisted by the caller when it is reused.
    Returns (centres, {index: (rows, cost)}) before renumbering.
    """
    vec = points.select(array_to_vector(F.col(arr)).alias("__v"))
    best = None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, featuresCol="__v", maxIter=max_iter, tol=1e-9,
                       initMode="k-means||").fit(vec)
        centres = np.array([c for c in model.clusterCenters()], dtype=float)
        cost = float(model.summary.trainingCost)
        if best is None or cost < best[1]:
            best = (centres, cost)
    return lloyd_polish(points, arr, best[0])


def renumber(centres: np.ndarray, stats: dict, by_size: bool = False) -> tuple[np.ndarray, dict]:
    """Stable numbering: by ascending centre (coordinate by coordinate), or by size then centre."""
    idx = list(range(len(centres)))
    if by_size:
        idx.sort(key=lambda j: (stats.get(j, (0, 0.0))[0], tuple(centres[j])))
    else:
        idx.sort(key=lambda j: tuple(centres[j]))
    new_centres = centres[idx]
    new_stats = {new: stats.get(old, (0, 0.0)) for new, old in enumerate(idx)}
    return new_centres, new_stats


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (ties to the smaller index) and the squared distance to it."""
    d2 = np.zeros((len(x), len(centres)))
    for i in range(x.shape[1]):
        d2 += (x[:, i, None] - centres[:, i]) ** 2
    near = d2.argmin(1)
    return near, d2[np.arange(len(x)), near]


def _partial_sums(centres: dict, arr: str):
    """mapInPandas body: one row per task, k and cluster, with the row count, squared-distance
    sum and coordinate sums of the task's rows nearest to that centre."""
    def run(batches):
        sums = {k: np.zeros((len(c), c.shape[1] + 2)) for k, c in centres.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[arr].to_numpy())
            for k, total in sums.items():
                near, d2 = _nearest(x, centres[k])
                for i, weights in enumerate([None, d2, *x.T]):
                    total[:, i] += np.bincount(near, weights=weights, minlength=len(total))
        for k, total in sums.items():
            seen = np.flatnonzero(total[:, 0])
            yield pd.DataFrame({"k": k, "cluster": seen, "rows": total[seen, 0], "cost": total[seen, 1],
                                **{f"s{i}": total[seen, i + 2] for i in range(total.shape[1] - 2)}})
    return run


def _cluster_totals(points: DataFrame, arr: str, centres: dict) -> dict[int, np.ndarray]:
    """Per k, an array with (rows, cost, coordinate sums) of each cluster; one pass for all k."""
    names = ["rows", "cost", *[f"s{i}" for i in range(next(iter(centres.values())).shape[1])]]
    merged = (points.select(arr).mapInPandas(
        _partial_sums(centres, arr), "k int, cluster int, " + ", ".join(f"{x} double" for x in names))
        .groupBy("k", "cluster").agg(*[F.sum(x).alias(x) for x in names]))
    totals = {k: np.zeros((len(c), len(names))) for k, c in centres.items()}
    for r in merged.collect():
        totals[r["k"]][r["cluster"]] = [r[x] for x in names]
    return totals


def start_candidates(points: DataFrame, key: str, arr: str, seed: int = 1, rounds: int = 4,
                     per_round: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Places for starting centres, drawn over all rows as in k-means||, and the rows nearest to each.

    Every round draws ``per_round`` rows, each with a chance in proportion to
    its squared distance from the places drawn before.  The draw depends on the
    rows' keys alone: with u uniform by key, the rows with the smallest
    -ln(u) / distance are taken, so a task passes on no more than it may win.
    """
    first = points.agg(F.min_by(arr, F.struct(hash_unit(F.col(key), seed), F.col(key)))).first()[0]
    if first is None:
        return np.zeros((0, 1)), np.zeros(0)
    places = np.array([first], dtype=float)
    for turn in range(1, rounds + 1):
        def draw(batches, places=places):
            best = pd.DataFrame({"wait": [], "x": []})
            for pdf in batches:
                if pdf.empty:
                    continue
                d2 = _nearest(np.stack(pdf["x"].to_numpy()), places)[1]
                far = d2 > 0
                new = pd.DataFrame({"wait": -np.log(pdf["u"].to_numpy()[far] + 2.0 ** -33) / d2[far], "x": pdf["x"][far]})
                best = new.nsmallest(per_round, "wait") if best.empty else pd.concat([best, new]).nsmallest(per_round, "wait")
            yield best

        drawn = (points.select(hash_unit(F.col(key), seed + turn).alias("u"), F.col(arr).alias("x"))
                 .mapInPandas(draw, "wait double, x array<double>").orderBy("wait", "x").limit(per_round).collect())
        if not drawn:
            break
        places = np.unique(np.vstack([places, [r["x"] for r in drawn]]), axis=0)
    return places, _cluster_totals(points, arr, {0: places})[0][:, 0]


def starting_centres(places: np.ndarray, weights: np.ndarray, k: int, seed: int, restarts: int = 8) -> np.ndarray:
    """k starting centres: the cheapest of several seeded k-means++ runs on weighted places."""
    best = None
    for r in range(restarts):
        rng = np.random.default_rng([seed, k, r])
        centres = places[[rng.choice(len(places), p=weights / weights.sum())]]
        while len(centres) < min(k, len(places)):
            chance = weights * _nearest(places, centres)[1]
            if not chance.sum():
                break
            centres = np.vstack([centres, places[rng.choice(len(places), p=chance / chance.sum())]])
        cost = np.inf
        while True:
            near, d2 = _nearest(places, centres)
            now = float(weights @ d2)
            if now >= cost:
                break
            cost = now
            held = np.bincount(near, weights, len(centres))
            sums = np.stack([np.bincount(near, weights * column, len(centres)) for column in places.T], axis=1)
            centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        if best is None or cost < best[1]:
            best = (centres, cost)
    return best[0]


def fit_kmeans_many(points: DataFrame, key: str, arr: str, ks, seed: int = 1,
                    tol: float = 1e-6) -> dict[int, tuple[np.ndarray, dict]]:
    """k-means for several k at once; returns {k: (centres, {cluster: (rows, cost)})}.

    Starting centres are drawn over all rows (``start_candidates``).  Then every
    pass assigns each row to its nearest centre under every k and sums, per
    (k, cluster), the count, squared distances and coordinates: one small row
    per task and cluster, merged by a grouped aggregate.  A k is done when a
    pass lowers its cost by no more than the share ``tol``; the rows and costs
    returned are those of the returned centres.  Fitting k alone or with others
    gives the same centres.  ``points`` should be persisted by the caller.
    """
    places, weights = start_candidates(points, key, arr, seed)
    if not len(places):
        return {int(k): (places, {}) for k in ks}
    centres = {int(k): starting_centres(places, weights, int(k), seed) for k in ks}
    costs, done = dict.fromkeys(centres, np.inf), {}
    while centres:
        for k, totals in _cluster_totals(points, arr, centres).items():
            rows, cost = totals[:, 0], float(totals[:, 1].sum())
            if costs[k] - cost <= tol * cost:
                done[k] = centres.pop(k), {j: (int(n), float(c)) for j, (n, c) in enumerate(totals[:, :2])}
            else:
                costs[k] = cost
                centres[k] = np.where(rows[:, None] > 0, totals[:, 2:] / np.maximum(rows, 1)[:, None], centres[k])
    return done
