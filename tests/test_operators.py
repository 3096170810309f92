"""Operators on small tables built here, with awkward rows: nulls, NaN, ties, a key that
holds a third of the rows, constant columns.  Each answer is checked against a
brute-force computation in plain Python or NumPy."""

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import clean, distributions, features, metrics, neighbors, ordering, profile, split
from tablelearn.operators.cluster import _partial_sums, fit_kmeans_many


def interpolated(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_global_rank_is_a_permutation_under_a_hot_value(spark):
    # a third of the rows share one value; ranks must still be 1..n exactly once
    rows = [(i, 7.0 if i % 3 == 0 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v double").repartition(7)
    ranked = ordering.with_global_rank(df, ["v", "id"], rank_col="r", partitions=5).collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 3001))
    expected = {rid: k + 1 for k, (rid, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert all(r["r"] == expected[r["id"]] for r in ranked)


def test_exact_quantiles_with_nulls_ties_and_a_null_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 10.0), ("a", None), ("b", 5.0),
            (None, 3.0), (None, 4.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r["g"]: r for r in profile.exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()}
    assert set(out) == {"a", "b", None}
    for g in ["a", "b", None]:
        vals = [x for gg, x in rows if gg == g and x is not None]
        assert out[g]["n"] == len(vals)
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert math.isclose(out[g][f"q{i}"], interpolated(vals, p))


def test_exact_split_takes_exactly_the_rounded_up_share(spark):
    for n in [1, 2, 10, 11, 333]:
        df = spark.createDataFrame([(i,) for i in range(n)], "k bigint")
        parts = split.exact_split(df, "k", 0.3).collect()
        assert sum(r["part"] == "test" for r in parts) == math.ceil(0.3 * n - 1e-12)
        assert split.exact_count(0.3, n) == sum(r["part"] == "test" for r in parts)


def test_random_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "k bigint")
    a = {r["k"]: r["part"] for r in split.random_split(df.repartition(3), "k").collect()}
    b = {r["k"]: r["part"] for r in split.random_split(df.repartition(11), "k").collect()}
    assert a == b


def test_histogram_edges_and_constant_column(spark):
    xs = [0.0, 1.0, 1.0, 2.5, 4.0, None, float("nan")]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    out = sorted(distributions.histogram(df, "x", 4).collect(), key=lambda r: r["bin"])
    assert [r["rows"] for r in out] == [1, 2, 1, 1]  # the maximum falls in the last bin
    assert math.isclose(sum(r["density"] * (r["upper"] - r["lower"]) for r in out), 1.0)
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    (row,) = distributions.histogram(const, "x", 4).collect()
    assert (row["bin"], row["rows"], row["density"]) == (0, 2, None)


def test_correlation_is_null_for_a_constant_side(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 3.0), (3.0, 5.0, None), (4.0, 5.0, 2.0)],
                               "a double, b double, c double")
    out = {(r["x"], r["y"]): r for r in profile.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")]["r"] is None and out[("b", "b")]["r"] is None
    assert out[("a", "a")]["r"] == 1.0
    assert out[("a", "c")]["n"] == 3
    assert math.isclose(out[("a", "c")]["r"], float(np.corrcoef([1, 2, 4], [1, 3, 2])[0, 1]))
    assert out[("a", "c")]["r"] == out[("c", "a")]["r"]


def test_first_per_key_breaks_ties_when_copies_differ(spark):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, 6, "0"), (2, 1, "z")]
    df = spark.createDataFrame(rows, "k bigint, t int, s string")
    out = {r["k"]: r for r in clean.first_per_key(df, "k", [F.col("t"), F.col("s")]).collect()}
    assert (out[1]["t"], out[1]["s"]) == (5, "a") and out[2]["s"] == "z"
    latest = {r["k"]: r for r in clean.latest_per_key(df, F.col("k"), [F.col("t"), F.col("s")], "k").collect()}
    assert latest[1]["t"] == 6 and latest[1]["__n"] == 3


def test_group_median_fill_with_null_group_and_empty_group(spark):
    rows = [(1, "x", 1.0), (2, "x", 3.0), (3, "x", None), (4, None, 10.0), (5, None, float("nan")),
            (6, "y", None), (7, "x", 2.0)]
    df = spark.createDataFrame(rows, "id bigint, g string, v double")
    out = {r["id"]: r for r in clean.impute_group_median(df, "v", "g", flag="filled").collect()}
    assert out[3]["v"] == 2.0 and out[3]["filled"]
    assert out[5]["v"] == 10.0          # null is a group of its own
    assert out[6]["v"] == interpolated([1.0, 3.0, 10.0, 2.0], 0.5)  # no known value: overall median
    assert out[1]["v"] == 1.0 and not out[1]["filled"]


def test_dummy_levels_null_and_case(spark):
    df = spark.createDataFrame([(1, "b"), (2, "B"), (3, None), (4, "a")], "id bigint, c string")
    out = {(r["id"], r["indicator"]): r["value"] for r in features.dummy_long(df, "id", ["c"]).collect()}
    # levels sorted by code point: B, a, b -> first (B) omitted
    assert sorted({ind for _, ind in out}) == ["c_a", "c_b"]
    assert out[(1, "c_b")] == 1 and out[(2, "c_b")] == 0 and out[(3, "c_a")] == 0 and out[(4, "c_a")] == 1


def test_confusion_and_report_zero_fill(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)], "y int, p int")
    conf = metrics.confusion_matrix(df, label="y", prediction="p")
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in conf.collect()}
    assert len(cells) == 9 and cells[(2, 2)] == 0 and sum(cells.values()) == 5
    report = {r["label"]: r for r in metrics.classification_report(conf, with_accuracy=True).collect()}
    assert report["2"]["precision"] == 0.0 and report["2"]["recall"] == 0.0 and report["2"]["f1"] == 0.0
    assert math.isclose(report["1"]["precision"], 2 / 4) and report["1"]["recall"] == 1.0
    assert math.isclose(report["accuracy"]["f1"], 3 / 5) and report["accuracy"]["precision"] is None


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (2, 0.7), (None, 0.3)]
    df = spark.createDataFrame(rows, "y int, s double")
    res = metrics.roc_auc(df, label="y", score="s")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert (res["positives"], res["negatives"]) == (2, 2) and math.isclose(res["auc"], brute)


@pytest.mark.parametrize("k", [1, 5])
def test_exact_neighbours_match_brute_force_with_ties(spark, k):
    rng = np.random.default_rng(11)
    pts = np.round(rng.normal(size=(700, 3)), 1)  # rounding makes many equal distances
    pts[:250] = pts[0]                              # a third of the rows are one point
    labels = rng.integers(0, 3, size=700)
    train = spark.createDataFrame([(i, int(labels[i]), [float(v) for v in pts[i]]) for i in range(500)],
                                  "key bigint, label int, x array<double>")
    queries = spark.createDataFrame([(i, [float(v) for v in pts[i]]) for i in range(500, 700)],
                                    "key bigint, x array<double>")
    nb = neighbors.nearest_neighbours(train, queries, key="key", label="label", x="x", k=k,
                                      cells=8, block_rows=64).collect()
    got = {}
    for r in nb:
        got.setdefault(r["query_key"], []).append((r["rank"], r["train_key"]))
    for q in range(500, 700):
        d = np.sqrt(((pts[:500] - pts[q]) ** 2).sum(1))
        order = np.lexsort((np.arange(500), d))[:k]
        assert [t for _, t in sorted(got[q])] == list(order)


def test_joint_kmeans_recovers_blobs_and_is_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(200, 2)) for c in centres])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)],
                               "key bigint, x array<double>").cache()
    fits = fit_kmeans_many(df, "key", "x", [2, 3])
    c3, stats3 = fits[3]
    near = ((pts[:, None, :] - c3[None]) ** 2).sum(2).argmin(1)
    for j in range(3):
        assert np.allclose(pts[near == j].mean(0), c3[j], atol=1e-9)
        assert stats3[j][0] == (near == j).sum()
    assert sorted(np.round(c3).tolist()) == sorted(centres.tolist())
    alone = fit_kmeans_many(df, "key", "x", [3])[3][0]
    assert np.allclose(alone, c3)


def test_threshold_curve_brute_force(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (2, 0.7), (None, 0.3), (1, None), (0, float("nan")),
            (0, 0.95)]
    df = spark.createDataFrame(rows, "y int, s double")
    ts = [0.0, 0.5, 0.9, 1.0]
    out = {r["threshold"]: r for r in metrics.threshold_curve(df, label="y", score="s", thresholds=ts).collect()}
    kept = [(y, s) for y, s in rows if y in (0, 1) and s is not None and s == s]
    pos = sum(y == 1 for y, _ in kept)
    for t in ts:
        flagged = [(y, s) for y, s in kept if s > t]
        tp = sum(y == 1 for y, _ in flagged)
        r = out[t]
        assert r["rows"] == len(kept) and r["flagged"] == len(flagged)
        assert math.isclose(r["precision"], tp / len(flagged) if flagged else 0.0)
        assert math.isclose(r["recall"], tp / pos)


def test_level_index_by_frequency_then_text(spark):
    values = ["b"] * 3 + ["a"] * 3 + ["C"] * 5 + [None] * 7 + [f"x{i}" for i in range(12)]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = {r["c"]: r["index"] for r in features.level_index(df, "c").collect()}
    counts = {v: values.count(v) for v in set(values) if v is not None}
    expected = sorted(counts, key=lambda v: (-counts[v], v))
    assert out == {v: i for i, v in enumerate(expected)}


def test_approximate_neighbours_keep_recall_with_many_cells(spark):
    rng = np.random.default_rng(21)
    pts = rng.normal(size=(3000, 10))
    train = spark.createDataFrame([(i, 0, [float(v) for v in pts[i]]) for i in range(2400)],
                                  "key bigint, label int, x array<double>")
    queries = spark.createDataFrame([(i, [float(v) for v in pts[i]]) for i in range(2400, 3000)],
                                    "key bigint, x array<double>")
    nb = neighbors.nearest_neighbours(train, queries, key="key", label="label", x="x", k=10,
                                      exact=False, cells=40).collect()
    found = {(r["query_key"], r["train_key"]) for r in nb}
    hits = 0
    for q in range(2400, 3000):
        d = np.sqrt(((pts[:2400] - pts[q]) ** 2).sum(1))
        hits += sum((q, int(t)) in found for t in np.lexsort((np.arange(2400), d))[:10])
    assert hits / 6000 >= 0.9


def test_frequency_one_hot_in_a_saved_pipeline(spark):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import VectorAssembler

    from tablelearn.operators.pipeline import FrequencyOneHot, fit_pipeline, replay
    from tablelearn.session import scratch_path

    train = spark.createDataFrame([("b", 1.0), ("b", 2.0), ("a", 3.0), ("a", 4.0), ("c", 5.0)], "s string, x double")
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("z", 1.0)], "s string, x double")
    model = fit_pipeline(train, [FrequencyOneHot(inputCol="s", outputCol="v"),
                                 VectorAssembler(inputCols=["x", "v"], outputCol="f")])
    got = {r["s"]: list(r["f"].toArray()) for r in replay(model, rows).collect()}
    # levels a, b (two each; tie by text) then c; the last level and the unseen one are all zeros
    assert got == {"a": [1.0, 1.0, 0.0], "b": [1.0, 0.0, 1.0], "c": [1.0, 0.0, 0.0], "z": [1.0, 0.0, 0.0]}
    path = scratch_path(spark, "test_pipeline")
    model.write().save(path)
    again = {r["s"]: list(r["f"].toArray()) for r in PipelineModel.load(path).transform(rows).collect()}
    assert again == got


def test_summaries_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(8)
    rows = [(int(g), float(x) if i % 17 else None, float(y))
            for i, (g, x, y) in enumerate(zip(rng.integers(0, 4, 2000), rng.normal(size=2000), rng.normal(size=2000)))]
    base = spark.createDataFrame(rows, "g int, x double, y double")

    def run(df):
        return (sorted(tuple(r) for r in profile.group_count(df, ["g"]).collect()),
                sorted((r["x"], r["y"], r["n"], round(r["r"], 12)) for r in profile.corr_matrix(df, ["x", "y"]).collect()),
                sorted((r["g"], r["n"], *[round(r[f"q{i}"], 12) for i in range(3)])
                       for r in profile.exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()),
                sorted(tuple(-1 if v is None else v for v in r)
                       for r in distributions.joint_distribution(df, "x", "y", 5).collect()))

    assert run(base.repartition(1)) == run(base.repartition(13)) == run(base.repartition(5, "g"))


def ranked(df, groups, value, ranks):
    found = ordering.values_at_ranks(df, groups, value, lambda n: F.array(*[F.lit(r) for r in ranks])).collect()
    return {(*[r[g] for g in groups], r["rank"]): r["value"] for r in found}


def test_values_at_ranks_match_a_sort(spark):
    rng = np.random.default_rng(4)
    rows = [(["a", "b", None][i % 3], float(np.round(v, 2)), int(i) * 2 ** 40 - 2 ** 50)
            for i, v in enumerate(rng.normal(size=1500))]  # many tied values
    rows += [("c", None, None), ("d", float("inf"), 2 ** 63 - 1), ("d", float("-inf"), -2 ** 63), ("d", 5.0, 7),
             ("d", 5.0, 8), ("d", 1e-300, 9)]
    df = spark.createDataFrame(rows, "g string, v double, k bigint")
    ranks = [1, 2, 3, 250, 499, 500, 3000]
    for i, column in [(1, "v"), (2, "k")]:
        wanted = {}
        for g in ["a", "b", None, "d"]:
            values = sorted(r[i] for r in rows if r[0] == g)
            wanted |= {(g, r): values[r - 1] for r in ranks if r <= len(values)}
        assert ranked(df, ["g"], column, ranks) == wanted
    assert ranked(df.filter("false"), [], "v", [1]) == {}


def test_values_at_ranks_end_early_on_frequent_values(spark, monkeypatch):
    written = []
    path_of = ordering.scratch_path
    monkeypatch.setattr(ordering, "scratch_path", lambda *a: written.append(a) or path_of(*a))
    df = spark.range(300_000).select((F.col("id") % 3).cast("double").alias("v"))
    assert ranked(df, [], "v", [1, 100_001, 300_000]) == {(1,): 0.0, (100_001,): 1.0, (300_000,): 2.0}
    assert len(written) == 2


def test_exact_split_orders_rows_of_equal_hash_by_key(spark, monkeypatch):
    monkeypatch.setattr(split, "hash_unit", lambda key, seed: (key % 2).cast("double"))
    parts = split.exact_split(spark.range(20), "id", 0.3).collect()
    assert {r["id"] for r in parts if r["part"] == "test"} == {0, 2, 4, 6, 8, 10}


def test_a_task_sends_one_row_per_cluster_however_many_batches_it_reads():
    centres = {2: np.array([[0.0], [10.0]])}
    batches = [pd.DataFrame({"x": [[1.0], [9.0], [11.0]]})] * 50
    sent = pd.concat(_partial_sums(centres, "x")(iter(batches)))
    assert sent[["cluster", "rows", "cost", "s0"]].values.tolist() == [[0, 50, 50, 50], [1, 100, 100, 1000]]


def test_approximate_neighbours_probe_until_k_rows(spark):
    rng = np.random.default_rng(22)
    pts = rng.normal(size=(1300, 4))
    train = spark.createDataFrame([(i, 0, [float(v) for v in pts[i]]) for i in range(1200)],
                                  "key bigint, label int, x array<double>")
    queries = spark.createDataFrame([(i, [float(v) for v in pts[i]]) for i in range(1200, 1300)],
                                    "key bigint, x array<double>")
    nb = neighbors.nearest_neighbours(train, queries, key="key", label="label", x="x", k=100, exact=False,
                                      cells=40, probes=1, probe_share=0.0).toPandas()
    assert (nb.groupby("query_key").size() == 100).all() and nb["query_key"].nunique() == 100


def test_split_and_blocks_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "k bigint, a double")
    assert split.exact_split(empty, "k", 0.3).count() == 0
    assert distributions.missingness_map(empty, "k", ["a"], 50).count() == 0
    one = spark.createDataFrame([(5, None)], "k bigint, a double")
    (row,) = distributions.missingness_map(one, "k", ["a"], 50).collect()
    assert (row["block"], row["rows"], row["missing_share"]) == (0, 1, 1.0)
    assert [r["part"] for r in split.exact_split(one, "k", 0.3).collect()] == ["test"]


def test_vector_slots_to_named_columns(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, Vectors.dense([1.0, 2.0]), [3.0, 4.0]), (2, Vectors.sparse(2, {1: 5.0}), [6.0, 7.0])],
                               ["id", "v", "a"])
    from_vec = {r["id"]: (r["x"], r["y"]) for r in features.vector_to_columns(df, "v", ["x", "y"], ["id"]).collect()}
    from_arr = {r["id"]: (r["x"], r["y"]) for r in features.vector_to_columns(df, "a", ["x", "y"], ["id"]).collect()}
    assert from_vec == {1: (1.0, 2.0), 2: (0.0, 5.0)} and from_arr == {1: (3.0, 4.0), 2: (6.0, 7.0)}


def test_approximate_quartiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(12)
    xs = rng.exponential(size=4000)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    exact = profile.describe_quartiles(df, ["x"]).first()
    approx = profile.describe_quartiles(df, ["x"], exact=False, accuracy=1000).first()
    ordered = np.sort(xs)
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        rank = np.searchsorted(ordered, approx[name]) + 1
        assert abs(rank - math.ceil(p * len(xs))) <= len(xs) / 1000 + 1
        assert math.isclose(exact[name], interpolated(list(xs), p))
    assert approx["count"] == exact["count"] == 4000


def test_kernel_gamma_modes(spark):
    from tablelearn.operators.kernel import kernel_gamma

    rng = np.random.default_rng(13)
    x = rng.normal(loc=[0.0, 50.0, -3.0], scale=[1.0, 10.0, 0.1], size=(500, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    assert math.isclose(kernel_gamma(df, ["a", "b", "c"], "scale"), 1.0 / (3 * x.ravel().var()), rel_tol=1e-9)
    assert kernel_gamma(df, ["a", "b", "c"], "auto") == 1.0 / 3 and kernel_gamma(df, ["a"], 0.5) == 0.5


def test_names_with_dots_and_spaces_reach_mllib(spark):
    from tablelearn.operators.classify import fit_logistic, vectorize
    from tablelearn.operators.regression import fit_ols, weights

    rows = [(1.0, 2.0, 3.1, 0.0), (2.0, 1.0, 3.9, 0.0), (3.0, 5.0, 8.2, 1.0), (4.0, 3.0, 7.1, 1.0), (5.0, 4.0, 9.3, 1.0)]
    df = spark.createDataFrame(rows, ["Avg. Session", "Time on App", "Yearly Amount", "label.y"])
    b0, w = weights(fit_ols(df, "Yearly Amount", ["Avg. Session", "Time on App"]))
    x = np.array([[r[0], r[1]] for r in rows])
    expected = np.linalg.lstsq(np.column_stack([np.ones(5), x]), np.array([r[2] for r in rows]), rcond=None)[0]
    assert np.allclose([b0, *w], expected, atol=1e-8)
    model = fit_logistic(vectorize(df, ["Avg. Session", "Time on App"], "f"), "f", "label.y", l2_c=1.0)
    assert len(model.coefficients) == 2
    assert features.assemble(df, ["Avg. Session"], "v").columns == df.columns + ["v"]


def test_clustered_rows_are_compared_with_few_others(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(-1000, 1000, size=(30, 4))
    points = np.concatenate([c + rng.normal(size=(60, 4)) for c in centres])
    counts = np.full(30, 60)
    radii = np.sqrt(((points.reshape(30, 60, 4) - centres[:, None]) ** 2).sum(axis=2)).max(axis=1)
    asked = pd.DataFrame({"__qkey": range(30), "__qx": list(centres + 0.5), "__reach": 3.0})
    first = next(neighbors.first_cells(centres, counts, 5, 3)([asked]))["__cells"]
    rest = next(neighbors.remaining_cells(centres, counts, radii, 5, 3)([asked]))["__cells"]
    assert all(i in cells for i, cells in enumerate(first))
    assert sum(map(len, first)) + sum(map(len, rest)) < 0.15 * 30 * 30

    frame = spark.createDataFrame([(i, 0, list(map(float, p))) for i, p in enumerate(points)], "key bigint, label int, x array<double>")
    found = neighbors.nearest_neighbours(frame, frame.filter("key % 50 = 0"), key="key", label="label", x="x", k=7).collect()
    got = {(r["query_key"], r["rank"]): r["train_key"] for r in found}
    for q in range(0, len(points), 50):
        nearest = np.argsort(((points - points[q]) ** 2).sum(axis=1), kind="stable")[:7]
        assert [got[q, i + 1] for i in range(7)] == nearest.tolist()


def test_report_of_two_thousand_classes(spark):
    conf = metrics.confusion_matrix(spark.range(2000).selectExpr("id AS y", "id - id % 2 AS p"), label="y", prediction="p")
    report = {r["label"]: r for r in metrics.classification_report(conf, with_accuracy=True).collect()}
    assert len(report) == 2003 and report["accuracy"]["f1"] == 0.5
    assert (report["4"]["precision"], report["4"]["recall"], report["5"]["recall"]) == (0.5, 1.0, 0.0)
    assert math.isclose(report["macro avg"]["precision"], 0.25)


def test_density_of_each_group(spark):
    rows = [(1, "a"), (2, "a"), (6, "a"), (10, "b"), (30, "b"), (5, None)]
    df = spark.createDataFrame([(float(x), g) for x, g in rows], "x double, g string")
    got = distributions.density_curve(df, "x", 5, by=F.col("g")).collect()
    for group in ("a", "b"):
        alone = distributions.density_curve(df.filter(F.col("g") == group), "x", 5).collect()
        mine = sorted((r["j"], r["x"], r["density"]) for r in got if r["by"] == group)
        assert np.allclose(mine, sorted((r["j"], r["x"], r["density"]) for r in alone))
    assert {(r["x"], r["density"]) for r in got if r["by"] is None} == {(5.0, None)}


def _peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_choosing_cells_takes_little_memory_however_many_there_are():
    rng = np.random.default_rng(1)
    pivots, counts = rng.normal(size=(2500, 10)), np.full(2500, 2500)
    asked = pd.DataFrame({"__qkey": range(4000), "__qx": list(rng.normal(size=(4000, 10)))})
    assert _peak_mb(lambda: [None for _ in neighbors.first_cells(pivots, counts, 23, 600)(iter([asked]))]) < 150


def test_rows_find_their_cells_in_little_memory():
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"x": list(rng.normal(size=(8000, 10)))})
    assert _peak_mb(lambda: [None for _ in neighbors._nearest_pivot(rng.normal(size=(2500, 10)), "x")(iter([rows]))]) < 100


def test_a_query_moves_once_per_block_and_returns_only_nearer_rows():
    rng = np.random.default_rng(3)
    pivots, counts, radii = rng.normal(size=(400, 10)), np.full(400, 400), np.full(400, 2.0)
    blocks = neighbors._blocks(pivots, counts, 20_000)
    assert sorted(np.concatenate(blocks)) == list(range(400)) and len(blocks) <= 16
    asked = pd.DataFrame({"__qkey": range(100), "__qx": list(rng.normal(size=(100, 10))), "__reach": np.inf})
    routed = pd.concat(neighbors._by_block(neighbors.first_cells(pivots, counts, 10, 100), blocks)(iter([asked])))
    assert len(routed) <= 100 * len(blocks) and not routed.duplicated(["__qkey", "__block"]).any()


def test_a_tile_of_equal_rows_takes_little_memory():
    same = pa.array([[1.0, 2.0]] * 20_000, pa.list_(pa.float64()))
    train = pa.table({"__cell": pa.array([0] * 20_000, pa.int32()), "__tkey": range(20_000), "__tlabel": [0] * 20_000, "__tx": same})
    asked = pa.table({"__block": pa.array([0] * 1000, pa.int32()), "__qkey": range(1000), "__qx": same[:1000],
                      "__reach": [np.inf] * 1000, "__bits": [b"\x80"] * 1000})
    kernel = neighbors._tile_kernel(39, np.array([[1.0, 2.0]]), np.zeros(1), [np.array([0])])
    found = []
    assert _peak_mb(lambda: found.append(kernel(train, asked))) < 300
    assert found[0]["__tkey"].to_pylist() == list(range(39)) * 1000


def test_planes_between_cells_leave_more_rows_out_than_radii_where_there_are_no_clusters():
    rng = np.random.default_rng(4)
    rows, asked = rng.normal(size=(40_000, 10)), rng.normal(size=(50, 10))
    found = pd.concat(neighbors._nearest_pivot(rows[:200], "x")(iter([pd.DataFrame({"x": list(rows)})])))
    cell, counts = found["__cell"].to_numpy(), np.bincount(found["__cell"], minlength=200)
    radii = found.groupby("__cell")["__r"].max().reindex(range(200), fill_value=0.0).to_numpy()
    far = np.sqrt(((asked[:, None] - rows) ** 2).sum(axis=2))
    frame = pd.DataFrame({"__qkey": range(50), "__qx": list(asked), "__reach": np.sort(far, axis=1)[:, 9]})
    first = pd.concat(neighbors.first_cells(rows[:200], counts, 10, 3)(iter([frame])))["__cells"]
    rest = pd.concat(neighbors.remaining_cells(rows[:200], counts, radii, 10, 3)(iter([frame])))["__cells"]
    for near, a, b in zip(far.argsort(axis=1)[:, :10], first, rest):
        assert set(cell[near]) <= set(a) | set(b)
    by_radius = np.sqrt(((asked[:, None] - rows[:200]) ** 2).sum(axis=2)) - radii <= frame["__reach"].to_numpy()[:, None]
    assert sum(counts[cells].sum() for cells in rest) < 0.7 * (by_radius * counts).sum()


def test_a_tile_returns_few_rows_however_many_neighbours_are_asked_for():
    for k in (1, 39, 5000):
        trained, asked = neighbors._tile_parts(1 << 18, 1 << 20, 1 << 18, k)
        assert trained == 1 and (1 << 20) / asked <= min(1 << 18, 2_000_000 / k)


def test_rows_far_from_zero_are_compared_in_little_memory():
    rng = np.random.default_rng(6)
    points = 1e6 + rng.normal(size=(4500, 10))
    x = pa.array(points.tolist(), pa.list_(pa.float64()))
    train = pa.table({"__cell": pa.array([0] * 4000, pa.int32()), "__tkey": range(4000), "__tlabel": [0] * 4000, "__tx": x[:4000]})
    asked = pa.table({"__block": pa.array([0] * 500, pa.int32()), "__qkey": range(500), "__qx": x[4000:],
                      "__reach": [np.inf] * 500, "__bits": [b"\x80"] * 500})
    kernel = neighbors._tile_kernel(5, points[:1], np.full(1, 100.0), [np.array([0])])
    found = []
    assert _peak_mb(lambda: found.append(kernel(train, asked))) < 100
    nearest = ((points[4000:, None] - points[:4000]) ** 2).sum(axis=2).argsort(axis=1, kind="stable")[:, :5]
    pairs = set(zip(found[0]["__qkey"].to_pylist(), found[0]["__tkey"].to_pylist()))
    assert pairs == {(q, int(t)) for q in range(500) for t in nearest[q]}
