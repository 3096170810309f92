"""Running totals and what is built on them, against plain Python on small made-up tables."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck
from tablelearn.operators.distributions import histogram
from tablelearn.operators.intervals import daily_peaks
from tablelearn.operators.ordering import running_totals
from tablelearn.operators.profile import distribution_gaps
from tablelearn.operators.rules import fit_splits, rule_table
from tablelearn.plans import colleges, kernels, overview


def test_totals_within_each_group(spark):
    rng = np.random.default_rng(2)
    # One group and one value hold most rows; null is a group.
    rows = [(None if g == 3 else int(g), float(v), int(a), 1) for g, v, a in zip(
        rng.choice(4, 3000, p=[.7, .1, .1, .1]), np.where(rng.random(3000) < .4, 5, rng.integers(0, 900, 3000)), rng.integers(0, 9, 3000))]
    found = running_totals(spark.createDataFrame(rows, "g int, v double, a int, b int").repartition(7), ["g"], "v", ["a", "b"]).collect()
    frame = pd.DataFrame(rows, columns=["g", "v", "a", "b"]).fillna({"g": -1})
    expected = frame.groupby(["g", "v"])[["a", "b"]].sum().groupby("g").cumsum().reset_index()
    assert sorted((-1 if r.g is None else r.g, r.v, r.a, r.b) for r in found) == sorted(map(tuple, expected.to_numpy().tolist()))


def test_daily_peaks(spark):
    day, hour = 86_400_000_000, 3_600_000_000
    rng = np.random.default_rng(4)
    spans = [(int(s), int(s + d)) for s, d in zip(rng.integers(-2 * day, 3 * day, 200) // hour * hour, rng.integers(0, 30, 200) * hour)]
    # A long span covers a day without any event, others meet at midnight or last a microsecond.
    spans += [(5 * day + 1, 9 * day), (9 * day, 9 * day + 1), (9 * day, 9 * day + 1), (12 * day - 1, 12 * day), (1, 0), (None, 5), (5, None)]
    found = {r.day: tuple(r)[1:] for r in daily_peaks(spark.createDataFrame(spans, "a long, b long"), F.col("a"), F.col("b")).collect()}
    real = [(a, b) for a, b in spans if a is not None and b is not None and b > a]
    expected = {}
    for d in range(-3, 14):
        touching = [(a, b) for a, b in real if a < (d + 1) * day and b > d * day]
        moments = sorted({max(a, d * day) for a, _ in touching})
        if touching:
            loads = [sum(a <= m < b for a, b in touching) for m in moments]
            expected[d] = (len(touching), max(loads), moments[loads.index(max(loads))])
    assert found == expected
    assert daily_peaks(spark.createDataFrame([], "a long, b long"), F.col("a"), F.col("b")).count() == 0


def test_daily_peaks_move_each_moment_as_four_numbers(spark, capsys):
    daily_peaks(spark.createDataFrame([(1, 5)], "a long, b long"), F.col("a"), F.col("b")).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[(\d+)\]: \[(.*)\]", capsys.readouterr().out)
    # Changes at a moment, moments to their second, seconds to their day, and one row per day.
    assert [int(n) for n, _ in moved] == [3, 4, 5, 5]
    assert not any("top#" in columns for _, columns in moved)


def test_gaps_between_tables(spark):
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "x double")
    one, two = [1.0, 2.0, 2.0, 4.0, float("nan"), None], [0.5, 2.0, 3.0, 4.0, 9.0]
    r = distribution_gaps(frame(one), frame(two), ["x"]).first()
    s = distribution_gaps(frame(two), frame(one), ["x"]).first()
    assert (r.n1, r.n2, r.mean1, r.mean2) == (4, 5, 2.25, 3.7)
    assert r.gap == pytest.approx(0.35) and s.gap == pytest.approx(r.gap)
    assert r.outside_share == pytest.approx(0.4) and s.outside_share == 0
    assert tuple(distribution_gaps(frame(one), frame(one), ["x"]).first())[-2:] == (0, 0)
    assert tuple(distribution_gaps(frame([]), frame(two), ["x"]).first()) == ("x", 0, 5, None, 3.7, None, None)
    apart = distribution_gaps(frame([1.0]), frame([2.0, 0.0]), ["x"]).first()
    assert (apart.gap, apart.outside_share) == (0.5, 1)


def test_histogram_of_constant_and_half_equal_values(spark):
    same = histogram(spark.createDataFrame([(7.0, 1), (7.0, None)], "x double, g int"), "x", by=F.col("g"))
    assert {tuple(r) for r in same.collect()} == {(g, 0, 7.0, 7.0, 1, None) for g in (1, None)}
    rows = histogram(spark.createDataFrame([(1.0,)] * 14 + [(2.0,), (5.0,)] * 2, "x double"), "x").collect()
    assert [(r.bin, r.rows, r.density) for r in sorted(rows)] == [(0, 14, 14 / 18), (1, 2, 2 / 18), (2, 0, 0), (3, 2, 2 / 18)]
    assert histogram(spark.createDataFrame([], "x double"), "x").count() == 0


def greedy_accuracy(x, y, depth):
    """Share of rows with their leaf's label when every split is the best of all thresholds."""
    def gini(part):
        counts = np.unique(part, return_counts=True)[1]
        return len(part) - (counts ** 2).sum() / len(part)

    best = (gini(y) * (1 - 1e-12), None, None)
    for i in range(x.shape[1]) if depth else ():
        for limit in np.unique(x[:, i])[:-1]:
            low = x[:, i] <= limit
            after = gini(y[low]) + gini(y[~low])
            if after < best[0]:
                best = (after, i, limit)
    if best[1] is None:
        return np.unique(y, return_counts=True)[1].max()
    low = x[:, best[1]] <= best[2]
    return greedy_accuracy(x[low], y[low], depth - 1) + greedy_accuracy(x[~low], y[~low], depth - 1)


def test_variety_rules_hold_for_the_table_and_match_the_greedy_tree(spark, sf001):
    frame = duck(sf001).execute("SELECT * FROM grain_kernels").df()
    rules = kernels.kernel_variety_tree_rules(spark, sf001).toPandas()
    assert list(rules.columns) == ["leaf", "measure", "above", "up_to", "variety", "rows", "purity"]
    seen = np.zeros(len(frame), int)
    for _, leaf in rules.groupby("leaf"):
        inside = np.ones(len(frame), bool)
        for r in leaf.itertuples():
            inside &= (frame[r.measure] > (-np.inf if np.isnan(r.above) else r.above)) & (frame[r.measure] <= (np.inf if np.isnan(r.up_to) else r.up_to))
        seen += inside
        counts = frame[inside]["variety"].value_counts()
        assert (inside.sum(), counts.max() / inside.sum()) == (r.rows, r.purity)
        assert r.variety == min(counts[counts == counts.max()].index)
    assert (seen == 1).all()
    one = rules.drop_duplicates("leaf")
    right = greedy_accuracy(frame[kernels.MEASURES].to_numpy(), frame["variety"].to_numpy(), 3)
    assert abs((one["rows"] * one["purity"]).sum() - right) <= 0.01 * len(frame)


def test_rules_without_any_split(spark):
    df = spark.createDataFrame([(1.0, "b"), (1.0, "a"), (None, "a"), (None, "b")], "x double, kind string")
    assert [tuple(r) for r in rule_table(df, fit_splits(df, ["x"], "kind"), "kind").collect()] == [(0, None, None, None, "a", 4, 0.5)]


LABEL = {0: "Yes", 1: " no", 2: "No", 3: "it's other"}


def college_table(spark, folder, labels, names=None):
    rng = np.random.default_rng(6)
    rows = [(names or f"College {i}", label, *[int(v) + 40 * (sorted(set(labels)).index(label)) for v in rng.integers(0, 30, len(colleges.FEATURES))])
            for i, label in enumerate(labels)]
    spark.createDataFrame(rows, ["college_name", "private", *colleges.FEATURES]).write.parquet(f"{folder}/colleges.parquet")
    return str(folder)


def test_label_audit_with_any_labels(spark, tmp_path):
    labels = [LABEL[i % 3] for i in range(150)] + ["it's other"]
    audit = colleges.college_label_audit(spark, college_table(spark, tmp_path, labels)).collect()
    assert len(audit) == 151 and {r.fold for r in audit} == set(range(5))
    assert all(r.predicted == r.private and r.recorded_probability > 0.5 for r in audit if r.private != "it's other")
    alone, = [r for r in audit if r.private == "it's other"]
    assert alone.predicted != alone.private and alone.recorded_probability == 0


def test_label_audit_with_one_label_or_one_fold(spark, tmp_path):
    same = colleges.college_label_audit(spark, college_table(spark, tmp_path / "a", ["Yes"] * 30)).collect()
    assert {(r.predicted, r.recorded_probability) for r in same} == {("Yes", 1.0)}
    single = colleges.college_label_audit(spark, college_table(spark, tmp_path / "b", ["Yes", "No"] * 5, names="One")).collect()
    assert len(single) == 10 and {(r.predicted, r.recorded_probability) for r in single} == {(None, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_of_all_tables(spark, data_root, scale):
    con = duck(f"{data_root}/{scale}")
    # File statistics leave NaN out, from which DuckDB would conclude that there is none.
    con.execute("SET disabled_optimizers = 'statistics_propagation'")
    found = {(r.table_name, r.column): r for r in overview.raw_table_profile(spark, f"{data_root}/{scale}").collect()}
    seen = 0
    for table in overview.TABLES:
        for column, kind, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            x = f'CASE WHEN NOT isnan("{column}") THEN "{column}" END' if kind in ("DOUBLE", "FLOAT") else f'"{column}"'
            number = kind in ("BIGINT", "INTEGER", "DOUBLE", "FLOAT")
            stats = f"avg({x}), stddev_samp({x})" if number else "NULL, NULL"
            rows, present, distinct, low, high, mean, spread = con.execute(
                f"SELECT count(*), count({x}), count(DISTINCT {x}), min({x}), max({x}), {stats} FROM {table}").fetchone()
            r = found[table, column]
            assert (r.rows, r.present) == (rows, present) and abs(r.distinct_values - distinct) <= 0.05 * distinct
            ends = [(r.min_number, r.max_number), (r.min_text, r.max_text), (r.min_time, r.max_time)]
            place = 0 if number else 1 if kind == "VARCHAR" else 2
            assert ends.pop(place) == (low, high) and ends == [(None, None)] * 2
            assert (r.mean, r.stddev) == (pytest.approx(mean), pytest.approx(spread))
            seen += 1
    assert seen == len(found)
