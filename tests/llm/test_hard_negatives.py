"""Hard negatives against a search that sorts all rows for every anchor; the vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import hard_negatives as module
from tablelearn.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_sorting(rows, is_anchor, top=5, low=80, high=100, factor=256):
    known = {i: (label, [int(np.floor(factor * float(np.float32(x)))) for x in v]) for i, v, label in rows}
    out = []
    for anchor in filter(is_anchor, known):
        label, own = known[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), i, k) for i, (k, v) in known.items() if i != anchor)
        for minus, positive, _ in [x for x in ranked if x[2] == label][:top]:
            fits = [x for x in ranked if x[2] != label and low * -minus <= 100 * -x[0] <= high * -minus][:top]
            out += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


def found(df):
    assert df.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(x) for x in df.collect())


@pytest.fixture
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    # Coarse numbers, so that many scores tie.
    vectors = np.round(centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 0.4, 1)
    return [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, rng.integers(0, 4, 400)))]


@pytest.mark.parametrize("low,high", [(80, 100), (50, 95)])
def test_equals_sorting_all_rows(spark, rows, monkeypatch, low, high):
    monkeypatch.setattr(module, "ANCHORS", 16)
    monkeypatch.setattr(module, "ROWS", 20)
    mined = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0, low=low, high=high)
    expected = by_sorting(rows, lambda i: i % 9 == 0, low=low, high=high)
    assert expected and found(mined) == expected


def test_few_rows_of_a_label_and_scores_below_zero(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, 0.0], 1), (2, [0.45, 3.0], 2), (3, [0.5, -1.0], 2), (4, [-1.0, 0.0], 3),
            (5, [-2.0, 0.0], 3), (6, [-1.9, 0.0], 1), (7, [0.0, 0.0], 4), (8, [0.0, 0.0], 4), (9, [0.0, 0.0], 5)]
    assert found(hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True))) == by_sorting(rows, lambda i: True)


def test_unusable_repeated_and_missing_rows(spark, rows):
    nan = float("nan")
    odd = [(500, None, 1), (501, [nan] * 8, 1), (502, [None] * 8, 1), (503, rows[0][1], None), (None, rows[0][1], 1),
           (504, [], 1), (505, [9.0], 2)]
    table = spark.createDataFrame(rows + odd + rows[:50], SCHEMA).withColumns({"width": F.lit("x"), "score": F.lit("y")})
    assert found(hard_negatives(table, F.col("vec_id") % 20 == 0)) == by_sorting(rows, lambda i: i % 20 == 0)
    assert found(hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))) == []
