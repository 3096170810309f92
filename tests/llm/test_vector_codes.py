"""Vector codes and their exact arithmetic, on made-up vectors, against plain Python integers."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm.vector_codes import vector_codes
from tablelearn.llm.whole_numbers import products

SCHEMA = "vec_id long, embedding array<float>, label int"


def in_plain_python(rows, parts=8, entries=16, rounds=6, factor=4096):
    kept = sorted((i, [int(np.floor(factor * float(np.float32(x)))) for x in v], k) for i, v, k in rows)
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            for i, group in members.items():
                book[i] = [sum(x) // len(group) for x in zip(*group)]
    coded = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(e for e, _ in x) for x in coded]
    labels = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{n:02x}" for _, n in x), error, labels[label], digest)
            for (i, _, label), x, error in zip(kept, coded, errors)]


def made_up(n, width, seed=5):
    rng = np.random.default_rng(seed)
    # Few distinct numbers, so that distances tie and entries stay unused.
    vectors = rng.integers(-3, 4, (n, width)) * 0.37
    return [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]


def found(df):
    return sorted(tuple(x) for x in df.collect())


@pytest.mark.parametrize("n,width", [(300, 16), (5, 8)])
def test_equals_plain_python(spark, n, width):
    rows = made_up(n, width)
    assert found(vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5))) == in_plain_python(rows)


def test_unusable_and_repeated_rows(spark):
    nan = float("nan")
    rows = made_up(60, 16) + [(7, [0.1] * 16, 1)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [nan] * 16, 1), (-4, [None] * 16, 1), (-5, [float("inf")] * 16, 1), (90, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumns({"n": F.lit("x"), "code": F.lit("y"), "_group": F.lit(0)})
    assert found(vector_codes(table)) == sorted(in_plain_python(rows))
    assert found(vector_codes(spark.createDataFrame([], SCHEMA))) == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark.createDataFrame([(1, [1.0] * 9, 1)], SCHEMA))


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(0)
    for top in (5, 2**20, 2**26, 2**29):
        a, b = rng.integers(-top, top + 1, (7, 24)), rng.integers(-top, top + 1, (9, 24))
        assert products(a, b).tolist() == [[sum(x * y for x, y in zip(u, v)) for v in b.tolist()] for u in a.tolist()]
    a = np.array([[2**40 + 1, -(2**40)]])
    assert products(a, np.array([[2**20 + 3, 2**20]])).tolist() == [[(2**40 + 1) * (2**20 + 3) - 2**60]]
