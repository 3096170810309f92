"""Near-duplicate groups against brute force, on small tables made up for the tests."""

import random

import numpy as np

from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.vector_duplicates import linked_pairs, spanning_links, vector_duplicates


def groups(n, linked):
    """Smallest number reachable from each of 0..n-1."""
    low = list(range(n))
    for _ in range(n):
        old = list(low)
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
        if low == old:
            return low


def test_family_of_edited_copies(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choice(words) for _ in range(120)]
    texts = []
    for _ in range(160):
        edited = list(base)
        for _ in range(rng.randrange(12)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    linked = [(a, b) for a in range(160) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {r.doc_id: r for r in near_duplicates(docs, words=2).collect()}
    assert [found[i].component_id for i in range(160)] == groups(160, linked)
    assert [found[i].n_shingles for i in range(160)] == [len(x) for x in sets]


def test_odd_documents(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one "), (5, "one "), (None, "ONE"), (None, None), (7, "É é"), (8, "é é")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    as_set = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found}
    assert as_set == {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                      (None, 1, 4, False), (None, 0, None, True), (7, 1, 7, True), (8, 1, 8, True)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = (np.repeat(rng.normal(size=(12, 16)), 15, axis=0) + rng.normal(size=(180, 16)) * 0.1).astype(np.float32)
    vectors[5] = vectors[4]
    labels = rng.integers(0, 2, 180)
    labels[5] = labels[4]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(180, dtype=bool)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    nan = float("nan")
    odd = [(200, None, 1), (201, [], 1), (202, [0.0] * 16, 1), (203, [nan] * 16, 1), (204, [None] * 16, 1), (205, rows[0][1], None)]
    found = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    assert [found[i].n_links for i in range(180)] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(180)] == groups(180, list(zip(*np.nonzero(near))))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(200, 206))


def test_rounding_bound_loses_no_pair():
    rng = np.random.default_rng(2)
    one = rng.normal(size=(60, 24)) * 10.0 ** rng.integers(-3, 4, 60)[:, None]
    two = one + np.abs(one).max(axis=1)[:, None] * rng.normal(size=one.shape) * 0.07
    cosine = (one @ two.T) / np.linalg.norm(one, axis=1)[:, None] / np.linalg.norm(two, axis=1)
    assert set(zip(*linked_pairs(one, two, 0.98))) == set(zip(*np.nonzero(cosine >= 0.98)))


def test_few_links_connect_what_all_links_do():
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 300, (2, 200))

    def groups(one, two):
        root = list(range(300))
        for _ in range(300):
            for x, y in zip(one, two):
                root[x] = root[y] = min(root[x], root[y])
        return root

    few = spanning_links(a, b, 300)
    assert groups(a, b) == groups(*few) and len(few[0]) < len(a)
