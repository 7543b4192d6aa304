"""Clusters and hard negatives against plain versions; quality on held-out texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rolebook.llm import centroids, hard_negatives, quality

VECTORS = "vec_id long, embedding array<float>, label int, point string"


def _vectors(n: int, size: int, seed: int = 1) -> list[tuple]:
    """Made-up vectors around a few centres, with equal ones, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    rows = [(i, (centres[i % 5] + rng.normal(size=size) * 0.8).astype(np.float32).tolist(), i % 3, "x") for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3, None) for i in range(20)]
    nan, inf = float("nan"), float("inf")
    return rows + [(9001, None, 1, ""), (9002, [], None, ""), (9003, [nan] * size, 1, ""), (9004, [inf] * size, 1, ""), (9005, [None] * size, 1, "")]


def _whole(rows: list[tuple], scale: int, size: int) -> list[tuple[int, np.ndarray, int]]:
    good = [r for r in rows if r[1] and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]
    return [(r[0], np.floor(np.array(r[1], float) * scale).astype(np.int64), r[2]) for r in good]


@pytest.mark.parametrize("size", [6, 300])
def test_hard_negatives_equal_a_full_search(spark, size):
    rows = _vectors(200, size)
    given = spark.createDataFrame(rows + rows[:3] + [(None, rows[0][1], 1, ""), (9006, rows[0][1], None, "")], VECTORS)
    got = hard_negatives.mine(hard_negatives.whole_points(given, 256), F.col("vec_id") % 10 == 0).collect()
    points, expected = _whole(rows, 256, size), set()
    for a, x, label in points:
        if a % 10 == 0:
            scored = sorted((-int(x @ y), i, other) for i, y, other in points if i != a)
            for s, p, _ in [r for r in scored if r[2] == label][:5]:
                fits = [r for r in scored if r[2] != label and -80 * s <= -100 * r[0] <= -100 * s][:5]
                expected |= {(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(fits, 1)}
    assert len(expected) > 50 and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_hard_negatives_of_odd_tables(spark):
    def mine(rows):
        given = spark.createDataFrame(rows, VECTORS)
        return [tuple(r) for r in hard_negatives.mine(hard_negatives.whole_points(given, 1), F.col("vec_id") == 0).collect()]

    assert mine([]) == []
    assert mine([(0, [1.0], 0, "")]) == []
    # Missing components count as 0.
    assert mine([(0, [2.0, 3.0], 0, ""), (1, [5.0], 0, ""), (2, [0.0, 3.0, 9.0], 1, "")]) == [(0, 1, 1, 2, 10, 9)]
    with pytest.raises(ValueError):
        mine([(0, [1e30], 0, "")])


def test_products_of_large_components():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(2**20), 2**20, (2, 30, 700))
    primes = hard_negatives.moduli(700, 700 * 2**40)
    got = hard_negatives.products(hard_negatives.remainders(a, primes), hard_negatives.remainders(b, primes), primes)
    assert (got == a @ b.T).all()


@pytest.mark.parametrize("n", [150, 3, 0])
def test_clusters_equal_plain_rounds(spark, n):
    rows = _vectors(n, 6) if n > 10 else _vectors(10, 6)[:n]
    found = centroids.cluster(centroids.whole_vectors(spark.createDataFrame(rows, VECTORS), 6, 1024), clusters=4, rounds=5, seed=3).collect()
    points = [(i, x) for i, x, _ in _whole(rows, 1024, 6)]
    middle = [x for _, x in sorted(points, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:4]]

    def nearest(x):
        return min((int(((x - c) ** 2).sum()), k) for k, c in enumerate(middle))

    for _ in range(5):
        own = [nearest(x)[1] for _, x in points]
        groups = [[x for (_, x), k in zip(points, own) if k == j] for j in range(len(middle))]
        middle = [np.sum(g, 0) // len(g) if g else c for g, c in zip(groups, middle)]
    expected = {i: nearest(x) for i, x in points}
    total = sum(d for d, _ in expected.values())
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    assert all(r.inertia == total and r.centroid == middle[r.cluster].tolist() for r in found)
    assert all(r.cluster_inertia == sum(d for d, k in expected.values() if k == r.cluster) for r in found)


def test_clusters_refuse_components_that_are_too_large(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(centroids.whole_vectors(spark.createDataFrame([(1, [1e9], 0, "")], VECTORS), 1, 1024)).collect()


def _text(rng: random.Random, good: bool) -> str:
    """Made-up prose, or the same words shouted, repeated or mixed with signs."""
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 200))]
    if not good:
        kind = rng.randrange(3)
        words = [w.upper() + "!!" for w in words] if kind == 0 else [words[0]] * len(words) if kind == 1 else [w + "###" for w in words]
    return " ".join(w + rng.choice(["", "", "", ",", ".\n"]) for w in words)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    odd = [(900, None, None), (901, "", None), (902, " \n\t", None), (903, "x" * 3_000_000, None), (None, rows[1][1], 0), (1, rows[1][1], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, statistics int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, quality int")
    described = quality.text_statistics(docs)
    got = quality.scored(described, quality.train(described, labels)).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    right = [(scores[i] >= 0.7) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.97
    assert scores[900] == scores[901] == scores[902] and scores[None] == scores[1]


def test_quality_with_few_labels(spark):
    described = quality.text_statistics(spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string"))

    def scores(*labels):
        model = quality.train(described, spark.createDataFrame(list(labels), "doc_id long, quality int"))
        return [r.score for r in quality.scored(described, model).orderBy("doc_id").collect()]

    assert scores() == scores((1, None), (None, 1)) == [0.5, 0.5]
    assert (scores((1, 1)), scores((1, 0))) == ([1, 1], [0, 0])
    assert all(0 <= s <= 1 for s in scores((1, 1), (2, 0), (2, 0)))
    assert quality.scored(described.limit(0), quality.train(described.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int"))).count() == 0
