"""Hard negatives for training embeddings: near vectors of another label.

For every anchor the closest vectors of its own label are its positives.  A hard
negative of an anchor and a positive has another label and scores nearly as high as
the positive, but not higher.  Scores are inner products of whole numbers and exact.

Float32 multiplication is the fastest there is, but holds only 24 bits.  So the
components are reduced modulo several small primes, each product is taken in float32,
where it stays exact, and the signed score is put together from the remainders.

All anchors meet all vectors, which no index could replace without losing some.
Both are cut into blocks; a task holds one block of each and passes on the few best
of its block per anchor.  Windows over those give the best of all.

Vectors with a null id or label, a null vector, or a component that is null, infinite or
not a number take no part.  A shorter vector counts as if its missing components were 0.
Of rows that share an id one is used, the smallest by label and components.  Equal scores
are ordered by id.  An anchor without positives or negatives has no rows, nor has an empty
table.  Components so large that scores could exceed 2^55 are refused.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolebook.llm.steps import stored

#: Most anchors and most vectors in a block, and the anchors that are multiplied at once.
ANCHORS, VECTORS, AT_ONCE = 4096, 65_536, 128


def moduli(size: int, largest: int) -> list[int]:
    """Primes whose products stay exact for ``size`` components and tell scores up to ``largest`` apart."""
    out, product, p = [], 1, min(1023, 2 * int((2**24 / max(size, 1)) ** 0.5))
    while product <= 2 * largest:
        while p > 2 and any(p % q == 0 for q in range(2, int(p**0.5) + 1)):
            p -= 1
        if p < 3:
            raise ValueError("the vectors are too long or their components too large for exact scores")
        out.append(p)
        product, p = product * p, p - 1
    return out


def remainders(points: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The components modulo each prime, from -p/2 to p/2."""
    return [((points + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, from their remainders."""
    total, base = None, 1
    for x, y, p in zip(a, b, primes):
        own = (x @ y.T).astype(np.int64)
        if total is None:
            total = own % p
        else:
            total += base * ((own - total) * pow(base, -1, p) % p)
        base *= p
    return np.where(total > base // 2, total - base, total)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones those that stand first."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def _points(table: pa.Table) -> np.ndarray:
    return table["point"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(table), -1)


def _in_blocks(anchors: DataFrame, vectors: DataFrame, primes: list[int], sizes: tuple[int, int], pick: Callable, schema: str) -> DataFrame:
    """What ``pick(scores, anchor, ids, labels)`` finds for every anchor in every block of vectors."""
    groups, parts = sizes

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            right = right.sort_by("vec_id")
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            others, rows = remainders(_points(right), primes), left.drop_columns(["group", "part", "point"]).to_pylist()
            own = remainders(_points(left), primes)
            for at in range(0, len(rows), AT_ONCE):
                scores = products([x[at : at + AT_ONCE] for x in own], others, primes)
                for anchor, s in zip(rows[at : at + AT_ONCE], scores):
                    found += pick(s, anchor, ids, labels)
        names = [c.split()[0] for c in schema.split(", ")]
        columns = list(zip(*found)) or [[]] * len(names)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    def block(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    left = anchors.select("*", block(groups, "group")).select("*", every(parts, "part"))
    right = vectors.select("*", block(parts, "part")).select("*", every(groups, "group"))
    return left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInArrow(compare, schema)


def whole_points(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, label, point``: one row per usable vector, each component times ``scale``, rounded down."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & v.isNotNull() & ~bad)
    row = F.struct(F.col(label).cast("long").alias("label"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    return usable.groupBy(F.col(id_column).cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine(points: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``points`` comes from ``whole_points``; ``is_anchor`` is a condition over its ``vec_id``.
    A negative scores from ``least_percent`` to 100 percent of the positive.
    """
    points = stored(points, "points")
    norm = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, anchors_n, size, largest = points.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("point")), F.max(norm)).first()
    size, largest = size or 1, largest or 0.0
    if largest >= 2**55:
        raise ValueError("scores of these vectors could exceed 2^55")
    primes = moduli(size, int(largest) + 1)
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-anchors_n // ANCHORS) or 1, max(tasks, -(-n // VECTORS))
    full = F.slice(F.concat("point", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    points = points.withColumn("point", full)
    anchors = points.where(is_anchor)

    def alike(scores: np.ndarray, anchor: dict, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        best = own[_first(scores[own], positives)]
        return [(anchor["vec_id"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]

    def nearly(scores: np.ndarray, anchor: dict, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        limits = [p["score"] for p in anchor["positives"]]
        near = np.flatnonzero((scores <= max(limits)) & (100 * scores >= least_percent * min(limits)) & (labels != anchor["label"]))
        near = near[np.argsort(-scores[near], kind="stable")]
        values, out = scores[near], []
        for p in anchor["positives"]:
            start = np.searchsorted(-values, -p["score"])
            some = near[start : start + negatives]
            some = some[100 * scores[some] >= least_percent * p["score"]]
            out += [(anchor["vec_id"], p["id"], p["score"], i, s) for i, s in zip(ids[some].tolist(), scores[some].tolist())]
        return out

    def best(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    close = _in_blocks(anchors, points, primes, blocks, alike, "anchor_id long, id long, score long")
    close = best(close, ["anchor_id"], "score", "id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    with_positives = stored(anchors.join(close, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _in_blocks(with_positives, points, primes, blocks, nearly, schema)
    hard = best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
