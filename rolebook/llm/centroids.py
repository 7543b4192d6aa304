"""Grouping vectors around centroids, exactly and without leaving the JVM.

Components are whole numbers, so every distance and every mean is exact: the
result does not depend on how rows are spread over tasks or on a task that ran
twice.  Each round is one scan with Spark's own functions.  ``zip_with`` and
``aggregate`` give the distance to each centroid, the centroids being literals
of the query, and the smallest pair of distance and number names the cluster.
Column sums per cluster are combined inside each task before they are shuffled,
so a round moves a few rows per task whatever the clusters' sizes.  Only the
centroids themselves reach the driver.

A vector takes part if it has exactly ``size`` components, none of them null,
infinite or not a number; other rows are left out.  Repeated rows each count.  With
fewer vectors than clusters there are as many clusters as vectors, and an empty
table gives an empty result.  Rows with a null id are assigned like others and are
the last to start a cluster.  A component beyond 2^24 after scaling stops the job,
because distances would no longer fit 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook.llm.steps import stored

_LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the ``point`` of every usable vector: each component times ``scale``, rounded down."""

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= _LARGEST, scaled).otherwise(F.raise_error(F.lit("a vector component is too large")).cast("long"))

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    v = F.col(vector)
    return vectors.where((F.size(v) == size) & F.forall(v, usable)).select(F.col(id_column).alias("vec_id"), F.transform(v, whole).alias("point"))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda total, x: total + x)


def _literal(rows: list[list[int]]) -> Column:
    return F.expr(f"array({', '.join('array(' + ', '.join(f'{x}L' for x in row) + ')' for row in rows)})")


def _nearest(centroids: list[list[int]]) -> Column:
    """The distance to the nearest centroid and its number; of equally near ones the first."""
    return F.array_min(
        F.transform(_literal(centroids), lambda c, k: F.struct(squared_distance(F.col("point"), c).alias("distance"), k.alias("cluster")))
    )


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The points whose ids come first in an order by hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row.point) for row in points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()]


def move(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its points, rounded down; one without points stays."""
    size = len(centroids[0])
    sums = points.select(_nearest(centroids)["cluster"].alias("cluster"), "point").groupBy("cluster")
    moved = list(centroids)
    for row in sums.agg(F.count("*").alias("n"), *[F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(size)]).collect():
        moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(size)]
    return moved


def cluster(points: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 0) -> DataFrame:
    """One row per point of ``whole_vectors``: its ``cluster`` and the squared ``distance`` to its centroid.

    ``cluster_inertia`` and ``inertia`` sum the distances over the cluster and over
    all points; ``centroid`` holds the components of the cluster's centroid.
    """
    points = stored(points, "points")
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        centroids = [[0]]
    for _ in range(rounds):
        centroids = move(points, centroids)
    assigned = stored(points.select("vec_id", _nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    own = _literal([[inertia.get(k, 0) for k in range(len(centroids))]])[0][F.col("cluster")]
    return assigned.select(
        "vec_id", "cluster", "distance",
        own.alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), _literal(centroids)[F.col("cluster")].alias("centroid"),
    )


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return F.sha2(F.concat_ws(",", F.transform(centroid, lambda x: x.cast("string"))), 256)
