"""Connected components of a large graph, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.steps import stored


def joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` after merging the components that ``links`` (``a, b``) connect.

    Each round every component moves to the neighbour that comes first in an order
    by hash, which halves their number or better whatever the ids look like, and
    links inside a component disappear.  Components are named by one of their nodes.
    """
    a, b = (components.select(F.col("node").alias(x), F.col("component").alias(f"c{x}")) for x in "ab")
    edges = stored(links.join(a, "a").join(b, "b").where("ca != cb").select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own, near = (F.struct(F.xxhash64(x).alias("order"), F.col(x).alias("id")) for x in "ab")
        moves = stored(both.groupBy("a").agg(F.least(own, F.min(near)).alias("x")).select(F.col("a").alias("old"), F.col("x.id").alias("new")), "moves")
        components = stored(
            components.join(moves, components["component"] == moves["old"], "left").select("node", F.coalesce("new", "component").alias("component")), "components"
        )
        at_a, at_b = (moves.select(F.col("old").alias(x), F.col("new").alias(f"n{x}")) for x in "ab")
        edges = stored(edges.join(at_a, "a").join(at_b, "b").where("na != nb").select(F.col("na").alias("a"), F.col("nb").alias("b")).distinct(), "links")
    return components
