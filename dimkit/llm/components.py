"""Connected components of a graph that is held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``; roots have no row of their own.

    ``links`` has two columns of one type.  Rounds of large-star and small-star operations hang every node ever
    closer to its root; their number grows with the logarithm of the longest chain.  Neighbours are never gathered:
    a node's smallest one is a minimum that each task computes in part, so a node may have any number of links.
    Links of a node to itself and links with a null end are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = None
    while True:
        after = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if after == state or not after[0]:
            return edges
        state = after
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "low").alias("root"))
        hung = _to_smallest(large).where("other != low").select(F.col("other").alias("node"), F.col("low").alias("root"))
        tops = large.groupBy("node").agg(F.min("root").alias("root"))
        edges = checkpointed(hung.unionByName(tops).distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour that its first node has."""
    lows = edges.groupBy("node").agg(F.min("root").alias("low"))
    return edges.withColumnRenamed("root", "other").join(lows, "node")
