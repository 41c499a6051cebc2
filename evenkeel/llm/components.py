"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node above its root.

    ``links`` has columns ``a`` and ``b`` in any order.  Each round hangs a
    node's larger neighbours, then its smaller ones, onto the smallest
    neighbour, until every component is a star.  The number of rounds grows
    with the logarithm of the longest path.  Rounds are cut off by
    checkpoints in the shared folder; nothing but counts reaches the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = edges.where("node <> root").distinct().checkpoint()
    while True:
        state = _state(edges)
        if not state[0]:
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("__least"))
        hub = F.least("__least", "node")
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), hub.alias("root"))
        larger = larger.where("node <> root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("__least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("__least").alias("root"))
        edges = smaller.where("node <> root").distinct().checkpoint()
        if _state(edges) == state:
            return edges


def _state(edges: DataFrame) -> tuple:
    """The same for two rounds only if no link has changed."""
    mark = F.xxhash64("node", "root")
    row = edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(mark, 24)), F.bit_xor(mark)).first()
    return tuple(row)
