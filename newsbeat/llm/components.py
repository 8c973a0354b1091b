"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.session import cut_lineage


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node around it.

    Upwards, every larger neighbour is hung there; else the node and its smaller neighbours are.
    """
    near = links.union(links.select("b", "a")) if upwards else \
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("low")) \
        .select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    hung = near.join(smallest, near["a"] == smallest["node"])
    if upwards:
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("node", "low"))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links of (``a``, ``b``) reach.

    Nodes without links do not appear.  Each round hangs larger and smaller
    neighbours on local minima in turn, until every component is a star; the
    number of rounds grows with the logarithm of the longest path.  Each round
    is stored in the shared checkpoint folder, so a lost executor costs one round.
    """
    links = cut_lineage(links.filter("a <> b").select("a", "b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        links = cut_lineage(_to_smallest(_to_smallest(links, upwards=True), upwards=False))
