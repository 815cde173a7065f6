"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.staging import materialize


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``larger_only``: only the neighbours above the node move, which may come
    from either end of a pair; otherwise the node's smaller neighbours and the
    node itself move.
    """
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        ends = ends.unionByName(pairs.select(F.col("b").alias("node"), F.col("a").alias("near")))
    around = ends.groupBy("node").agg(F.min("near").alias("low"))
    low = F.least("low", "node")
    moved = ends.join(around.select("node", low.alias("low")), "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("low").alias("b")).unionByName(
            around.select(F.col("node").alias("a"), low.alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Large and small
    stars alternate until nothing changes (Kiveris and others, 2014), which
    takes a number of steps that grows with the logarithm of the longest chain.
    Each step writes its links to the shared folder. A node with very many
    neighbours costs no more than any other: the smallest is found by a partial
    aggregation, and the join that follows can be split.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(pairs.distinct())
    state = None
    while True:
        seen = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        pairs = materialize(_star(_star(pairs, larger_only=True), larger_only=False))
    tops = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
