"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import saved


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Rows of ``pairs`` (``u``, ``v``) with ``low``, the smallest of u and its neighbours.

    The minima are stored first, so that the join reads both sides through exchanges of
    its own and a node with very many neighbours is split over tasks.
    """
    low = saved(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "component-minima")
    return pairs.join(low, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has ``a`` and ``b``. Returns ``node`` and ``component``, its smallest
    reachable node, for all nodes but the smallest of each component. Each
    turn links neighbours to smaller nodes; it ends when nothing changes,
    after about the logarithm of the longest path.
    """
    edges = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "component-edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = saved(_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "component-edges")
        smaller = _to_smallest(larger)
        edges = saved(smaller.select("u", F.col("low").alias("v"))
                      .union(smaller.filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))).distinct(), "component-edges")
