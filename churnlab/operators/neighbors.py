"""Approximate k-nearest neighbours without comparing all pairs.

Exact search in a few dozen dimensions compares nearly every pair, even with
pivot pruning, so neighbours are found approximately in two phases:

1. Seed candidates: points are projected on a few seeded random directions,
   and each point takes the ``window`` points before and after it in
   projected order.
2. NN-Descent (Dong, Moses and Li, 2011): each round a point's candidates are
   its current neighbours, the neighbours of its nearest ``hop`` neighbours
   and the nearest points that list it as a neighbour; exact distances keep the
   best ``pool``. A few rounds reach near-exact neighbour lists.

Every round is a pair of equi-joins over at most points x (2 pool + hop^2) rows,
so work grows linearly with the number of points. Each round's neighbour
table is checkpointed to cut the lineage. Distance ties go to the smaller
order key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import checkpoint_root


def _dot(x: F.Column, direction) -> F.Column:
    d = F.array(*[F.lit(float(v)) for v in direction])
    return F.aggregate(F.zip_with(x, d, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, v: acc + v)


def _seed_pairs(pts: DataFrame, directions: int, window: int, rows_per_range: int, seed: int) -> DataFrame:
    """Each point with the ``window`` points before and after it along every direction.

    Points are numbered in projected order and cut into ranges of ``rows_per_range``.
    Each range also gets the ``window`` points on either side, so the cuts lose no pair.
    """
    dims = len(pts.select("_x").first()[0])
    dirs = np.random.default_rng(seed).standard_normal((directions, dims))
    projected = pts.select("_id", F.posexplode(F.array(*[_dot(F.col("_x"), d) for d in dirs])).alias("_l", "_proj"))
    # Stored, as the partition numbers must stay what they were.
    sliced = projected.repartitionByRange("_l", "_proj", "_id").withColumn("_slice", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_l").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_l", "_slice").count().select(
        "_l", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_l", "_slice").orderBy("_proj", "_id"))
    placed = sliced.withColumn("_in", inside).join(offsets, ["_l", "_slice"]).select(
        "_id", "_l", (F.col("_before") + F.col("_in") - 1).alias("_at"))
    range_of = lambda at: F.floor(at / rows_per_range)
    ranged = placed.withColumn("_range", F.explode(F.sequence(range_of(F.col("_at") - window), range_of(F.col("_at") + window))))
    w = Window.partitionBy("_l", "_range").orderBy("_at").rowsBetween(-window, window)
    return (ranged.select("_id", "_range", "_at", F.collect_list("_id").over(w).alias("_c"))
            .filter(F.col("_range") == range_of(F.col("_at"))).select("_id", F.explode("_c").alias("_nb")))


def _best(pairs: DataFrame, pts: DataFrame, pool: int) -> DataFrame:
    """Exact distances of candidate pairs, best ``pool`` per point."""
    pairs = pairs.filter(F.col("_id") != F.col("_nb")).distinct()
    left = pts.select("_id", "_x")
    right = pts.select(F.col("_id").alias("_nb"), F.col("_ord").alias("_nb_ord"), F.col("_x").alias("_nx"))
    scored = pairs.join(left, "_id").join(right, "_nb").select(
        "_id", "_nb", "_nb_ord", F.sqrt(squared_distance(F.col("_x"), F.col("_nx"))).alias("dist"))
    wr = Window.partitionBy("_id").orderBy("dist", "_nb_ord")
    return scored.withColumn("nb_rank", F.row_number().over(wr)).filter(F.col("nb_rank") <= pool)


def approx_knn(points: DataFrame, id_col: str, vec_col: str, k: int, order_col: str | None = None,
               directions: int = 8, window: int = 8, pool: int | None = None, hop: int = 8, rounds: int = 3,
               rows_per_range: int = 20000, seed: int = 42) -> DataFrame:
    """(id, nb_id, dist, nb_rank) for the ``k`` nearest other points found.

    Each point keeps ``pool`` candidates (default 16, or 8 for a single
    neighbour); a round explores the neighbours of its best ``hop``
    neighbours. ``order_col`` (default ``id_col``) breaks distance ties; NULL
    coordinates must be filled before the call.
    """
    pool = pool or (8 if k <= 1 else max(16, 2 * k + 6))
    order_col = order_col or id_col
    checkpoint_root(points.sparkSession)
    pts = points.select(F.col(id_col).alias("_id"), F.col(order_col).alias("_ord"),
                        F.col(vec_col).alias("_x")).persist()
    nb = _best(_seed_pairs(pts, directions, window, rows_per_range, seed), pts, pool).select(
        "_id", "_nb", "dist", "nb_rank").checkpoint()
    for _ in range(rounds):
        edges = nb.select("_id", "_nb")
        near = nb.filter(F.col("nb_rank") <= hop).select("_id", "_nb")
        two_hop = near.alias("a").join(near.alias("b"), F.col("a._nb") == F.col("b._id")).select(
            F.col("a._id").alias("_id"), F.col("b._nb").alias("_nb"))
        # A point in the middle of a crowd is listed by very many; the nearest of them are enough.
        listed = Window.partitionBy("_nb").orderBy("dist", "_id")
        reverse = (nb.withColumn("_n", F.row_number().over(listed)).filter(F.col("_n") <= 2 * pool)
                   .select(F.col("_nb").alias("_id"), F.col("_id").alias("_nb")))
        nb = _best(edges.unionByName(two_hop).unionByName(reverse), pts, pool).select(
            "_id", "_nb", "dist", "nb_rank").checkpoint()
    pts.unpersist()
    return nb.filter(F.col("nb_rank") <= k).select(F.col("_id").alias("id"), F.col("_nb").alias("nb_id"),
                                                   "dist", "nb_rank")
