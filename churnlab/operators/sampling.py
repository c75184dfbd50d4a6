"""Seeded, partition-independent ranks and draws.

``hash_rank`` numbers rows 1..n within each group in the order of
``stable_hash(seed, key)`` (ties by key) without a single-partition sort:
rows are bucketed by the top bits of the hash, bucket sizes become offsets
through a window over at most ``2**bits`` rows per group, and a window inside
each (group, bucket) finishes the count. Results do not change with the
number or layout of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.hashing import stable_hash


def bucket_bits(n_rows: int, rows_per_bucket: int = 100_000) -> int:
    """Hash bits for ``hash_rank`` so a bucket holds about ``rows_per_bucket`` rows (10 to 20 bits)."""
    return int(min(20, max(10, math.ceil(math.log2(max(n_rows, 1) / rows_per_bucket)))))


def hash_rank(df: DataFrame, groups: Sequence[str], key: str, seed: int | str = 42,
              bits: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rank 1..n within each group by seeded hash of ``key``; the result does not depend on ``bits``."""
    g = list(groups)
    h = stable_hash(str(seed), F.col(key))
    with_h = df.withColumn("_h", h).withColumn("_hb", F.shiftright(F.col("_h"), 32 - bits).cast("int"))
    sizes = with_h.groupBy(*g, "_hb").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*g).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(w), F.lit(0))).drop("_bn")
    inner = Window.partitionBy(*g, "_hb").orderBy("_h", key)
    ranked = with_h.withColumn("_rn", F.row_number().over(inner)).join(offsets, [*g, "_hb"])
    return ranked.withColumn(rank_col, (F.col("_off") + F.col("_rn")).cast("long")).drop("_h", "_hb", "_rn", "_off")


def hash_cut(df: DataFrame, group: str, key: str, cuts: dict, seed: int | str = 42, bits: int = 10,
             part_col: str = "part") -> DataFrame:
    """Cut each group at ranks of :func:`hash_rank`: ``part_col`` counts the ``cuts`` of its group that a row's rank exceeds.

    ``cuts`` maps every value of ``group`` to a few ranks. Bucket sizes tell on which side of a cut a bucket lies, so only
    the rows of buckets that hold a cut are shuffled and ranked; ``df`` is read once for each of the two kinds.
    """
    hashed = df.withColumn("_h", stable_hash(str(seed), F.col(key))).withColumn("_hb", F.shiftright(F.col("_h"), 32 - bits).cast("int"))
    sizes: dict = {}
    for value, bucket, n in hashed.filter("_hb is not null").groupBy(group, "_hb").count().collect():  # at most 2**bits a group
        sizes.setdefault(value, []).append((bucket, n))
    whole, offset, ranked = F.lit(None).cast("int"), F.lit(None).cast("long"), F.lit(None).cast("int")
    for value, ranks in cuts.items():
        own, before, first = F.col(group) == value, 0, {}
        for bucket, n in sorted(sizes.get(value, [])):
            if any(before < r < before + n for r in ranks):
                offset = F.when(own & (F.col("_hb") == bucket), F.lit(before)).otherwise(offset)
            for r in ranks:
                if r <= before:
                    first.setdefault(r, bucket)
            before += n
        above = [(F.col("_hb") >= first.get(r, 1 << bits)).cast("int") for r in ranks]
        whole = F.when(own, sum(above, F.lit(0))).otherwise(whole)
        ranked = F.when(own, sum([(F.col("_rank") > r).cast("int") for r in ranks], F.lit(0))).otherwise(ranked)
    hashed = hashed.withColumn("_off", offset)
    order = Window.partitionBy(group, "_hb").orderBy("_h", key)
    inside = (hashed.filter("_off is not null").withColumn("_rank", F.col("_off") + F.row_number().over(order))
              .withColumn(part_col, ranked).drop("_rank"))
    outside = hashed.filter("_off is null").withColumn(part_col, whole).filter(F.col(part_col).isNotNull())
    return outside.unionByName(inside).drop("_h", "_hb", "_off")


def largest_remainder(total: int, weights: dict) -> dict:
    """Share integer ``total`` among keys in proportion to ``weights``; ties go to the smaller key."""
    s = sum(weights.values())
    if s == 0:
        return {k: 0 for k in weights}
    exact = {k: total * w / s for k, w in weights.items()}
    out = {k: int(v // 1) for k, v in exact.items()}
    left = total - sum(out.values())
    order = sorted(weights, key=lambda k: (-(exact[k] - out[k]), k))
    for k in order[:left]:
        out[k] += 1
    return out
