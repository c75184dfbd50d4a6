"""Confusion counts at a grid of thresholds in one scan.

Each row is mapped to the number of grid thresholds at or below its score,
then rows are counted per (group, that index, label). The shuffle carries at
most groups x (grid + 1) x 2 rows; counts at every threshold follow from a
cross join with the grid on that tiny table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default grid: k / 100 for k = 10, 15, ..., 90.
DEFAULT_GRID = tuple(k / 100 for k in range(10, 95, 5))


def grid_counts(scored: DataFrame, groups: Sequence[str], grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
    """Per (groups, threshold): tp, fp, tn, fn with flagged = p >= threshold, plus n and n_pos."""
    g = list(groups)
    ts = sorted(grid)
    passed = sum((F.col("p") >= F.lit(t)).cast("int") for t in ts)
    counts = scored.groupBy(*g, passed.alias("_k")).agg(
        F.sum(F.col("label").cast("long")).alias("_pos"),
        F.sum((1 - F.col("label")).cast("long")).alias("_neg"))
    spark = scored.sparkSession
    grid_df = spark.createDataFrame([(i, float(t)) for i, t in enumerate(ts)], "_i int, threshold double")
    crossed = counts.crossJoin(F.broadcast(grid_df))
    flagged = F.col("_k") > F.col("_i")
    agg = crossed.groupBy(*g, "threshold").agg(
        F.sum(F.when(flagged, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flagged, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~flagged, F.col("_pos")).otherwise(0)).alias("fn"))
    return agg.select(*g, "threshold", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")])
