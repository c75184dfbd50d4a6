"""Exact medians of many groups, without bringing a group into one task.

Values are counted first. Each group then keeps the range that holds its
middle, cuts it into equal parts by value, and narrows it to the part where
the middle lies, until few distinct values are left to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that a range is cut into at a time.
PARTS = 1024
# Distinct values that are sorted together at last.
SORTED_TOGETHER = 100_000


def exact_medians(counts: DataFrame, keys: Sequence[str], sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Interpolated ``median`` per ``keys``.

    ``counts`` has each distinct ``value`` (a double, neither null nor NaN) of a group once, with its number ``n``; it is read
    several times and should be stored. The mean of both middle values counts where a group's size is even.
    """
    keys = list(keys)
    # Places of the middle values from 0, and how many values lie below the range.
    state = (counts.groupBy(*keys).agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("total"), F.count("*").alias("rows"))
             .select(*keys, "low", "high", "rows", F.lit(0).cast("long").alias("below"), F.expr("(total - 1) div 2").alias("first"), F.expr("total div 2").alias("second")))
    state = state.checkpoint()
    while state.filter((F.col("rows") > sorted_together) & (F.col("low") < F.col("high"))).limit(1).count():
        # Halving first keeps the difference of huge values finite.
        place = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        inside = counts.join(state, keys).filter("value between low and high")
        parts = (inside.withColumn("part", F.when(F.col("low") < F.col("high"), F.least(F.floor(place * PARTS), F.lit(PARTS - 1))).otherwise(0))
                 .groupBy(*keys, "part", "below", "first", "second")
                 .agg(F.sum("n").alias("n"), F.count("*").alias("rows"), F.min("value").alias("low"), F.max(F.struct("value", "n")).alias("top")))
        # At most PARTS rows of a group reach this window.
        upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys).orderBy("part"))
        middle = parts.withColumn("upto", upto).filter("upto > first and upto - n <= second")
        # Middle values in two parts are the last value of the one and the first of the other.
        apart = F.count("*") == 2
        state = (middle.groupBy(*keys, "first", "second")
                 .agg(F.when(apart, F.min("top.value")).otherwise(F.min("low")).alias("low"), F.when(apart, F.max("low")).otherwise(F.max("top.value")).alias("high"),
                      F.when(apart, F.lit(2)).otherwise(F.sum("rows")).alias("rows"),
                      F.min(F.struct("upto", (F.col("upto") - F.col("n")).alias("start"), (F.col("upto") - F.col("top.n")).alias("last"))).alias("lower"), apart.alias("apart"))
                 .withColumn("below", F.when(F.col("apart"), F.col("lower.last")).otherwise(F.col("lower.start")))
                 .select(state.columns)).checkpoint()
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys).orderBy("value"))
    last = counts.join(state, keys).filter("value between low and high").withColumn("upto", upto)
    holds = lambda place: F.max(F.when((F.col("upto") > F.col(place)) & (F.col("upto") - F.col("n") <= F.col(place)), F.col("value")))
    return last.groupBy(*keys).agg((holds("first") / 2 + holds("second") / 2).alias("median"))
