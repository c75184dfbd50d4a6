"""Spread heavy keys of a fact table over several tasks.

A heavy key (a QA account, a bot) can hold a large share of a fact table, and
a hash join or window sends all of its rows to one task. Such keys are cut
into parts of a bounded number of rows, and the few rows that the other side
has for them are copied to every part. There are at most :data:`MOST_HEAVY`
heavy keys, so their table is small enough for every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one part of a key holds, at least, before the key is cut.
PART_ROWS = 100_000
# Keys that can be heavy: parts grow with the table beyond PART_ROWS * MOST_HEAVY rows.
MOST_HEAVY = 100_000


def heavy_keys(facts: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """``key`` and number of ``parts`` of every key with more rows than one part may hold."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = facts.count()
    rows = max(part_rows, total // MOST_HEAVY)
    return counts.filter(F.col("n") > rows).select(key, F.ceil(F.col("n") / rows).alias("parts"))


def spread(facts: DataFrame, key: str, heavy: DataFrame | None, row_id: Column) -> DataFrame:
    """``facts`` with ``part``, by ``row_id``; 0 for keys that aren't heavy. Rows of equal ``row_id`` share a part."""
    if heavy is None:
        return facts.withColumn("part", F.lit(0).cast("long"))
    return (facts.join(F.broadcast(heavy), key, "left")  # at most MOST_HEAVY rows
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64(row_id), F.col("parts")), F.lit(0).cast("long"))).drop("parts"))


def copy_to_parts(rows: DataFrame, key: str, heavy: DataFrame | None) -> DataFrame:
    """``rows`` once for every ``part`` of their key."""
    if heavy is None:
        return rows.withColumn("part", F.lit(0).cast("long"))
    return (rows.join(F.broadcast(heavy), key, "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1).cast("long")) - 1))).drop("parts"))
