"""As-of join: for each fact, the first event of the same key that came later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.skew import copy_to_parts, spread


def first_after(facts: DataFrame, events: DataFrame, key: str, fact_time: str, event_time: str, heavy: DataFrame, row_id: Column) -> DataFrame:
    """``facts`` with ``event``: the earliest row of ``events`` with the same ``key`` and a strictly later time, or null.

    Facts and events of a key are sorted together by falling time, and each
    fact takes the last event passed, so the work grows with the rows, not
    with their pairs. ``heavy`` keys (see :mod:`churnlab.operators.skew`) are cut by ``row_id``, with all their
    events copied to each part. Facts without a key or time have no event. Of events at the same time any may be taken.
    """
    fact, event = F.struct(*facts.columns), F.struct(*events.columns)
    placed = spread(facts.withColumn("fact", fact), key, heavy, row_id).select(
        F.col(key).alias("key"), "part", F.col(fact_time).alias("at"), "fact", F.lit(None).cast(events.select(event).schema[0].dataType).alias("event"))
    copied = copy_to_parts(events.withColumn("event", event).filter(F.col(key).isNotNull() & F.col(event_time).isNotNull()), key, heavy).select(
        F.col(key).alias("key"), "part", F.col(event_time).alias("at"), F.lit(None).cast(placed.schema["fact"].dataType).alias("fact"), "event")
    # At equal times facts come first, so that they don't see the event; those without a time come first of all.
    later = (Window.partitionBy("key", "part").orderBy(F.desc_nulls_first("at"), F.col("event").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.unionByName(copied).withColumn("event", F.last("event", ignorenulls=True).over(later))
            .filter("fact is not null").select("fact.*", "event"))
