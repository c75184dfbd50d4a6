"""Idempotent micro-batch sink.

Each micro-batch is written to ``<table>/batch_id=<id>`` with overwrite.
After a restart Spark replays an unfinished batch with the same id, so the
rewrite replaces the partial output instead of adding to it: no row is lost
or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.sources.fs import list_dirs


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id:012d}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All written batches as one table (empty with ``schema`` before the first batch)."""
    if not any(d.startswith("batch_id=") for d in list_dirs(spark, table)):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.option("basePath", table).parquet(f"{table}/batch_id=*")


def latest_by_key(df: DataFrame, keys) -> DataFrame:
    """The row of the newest batch per key (for tables written as updates)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")
