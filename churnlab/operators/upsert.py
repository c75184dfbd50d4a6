"""A keyed table kept current by upserts, on plain Parquet folders.

Rows lie in buckets by the hash of their key. An upsert reads and rewrites only
the buckets that its batch touches, each into a new folder, and then commits one
small row that names the folder of every bucket and the batch. The newest
complete commit is the table, so readers see a batch wholly or not at all, and
readers that started earlier keep their files. Merging keeps, per key, the row
with the latest order value, so extracts can arrive in any order; a batch
id already applied is ignored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlab.sources.fs import exists, list_dirs

COMMIT_SCHEMA = "batch_id string, folders array<string>, table_schema string"
# A new table gets a bucket for this many rows of its first batch, and SMALLEST_TABLE buckets at least.
BUCKET_ROWS = 1_000_000
SMALLEST_TABLE = 16


def _commits(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete commits, oldest first."""
    root = f"{path}/commits"
    return [f"{root}/{name}" for name in sorted(list_dirs(spark, root)) if exists(spark, f"{root}/{name}/_SUCCESS")]


def _latest(spark: SparkSession, path: str) -> Row | None:
    commits = _commits(spark, path)
    return spark.read.schema(COMMIT_SCHEMA).parquet(commits[-1]).first() if commits else None


def _read_buckets(spark: SparkSession, path: str, commit: Row, buckets: Sequence[int]) -> DataFrame:
    schema = StructType.fromJson(json.loads(commit["table_schema"]))
    folders = [f"{path}/{commit['folders'][b]}/bucket={b}" for b in buckets if commit["folders"][b]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as of its newest commit, or None before the first."""
    commit = _latest(spark, path)
    return None if commit is None else _read_buckets(spark, path, commit, range(len(commit["folders"])))


def is_applied(spark: SparkSession, path: str, batch_id: str) -> bool:
    commits = _commits(spark, path)
    return bool(commits) and not spark.read.schema(COMMIT_SCHEMA).parquet(*commits).filter(F.col("batch_id") == batch_id).isEmpty()


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str, order: Sequence[str],
                 count_col: str) -> DataFrame:
    """Per key, the row greatest by ``order`` then by the other columns; counts add up.

    ``batch`` rows carry ``count_col`` (input rows they stand for). Partial
    aggregation runs before the shuffle, so a key repeated across many
    extracts is combined on each mapper.
    """
    rows = batch if state is None else state.unionByName(batch)
    payload = [c for c in rows.columns if c not in (key, count_col, *order)]
    fields = list(order) + payload
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    agg = rows.groupBy(key).agg(F.max(packed).alias("_r"), F.sum(count_col).alias(count_col))
    return agg.select(key, *[F.col(f"_r.f{i}").alias(c) for i, c in enumerate(fields)], count_col)


def upsert(spark: SparkSession, path: str, batch: DataFrame, batch_id: str, key: str,
           order: Sequence[str], count_col: str) -> DataFrame:
    """Apply ``batch`` (rows with ``key``, ``order`` columns and ``count_col``) and return the table."""
    if is_applied(spark, path, batch_id):
        return read_current(spark, path)
    commit = _latest(spark, path)
    folders = list(commit["folders"]) if commit else [None] * max(SMALLEST_TABLE, batch.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64(key), F.lit(len(folders))).cast("int").alias("bucket")
    touched = [r["bucket"] for r in batch.select(bucket).distinct().collect()]  # one row per bucket at most
    merged = merge_latest(_read_buckets(spark, path, commit, touched) if commit else None, batch, key, order, count_col)
    folder = f"data/{uuid.uuid4().hex}"
    merged.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}")
    for b in touched:
        folders[b] = folder
    number = len(list_dirs(spark, f"{path}/commits")) + 1
    row = (batch_id, folders, merged.schema.json())
    spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.parquet(f"{path}/commits/{number:08d}")
    return read_current(spark, path)
