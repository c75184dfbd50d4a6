"""Listing and probing folders through Hadoop's FileSystem, so any cluster store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or folder tree."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file or folder tree, as a version tag of an input."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return f"{summary.getLength()}-{summary.getFileCount()}-{status.getModificationTime()}"
