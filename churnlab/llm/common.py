"""Shared steps of the corpus operators: lineage cuts, word counts and group joins that survive hot keys."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.session import checkpoint_root
from churnlab.sources.tables import read_table

# A word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


# Folders of the tables that this process stored, until they are discarded.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses, below the shared folder in ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/churnlab/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back.

    Later steps then neither repeat its work nor lose it with an executor, and
    a join that reads it gets an exchange of its own, whose large partitions
    adaptive execution can split.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`saved` returned, once all that is made from them is stored itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")
