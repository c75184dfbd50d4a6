"""Exact duplicate texts through an extendible-hash index on shared files.

A text is filed under a 64-bit hash. The directory maps the leading bits of a
hash to a bucket and doubles where a bucket holds more keys than its capacity,
so each bucket has just as many leading bits as it needs. Every row goes to the
task that owns its bucket. There, rows meet only the texts of their own
bucket: texts that share a hash form a chain and are told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, saved

# Keys that a bucket holds before it splits. Buckets of tables beyond 500 million keys hold more, as the
# directory goes to every task: it has 2 ** MAX_DEPTH slots at most.
CAPACITY = 1024
MAX_DEPTH = 20
# A key with more rows than this, and more than 1/65,536 of all rows, has its copies combined before they move.
FREQUENT = 1000

EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS t FROM documents),
     g AS (SELECT t, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY t)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(t) AS text_sha256
FROM d JOIN g USING (t)
"""


def build_directory(keys: DataFrame, capacity: int, depth: int = 16) -> DataFrame:
    """Directory of an extendible-hash index over the distinct values of ``key``.

    Returns ``slot`` (the first ``depth`` bits of a hash) and ``bucket``, the first
    slot of the bucket that owns it. A bucket is the shortest prefix holding
    at most ``capacity`` keys; at ``depth`` it may hold more.
    """
    slots = (keys.select("key").distinct()
             .groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.count("*").alias("n")))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {depth} - depth), {depth} - depth)"))
    fitting = (levels.groupBy("depth", "bucket").agg(F.sum("n").alias("n"))
               .filter((F.col("n") <= capacity) | (F.col("depth") == depth)).select("depth", "bucket"))
    return (levels.join(fitting, ["depth", "bucket"])
            .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b")).select("slot", "b.bucket"))


def assign_buckets(rows: DataFrame, capacity: int = CAPACITY, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the ``bucket`` of their ``key``: those of common keys, then those of frequent keys.

    The first table is dealt to tasks by bucket, each bucket whole. Frequent keys, at most
    65,536, stay where they are, so that copies can be combined before they move.
    """
    keys = saved(rows.groupBy("key").agg(F.count("*").alias("n")), "dedup-keys")
    n_keys, n_rows = keys.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    depth = min(MAX_DEPTH, (n_keys // capacity).bit_length() + 3)
    directory = saved(build_directory(keys, max(capacity, n_keys >> (MAX_DEPTH - 1)), depth), "dedup-directory")
    hot = F.broadcast(saved(keys.filter(F.col("n") > max(frequent, n_rows >> 16)).select("key"), "dedup-frequent"))
    placed = rows.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(F.broadcast(directory), "slot").drop("slot")
    return placed.join(hot, "key", "left_anti").repartition("bucket"), placed.join(hot, "key", "left_semi")


def find_exact_duplicates(docs: DataFrame, hashed: Callable[[str], Column] = F.xxhash64, **limits: int) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row. A
    null text counts as empty. Of equal texts the row with the largest id
    stays. Rows that repeat an id and its text share one verdict. Null ids are
    smaller than all others. An empty table gives an empty result.

    ``hashed`` gives the 64-bit hash of the named column; ``limits`` are those of
    :func:`assign_buckets`. Neither changes the result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", hashed("text"))
    common, frequent = assign_buckets(texts, **limits)
    chain = ("key", "bucket", "text")
    group = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    digest = F.sha2("text", 256).alias("text_sha256")
    # An entry of a common key lists its documents; those of a frequent key look theirs up.
    index = saved(common.groupBy(*chain).agg(*group, F.collect_list(F.struct("doc_id")).alias("found"))
                  .select("bucket", "key", digest, "keep_id", "group_size", "found"), "dedup-index")
    entries = saved(frequent.groupBy(*chain).agg(*group).select("key", digest, "keep_id", "group_size"), "dedup-frequent-index")
    looked_up = frequent.select("doc_id", "key", digest).join(F.broadcast(entries), ["key", "text_sha256"])
    columns = ("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return index.select("*", F.inline("found")).select(*columns).union(looked_up.select(*columns))


def drop_exact_duplicates(docs: DataFrame, **limits: int) -> DataFrame:
    """One row of each text of ``docs``, whole: the one with the largest ``doc_id``.

    Null and empty texts are equal; null ids are smaller than all others. Rows that repeat
    an id are judged by their texts alone, and of rows that repeat both one stays.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(F.col("text").isNull().alias("no_text"), F.struct(*others).alias("others")).alias("row"))
    order = F.struct("row.others.doc_id", F.to_json("row"))
    kept = [part.groupBy("key", "bucket", "text").agg(F.max_by("row", order).alias("row"))
            for part in assign_buckets(rows.withColumn("key", F.xxhash64("text")), **limits)]
    text = F.when(~F.col("row.no_text"), F.col("text")).alias("text")
    return kept[0].union(kept[1]).select(text, "row.others.*").select(docs.columns)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_exact_duplicates(documents(spark, base_dir))
