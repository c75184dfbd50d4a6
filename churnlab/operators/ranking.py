"""Exact ranking metrics and curves via a bucketed prefix sum.

ROC AUC, average precision and the ROC and PR curves need, for every distinct
score of a group, how many positives and negatives score above and below it.
A window ordered over a whole group would run in one task per group, and a
single scoring run can hold a third of all rows. Instead:

1. aggregate rows to ``(group, p) -> pos, neg`` (partial, map-side) and
   checkpoint that small table, so the steps below read it instead of
   recomputing the scored rows,
2. cut that table, ordered by group and score, into ranges with equally many
   rows, however crowded the scores are, and total each range,
3. turn range totals into offsets with a window over one row per range,
4. finish the prefix sum with a window inside each ``(group, range)``.

Only distinct scores (never rows) reach any window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import checkpoint_root

# Distinct scores that one range holds, at most; a task works on a few ranges in memory.
RANGE_ROWS = 250_000


def score_counts(scored: DataFrame, groups: Sequence[str], score: str = "p",
                 label: str = "label", materialize: bool = True) -> DataFrame:
    """``(groups, p) -> pos, neg``: the sufficient statistic of every per-group score metric.

    Confusion counts at any threshold, log loss, Brier score, calibration
    bins, histograms, ROC AUC, average precision and the curves all follow
    from it. With ``materialize`` it is checkpointed to the shared folder
    (eagerly, one pass over the scored rows), so jobs that derive several
    metrics, or join it with its own totals, never rescan the scored rows.
    The table has at most one row per distinct score and group.
    """
    counts = scored.groupBy(*groups, F.col(score).alias("p")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    if materialize:
        checkpoint_root(scored.sparkSession)
        counts = counts.checkpoint(eager=True)
    return counts


def is_counts(df: DataFrame) -> bool:
    return "pos" in df.columns and "neg" in df.columns and "label" not in df.columns


def as_counts(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``df`` itself if it already holds score counts, else its counts."""
    return df if is_counts(df) else score_counts(df, groups)


def range_number(counts: DataFrame) -> list[int]:
    """Number of ranges that keeps each of them small, for ``repartition``; empty where the session's number is enough."""
    number = -(-counts.count() // RANGE_ROWS)
    return [number] if number > int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def score_ranges(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Score counts with ``_b``, the number of their range; numbers rise with group and score.

    The ranges come from a sample of the table, one per shuffle partition, more for
    large tables, and are stored, as every later step must see the same ones.
    """
    checkpoint_root(counts.sparkSession)
    return counts.repartitionByRange(*range_number(counts), *groups, "p").withColumn("_b", F.spark_partition_id()).checkpoint()


def score_cumulatives(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per (groups, distinct score): pos, neg, n_pos, n_neg (group totals), pos_ge, neg_ge, neg_lt.

    ``pos_ge`` counts positives scoring at or above the score, ``neg_lt``
    negatives scoring strictly below it.
    """
    g = list(groups)
    score = "p"
    counts = score_ranges(as_counts(scored, g), g)
    totals = counts.groupBy(*g, "_b").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    wb = Window.partitionBy(*g).orderBy("_b")
    wall = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "_b",
        F.coalesce(F.sum("_bpos").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_pos_below"),
        F.coalesce(F.sum("_bneg").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_neg_below"),
        F.sum("_bpos").over(wall).alias("n_pos"),
        F.sum("_bneg").over(wall).alias("n_neg"))
    wi = Window.partitionBy(*g, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    number = range_number(counts)
    inner = (counts.repartition(*number, *g, "_b") if number else counts).select(
        *g, "_b", score, "pos", "neg",
        F.coalesce(F.sum("pos").over(wi), F.lit(0)).alias("_pos_in"),
        F.coalesce(F.sum("neg").over(wi), F.lit(0)).alias("_neg_in"))
    joined = inner.join(offsets, [*g, "_b"])
    pos_lt = F.col("_pos_below") + F.col("_pos_in")
    neg_lt = F.col("_neg_below") + F.col("_neg_in")
    return joined.select(
        *g, score, "pos", "neg", "n_pos", "n_neg",
        (F.col("n_pos") - pos_lt).alias("pos_ge"),
        (F.col("n_neg") - neg_lt).alias("neg_ge"),
        neg_lt.alias("neg_lt"))


def roc_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; NULL with a single class."""
    cum = score_cumulatives(scored, groups)
    auc = F.sum(F.col("pos") * (F.col("neg_lt") + F.col("neg") / 2.0)) / (F.first("n_pos") * F.first("n_neg"))
    return (cum.groupBy(*groups)
            .agg(auc.alias("_auc"), F.first("n_pos").alias("_P"), F.first("n_neg").alias("_N"))
            .select(*groups, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc")).alias("roc_auc")))


def average_precision(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Step-wise average precision over distinct scores; NULL without positives."""
    cum = score_cumulatives(scored, groups)
    term = (F.col("pos") / F.col("n_pos")) * (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge")))
    return (cum.groupBy(*groups)
            .agg(F.sum(F.when(F.col("pos") > 0, term).otherwise(F.lit(0.0))).alias("_ap"),
                 F.first("n_pos").alias("_P"))
            .select(*groups, F.when(F.col("_P") > 0, F.col("_ap")).alias("pr_auc")))


def binned_roc_auc(scored: DataFrame, groups: Sequence[str], score: str = "p",
                   label: str = "label", bins: int = 16384) -> DataFrame:
    """ROC AUC from scores rounded down to ``bins`` equal ranges (one small aggregate).

    Pairs within one bin count one half, so the error is at most the share of
    positive-negative pairs that share a bin but differ in score.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    if is_counts(scored):
        counts = scored.groupBy(*groups, b.alias("_bin")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    else:
        counts = scored.groupBy(*groups, b.alias("_bin")).agg(
            F.sum(F.col(label).cast("long")).alias("pos"),
            F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    w = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_neg_lt", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("_neg_lt") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return agg.select(*groups, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                      F.col("_num") / (F.col("_P") * F.col("_N"))).alias("roc_auc"))
