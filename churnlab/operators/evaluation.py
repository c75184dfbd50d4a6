"""Grouped evaluation of scored rows: confusion counts, classification metrics, calibration.

Every operator takes a scored table (``p``, ``label`` and any group columns)
and returns one row per group, so one job evaluates many runs. All of them are
partial-then-final aggregates: the shuffle carries one row per mapper and
group, whatever the number of scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.bins import left_closed_bin, right_closed_bin
from churnlab.operators.ranking import as_counts, is_counts

# Clip for log loss: machine epsilon of a double.
LOG_LOSS_EPS = 2.220446049250313e-16


def confusion_counts(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                     inclusive: bool = False) -> DataFrame:
    """tn, fp, fn, tp per group; predicted positive if p > t (or p >= t when inclusive)."""
    p, y = F.col("p"), F.col("label")
    pred = p >= threshold if inclusive else p > threshold
    return scored.groupBy(*groups).agg(
        F.count_if(~pred & (y == 0)).alias("tn"), F.count_if(pred & (y == 0)).alias("fp"),
        F.count_if(~pred & (y == 1)).alias("fn"), F.count_if(pred & (y == 1)).alias("tp"))


def ratio0(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def metric_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, Column]:
    """Accuracy, precision, recall, F1 and macro F1 from confusion counts; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    f1 = ratio0(2.0 * tp, 2 * tp + fp + fn)
    f1_neg = ratio0(2.0 * tn, 2 * tn + fn + fp)
    return {
        "n": n,
        "accuracy": ratio0((tp + tn).cast("double"), n),
        "precision": ratio0(tp.cast("double"), tp + fp),
        "recall": ratio0(tp.cast("double"), tp + fn),
        "f1": f1,
        "f1_macro": (f1 + f1_neg) / 2.0,
    }


def classification_metrics(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5) -> DataFrame:
    counts = confusion_counts(scored, groups, threshold)
    m = metric_columns()
    return counts.select(*groups, *[v.alias(k) for k, v in m.items()])


def confusion_from_counts(counts: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                          inclusive: bool = False) -> DataFrame:
    """tn, fp, fn, tp per group from score counts."""
    p = F.col("p")
    pred = p >= threshold if inclusive else p > threshold
    return counts.groupBy(*groups).agg(
        F.sum(F.when(~pred, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(pred, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(pred, F.col("pos")).otherwise(0)).cast("long").alias("tp"))


def _outcomes(scored: DataFrame) -> DataFrame:
    """``scored`` with ``pos`` and ``neg``: itself if it holds score counts, else one outcome per row."""
    if is_counts(scored):
        return scored
    label = F.col("label").cast("long")
    return scored.withColumns({"pos": label, "neg": 1 - label})


def log_loss(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean negative log-likelihood with p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("p"), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    total = F.col("pos") * -F.log(p) + F.col("neg") * -F.log(1.0 - p)
    return _outcomes(scored).groupBy(*groups).agg((F.sum(total) / F.sum(F.col("pos") + F.col("neg"))).alias("log_loss"))


def calibration_bins(scored: DataFrame, groups: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Non-empty right-closed equal-width bins: n, mean_p, observed_rate."""
    n = F.col("pos") + F.col("neg")
    return (_outcomes(scored).groupBy(*groups, right_closed_bin(F.col("p"), n_bins).alias("bin"))
            .agg(F.sum(n).cast("long").alias("n"), (F.sum(F.col("p") * n) / F.sum(n)).alias("mean_p"),
                 (F.sum("pos") / F.sum(n)).alias("observed_rate")))


def calibration_summary(scored: DataFrame, groups: Sequence[str], n_bins: int = 10,
                        ece_limit: float = 0.05) -> DataFrame:
    """Number of scores, Brier score, ECE over right-closed bins, verdict and score spread per group.

    One pass over the scores: sums per bin give the sums per group.
    """
    n, p = F.col("pos") + F.col("neg"), F.col("p")
    bins = _outcomes(scored).groupBy(*groups, right_closed_bin(p, n_bins).alias("bin")).agg(
        F.sum(n).alias("_n"), F.sum("pos").alias("_pos"), F.sum(p * n).alias("_s1"), F.sum(p * p * n).alias("_s2"),
        F.sum(F.col("pos") * (p - 1.0) ** 2 + F.col("neg") * p ** 2).alias("_error"),
        F.min("p").alias("_min"), F.max("p").alias("_max"))
    total = F.sum("_n")
    mean = F.sum("_s1") / total
    ece = F.sum(F.abs(F.col("_pos") - F.col("_s1"))) / total
    return bins.groupBy(*groups).agg(
        total.cast("long").alias("n"), (F.sum("_error") / total).alias("brier"), ece.alias("ece"),
        (ece < ece_limit).alias("well_calibrated"), mean.alias("mean_p"),
        F.sqrt(F.greatest(F.sum("_s2") / total - mean ** 2, F.lit(0.0))).alias("std_p"),
        F.min("_min").alias("min_p"), F.max("_max").alias("max_p"))


def score_histogram(scored: DataFrame, groups: Sequence[str], n_bins: int = 30) -> DataFrame:
    """Density of ``p`` in ``n_bins`` equal bins over each (group, label)'s own range; empty bins kept."""
    g = list(groups) + ["label"]
    counts = as_counts(scored, list(groups))
    long = counts.select(*groups, "p", F.expr("stack(2, 1, pos, 0, neg) as (label, cnt)")).filter("cnt > 0")
    ranges = long.groupBy(*g).agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.sum("cnt").alias("_n"))
    ranges = ranges.withColumn("_w", (F.col("hi") - F.col("lo")) / n_bins)
    # One small row per (group, label), joined back to the equally small counts.
    binned = (long.join(ranges, g)
              .groupBy(*g, left_closed_bin(F.col("p"), F.col("lo"), F.col("_w"), n_bins).alias("bin"))
              .agg(F.sum("cnt").cast("long").alias("count")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins))))
    out = grid.join(binned, [*g, "bin"], "left")
    density = F.when(F.col("_w") > 0, F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * F.col("_w")))
    return out.select(*g, "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).alias("count"),
                      density.alias("density"))
