"""Evaluation of deployed scoring runs against observed churn.

Every job reads the score log and the subscriber extract, keeps each valid
scoring event once, labels it from the customer's current row and evaluates
per run. See :func:`churnlab.operators.scored.scored_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from churnlab.functions.bins import LEFT_CLOSED_BIN_30_SQL, RIGHT_CLOSED_BIN_10_SQL
from churnlab.operators import evaluation as ev
from churnlab.operators import ranking
from churnlab.operators.scored import scored_rows
from churnlab.plans.sqlparts import SCORED_ROWS_CTE
from churnlab.sources.tables import read_table

RUN = ["run_id"]


def _scored(spark, base_dir, cols=()):
    return scored_rows(spark, base_dir, cols)


# ---------------------------------------------------------------- confusion and metrics

def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per run at a strict threshold."""
    return ev.confusion_counts(_scored(spark, base_dir), RUN, threshold)


CONFUSION_MATRIX_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, count(*) FILTER (WHERE p <= 0.5 AND label = 0) AS tn,
       count(*) FILTER (WHERE p > 0.5 AND label = 0) AS fp,
       count(*) FILTER (WHERE p <= 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE p > 0.5 AND label = 1) AS tp
FROM scored GROUP BY run_id"""


def classification_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and macro F1 per run."""
    return ev.classification_metrics(_scored(spark, base_dir), RUN, threshold)


_METRICS_FROM_COUNTS_SQL = """
SELECT run_id, tn + fp + fn + tp AS n,
  CASE WHEN tn+fp+fn+tp > 0 THEN (tp+tn)/(tn+fp+fn+tp) ELSE 0 END AS accuracy,
  CASE WHEN tp+fp > 0 THEN tp/(tp+fp) ELSE 0 END AS precision,
  CASE WHEN tp+fn > 0 THEN tp/(tp+fn) ELSE 0 END AS recall,
  CASE WHEN 2*tp+fp+fn > 0 THEN 2*tp/(2*tp+fp+fn) ELSE 0 END AS f1,
  ((CASE WHEN 2*tp+fp+fn > 0 THEN 2*tp/(2*tp+fp+fn) ELSE 0 END)
   + (CASE WHEN 2*tn+fp+fn > 0 THEN 2*tn/(2*tn+fp+fn) ELSE 0 END)) / 2 AS f1_macro
FROM counts"""

CLASSIFICATION_METRICS_SQL = ("WITH " + SCORED_ROWS_CTE + ", counts AS ("
                              + CONFUSION_MATRIX_SQL.split(SCORED_ROWS_CTE, 1)[1] + ")"
                              + _METRICS_FROM_COUNTS_SQL)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC per run (ties count one half); NULL with one class."""
    return ranking.roc_auc(ranking.score_counts(_scored(spark, base_dir), RUN), RUN)


_CUMULATIVE_SQL = """,
c AS (SELECT run_id, p, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY run_id, p),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY p
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_lt,
             sum(pos) OVER (PARTITION BY run_id ORDER BY p DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_ge,
             sum(neg) OVER (PARTITION BY run_id ORDER BY p DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_ge,
             sum(pos) OVER (PARTITION BY run_id) AS n_pos, sum(neg) OVER (PARTITION BY run_id) AS n_neg
      FROM c)"""

ROC_AUC_SQL = "WITH " + SCORED_ROWS_CTE + _CUMULATIVE_SQL + """
SELECT run_id, CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
                    THEN sum(pos * (neg_lt + neg / 2.0)) / (max(n_pos) * max(n_neg)) END AS roc_auc
FROM w GROUP BY run_id"""


def approx_roc_auc(spark: SparkSession, base_dir: str, bins: int = 16384) -> DataFrame:
    """ROC AUC per run from binned scores: one small aggregate, no join back."""
    return ranking.binned_roc_auc(_scored(spark, base_dir), RUN, bins=bins)


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise average precision per run over its distinct scores."""
    return ranking.average_precision(ranking.score_counts(_scored(spark, base_dir), RUN), RUN)


AVERAGE_PRECISION_SQL = "WITH " + SCORED_ROWS_CTE + _CUMULATIVE_SQL + """
SELECT run_id, CASE WHEN max(n_pos) > 0 THEN sum(pos / n_pos * pos_ge / (pos_ge + neg_ge)) END AS pr_auc
FROM w GROUP BY run_id"""


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.log_loss(_scored(spark, base_dir), RUN)


LOG_LOSS_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, avg(-(label * ln(least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                 + (1 - label) * ln(1 - least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))))
       AS log_loss
FROM scored GROUP BY run_id"""


def _curve_points(spark, base_dir):
    return ranking.score_cumulatives(ranking.score_counts(_scored(spark, base_dir), RUN), RUN)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """FPR and TPR per run at every distinct score, plus the origin."""
    cum = _curve_points(spark, base_dir)
    pts = cum.select("run_id", F.col("p").alias("threshold"),
                     F.try_divide(F.col("neg_ge").cast("double"), F.col("n_neg")).alias("fpr"),
                     F.try_divide(F.col("pos_ge").cast("double"), F.col("n_pos")).alias("tpr"))
    origin = pts.select("run_id").distinct().select(
        "run_id", F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


ROC_CURVE_SQL = "WITH " + SCORED_ROWS_CTE + _CUMULATIVE_SQL + """
SELECT run_id, p AS threshold, CASE WHEN n_neg > 0 THEN neg_ge / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN pos_ge / n_pos END AS tpr FROM w
UNION ALL SELECT DISTINCT run_id, NULL, 0.0, 0.0 FROM w"""


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall per run at every distinct score, plus (recall 0, precision 1)."""
    cum = _curve_points(spark, base_dir)
    pts = cum.select("run_id", F.col("p").alias("threshold"),
                     (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
                     F.try_divide(F.col("pos_ge").cast("double"), F.col("n_pos")).alias("recall"))
    start = pts.select("run_id").distinct().select(
        "run_id", F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(start)


PR_CURVE_SQL = "WITH " + SCORED_ROWS_CTE + _CUMULATIVE_SQL + """
SELECT run_id, p AS threshold, pos_ge / (pos_ge + neg_ge) AS precision,
       CASE WHEN n_pos > 0 THEN pos_ge / n_pos END AS recall FROM w
UNION ALL SELECT DISTINCT run_id, NULL, 1.0, 0.0 FROM w"""


# ---------------------------------------------------------------- leaderboard

def run_metrics_table(scored: DataFrame) -> DataFrame:
    """The eight evaluation metrics per run: classification at 0.5, AUC, AP, log loss.

    All eight derive from one checkpointed table of score counts per run.
    """
    counts = ranking.as_counts(scored, RUN)
    conf = ev.confusion_from_counts(counts, RUN)
    m = ev.metric_columns()
    cls = conf.select(*RUN, *[v.alias(k) for k, v in m.items()])
    auc = ranking.roc_auc(counts, RUN)
    ap = ranking.average_precision(counts, RUN)
    ll = ev.log_loss(counts, RUN)
    return cls.join(auc, RUN, "left").join(ap, RUN, "left").join(ll, RUN, "left")


_LEADER_METRICS = ["accuracy", "precision", "recall", "f1", "f1_macro", "roc_auc", "pr_auc", "log_loss"]


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run, metrics rounded half-to-even to 4 places, ranked by rounded F1."""
    metrics = run_metrics_table(_scored(spark, base_dir))
    # The run table is joined without a hint: Spark broadcasts it only if its size check allows.
    names = read_table(spark, base_dir, "model_runs").select("run_id", "run_name")
    rounded = metrics.select("run_id", *[F.bround(c, 4).alias(c) for c in _LEADER_METRICS])
    joined = rounded.join(names, "run_id", "left")
    # One row per run: the ranking window sees as many rows as there are runs.
    rank = F.row_number().over(Window.orderBy(F.desc("f1"), F.asc("run_id")))
    return joined.select(rank.alias("rank"), "run_id", "run_name", *_LEADER_METRICS)


_LEADERBOARD_CORE_SQL = "WITH " + SCORED_ROWS_CTE + _CUMULATIVE_SQL + """,
counts AS (SELECT run_id, count(*) FILTER (WHERE p <= 0.5 AND label = 0) AS tn,
       count(*) FILTER (WHERE p > 0.5 AND label = 0) AS fp,
       count(*) FILTER (WHERE p <= 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE p > 0.5 AND label = 1) AS tp FROM scored GROUP BY run_id),
cls AS (""" + _METRICS_FROM_COUNTS_SQL + """),
rk AS (SELECT run_id, CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
                    THEN sum(pos * (neg_lt + neg / 2.0)) / (max(n_pos) * max(n_neg)) END AS roc_auc,
              CASE WHEN max(n_pos) > 0 THEN sum(pos / n_pos * pos_ge / (pos_ge + neg_ge)) END AS pr_auc
       FROM w GROUP BY run_id),
ll AS (SELECT run_id, avg(-(label * ln(least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                 + (1 - label) * ln(1 - least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))))
       AS log_loss FROM scored GROUP BY run_id),
lb AS (SELECT cls.run_id, r.run_name,
  round_even(accuracy, 4) AS accuracy, round_even(precision, 4) AS precision,
  round_even(recall, 4) AS recall, round_even(f1, 4) AS f1, round_even(f1_macro, 4) AS f1_macro,
  round_even(roc_auc, 4) AS roc_auc, round_even(pr_auc, 4) AS pr_auc, round_even(log_loss, 4) AS log_loss
  FROM cls JOIN rk USING (run_id) JOIN ll USING (run_id) LEFT JOIN model_runs r ON r.run_id = cls.run_id),
ranked AS (SELECT row_number() OVER (ORDER BY f1 DESC, run_id) AS rank, * FROM lb)"""

MODEL_LEADERBOARD_SQL = _LEADERBOARD_CORE_SQL + """
SELECT rank::INT AS rank, run_id, run_name, accuracy, precision, recall, f1, f1_macro, roc_auc, pr_auc, log_loss
FROM ranked"""


def strategy_tradeoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run against the leaderboard's best: F1 gap on rounded values, precision, recall."""
    lb = model_leaderboard(spark, base_dir)
    best = F.first("f1").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return lb.select("run_id", (F.col("rank") == 1).alias("recommended"),
                     F.when(F.col("rank") == 1, F.lit(0.0)).otherwise(best - F.col("f1")).alias("f1_gap"),
                     "precision", "recall")


STRATEGY_TRADEOFFS_SQL = _LEADERBOARD_CORE_SQL + """
SELECT run_id, rank = 1 AS recommended,
       CASE WHEN rank = 1 THEN 0.0 ELSE (SELECT f1 FROM ranked WHERE rank = 1) - f1 END AS f1_gap,
       precision, recall FROM ranked"""


# ---------------------------------------------------------------- calibration

def calibration_curve(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    return ev.calibration_bins(_scored(spark, base_dir), RUN, n_bins)


CALIBRATION_CURVE_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, """ + RIGHT_CLOSED_BIN_10_SQL + """ AS bin, count(*) AS n, avg(p) AS mean_p,
       avg(label::DOUBLE) AS observed_rate
FROM scored GROUP BY ALL"""


def calibration_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.calibration_summary(_scored(spark, base_dir), RUN).drop("n")


_ECE_SQL = """
bins AS (SELECT run_id, """ + RIGHT_CLOSED_BIN_10_SQL + """ AS bin, count(*) AS n, avg(p) AS mean_p,
                avg(label::DOUBLE) AS obs FROM scored GROUP BY ALL),
ece AS (SELECT run_id, sum(n * abs(obs - mean_p)) / sum(n) AS ece FROM bins GROUP BY run_id)"""

CALIBRATION_ASSESSMENT_SQL = "WITH " + SCORED_ROWS_CTE + "," + _ECE_SQL + """
SELECT s.run_id, avg((p - label) ^ 2) AS brier, any_value(ece) AS ece, any_value(ece) < 0.05 AS well_calibrated,
       avg(p) AS mean_p, stddev_pop(p) AS std_p, min(p) AS min_p, max(p) AS max_p
FROM scored s JOIN ece USING (run_id) GROUP BY s.run_id"""


def _latest_per_run_key(scored: DataFrame, run_id: str) -> DataFrame:
    one = scored.filter(F.col("run_id") == run_id)
    packed = F.struct("scored_at", "score_id", "p", "label")
    return (one.groupBy("customer_key").agg(F.max(packed).alias("_s"))
            .select("customer_key", F.col("_s.p").alias("p"), F.col("_s.label").alias("label")))


def compare_score_sets(paired: DataFrame, ece_limit: float = 0.05) -> DataFrame:
    """Brier and ECE of ``p_before`` and ``p_after`` on the same rows, and their reductions."""
    long = paired.select("label", F.expr("stack(2, 'before', p_before, 'after', p_after) as (which, p)"))
    summary = ev.calibration_summary(long, ["which"])
    piv = summary.groupBy().pivot("which", ["before", "after"]).agg(
        F.first("n").alias("n"), F.first("brier").alias("brier"), F.first("ece").alias("ece"))
    return piv.select(
        F.coalesce("before_n", F.lit(0)).alias("n"),
        F.col("before_brier").alias("brier_before"), F.col("after_brier").alias("brier_after"),
        (F.col("before_brier") - F.col("after_brier")).alias("brier_reduction"),
        F.col("before_ece").alias("ece_before"), F.col("after_ece").alias("ece_after"),
        (F.col("before_ece") - F.col("after_ece")).alias("ece_reduction"),
        (F.col("before_ece") > ece_limit).alias("calibration_needed"))


def default_run_pair(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """The two deployed runs with the most valid score events (a small grouped count)."""
    top = (read_table(spark, base_dir, "score_log").groupBy("run_id").count()
           .orderBy(F.desc("count"), F.asc("run_id")).limit(2).collect())
    return top[0]["run_id"], top[1]["run_id"]


def calibration_comparison(spark: SparkSession, base_dir: str, run_before: str | None = None,
                           run_after: str | None = None) -> DataFrame:
    """Brier and ECE of two runs on the customers both scored (latest score of each)."""
    if run_before is None or run_after is None:
        run_before, run_after = default_run_pair(spark, base_dir)
    scored = _scored(spark, base_dir)
    before = _latest_per_run_key(scored, run_before).withColumnRenamed("p", "p_before")
    after = _latest_per_run_key(scored, run_after).select("customer_key", F.col("p").alias("p_after"))
    return compare_score_sets(before.join(after, "customer_key"))


CALIBRATION_COMPARISON_SQL = "WITH " + SCORED_ROWS_CTE + """,
top AS (SELECT run_id, row_number() OVER (ORDER BY count(*) DESC, run_id) AS k FROM score_log GROUP BY run_id),
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, customer_key
          ORDER BY scored_at DESC, score_id DESC) AS rn FROM scored) WHERE rn = 1),
pair AS (SELECT b.label, b.p AS pb, a.p AS pa FROM lat b JOIN lat a USING (customer_key)
         WHERE b.run_id = (SELECT run_id FROM top WHERE k = 1) AND a.run_id = (SELECT run_id FROM top WHERE k = 2)),
long AS (SELECT 'before' AS which, label, pb AS p FROM pair UNION ALL SELECT 'after', label, pa FROM pair),
bins AS (SELECT which, """ + RIGHT_CLOSED_BIN_10_SQL + """ AS bin, count(*) AS n, avg(p) AS mean_p,
                avg(label::DOUBLE) AS obs FROM long GROUP BY ALL),
e AS (SELECT which, sum(n * abs(obs - mean_p)) / sum(n) AS ece FROM bins GROUP BY which),
b AS (SELECT which, avg((p - label) ^ 2) AS brier FROM long GROUP BY which)
SELECT (SELECT count(*) FROM pair) AS n,
  (SELECT brier FROM b WHERE which = 'before') AS brier_before,
  (SELECT brier FROM b WHERE which = 'after') AS brier_after,
  (SELECT brier FROM b WHERE which = 'before') - (SELECT brier FROM b WHERE which = 'after') AS brier_reduction,
  (SELECT ece FROM e WHERE which = 'before') AS ece_before,
  (SELECT ece FROM e WHERE which = 'after') AS ece_after,
  (SELECT ece FROM e WHERE which = 'before') - (SELECT ece FROM e WHERE which = 'after') AS ece_reduction,
  (SELECT ece FROM e WHERE which = 'before') > 0.05 AS calibration_needed"""


def score_histogram(spark: SparkSession, base_dir: str, n_bins: int = 30) -> DataFrame:
    return ev.score_histogram(ranking.score_counts(_scored(spark, base_dir), RUN), RUN, n_bins)


SCORE_HISTOGRAM_SQL = "WITH " + SCORED_ROWS_CTE + """,
r AS (SELECT run_id, label, min(p) AS lo, max(p) AS hi, count(*) AS n, (max(p) - min(p)) / 30 AS w
      FROM scored GROUP BY run_id, label),
b AS (SELECT run_id, label, """ + LEFT_CLOSED_BIN_30_SQL + """ AS bin, count(*) AS cnt
      FROM (SELECT s.run_id, s.label, s.p, r.lo, r.w FROM scored s JOIN r USING (run_id, label)) GROUP BY ALL),
g AS (SELECT r.*, unnest(range(1, 31)) AS bin FROM r)
SELECT g.run_id, g.label, g.bin::INT AS bin, g.lo, g.hi, coalesce(b.cnt, 0) AS count,
       CASE WHEN g.w > 0 THEN coalesce(b.cnt, 0) / (g.n * g.w) END AS density
FROM g LEFT JOIN b ON g.run_id = b.run_id AND g.label = b.label AND g.bin = b.bin"""


# ---------------------------------------------------------------- examples and monitoring

# Example kinds: (name, condition on p and label).
EXAMPLE_KINDS = [
    ("high_risk_churned", "p > 0.8 AND label = 1"),
    ("low_risk_stayed", "p < 0.2 AND label = 0"),
    ("uncertain", "p > 0.4 AND p < 0.6"),
]


def example_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the lowest score_id of a confident churner, a confident stayer and an uncertain case."""
    scored = _scored(spark, base_dir)
    aggs = [F.min(F.when(F.expr(cond), F.struct("score_id", "p"))).alias(f"_{i}")
            for i, (_, cond) in enumerate(EXAMPLE_KINDS)]
    per_run = scored.groupBy("run_id").agg(*aggs)
    parts = ", ".join(f"'{k}', `_{i}`" for i, (k, _) in enumerate(EXAMPLE_KINDS))
    long = per_run.selectExpr("run_id", f"stack({len(EXAMPLE_KINDS)}, {parts}) as (kind, pick)")
    return long.select("run_id", "kind", F.col("pick.score_id").alias("score_id"), F.col("pick.p").alias("p"))


EXAMPLE_CUSTOMERS_SQL = "WITH " + SCORED_ROWS_CTE + """,
k AS (SELECT * FROM (VALUES ('high_risk_churned'), ('low_risk_stayed'), ('uncertain')) t(kind)),
runs AS (SELECT DISTINCT run_id FROM scored),
pick AS (SELECT run_id, kind, min(score_id) AS score_id FROM (
   SELECT run_id, score_id, 'high_risk_churned' AS kind FROM scored WHERE p > 0.8 AND label = 1
   UNION ALL SELECT run_id, score_id, 'low_risk_stayed' FROM scored WHERE p < 0.2 AND label = 0
   UNION ALL SELECT run_id, score_id, 'uncertain' FROM scored WHERE p > 0.4 AND p < 0.6) GROUP BY ALL)
SELECT runs.run_id, k.kind, pick.score_id, s.p
FROM runs CROSS JOIN k LEFT JOIN pick ON pick.run_id = runs.run_id AND pick.kind = k.kind
LEFT JOIN (SELECT DISTINCT score_id, p FROM scored) s ON s.score_id = pick.score_id"""


def utc_month(ts):
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def monthly_run_monitoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and UTC calendar month of scoring: volume, mean score, ROC AUC, Brier and ECE."""
    scored = _scored(spark, base_dir).withColumn("month", utc_month(F.col("scored_at")))
    g = ["run_id", "month"]
    counts = ranking.score_counts(scored, g)
    cal = ev.calibration_summary(counts, g).select(*g, "brier", "ece", "mean_p")
    n = counts.groupBy(*g).agg(F.sum(F.col("pos") + F.col("neg")).cast("long").alias("n"))
    auc = ranking.roc_auc(counts, g)
    return n.join(cal, g).join(auc, g, "left").select(*g, "n", "mean_p", "roc_auc", "brier", "ece")


MONTHLY_RUN_MONITORING_SQL = "WITH " + SCORED_ROWS_CTE.replace(
    "SELECT s.score_id, c.customer_key, s.run_id,",
    "SELECT s.score_id, c.customer_key, s.run_id || '|' || strftime(s.scored_at AT TIME ZONE 'UTC', '%Y-%m') AS run_id,"
) + _CUMULATIVE_SQL + "," + _ECE_SQL + """,
auc AS (SELECT run_id, CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
                    THEN sum(pos * (neg_lt + neg / 2.0)) / (max(n_pos) * max(n_neg)) END AS roc_auc
        FROM w GROUP BY run_id),
st AS (SELECT run_id, count(*) AS n, avg(p) AS mean_p, avg((p - label) ^ 2) AS brier FROM scored GROUP BY run_id)
SELECT split_part(st.run_id, '|', 1) AS run_id, split_part(st.run_id, '|', 2) AS month, n, mean_p, roc_auc, brier, ece
FROM st JOIN auc USING (run_id) JOIN ece USING (run_id)"""


# Drift levels of the population stability index.
PSI_MODERATE = 0.1
PSI_MAJOR = 0.2
PSI_FLOOR = 1e-4


def score_drift(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Population stability of each run's score distribution from one UTC month to the next.

    Valid score events (each once) are counted per (run, month, right-closed
    bin): one partial aggregate. Shares are compared with the run's previous
    month present: PSI = sum over bins of (a - e) * ln(a / e), shares floored
    at 1e-4; above 0.1 is 'moderate', above 0.2 'major' drift.
    """
    from churnlab.functions.bins import right_closed_bin
    from churnlab.operators.scored import read_scores, valid_probability
    scores = (read_scores(spark, base_dir).filter(valid_probability(F.col("churn_probability")))
              .select("score_id", "run_id", "scored_at", F.col("churn_probability").alias("p")).distinct())
    binned = scores.groupBy("run_id", utc_month(F.col("scored_at")).alias("month"),
                            right_closed_bin(F.col("p"), n_bins).alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    months = binned.groupBy("run_id", "month").agg(F.sum("c").alias("n"))
    # One row per (run, month): the ordering window sees months, not scores.
    months = months.withColumn("prev_month", F.lag("month").over(Window.partitionBy("run_id").orderBy("month")))
    grid = months.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins))))
    cur = grid.join(binned, ["run_id", "month", "bin"], "left").select(
        "run_id", "month", "prev_month", "n", "bin", (F.coalesce("c", F.lit(0)) / F.col("n")).alias("a"))
    prev = cur.select("run_id", F.col("month").alias("prev_month"), "bin", F.col("a").alias("e"))
    paired = cur.filter(F.col("prev_month").isNotNull()).join(prev, ["run_id", "prev_month", "bin"])
    a = F.greatest(F.col("a"), F.lit(PSI_FLOOR))
    e = F.greatest(F.col("e"), F.lit(PSI_FLOOR))
    psi = paired.groupBy("run_id", "month", "prev_month", "n").agg(F.sum((a - e) * F.log(a / e)).alias("psi"))
    level = (F.when(F.col("psi") > PSI_MAJOR, "major").when(F.col("psi") > PSI_MODERATE, "moderate")
             .otherwise("stable"))
    return psi.select("run_id", "month", "prev_month", "n", "psi", level.alias("drift"))


SCORE_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT score_id, run_id, scored_at, churn_probability AS p FROM score_log
           WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1),
b AS (SELECT run_id, strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month, """ + RIGHT_CLOSED_BIN_10_SQL + """ AS bin,
        count(*) AS c FROM s GROUP BY ALL),
m AS (SELECT run_id, month, sum(c) AS n, lag(month) OVER (PARTITION BY run_id ORDER BY month) AS prev_month
      FROM b GROUP BY run_id, month),
g AS (SELECT m.*, unnest(range(1, 11)) AS bin FROM m),
cur AS (SELECT g.run_id, g.month, g.prev_month, g.n, g.bin, coalesce(b.c, 0) / g.n AS a
        FROM g LEFT JOIN b ON b.run_id = g.run_id AND b.month = g.month AND b.bin = g.bin)
SELECT c.run_id, c.month, c.prev_month, c.n,
       sum((greatest(c.a, 1e-4) - greatest(p.a, 1e-4)) * ln(greatest(c.a, 1e-4) / greatest(p.a, 1e-4))) AS psi,
       CASE WHEN psi > 0.2 THEN 'major' WHEN psi > 0.1 THEN 'moderate' ELSE 'stable' END AS drift
FROM cur c JOIN cur p ON p.run_id = c.run_id AND p.month = c.prev_month AND p.bin = c.bin
GROUP BY c.run_id, c.month, c.prev_month, c.n"""
