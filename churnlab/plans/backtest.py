"""Judge deployed churn scores by what customers did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.bands import load_bands, segment_of
from churnlab.functions.cleaning import customer_key
from churnlab.operators.asof import first_after
from churnlab.operators.scored import heavy_customers, read_scores, valid_probability
from churnlab.sources.tables import read_subscribers


def judge_scores(scores: DataFrame, extracts: DataFrame, heavy: DataFrame) -> DataFrame:
    """Valid score events, once each, with ``churned``: whether the customer's next extract says so.

    The next extract is the first with a later ``extracted_at`` than the event's
    ``scored_at``; null without one. Where several share that time, a churned one wins.
    """
    events = (scores.filter(valid_probability(F.col("churn_probability")))
              .select("score_id", customer_key("customer_id").alias("customer_key"), "run_id", "scored_at", F.col("churn_probability").alias("p"))
              .dropDuplicates(["score_id"]))
    outcomes = (extracts.groupBy(customer_key("customerID").alias("customer_key"), "extracted_at")
                .agg(F.max(F.coalesce(F.col("Churn") == "Yes", F.lit(False))).alias("churned")))
    judged = first_after(events, outcomes, "customer_key", "scored_at", "extracted_at", heavy, F.col("score_id"))
    return judged.withColumn("churned", F.col("event.churned")).drop("event")


def outcome_backtest(spark: SparkSession, base_dir: str, band_set: str = "default") -> DataFrame:
    """Predicted and actual churn per run, month and risk segment."""
    judged = judge_scores(read_scores(spark, base_dir), read_subscribers(spark, base_dir), heavy_customers(spark, base_dir))
    known = F.col("churned").isNotNull()
    rates = (judged.groupBy("run_id", F.date_format("scored_at", "yyyy-MM").alias("month"),
                            segment_of(F.col("p"), load_bands(spark, base_dir, band_set)).alias("segment"))
             .agg(F.count("*").alias("n_scores"), F.count_if(known).alias("n_judged"), F.avg(F.when(known, F.col("p"))).alias("predicted_rate"),
                  F.avg(F.col("churned").cast("double")).alias("actual_rate")))
    return rates.withColumn("gap", F.col("actual_rate") - F.col("predicted_rate"))


OUTCOME_BACKTEST_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) score_id, upper(trim(customer_id)) AS k, run_id, scored_at, churn_probability AS p FROM score_log
           WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1),
e AS (SELECT upper(trim(customerID)) AS k, extracted_at, max(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS churned FROM subscribers GROUP BY ALL),
first_later AS (SELECT s.score_id, min(e.extracted_at) AS extracted_at FROM s JOIN e ON s.k = e.k AND e.extracted_at > s.scored_at GROUP BY ALL),
j AS (SELECT s.*, e.churned, (SELECT b.segment FROM risk_bands b WHERE b.band_set = 'default'
          AND ((s.p >= b.lower_bound AND s.p < b.upper_bound) OR (s.p = 1.0 AND b.upper_bound = 1.0)) ORDER BY b.definition_order DESC LIMIT 1) AS segment
      FROM s LEFT JOIN first_later f USING (score_id) LEFT JOIN e ON e.k = s.k AND e.extracted_at = f.extracted_at)
SELECT run_id, strftime(scored_at, '%Y-%m') AS month, segment, count(*) AS n_scores, count(churned) AS n_judged,
       avg(p) FILTER (churned IS NOT NULL) AS predicted_rate, avg(churned) AS actual_rate,
       avg(churned) - avg(p) FILTER (churned IS NOT NULL) AS gap
FROM j GROUP BY ALL"""
