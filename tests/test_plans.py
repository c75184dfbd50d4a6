"""Physical-plan properties that keep the jobs scalable."""

from pyspark.sql import functions as F

from churnlab.operators.scored import heavy_customers
from churnlab.plans import evaluation, segments, subscribers


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python_and_no_single_partition_over_rows(spark, sf001):
    jobs = [evaluation.roc_auc, evaluation.average_precision, evaluation.roc_curve, evaluation.calibration_assessment,
            evaluation.monthly_run_monitoring, segments.segment_profiles, segments.top_risk_customers,
            subscribers.churn_by_dimension]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan, job.__name__
        assert "SinglePartition" not in plan, job.__name__


def test_top_risk_limits_each_run_before_the_shuffle(spark, sf001):
    plan = _plan(segments.top_risk_customers(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_run_filter_reaches_the_score_log_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    run = segments.busiest_run(spark, sf001)
    df = segments.explore_customers(spark, sf001, run_id=run)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(run_id,{run})" in plan


def test_score_log_is_read_once_per_metric_job(spark, sf001):
    # The counts checkpoint leaves one scan of the score log per scored branch (cold and hot keys).
    counts_plan = _plan(evaluation.roc_auc(spark, sf001))
    assert counts_plan.count("score_log") <= 2


def test_simple_metrics_aggregate_scored_rows_directly(spark, sf001):
    for job in [evaluation.log_loss, evaluation.calibration_curve, evaluation.calibration_assessment]:
        plan = _plan(job(spark, sf001))
        assert "score_log" in plan and "ExistingRDD" not in plan, job.__name__


def test_heavy_customers_are_part_of_the_plan(spark, sf001):
    heavy = heavy_customers(spark, sf001, part_rows=1000)
    assert "ExistingRDD" not in _plan(heavy) and heavy.count() and heavy.columns == ["customer_key", "parts"]


def test_large_score_tables_get_more_ranges(spark, monkeypatch):
    from churnlab.operators import ranking
    rows = spark.range(20_000).select(F.lit("r").alias("run_id"), (F.col("id") / 20_000).alias("p"),
                                      (F.col("id") % 2).alias("pos"), ((F.col("id") + 1) % 2).alias("neg"))
    auc = ranking.roc_auc(rows, ["run_id"]).first()["roc_auc"]
    monkeypatch.setattr(ranking, "RANGE_ROWS", 500)
    sizes = [r["count"] for r in ranking.score_ranges(rows, ["run_id"]).groupBy("_b").count().collect()]
    assert max(sizes) < 1000 and ranking.roc_auc(rows, ["run_id"]).first()["roc_auc"] == auc


def test_crowded_scores_fill_no_single_range(spark):
    from churnlab.operators import ranking
    rows = spark.range(20_000).select(F.lit("r").alias("run_id"), (F.lit(0.5) + F.col("id") * 5e-8).alias("p"),
                                      (F.col("id") % 2).alias("pos"), ((F.col("id") + 1) % 2).alias("neg"))
    # Small tables would be read by one task; here each range keeps its own.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in ranking.score_ranges(rows, ["run_id"]).groupBy("run_id", "_b").count().collect()]
        auc = ranking.roc_auc(rows, ["run_id"]).first()["roc_auc"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 8 and max(sizes) < 20_000 / 4
    assert abs(auc - 0.50005) < 1e-12  # each positive beats one more negative than the one before it
