"""Every job with a SQL statement of its result returns what DuckDB computes over the same tables."""

import pytest

from churnlab.plans import evaluation, maintenance, segments, subscribers
from tests.oracle import assert_matches


def test_ingest_matches_cleaning_sql(spark, sf001):
    assert_matches(maintenance.subscriber_ingest(spark, sf001), subscribers.CLEAN_SUBSCRIBERS_SQL, sf001)


def test_approx_auc_within_tolerance(spark, sf001):
    exact = {r.run_id: r.roc_auc for r in evaluation.roc_auc(spark, sf001).collect()}
    approx = {r.run_id: r.roc_auc for r in evaluation.approx_roc_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None and approx[k] is None) or abs(v - approx[k]) <= 0.005


def test_approx_profiles_keep_exact_counts(spark, sf001):
    exact = {(r.run_id, r.segment): r for r in segments.segment_profiles(spark, sf001).collect()}
    approx = {(r.run_id, r.segment): r for r in segments.approx_segment_profiles(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k]["count"] == approx[k]["count"] for k in exact)


def test_approx_medians_rank_within_one_percent(spark, sf001):
    from pyspark.sql import functions as F
    from churnlab.functions.bands import load_bands
    from churnlab.operators.scored import scored_rows
    from churnlab.plans.segments import assign_segments
    approx = segments.approx_segment_profiles(spark, sf001)
    seg = assign_segments(scored_rows(spark, sf001, ["tenure", "MonthlyCharges", "TotalCharges"]),
                          load_bands(spark, sf001))
    for col, med in [("tenure", "median_tenure"), ("MonthlyCharges", "median_monthly"), ("TotalCharges", "median_total")]:
        joined = seg.filter(F.col(col).isNotNull()).join(approx.select("run_id", "segment", med), ["run_id", "segment"])
        ranks = joined.groupBy("run_id", "segment").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(col) < F.col(med)).alias("below"),
            F.count_if(F.col(col) <= F.col(med)).alias("at_or_below"))
        # Some rank of the chosen value lies within 1% of n from the middle rank.
        bad = ranks.filter((F.col("at_or_below") < F.col("n") / 2 - F.col("n") * 0.01 - 1)
                           | (F.col("below") > F.col("n") / 2 + F.col("n") * 0.01 + 1))
        assert bad.count() == 0, col


def test_explorer_lookup_by_customer(spark, sf001):
    top = segments.explore_customers(spark, sf001).first()
    one = segments.explore_customers(spark, sf001, customer_id=" " + top.customer_key.lower() + " ").collect()
    assert [(r.customer_key, r.p) for r in one] == [(top.customer_key, top.p)]
