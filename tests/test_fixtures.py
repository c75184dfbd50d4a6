"""Exact values on small hand-built inputs: cleaning, features and the worked business examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlab.functions.bands import DEFAULT_BANDS, DEFAULT_COSTS, band_of
from churnlab.models.prepare import split_sizes, stratified_split
from churnlab.operators import evaluation as ev
from churnlab.operators import ranking
from churnlab.operators.cleaning import add_features, clean_subscribers, median_monthly_charge
from churnlab.plans.business import _impact, campaign_outcomes, campaign_roi_table, threshold_table
from churnlab.plans.segments import allocate_budget
from churnlab.plans.subscribers import cleaning_comparison
from churnlab.sources.tables import SUBSCRIBER_SCHEMA

TS = dt.datetime(2026, 1, 1)

# Five raw subscriber rows, made up for the test.
RAW = [
    ("A1", "Female", 0, "No", "No", 7, "Yes", "Yes", "DSL", "Yes", "No", "No", "No", "Yes", "No", "Month-to-month",
     "No", "Mailed check", 48.40, "331.60", "Yes", TS),
    ("A2", "Male", 1, "No", "No", 26, "Yes", "No", "Fiber optic", "No", "Yes", "No", "Yes", "No", "No", "One year",
     "Yes", "Bank transfer (automatic)", 91.25, "2372.50", "No", TS),
    ("A3", "Female", 0, "No", "Yes", 3, "Yes", "No", "No", "No internet service", "No internet service",
     "No internet service", "No internet service", "No internet service", "No internet service", "Two year", "No",
     "Mailed check", 19.60, "", "No", TS),
    ("A4", "Male", 1, "Yes", "No", 60, "No", "No phone service", "DSL", "No", "Yes", "No", "No", "No", "No",
     "Two year", "Yes", "Credit card (automatic)", 35.10, "2106.00", "No", TS),
    ("A5", "Female", 0, "Yes", "Yes", 13, "Yes", "Yes", "Fiber optic", "No", "No", "No", "No", "Yes", "Yes",
     "Month-to-month", "Yes", "Electronic check", 99.90, "1303.70", "Yes", TS),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, SUBSCRIBER_SCHEMA)


def test_cleaning_fills_blank_total_and_encodes_label(raw):
    rows = clean_subscribers(raw).orderBy("customerID").collect()
    assert [r.TotalCharges for r in rows] == [331.6, 2372.5, 19.6, 2106.0, 1303.7]
    assert [r.Churn for r in rows] == [1, 0, 0, 0, 1]
    assert len(rows) == 5


def test_features_match_worked_values(raw):
    cleaned = clean_subscribers(raw)
    assert median_monthly_charge(cleaned) == 48.4
    rows = add_features(cleaned, 48.4).orderBy("customerID").collect()
    assert [r.tenure_group for r in rows] == ["0-12", "25-48", "0-12", "49-72", "13-24"]
    assert [r.is_new_customer for r in rows] == [0, 0, 1, 0, 0]
    charges, totals, months = [48.4, 91.25, 19.6, 35.1, 99.9], [331.6, 2372.5, 19.6, 2106.0, 1303.7], [7, 26, 3, 60, 13]
    assert [r.monthly_to_total_ratio for r in rows] == pytest.approx([c / (t + 1) for c, t in zip(charges, totals)])
    assert [r.avg_monthly_charge for r in rows] == pytest.approx([t / (m + 1) for t, m in zip(totals, months)])
    assert [r.charge_consistency for r in rows] == pytest.approx(
        [c * (m + 1) / t for c, t, m in zip(charges, totals, months)])
    assert [r.high_monthly_charge for r in rows] == [0, 1, 0, 0, 1]
    assert [r.service_count for r in rows] == [5, 4, 1, 2, 5]
    assert [r.has_premium_support for r in rows] == [1, 1, 0, 0, 0]
    assert [r.has_streaming for r in rows] == [1, 0, 0, 0, 1]
    assert [r.contract_value for r in rows] == [0, 1, 2, 2, 0]
    assert [r.auto_payment for r in rows] == [0, 1, 0, 1, 0]
    assert [r.has_family for r in rows] == [0, 0, 1, 1, 1]
    assert [r.is_senior_alone for r in rows] == [0, 1, 0, 0, 0]


def test_tenure_bands_are_right_closed(spark):
    df = spark.createDataFrame([(t,) for t in [-1, 0, 12, 13, 24, 48, 72, 73, None]], "tenure int")
    from churnlab.functions.features import tenure_group
    got = [r[0] for r in df.select(tenure_group()).collect()]
    assert got == [None, "0-12", "0-12", "13-24", "13-24", "25-48", "49-72", "72+", None]


def test_split_sizes_and_fractions():
    assert split_sizes(7043) == (4930, 1056, 1057)
    assert split_sizes(90) == (63, 13, 14) and split_sizes(170) == (119, 25, 26)
    assert all(split_sizes(n)[0] == n * 7 // 10 for n in range(0, 5000, 10))
    with pytest.raises(ValueError):
        split_sizes(100, (0.7, 0.2, 0.2))


def test_stratified_split_of_repeated_fixture(spark, raw):
    cleaned = clean_subscribers(raw)
    rep = cleaned.crossJoin(spark.range(20).withColumnRenamed("id", "rep")).select(
        F.concat_ws("-", "customerID", "rep").alias("customer_key"), F.col("Churn").alias("label"))
    counts = {(r.split, r.label): r["count"] for r in stratified_split(rep).groupBy("split", "label").count().collect()}
    assert counts[("train", 0)] + counts[("train", 1)] == 70
    assert counts[("train", 1)] == 28 and counts[("val", 1)] == 6 and counts[("test", 1)] == 6
    assert counts[("val", 0)] + counts[("val", 1)] == 15


SMALL = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)]


def test_auc_average_precision_and_brier(spark):
    df = spark.createDataFrame(SMALL, "p double, label int")
    assert round(ranking.roc_auc(df, []).first()["roc_auc"], 6) == 0.75
    assert round(ranking.average_precision(df, []).first()["pr_auc"], 6) == 0.833333
    assert round(ev.calibration_summary(df, []).first()["brier"], 6) == 0.158125
    assert round(ranking.binned_roc_auc(df, []).first()["roc_auc"], 6) == 0.75


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.2, 1), (0.7, 1)], "p double, label int")
    assert ranking.roc_auc(df, []).first()["roc_auc"] is None


def test_calibration_bins_put_edges_on_the_right(spark):
    df = spark.createDataFrame([(0.0, 0), (0.1, 0), (0.3, 1), (0.30000000000000004, 1), (1.0, 1)], "p double, label int")
    bins = sorted(r.bin for r in ev.calibration_bins(df, []).collect())
    assert bins == [1, 3, 4, 10]


def _counts(spark, tn=700, fp=77, fn=133, tp=147):
    return spark.createDataFrame([("r", tn, fp, fn, tp)], "run_id string, tn long, fp long, fn long, tp long")


def test_business_impact_worked_example(spark):
    r = _impact(_counts(spark), DEFAULT_COSTS).first()
    assert (r.model_net, r.no_action_net, r.contact_all_net, r.savings_vs_no_action) == (-15400, -140000, 34300, 124600)
    assert r.best_strategy == "other"


def test_threshold_costs_worked_example(spark):
    # 147 churners and 77 non-churners above 0.5, 133 churners and 700 non-churners below.
    rows = [(0.9, 1)] * 147 + [(0.9, 0)] * 77 + [(0.1, 1)] * 133 + [(0.1, 0)] * 700
    df = spark.createDataFrame(rows, "p double, label int").withColumn("run_id", F.lit("r"))
    r = threshold_table(df, DEFAULT_COSTS, grid=[0.5]).first()
    assert (r.total_cost, r.potential_savings, r.net_savings) == (74200, 58800, 51100)


def test_campaign_worked_example(spark):
    counts = spark.createDataFrame([("r", 1057, 280, 222, 146)],
                                   "run_id string, n long, n_pos long, targeted_contacted long, targeted_reached long")
    out = campaign_outcomes(counts, F.lit(500.0), F.lit(100.0), F.lit(0.5))
    nets = {r.strategy: r.net for r in out.collect()}
    assert nets == {"no_action": -140000, "blanket": -105700, "targeted": -89200}
    roi = campaign_roi_table(out, F.lit(12)).first()
    assert roi.saving_vs_no_action == 50800 and roi.annual_saving == 50800 * 12


def test_default_bands_on_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.2, 0.5, 0.8, 1.0, 1.01, float("nan"), None]], "p double")
    got = [r[0] for r in df.select(band_of(F.col("p"), DEFAULT_BANDS)["segment"]).collect()]
    assert got == ["Safe", "Monitor", "At Risk", "Critical", "Critical", None, None, None]


def test_budget_skips_segments_that_no_longer_fit(spark):
    value = spark.createDataFrame(
        [("r", "A", 5000.0, 30.0, True), ("r", "B", 13000.0, 20.0, True), ("r", "C", 3000.0, 10.0, True)],
        "run_id string, segment string, investment double, roi_pct double, recommended boolean")
    bands = spark.createDataFrame([("A", 1, None)], "segment string, priority int, action string")
    got = [(r.segment, r.choice, r.remaining, r.priority, r.action)
           for r in allocate_budget(value, bands, 9000.0).orderBy("choice").collect()]
    assert got == [("A", 1, 4000.0, 1, "Contact customer"), ("C", 2, 1000.0, 0, "Contact customer")]


def test_scorecard_worked_example(spark):
    from churnlab.plans.scenarios import what_if_frame
    from churnlab.functions.scorecard import scorecard_points
    row = [("K", "Month-to-month", 12, 70.0, "No", "No", "Fiber optic", "Electronic check", "Yes")]
    df = spark.createDataFrame(row, "customer_key string, Contract string, tenure int, MonthlyCharges double, "
                                    "TechSupport string, OnlineSecurity string, InternetService string, "
                                    "PaymentMethod string, PaperlessBilling string")
    assert df.select(scorecard_points()).first()[0] == 812
    got = {r.scenario: r.p_new for r in what_if_frame(df).collect()}
    assert got["two_year"] == 0.412 and got["one_year"] == 0.562
    assert got["tech_support"] == 0.712 and got["security"] == 0.732 and got["credit_card"] == 0.712


def test_cleaning_report_counts_before_and_after(raw):
    row = cleaning_comparison(raw, clean_subscribers(raw)).first()
    assert (row.raw_rows, row.raw_cols, row.clean_rows, row.churners, row.stayers, row.churn_rate) == (5, 22, 5, 2, 3, 0.4)
    assert row.missing_before == 0 and row.types_after["TotalCharges"] == "double" and row.types_after["Churn"] == "int"
    assert row.columns_removed == sorted(set(raw.columns) - set(row.types_after))
    assert cleaning_comparison(raw.limit(0), clean_subscribers(raw.limit(0))).first().churn_rate is None
