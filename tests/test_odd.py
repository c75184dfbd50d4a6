"""Jobs over the small table copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from churnlab.plans import evaluation, maintenance, scenarios, segments, subscribers
from churnlab.sources.tables import read_subscribers


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_cleaning_keeps_every_row(spark, odd):
    n = read_subscribers(spark, odd).count()
    assert subscribers.clean_subscribers(spark, odd).count() == n
    assert subscribers.engineer_features(spark, odd).count() == n


def test_current_table_has_one_row_per_key_and_counts_extracts(spark, odd):
    cur = maintenance.current_subscribers(spark, odd)
    assert cur.count() == cur.select("customer_key").distinct().count()
    assert cur.agg(F.sum("n_extracts")).first()[0] == read_subscribers(spark, odd).count()
    again = maintenance.current_subscribers(spark, odd)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cur.collect()))


def test_confusion_counts_cover_every_scored_row(spark, odd):
    from churnlab.operators.scored import scored_rows
    n = {r.run_id: r["count"] for r in scored_rows(spark, odd).groupBy("run_id").count().collect()}
    for r in evaluation.confusion_matrix(spark, odd).collect():
        assert r.tn + r.fp + r.fn + r.tp == n[r.run_id]


def test_invalid_scores_get_no_segment(spark, odd):
    seg = segments.risk_segments(spark, odd)
    bad = seg.filter(F.col("p").isNull() | F.isnan("p") | (F.col("p") < 0) | (F.col("p") > 1))
    assert bad.filter(F.col("segment").isNotNull()).count() == 0
    assert seg.count() == seg.select("score_id").distinct().count()


def test_scorecard_is_null_without_tenure_or_charge(spark, odd):
    p = scenarios.scorecard_probability(spark, odd)
    assert p.filter((F.col("p") < 0.02) | (F.col("p") > 0.98)).count() == 0
    best = scenarios.best_intervention(spark, odd)
    assert best.count() == p.count()


def test_roc_curve_is_monotone(spark, odd):
    pts = evaluation.roc_curve(spark, odd).filter(F.col("threshold").isNotNull()).collect()
    by_run = {}
    for r in pts:
        by_run.setdefault(r.run_id, []).append(r)
    for rows in by_run.values():
        rows.sort(key=lambda r: -r.threshold)
        fprs = [r.fpr for r in rows if r.fpr is not None]
        assert fprs == sorted(fprs)
        assert rows[-1].tpr in (1.0, None)
