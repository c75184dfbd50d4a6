"""As-of join, exact medians and heavy keys against plain Python, on tables made up for these tests."""

import statistics
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnlab.operators.asof import first_after
from churnlab.operators.medians import exact_medians
from churnlab.operators.scored import join_scores
from churnlab.operators.skew import heavy_keys
from churnlab.plans import backtest, segments
from tests.oracle import assert_matches


def test_first_event_after_each_fact(spark):
    rng = np.random.default_rng(1)
    facts = [(i, "hot" if i % 2 else f"k{i % 7}", int(rng.integers(0, 50))) for i in range(600)] + [(900, None, 3), (901, "k1", None), (902, "nobody", 1)]
    events = [(k, t, t * 10) for k in ["hot", *[f"k{i}" for i in range(5)]] for t in sorted({int(x) for x in rng.integers(0, 50, 6)})] + [("k1", None, 5), (None, 9, 5)]
    f, e = spark.createDataFrame(facts, "id int, k string, at int"), spark.createDataFrame(events, "k string, t int, v int")
    heavy = heavy_keys(f, "k", part_rows=60)
    assert {r.k: r.parts for r in heavy.collect()} == {"hot": 5}
    got = {r.id: r.event and (r.event.t, r.event.v) for r in first_after(f, e, "k", "at", "t", heavy, F.col("id")).collect()}
    want = {i: min(((t, v) for key, t, v in events if key == k and t is not None and at is not None and t > at), default=None) if k else None
            for i, k, at in facts}
    assert got == want


def test_heavy_customers_are_spread_over_tasks(spark):
    rows = [(i, "busy" if i % 3 else f"c{i}") for i in range(900)]
    scores = spark.createDataFrame(rows + rows[:50], "score_id long, customer_id string")
    labelled = spark.createDataFrame([("BUSY", 1)] + [(f"C{i}", 0) for i in range(0, 900, 6)], "customer_key string, label int")
    heavy = spark.createDataFrame([("BUSY", 6)], "customer_key string, parts long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_scores(scores, labelled, heavy)
        got = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter(r.score_id for r in got) == Counter(i for i, c in rows if c == "busy" or i % 6 == 0)
    assert len({r.task for r in got if r.customer_key == "BUSY"}) > 2


def test_medians_equal_sorting(spark):
    rng = np.random.default_rng(2)
    groups = {"even": rng.normal(size=500).tolist(), "odd": rng.normal(size=501).round(1).tolist(), "one": [3.0], "same": [2.0] * 9,
              "apart": [*np.linspace(0, 1e-9, 300), *np.linspace(1e9, 1e9 + 1, 300)], "huge": [-1.7e308, 1.7e308, 1.7e308, 5.0, -2.0],
              "skewed": [0.0] * 400 + (10.0 ** rng.uniform(-9, 9, 399)).tolist()}
    counts = [(g, float(v), n) for g, values in groups.items() for v, n in Counter(values).items()]
    got = {r.g: r.median for r in exact_medians(spark.createDataFrame(counts, "g string, value double, n long"), ["g"], sorted_together=10).collect()}
    assert {g: round(m, 12) for g, m in got.items()} == {g: round(statistics.median(v) if g != "huge" else 5.0, 12) for g, v in groups.items()}


def test_backtest_equals_its_sql(spark, sf0001, sf001):
    assert_matches(backtest.outcome_backtest(spark, sf001), backtest.OUTCOME_BACKTEST_SQL, sf001)


def test_feature_profiles_equal_their_sql(spark, sf0001):
    profiles = segments.segment_feature_profiles(spark, sf0001)
    assert_matches(profiles, segments.SEGMENT_FEATURE_PROFILES_SQL, sf0001)
    assert_matches(segments.segment_profiles(spark, sf0001), segments.SEGMENT_PROFILES_SQL, sf0001)


def test_scored_join_takes_more_tasks_for_a_larger_log(spark, sf0001, monkeypatch):
    from churnlab.operators import scored
    plan = lambda: scored.scored_rows(spark, sf0001).groupBy("run_id", "customer_key").count()._jdf.queryExecution().executedPlan().toString()
    usual = plan()
    monkeypatch.setattr(scored, "TASK_BYTES", scored.size(spark, f"{sf0001}/score_log.parquet") // 40)
    assert scored.join_tasks(spark, sf0001) >= 40
    assert f", {scored.join_tasks(spark, sf0001)})" in plan() and ", 40)" not in usual
    # Grouping by customer needs no further shuffle of the scores.
    assert "hashpartitioning(run_id" not in plan()


def test_tasks_of_the_scored_join_stay_small_as_the_log_grows(spark, sf0001, monkeypatch):
    from churnlab.operators import scored
    monkeypatch.setattr(scored, "size", lambda *_: 1 << 30)
    assert scored.join_tasks(spark, sf0001) >= 256
