"""Model preparation, neighbour search, resampling, attributions and short model fits."""

import glob
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlab.models import prepare
from churnlab.models import training as T
from churnlab.models.treeshap import FlatTree, tree_shap
from churnlab.models.workspace import workspace
from churnlab.operators import ranking
from churnlab.operators import neighbors
from churnlab.operators.neighbors import squared_distance
from churnlab.operators.sampling import hash_cut, hash_rank
from churnlab.session import checkpoint_root


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return workspace(spark, sf001)


def test_split_is_exact_disjoint_and_stratified(ws):
    rows = ws.featured.select("customer_key", "label", "split")
    n = rows.count()
    assert rows.select("customer_key").distinct().count() == n
    sizes = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    assert (sizes["train"], sizes["val"], sizes["test"]) == prepare.split_sizes(n)
    rates = {r.split: r.rate for r in rows.groupBy("split").agg(F.avg("label").alias("rate")).collect()}
    assert max(rates.values()) - min(rates.values()) < 0.01


def test_hash_rank_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2).alias("g"))
    a = {r.k: r["rank"] for r in hash_rank(df.repartition(1), ["g"], "k", 7).collect()}
    b = {r.k: r["rank"] for r in hash_rank(df.repartition(7), ["g"], "k", 7).collect()}
    c = {r.k: r["rank"] for r in hash_rank(df.repartition(3), ["g"], "k", 7, bits=14).collect()}
    assert a == b == c
    assert sorted(v for k, v in a.items() if int(k) % 2 == 0) == list(range(1, 251))


def test_cuts_agree_with_ranks(spark):
    # Made-up keys, each four times in its group.
    df = spark.range(4000).select("id", (F.col("id") % 1000).cast("string").alias("k"), (F.col("id") % 2).cast("int").alias("g"))
    cuts = {0: (1300, 1700), 1: (0, 2000)}
    got = hash_cut(df, "g", "k", cuts, 7, bits=6)
    assert {(r.g, r.part): r["count"] for r in got.groupBy("g", "part").count().collect()} == {(0, 0): 1300, (0, 1): 400, (0, 2): 300, (1, 1): 2000}
    ranked = hash_rank(df, ["g"], "k", 7)
    low = {r.k for r in ranked.filter("g = 0 and rank <= 1300").collect()}
    assert {r.k for r in got.filter("g = 0 and part = 0").collect()} == low


def test_codes_follow_code_point_order(ws):
    rows = prepare.category_table(ws.featured).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column, []).append(r)
    assert len(by_col) == 16
    for items in by_col.values():
        items.sort(key=lambda r: r.code)
        assert [r.value for r in items] == sorted(r.value for r in items)
        assert [r.code for r in items] == list(range(len(items)))


def test_scaler_is_fitted_on_train_only(ws):
    train = ws.featured.filter("split = 'train'")
    base = {r.column: (r.mean, r.std) for r in prepare.scaler_table(train).collect()}
    assert len(base) == 16
    row = train.agg(F.avg("tenure"), F.stddev_pop("tenure")).first()
    assert math.isclose(base["tenure"][0], row[0]) and math.isclose(base["tenure"][1], row[1])


def test_matrix_has_32_features_in_table_order(ws):
    first = ws.matrix.first()
    assert len(first.features) == 32
    assert ws.spec.features[:3] == ["gender", "SeniorCitizen", "Partner"]
    assert ws.spec.features[-1] == "is_senior_alone"


def test_undersample_balances_and_repeats(ws):
    train = ws.split("train").select("customer_key", F.col("label").cast("int").alias("label"))
    a = prepare.undersample(train)
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    assert a.count() == a.select("customer_key").distinct().count()
    b = prepare.undersample(train.repartition(5))
    assert sorted(r.customer_key for r in a.collect()) == sorted(r.customer_key for r in b.collect())
    with pytest.raises(ValueError):
        prepare.undersample(train, strategy="bogus")


def exact_knn_small(points, id_col, vec_col, k):
    """Brute-force neighbours: every pair compared (small inputs only)."""
    from pyspark.sql import Window
    a = points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("_x"))
    b = points.select(F.col(id_col).alias("nb_id"), F.col(vec_col).alias("_y"))
    d = a.crossJoin(b).filter(F.col("id") != F.col("nb_id")).select(
        "id", "nb_id", F.sqrt(squared_distance(F.col("_x"), F.col("_y"))).alias("dist"))
    w = Window.partitionBy("id").orderBy("dist", "nb_id")
    return d.withColumn("nb_rank", F.row_number().over(w)).filter(F.col("nb_rank") <= k)


def test_cutting_the_seed_search_loses_no_pair(spark):
    rng = np.random.default_rng(5)
    pts = spark.createDataFrame([(i, [float(v) for v in rng.normal(size=3)]) for i in range(300)], "_id int, _x array<double>")
    pairs = [set(map(tuple, neighbors._seed_pairs(pts, 2, 4, size, 0).collect())) for size in (3, 40, 10_000)]
    assert pairs[0] == pairs[1] == pairs[2] and len(pairs[0]) > 300 * 8


def _stored(spark):
    return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/rdd-*", recursive=True))


def _random_tree(rng, depth, nf):
    left, right, feat, thr, val, cover = [], [], [], [], [], []

    def build(d, c):
        i = len(left)
        left.append(-1), right.append(-1), feat.append(0), thr.append(0.0), val.append(0.0), cover.append(c)
        if d == 0:
            val[i] = rng.normal()
            return i
        feat[i], thr[i] = int(rng.integers(nf)), rng.normal()
        cl = c * rng.uniform(0.2, 0.8)
        left[i], right[i] = build(d - 1, cl), build(d - 1, c - cl)
        return i

    build(depth, 100.0)
    return FlatTree(*(np.array(a) for a in (left, right, feat, thr, val, cover)), 1.0)


def _cond_exp(t, x, s, j=0):
    if t.left[j] < 0:
        return t.value[j]
    if t.feature[j] in s:
        return _cond_exp(t, x, s, t.left[j] if x[t.feature[j]] <= t.threshold[j] else t.right[j])
    a, b = t.left[j], t.right[j]
    return (t.cover[a] * _cond_exp(t, x, s, a) + t.cover[b] * _cond_exp(t, x, s, b)) / t.cover[j]


def test_tree_shap_equals_brute_force_shapley():
    rng = np.random.default_rng(0)
    nf = 4
    for _ in range(10):
        tree = _random_tree(rng, int(rng.integers(1, 5)), nf)
        x = rng.normal(size=(5, nf))
        phi = tree_shap(tree, x, nf)
        for r in range(len(x)):
            for i in range(nf):
                others = [k for k in range(nf) if k != i]
                want = sum(math.factorial(len(s)) * math.factorial(nf - len(s) - 1) / math.factorial(nf)
                           * (_cond_exp(tree, x[r], set(s) | {i}) - _cond_exp(tree, x[r], set(s)))
                           for size in range(nf) for s in itertools.combinations(others, size))
                assert abs(want - phi[r, i]) < 1e-9


def test_short_boosted_fit_learns_and_round_trips(spark, ws, tmp_path):
    model = T.fit("boosted_trees", ws.split("train"), maxIter=10)
    scores = T.score(model, ws.split("val")).withColumn("label", F.col("label").cast("int"))
    assert ranking.roc_auc(scores, []).first()["roc_auc"] > 0.6
    from pyspark.ml import PipelineModel
    pipe = T.scoring_pipeline(ws, model)
    pipe.write().overwrite().save(str(tmp_path / "m"))
    rows = ws.featured.filter("split = 'test'")
    a = {r.customer_key: r.p for r in T.score(pipe, rows).collect()}
    b = {r.customer_key: r.p for r in T.score(PipelineModel.load(str(tmp_path / "m")), rows).collect()}
    assert a == b


def test_model_what_if_recomputes_features_and_keeps_unchanged_rows(spark, ws, sf001):
    from churnlab.operators.current import current_rows
    from churnlab.plans.counterfactuals import best_model_intervention, score_scenarios
    from churnlab.sources.tables import RAW_COLUMNS, read_subscribers
    model = T.fit("logistic_regression", ws.split("train"), maxIter=50)
    pipeline = T.scoring_pipeline(ws, model)
    current = current_rows(read_subscribers(spark, sf001), RAW_COLUMNS + ["extracted_at"])
    out = score_scenarios(pipeline, current).persist()
    assert out.count() == 7 * current.count()
    same = out.join(current.filter("Contract = 'Two year'").select("customer_key"), "customer_key") \
        .filter("scenario = 'two_year'")
    assert same.count() > 0 and same.filter(F.col("delta_pp") != 0).count() == 0
    best = best_model_intervention(out)
    assert best.count() == current.count()


def test_batch_score_covers_every_current_subscriber(spark, sf001):
    from churnlab.plans.training import batch_score
    from churnlab.plans.subscribers import current_subscribers_frame
    out = batch_score(spark, sf001).persist()
    n_keys = current_subscribers_frame(spark, sf001, ["extracted_at"]).count()
    assert out.count() == out.select("customer_key").distinct().count() == n_keys
    assert out.filter((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0
    assert out.filter(F.col("predicted") != (F.col("p") > 0.5).cast("int")).count() == 0


def test_unseen_category_has_a_code_of_its_own(spark):
    from churnlab.models.prepare import MatrixSpec, feature_array
    spec = MatrixSpec(None, {"Contract": {"Month-to-month": 0, "One year": 1}}, features=["Contract"])
    rows = spark.createDataFrame([("Month-to-month",), ("One year",), ("Weekly",), (None,)], "Contract string")
    assert [r.x[0] for r in rows.select(feature_array(spec).alias("x")).collect()] == [0, 1, 2, 2]


def test_saved_models_belong_to_their_settings(ws, monkeypatch):
    before = T.model_path(ws, "boosted_trees", "train")
    assert T.model_path(ws, "boosted_trees", "train") == before
    monkeypatch.setattr(T, "SEED", T.SEED + 1)
    assert T.model_path(ws, "boosted_trees", "train") != before


def test_fits_run_side_by_side():
    from threading import Barrier
    together = Barrier(4, timeout=30)  # opens once four items are at work
    assert T.side_by_side(lambda i: (together.wait(), i)[1], range(4)) == [0, 1, 2, 3]


def test_forests_keep_the_places_of_rows_between_levels(ws):
    forest = T.estimator("random_forest", 1, numTrees=5)
    assert forest.getCacheNodeIds() and forest.getCheckpointInterval() == -1
    rows = T.weight_column(ws.split("val").select("vec", "label"), "balanced").persist()
    kept, searched = [[tree.toDebugString.split("\n", 1)[1] for tree in f.fit(rows).trees] for f in (forest, forest.copy({forest.cacheNodeIds: False}))]
    assert kept == searched


def test_boosting_of_few_rows_takes_one_task_a_step(spark, monkeypatch):
    seen = []

    class Recorder:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())

    monkeypatch.setattr(T, "estimator", lambda *args, **kwargs: Recorder())
    rows = spark.range(0, 1000, 1, 8).select(F.col("id").alias("vec"), (F.col("id") % 2).alias("label"))
    T.fit("boosted_trees", rows)
    assert seen == [1]


def test_tree_attributions_are_worked_out_once_per_pattern(monkeypatch):
    from churnlab.models import treeshap
    sizes, leaf_phi = [], treeshap._leaf_phi
    monkeypatch.setattr(treeshap, "_leaf_phi", lambda held, *rest: (sizes.append(len(held)), leaf_phi(held, *rest))[1])
    # Feature 0 splits at 0, its right side by feature 1 at 0.
    tree = FlatTree(np.array([1, -1, 3, -1, -1]), np.array([2, -1, 4, -1, -1]), np.array([0, 0, 1, 0, 0]), np.zeros(5),
                    np.array([0.0, 1.0, 0.0, 2.0, 5.0]), np.array([10.0, 4.0, 6.0, 3.0, 3.0]), 1.0)
    x = np.random.default_rng(3).normal(size=(5000, 2))
    phi = tree_shap(tree, x, 2)
    output = np.where(x[:, 0] <= 0, 1.0, np.where(x[:, 1] <= 0, 2.0, 5.0))
    assert np.abs(phi.sum(axis=1) - (output - tree.expected())).max() < 1e-12
    assert max(sizes) <= 4


def test_extracts_are_searched_once_for_the_model_data(spark, tmp_path):
    rows = prepare.featured_current(spark, _small_extracts(spark, tmp_path), stored=str(tmp_path / "current"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and rows.count() == 30
    assert {r.customer_key: r.tenure for r in rows.select("customer_key", "tenure").collect()} == {f"C{i}": i + 1 for i in range(30)}


def _small_extracts(spark, folder):
    """A folder with two extracts of 30 customers, made up for the test."""
    from churnlab.sources.tables import SUBSCRIBER_SCHEMA
    values = {"customerID": F.concat(F.lit("C"), F.col("i")), "tenure": (F.col("i") + F.col("later")), "MonthlyCharges": F.lit(20.0), "TotalCharges": F.lit("20"),
              "Churn": F.lit("No"), "extracted_at": F.timestamp_seconds(F.col("later"))}
    rows = spark.range(60).select((F.col("id") % 30).alias("i"), F.floor(F.col("id") / 30).alias("later"))
    (rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SUBSCRIBER_SCHEMA.fields])
     .write.parquet(str(folder / "subscribers.parquet")))
    return str(folder)
