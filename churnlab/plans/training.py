"""Jobs fitting, comparing, saving and explaining the churn classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.models import training as T
from churnlab.models.workspace import workspace
from churnlab.operators import evaluation as ev
from churnlab.operators import ranking
from churnlab.session import work_path, input_tag
from churnlab.sources.tables import RAW_COLUMNS


def _val_scores(spark, base_dir, name):
    ws = workspace(spark, base_dir)
    return T.scored_split(ws, T.stored_model(ws, name), "val")


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _val_scores(spark, base_dir, "logistic_regression")


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _val_scores(spark, base_dir, "random_forest")


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _val_scores(spark, base_dir, "boosted_trees")


def train_boosted_hist(spark: SparkSession, base_dir: str) -> DataFrame:
    return _val_scores(spark, base_dir, "boosted_trees_hist")


METRIC_COLUMNS = ["n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
                  "log_loss"]


def evaluate_scores(scores: DataFrame, groups) -> DataFrame:
    """Confusion counts at p > 0.5, classification metrics, ROC AUC, average precision and log loss."""
    g = list(groups)
    counts = ev.confusion_counts(scores, g)
    m = ev.metric_columns()
    cls = counts.select(*g, "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in m.items() if k != "f1_macro"])
    return (cls.join(ranking.roc_auc(scores, g), g, "left").join(ranking.average_precision(scores, g), g, "left")
            .join(ev.log_loss(scores, g), g, "left"))


def train_and_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the four presets, compare them on val, pick the best F1 and report it on test.

    Writes the split table (the model workspace), saves every fitted model
    with its preprocessing as a pipeline, and saves the selected one under
    ``selected``.
    """
    ws = workspace(spark, base_dir)
    models = T.stored_models(ws)
    for name, model in models.items():
        T.scoring_pipeline(ws, model).write().overwrite().save(ws.path("pipelines", name))
    val = None
    for i, name in enumerate(T.MODEL_NAMES):
        s = T.scored_split(ws, models[name], "val").withColumn("model", F.lit(name)).withColumn("_order", F.lit(i))
        val = s if val is None else val.unionByName(s)
    val = val.persist()
    val_metrics = evaluate_scores(val, ["model", "_order"]).withColumn("split", F.lit("val"))
    best = val_metrics.orderBy(F.desc("f1"), F.asc("_order")).first()["model"]
    T.scoring_pipeline(ws, models[best]).write().overwrite().save(ws.path("pipelines", "selected"))
    test = T.scored_split(ws, models[best], "test").withColumn("model", F.lit(best)) \
        .withColumn("_order", F.lit(T.MODEL_NAMES.index(best)))
    test_metrics = evaluate_scores(test, ["model", "_order"]).withColumn("split", F.lit("test"))
    out = val_metrics.unionByName(test_metrics)
    return out.select("model", "split", (F.col("model") == best).alias("selected"),
                      *[F.col(c) for c in METRIC_COLUMNS]).select(
        "model", "split", "selected", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1",
        "roc_auc", "pr_auc", "log_loss")


def model_roundtrip(spark: SparkSession, base_dir: str, model_name: str = "boosted_trees") -> DataFrame:
    """Save a fitted model with its preprocessing to a path, load it, and score test both ways.

    The saved pipeline scores raw current subscriber rows, so the loaded
    copy redoes cleaning, features, codes and scaling from its saved state.
    """
    ws = workspace(spark, base_dir)
    pipeline = T.scoring_pipeline(ws, T.stored_model(ws, model_name))
    path = work_path(spark, "model_roundtrip", input_tag(base_dir), model_name)
    pipeline.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test_rows = ws.featured.filter(F.col("split") == "test").select("customer_key", "label", *RAW_COLUMNS)
    before = T.score(pipeline, test_rows).select("customer_key", F.col("p").alias("p_before"))
    after = T.score(loaded, test_rows).select("customer_key", F.col("p").alias("p_after"))
    return before.join(after, "customer_key")


def importance_table(name: str, model, features) -> list[tuple]:
    if name == "logistic_regression":
        values = [abs(v) for v in model.coefficients.toArray()]
        method = "logistic_coefficients"
    else:
        values = list(model.featureImportances.toArray())
        method = f"{name}_builtin"
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(name, method, features[i], float(values[i]), rank[i]) for i in range(len(values))]


def model_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Built-in importance of each fitted model per feature, ranked descending (ties by feature order)."""
    ws = workspace(spark, base_dir)
    rows = []
    for name, model in T.stored_models(ws).items():
        rows += importance_table(name, model, ws.spec.features)
    return spark.createDataFrame(rows, "model string, method string, feature string, importance double, rank int")


def tune_model(spark: SparkSession, base_dir: str, model_type: str = "random_forest",
               n_trials: int = 100) -> DataFrame:
    """Search a forest's (or boosted model's) settings for the best val F1; one row per trial, best marked."""
    from churnlab.models.tuning import tune
    table, _ = tune(workspace(spark, base_dir), model_type, n_trials)
    return table


def batch_score(spark: SparkSession, base_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Churn probability and class (p > 0.5) for every current subscriber from raw extract rows.

    Runs the saved scoring pipeline (cleaning, features, codes, scaling and
    classifier) over the latest extract of each customer in one distributed
    transform.
    """
    from churnlab.operators.current import current_rows
    from churnlab.sources.tables import read_subscribers
    ws = workspace(spark, base_dir)
    path = ws.path("pipelines", f"scoring-{model_name}")
    from churnlab.sources.fs import exists
    if not exists(spark, f"{path}/metadata/_SUCCESS"):
        T.scoring_pipeline(ws, T.stored_model(ws, model_name)).write().overwrite().save(path)
    pipeline = PipelineModel.load(path)
    current = current_rows(read_subscribers(spark, base_dir), RAW_COLUMNS + ["extracted_at"])
    return T.score(pipeline, current, keep=("customer_key",))
