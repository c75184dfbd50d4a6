"""Fitting and scoring the four churn classifiers on MLlib.

Presets: class-balanced L2 logistic regression; a balanced random forest of
100 trees of depth 10; boosted trees (100 rounds, depth 6, rate 0.1) with
positives weighted n_neg / n_pos; and a second boosted preset with 255 bins,
at least 20 rows per leaf and balanced classes. Every fit is a distributed
MLlib job over the prepared matrix; fitted models are saved in the work
folder and reloaded by later jobs over the same input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.models.stages import ChurnMatrix
from churnlab.models.workspace import Workspace
from churnlab.sources.fs import exists

MODEL_NAMES = ["logistic_regression", "random_forest", "boosted_trees", "boosted_trees_hist"]
SEED = 42
# Boosting runs hundreds of short steps over all rows, so a task for fewer rows costs more to start than to run.
BOOSTED_ROWS_PER_TASK = 25_000
_LOADERS = {"logistic_regression": LogisticRegressionModel, "random_forest": RandomForestClassificationModel,
            "boosted_trees": GBTClassificationModel, "boosted_trees_hist": GBTClassificationModel}


def class_counts(train: DataFrame) -> tuple[int, int]:
    rows = {int(r[0]): r[1] for r in train.groupBy("label").count().collect()}
    return rows.get(0, 0), rows.get(1, 0)


def weight_column(train: DataFrame, scheme: str) -> DataFrame:
    """Add ``w``: 'balanced' n/(2 n_class), 'positive' n_neg/n_pos on positives, or 'none'."""
    n_neg, n_pos = class_counts(train)
    n = n_neg + n_pos
    if scheme == "balanced" and n_neg and n_pos:
        w = F.when(F.col("label") == 1, F.lit(n / (2.0 * n_pos))).otherwise(F.lit(n / (2.0 * n_neg)))
    elif scheme == "positive":
        ratio = n_neg / n_pos if n_pos else 1.0
        w = F.when(F.col("label") == 1, F.lit(ratio)).otherwise(F.lit(1.0))
    else:
        w = F.lit(1.0)
    return train.withColumn("w", w)


def estimator(name: str, n_rows: int, **overrides):
    """The MLlib estimator of a preset. Sklearn-style C=1 maps to regParam = 1 / (C * sum of weights)."""
    common = dict(featuresCol="vec", labelCol="label", weightCol="w")
    if name == "logistic_regression":
        params = dict(maxIter=1000, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0, standardization=False,
                      family="binomial", tol=1e-6)
        params.update(overrides)
        return LogisticRegression(**common, **params)
    if name == "random_forest":
        # Each row's place in every tree is kept between levels, not searched from the root again. A forest is too few levels
        # deep to need checkpoints of these places.
        params = dict(numTrees=100, maxDepth=10, featureSubsetStrategy="sqrt", seed=SEED, cacheNodeIds=True, checkpointInterval=-1)
        params.update(overrides)
        return RandomForestClassifier(**common, **params)
    if name == "boosted_trees":
        params = dict(maxIter=100, maxDepth=6, stepSize=0.1, seed=SEED)
        params.update(overrides)
        return GBTClassifier(**common, **params)
    if name == "boosted_trees_hist":
        params = dict(maxIter=100, maxDepth=6, stepSize=0.1, maxBins=255, minInstancesPerNode=20, seed=SEED)
        params.update(overrides)
        return GBTClassifier(**common, **params)
    raise ValueError(f"unknown model {name!r}")


WEIGHTING = {"logistic_regression": "balanced", "random_forest": "balanced", "boosted_trees": "positive",
             "boosted_trees_hist": "balanced"}


def fit(name: str, train: DataFrame, weighting: str | None = None, **overrides):
    """Fit a preset on ``train`` (columns vec, label)."""
    data = weight_column(train.select("vec", "label"), weighting or WEIGHTING[name]).persist()
    try:
        n = data.count()
        rows = data.coalesce(-(-n // BOOSTED_ROWS_PER_TASK) or 1) if name.startswith("boosted") else data
        return estimator(name, n, **overrides).fit(rows)
    finally:
        data.unpersist()


def score(model, rows: DataFrame, keep=("customer_key", "label")) -> DataFrame:
    """Churn probability ``p`` (and ``predicted`` = p > 0.5) for each row of ``rows``."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("p"), (p > 0.5).cast("int").alias("predicted"))


def model_path(ws: Workspace, name: str, variant: str) -> str:
    """Folder of a preset's saved model, named for its settings too, so a changed preset is fitted anew."""
    settings = {p.name: v for p, v in estimator(name, 1).extractParamMap().items()}
    tag = hashlib.sha1(repr((WEIGHTING[name], sorted(settings.items()))).encode()).hexdigest()[:12]
    return ws.path("models", f"{name}-{variant}-{tag}")


def stored_model(ws: Workspace, name: str, train_split: str = "train"):
    """The preset fitted on ``train_split``, loaded from the work folder or fitted and saved there."""
    path = model_path(ws, name, train_split)
    if exists(ws.spark, f"{path}/metadata/_SUCCESS"):
        return _LOADERS[name].load(path)
    model = fit(name, ws.split(train_split))
    model.write().overwrite().save(path)
    return model


def side_by_side(work: Callable, items: Iterable, most: int = 6) -> list:
    """``work`` of each item, in order, up to ``most`` at a time.

    Boosting is a long chain of short jobs that leave most cores idle; several chains at once use them.
    """
    with ThreadPoolExecutor(max_workers=most) as pool:
        return list(pool.map(work, items))


def stored_models(ws: Workspace, names: Iterable[str] = tuple(MODEL_NAMES)) -> dict:
    """Each preset's model as by :func:`stored_model`; missing ones are fitted side by side."""
    names = list(names)
    return dict(zip(names, side_by_side(lambda name: stored_model(ws, name), names)))


def scoring_pipeline(ws: Workspace, model) -> PipelineModel:
    """Preprocessing and classifier as one saveable model over raw current subscriber rows."""
    return PipelineModel(stages=[ChurnMatrix(spec=ws.spec.to_json()), model])


def scored_split(ws: Workspace, model, split: str) -> DataFrame:
    rows = ws.split(split)
    out = score(model, rows)
    return out.select("customer_key", F.col("label").cast("int").alias("label"), "p", "predicted")
