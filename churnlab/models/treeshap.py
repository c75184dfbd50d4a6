"""Exact path-dependent TreeSHAP for MLlib tree ensembles.

Computes the attributions of Lundberg, Erion and Lee, "Consistent
Individualized Feature Attribution for Tree Ensembles" (2018). What a leaf adds
to a row depends only on which features' conditions on the leaf's path the row
meets. So the values are worked out once per leaf and pattern of met conditions, and rows
look theirs up; ``mapInPandas`` runs it on each Arrow batch of every
partition, with the flattened trees shipped in the closure.

Trees are read from the model's saved node table (``data/`` of a saved
model): node id, prediction, impurity statistics (cover), children and the
split threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.session import ship_package


@dataclass
class FlatTree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[leaves].sum())


def load_trees(spark: SparkSession, model_path: str, kind: str) -> list[FlatTree]:
    """Flatten a saved ``boosted`` (GBT) or ``forest`` (random forest) model into arrays.

    For boosted trees the leaf value is the regression prediction and the
    tree weight its step; for forests the leaf value is the churn class share.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    weights = {}
    if kind == "boosted":
        # Saved as (tree id, metadata, weight) tuples.
        meta = spark.read.parquet(f"{model_path}/treesMetadata")
        tid_col, weight_col = meta.columns[0], meta.columns[-1]
        for r in meta.select(tid_col, weight_col).collect():
            weights[r[0]] = float(r[1])
    by_tree: dict = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        left = np.full(n, -1)
        right = np.full(n, -1)
        feat = np.zeros(n, dtype=int)
        thr = np.zeros(n)
        val = np.zeros(n)
        cover = np.zeros(n)
        for r in rows:
            i = r["id"]
            stats = list(r["impurityStats"])
            if kind == "boosted":
                cover[i] = stats[0]
                val[i] = r["prediction"]
            else:
                total = sum(stats)
                cover[i] = total
                val[i] = stats[1] / total if total > 0 and len(stats) > 1 else 0.0
            left[i], right[i] = r["leftChild"], r["rightChild"]
            if left[i] >= 0:
                feat[i] = r["featureIndex"]
                thr[i] = r["leftCategoriesOrThreshold"][0]
        trees.append(FlatTree(left, right, feat, thr, val, cover, weights.get(tid, 1.0)))
    return trees


def _leaves(tree: FlatTree):
    """Each leaf with its path: feature -> (share of rows that go along by cover, [(threshold, goes left)])."""
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree.left[node] < 0:
            yield node, path
            continue
        f = int(tree.feature[node])
        share, tests = path.get(f, (1.0, []))
        for child, left in ((tree.left[node], True), (tree.right[node], False)):
            stack.append((child, {**path, f: (share * tree.cover[child] / tree.cover[node], [*tests, (tree.threshold[node], left)])}))


def _leaf_phi(held: np.ndarray, shares: np.ndarray, value: float) -> np.ndarray:
    """Shapley values (patterns x features) of one leaf, where ``held`` says which features' conditions hold.

    A set S of known features gives the leaf the weight prod(held in S) * prod(shares outside S). Products over all
    sets of one size are the coefficients of a polynomial, one factor per feature.
    """
    m = len(shares)
    phi = np.empty(held.shape)
    weights = [1.0 / (m * math.comb(m - 1, size)) for size in range(m)]
    for i in range(m):
        sums = np.zeros((len(held), m))
        sums[:, 0] = 1.0
        for j in range(m):
            if j != i:
                grown = sums * shares[j]
                grown[:, 1:] += sums[:, :-1] * held[:, j, None]
                sums = grown
        phi[:, i] = value * (held[:, i] - shares[i]) * (sums @ weights)
    return phi


def tree_shap(tree: FlatTree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Attributions (rows x features) of one tree's output for the rows of ``x``."""
    phi = np.zeros((n_features, x.shape[0]))
    columns = np.ascontiguousarray(x.T)
    for leaf, path in _leaves(tree):
        if not path:
            continue
        features = list(path)
        shares = np.array([path[f][0] for f in features])
        pattern = np.zeros(x.shape[0], dtype=np.int64)
        for i, f in enumerate(features):
            holds = np.ones(x.shape[0], dtype=bool)
            for threshold, left in path[f][1]:
                holds &= (columns[f] <= threshold) == left
            pattern |= holds.astype(np.int64) << i
        # Rows of one pattern get the same values, and there are few patterns.
        if 1 << len(features) <= x.shape[0]:
            patterns, place = np.arange(1 << len(features)), pattern
        else:
            patterns, place = np.unique(pattern, return_inverse=True)
        held = (patterns[:, None] >> np.arange(len(features)) & 1).astype(float)
        values = _leaf_phi(held, shares, tree.value[leaf])
        for i, f in enumerate(features):
            phi[f] += values[:, i][place]
    return phi.T


def ensemble_shap(trees: list[FlatTree], x: np.ndarray, n_features: int, scale: float) -> tuple[np.ndarray, float]:
    """Weighted sum of tree attributions times ``scale``, and the matching base value."""
    phi = np.zeros((x.shape[0], n_features))
    base = 0.0
    for t in trees:
        phi += t.weight * tree_shap(t, x, n_features)
        base += t.weight * t.expected()
    return phi * scale, base * scale


def attribute(rows: DataFrame, trees: list[FlatTree], features: list[str], scale: float) -> DataFrame:
    """(customer_key, feature, value, phi, base_value) for every row of ``rows`` (customer_key, x array)."""
    n_feat = len(features)
    ship_package(rows.sparkSession)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            phi, base = ensemble_shap(trees, x, n_feat, scale)
            yield pd.DataFrame({"customer_key": pdf["customer_key"], "x": pdf["x"], "phi": list(phi), "base_value": base})

    # One row per customer leaves Python; Spark adds the names and makes a row per feature.
    wide = rows.mapInPandas(run, "customer_key string, x array<double>, phi array<double>, base_value double")
    items = F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), F.col("x").alias("value"), F.col("phi"))
    return wide.select("customer_key", F.inline(items), "base_value")
