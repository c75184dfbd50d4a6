"""From raw extracts to a model matrix: current featured rows, exact stratified split, encoding, scaling.

Fitted state (median charge, category codes, train means and deviations) is
small and lives in :class:`MatrixSpec`, which scoring reuses so that later
batches are encoded exactly like the training data.
"""

from __future__ import annotations

import json
import math
from fractions import Fraction
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.features import ENGINEERED_FEATURES
from churnlab.operators.cleaning import add_features, clean_subscribers, median_monthly_charge
from churnlab.operators.current import current_rows
from churnlab.operators.sampling import bucket_bits, hash_cut, hash_rank, largest_remainder
from churnlab.sources.tables import RAW_COLUMNS, read_subscribers

CATEGORICAL = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
               "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
               "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "tenure_group"]
NON_FEATURES = {"customerID", "Churn", "extracted_at", "customer_key"}
FEATURE_ORDER = [c for c in RAW_COLUMNS if c not in NON_FEATURES] + ENGINEERED_FEATURES
NUMERIC = [c for c in FEATURE_ORDER if c not in CATEGORICAL]
SPLITS = ("train", "val", "test")
MAX_CATEGORY_VALUES = 100000


def featured_current(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Current subscribers (latest extract per key), cleaned, with the 13 features and a 0/1 label.

    The median charge is fitted over these rows. With ``stored``, a folder, the latest extracts
    are written there and read from it, so that later steps don't search all extracts again.
    """
    cur = current_rows(read_subscribers(spark, base_dir), RAW_COLUMNS + ["extracted_at"])
    if stored:
        cur.write.mode("overwrite").parquet(stored)
        cur = spark.read.parquet(stored)
    cleaned = clean_subscribers(cur)
    featured = add_features(cleaned, median_monthly_charge(cleaned))
    return featured.withColumn("label", F.col("Churn").cast("int"))


def split_sizes(n: int, fractions=(0.70, 0.15, 0.15)) -> tuple[int, int, int]:
    tr, va, te = (Fraction(str(f)) for f in fractions)  # exact: 0.7 * 90 in floats is below 63
    if abs(tr + va + te - 1.0) > 1e-6:
        raise ValueError(f"split fractions must sum to 1, got {fractions}")
    n_train = math.floor(tr * n)
    rest = n - n_train
    n_val = math.floor(va / (va + te) * rest) if (va + te) > 0 else 0
    return n_train, n_val, rest - n_val


def stratified_split(rows: DataFrame, key: str = "customer_key", label: str = "label",
                     fractions=(0.70, 0.15, 0.15), seed: int = 42) -> DataFrame:
    """Add a ``split`` column with exact sizes, stratified by label.

    Split sizes follow the fractions exactly (floors, the remainder to test);
    each split's label counts are shared by largest remainder. Inside a label,
    rows go to train, val and test in the order of a seeded hash of the key,
    so membership depends on seed and key only.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    n = sum(counts.values())
    n_train, n_val, _ = split_sizes(n, fractions)
    train_q = largest_remainder(n_train, counts)
    rest = {k: counts[k] - train_q[k] for k in counts}
    val_q = largest_remainder(n_val, rest)
    cuts = {k: (train_q[k], train_q[k] + val_q[k]) for k in counts}
    parts = hash_cut(rows, label, key, cuts, seed, bucket_bits(n), "split")
    return parts.withColumn("split", F.element_at(F.array(*map(F.lit, SPLITS)), F.col("split") + 1))


@dataclass
class MatrixSpec:
    """Fitted preprocessing: median charge, category codes, train means and deviations."""
    median_monthly: float | None
    codes: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    features: list = field(default_factory=lambda: list(FEATURE_ORDER))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "MatrixSpec":
        return MatrixSpec(**json.loads(text))


def category_table(featured: DataFrame, columns=tuple(CATEGORICAL)) -> DataFrame:
    """(column, value, code, n): codes 0..k-1 by code-point order of the text; NULL is 'nan'.

    Rows are stacked per column and counted with map-side combining; only
    the distinct values of each column reach the ranking window.
    """
    cols = list(columns)
    pairs = ", ".join(f"'{c}', coalesce(cast(`{c}` as string), 'nan')" for c in cols)
    long = featured.selectExpr(f"stack({len(cols)}, {pairs}) as (column, value)")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy("value")
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), "n")


def fit_codes(featured: DataFrame) -> dict:
    rows = category_table(featured).limit(MAX_CATEGORY_VALUES + 1).collect()
    if len(rows) > MAX_CATEGORY_VALUES:
        raise ValueError("too many distinct category values to hold as fitted codes")
    codes: dict = {}
    for r in rows:
        codes.setdefault(r["column"], {})[r["value"]] = r["code"]
    return codes


def scaler_table(train: DataFrame, columns=tuple(NUMERIC)) -> DataFrame:
    """(column, mean, std, n_train) over non-null train values; a deviation of 0 counts as 1."""
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.count(x).alias(f"n{i}")]
    wide = train.agg(*aggs)
    parts = ", ".join(f"'{c}', m{i}, s{i}, n{i}" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {parts}) as (column, mean, std, n_train)")
    return long.select("column", "mean", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("std"),
                       "n_train")


def fit_spec(featured_split: DataFrame, median_monthly: float | None) -> MatrixSpec:
    codes = fit_codes(featured_split)
    stats = scaler_table(featured_split.filter(F.col("split") == "train")).collect()
    return MatrixSpec(median_monthly, codes, {r["column"]: r["mean"] for r in stats},
                      {r["column"]: r["std"] for r in stats})


def feature_array(spec: MatrixSpec) -> F.Column:
    """The model input as array<double>: codes for categories, z-values for numbers (NULL stays NULL).

    Category values not seen in fitting share the code after the last known one.
    """
    items = []
    for c in spec.features:
        if c in spec.codes:
            mapping = spec.codes[c]
            m = F.create_map(*[x for kv in sorted(mapping.items()) for x in (F.lit(kv[0]), F.lit(float(kv[1])))])
            known = m[F.coalesce(F.col(c).cast("string"), F.lit("nan"))]
            items.append(F.coalesce(known, F.lit(float(len(mapping)))))
        else:
            mean, std = spec.means.get(c), spec.stds.get(c)
            if mean is None:
                items.append(F.lit(None).cast("double"))
            else:
                items.append((F.col(c).cast("double") - F.lit(mean)) / F.lit(std or 1.0))
    return F.array(*items)


def assemble(featured_split: DataFrame, spec: MatrixSpec) -> DataFrame:
    """customer_key, split, label (double), features (array<double> of the 32 inputs)."""
    return featured_split.select("customer_key", "split", F.col("label").cast("double").alias("label"),
                                 feature_array(spec).alias("features"))


def class_weight_table(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label: count, balanced weight n/(2 count) and the positive weight n_neg/n_pos."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window
    w = Window.partitionBy()
    n = F.sum("count").over(w)
    n_pos = F.sum(F.when(F.col("label") == 1, F.col("count")).otherwise(0)).over(w)
    n_neg = F.sum(F.when(F.col("label") == 0, F.col("count")).otherwise(0)).over(w)
    return counts.select("label", "count", (n / (2.0 * F.col("count"))).alias("balanced_weight"),
                         F.when(n_pos > 0, n_neg / n_pos).alias("pos_weight"))


IMBALANCE_STRATEGIES = ["none", "class_weight", "smote", "smote_tomek", "random_undersample"]


def undersample(train: DataFrame, key: str = "customer_key", label: str = "label", seed: int = 42,
                strategy: str = "random_undersample") -> DataFrame:
    """Keep every minority row and exactly as many majority rows, chosen by seeded hash rank."""
    if strategy in ("none", "class_weight"):
        return train
    if strategy != "random_undersample":
        raise ValueError(f"unknown resampling strategy {strategy!r}")
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    if len(counts) < 2:
        return train
    minority = min(counts, key=lambda k: (counts[k], k))
    n_min = counts[minority]
    ranked = hash_rank(train, [label], key, seed, bits=bucket_bits(sum(counts.values())))
    keep = (F.col(label) == minority) | (F.col("rank") <= n_min)
    return ranked.filter(keep).drop("rank")
