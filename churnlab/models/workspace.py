"""The prepared model data of one input, written once and reused.

Iterative fitting rereads its input many times, so the featured, split and
encoded subscriber table is written to the shared work folder (which also
cuts the lineage back to the raw extract) and read from there. A later job
over the same input version finds it and skips the preparation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.models.prepare import MatrixSpec, assemble, featured_current, fit_spec, stratified_split
from churnlab.session import input_tag, work_path
from churnlab.sources.fs import exists, fingerprint
from churnlab.sources.tables import table_path


@dataclass
class Workspace:
    spark: SparkSession
    root: str
    spec: MatrixSpec
    featured: DataFrame  # featured current subscribers with label and split
    matrix: DataFrame    # customer_key, split, label, features (array), vec (vector, NULL as 0)

    def split(self, name: str) -> DataFrame:
        return self.matrix.filter(F.col("split") == name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


_CACHE: dict = {}


def model_vector(features: F.Column) -> F.Column:
    """MLlib input vector: NULL inputs become 0, the train mean of a standardised column."""
    return array_to_vector(F.transform(features, lambda x: F.coalesce(x, F.lit(0.0))))


def workspace(spark: SparkSession, base_dir: str, seed: int = 42) -> Workspace:
    source = table_path(base_dir, "subscribers")
    version = fingerprint(spark, source)
    root = work_path(spark, "model_data", input_tag(source), version.replace("-", "_"), f"seed{seed}")
    key = (root,)
    if key in _CACHE:
        return _CACHE[key]
    if not exists(spark, f"{root}/matrix/_SUCCESS"):
        featured = featured_current(spark, base_dir, stored=f"{root}/current")
        median = featured.agg(F.median("MonthlyCharges")).first()[0]
        split = stratified_split(featured, seed=seed)
        split.write.mode("overwrite").parquet(f"{root}/featured")
        split = spark.read.parquet(f"{root}/featured")
        spec = fit_spec(split, median)
        spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/spec")
        assemble(split, spec).write.mode("overwrite").parquet(f"{root}/matrix")
    spec = MatrixSpec.from_json(spark.read.parquet(f"{root}/spec").first()["spec"])
    ws = Workspace(spark, root, spec, spark.read.parquet(f"{root}/featured"),
                   spark.read.parquet(f"{root}/matrix").withColumn("vec", model_vector(F.col("features"))))
    _CACHE[key] = ws
    return ws
