"""What-if scenarios scored by a fitted model instead of the rule scorecard.

Each current subscriber is expanded into one variant per scenario with a
single raw column overridden; the saved scoring pipeline then recomputes
cleaning, derived features, codes and scaling from the raw columns (so
features such as contract value or automatic payment follow the change) and
scores every variant in one distributed transform. The results are the
model's responses to the changes, not causal effects.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.models import training as T
from churnlab.models.workspace import workspace
from churnlab.operators.current import current_rows
from churnlab.plans.scenarios import INTERVENTIONS, WHAT_IF_SCENARIOS
from churnlab.sources.tables import RAW_COLUMNS, read_subscribers

BASELINE = "current"


def score_scenarios(pipeline: PipelineModel, current: DataFrame, scenarios=WHAT_IF_SCENARIOS) -> DataFrame:
    """(customer_key, scenario, p, p_new, delta_pp) for every current row and scenario."""
    items = [F.struct(F.lit(BASELINE).alias("scenario"), F.lit(None).cast("string").alias("column"),
                      F.lit(None).cast("string").alias("value"))]
    items += [F.struct(F.lit(n).alias("scenario"), F.lit(c).alias("column"), F.lit(v).alias("value"))
              for n, c, v in scenarios]
    expanded = current.withColumn("_s", F.explode(F.array(*items)))
    overridden = {c: F.when(F.col("_s.column") == c, F.col("_s.value")).otherwise(F.col(c))
                  for c in sorted({c for _, c, _ in scenarios})}
    variants = expanded.withColumns(overridden).withColumn("scenario", F.col("_s.scenario")).drop("_s")
    scored = T.score(pipeline, variants, keep=("customer_key", "scenario"))
    base = scored.filter(F.col("scenario") == BASELINE).select("customer_key", F.col("p").alias("p"))
    changed = scored.filter(F.col("scenario") != BASELINE).select("customer_key", "scenario",
                                                                 F.col("p").alias("p_new"))
    return changed.join(base, "customer_key").select(
        "customer_key", "scenario", "p", "p_new", (100.0 * (F.col("p_new") - F.col("p"))).alias("delta_pp"))


def best_model_intervention(scenarios: DataFrame, min_reduction: float = 0.01) -> DataFrame:
    """Per customer, the candidate change with the largest predicted reduction (earliest on ties)."""
    order = F.create_map(*[x for i, n in enumerate(INTERVENTIONS) for x in (F.lit(n), F.lit(i))])
    cands = scenarios.filter(F.col("scenario").isin(INTERVENTIONS)).withColumn(
        "reduction", F.col("p") - F.col("p_new")).withColumn("_o", order[F.col("scenario")])
    # Five candidate rows per customer reach this window.
    w = Window.partitionBy("customer_key").orderBy(F.desc("reduction"), F.asc("_o"))
    best = cands.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return best.select("customer_key", "scenario", "reduction", (F.col("reduction") > min_reduction).alias("recommended"))


def model_what_if(spark: SparkSession, base_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Every current subscriber rescored by a fitted model under the seven single changes."""
    ws = workspace(spark, base_dir)
    pipeline = T.scoring_pipeline(ws, T.stored_model(ws, model_name))
    current = current_rows(read_subscribers(spark, base_dir), RAW_COLUMNS + ["extracted_at"])
    return score_scenarios(pipeline, current)


def model_best_intervention(spark: SparkSession, base_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """The change a fitted model expects to cut each subscriber's churn probability most."""
    return best_model_intervention(model_what_if(spark, base_dir, model_name))
