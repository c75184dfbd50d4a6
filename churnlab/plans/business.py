"""Money view of churn scores: threshold costs, business impact and campaign economics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.bands import Costs, load_costs
from churnlab.operators.evaluation import confusion_counts, ratio0
from churnlab.operators.scored import scored_rows
from churnlab.operators.thresholds import DEFAULT_GRID, grid_counts
from churnlab.plans.sqlparts import SCORED_ROWS_CTE
from churnlab.sources.tables import read_table

RUN = ["run_id"]
OBJECTIVES = {"net_savings": "max", "total_cost": "min", "f1": "max"}


def _d(v) -> Column:
    return F.lit(v).cast("double")


def threshold_table(scored: DataFrame, costs: Costs, grid=DEFAULT_GRID) -> DataFrame:
    """Counts, F1 and costs per (run, threshold) of the grid; flagged if p >= threshold."""
    c = grid_counts(scored, RUN, grid)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    potential = tp * (_d(costs.cost_of_churn) - _d(costs.cost_of_retention))
    return c.select(
        "run_id", "threshold", "tp", "fp", "tn", "fn",
        ratio0(tp.cast("double"), tp + fp).alias("precision"),
        ratio0(tp.cast("double"), tp + fn).alias("recall"),
        ratio0(2.0 * tp, 2 * tp + fp + fn).alias("f1"),
        (fn * _d(costs.cost_fn) + fp * _d(costs.cost_fp)).alias("total_cost"),
        potential.alias("potential_savings"),
        (potential - fp * _d(costs.cost_of_retention)).alias("net_savings"),
        (tp + fp).alias("flagged"),
        (100.0 * (tp + fp) / n).alias("flagged_pct"))


def threshold_costs(spark: SparkSession, base_dir: str, scenario_id: int = 1) -> DataFrame:
    return threshold_table(scored_rows(spark, base_dir), load_costs(spark, base_dir, scenario_id))


_GRID_SQL = """,
grid AS (SELECT k / 100 AS threshold FROM range(10, 95, 5) t(k)),
cost AS (SELECT * FROM cost_scenarios WHERE scenario_id = 1),
tc AS (SELECT run_id, threshold,
          count(*) FILTER (WHERE p >= threshold AND label = 1) AS tp,
          count(*) FILTER (WHERE p >= threshold AND label = 0) AS fp,
          count(*) FILTER (WHERE p < threshold AND label = 0) AS tn,
          count(*) FILTER (WHERE p < threshold AND label = 1) AS fn
       FROM scored CROSS JOIN grid GROUP BY run_id, threshold)"""

THRESHOLD_COSTS_SQL = "WITH " + SCORED_ROWS_CTE + _GRID_SQL + """
SELECT run_id, threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2*tp + fp + fn > 0 THEN 2*tp / (2*tp + fp + fn) ELSE 0 END AS f1,
  fn * cost_fn + fp * cost_fp AS total_cost,
  tp * (cost_of_churn - cost_of_retention) AS potential_savings,
  tp * (cost_of_churn - cost_of_retention) - fp * cost_of_retention AS net_savings,
  tp + fp AS flagged, 100.0 * (tp + fp) / (tp + fp + tn + fn) AS flagged_pct
FROM tc CROSS JOIN cost"""


def optimal_threshold(spark: SparkSession, base_dir: str, objective: str = "net_savings",
                      scenario_id: int = 1) -> DataFrame:
    """The grid row with the best objective per run; the lowest threshold wins ties."""
    if objective not in OBJECTIVES:
        raise ValueError(f"unknown objective {objective!r}; use one of {sorted(OBJECTIVES)}")
    table = threshold_costs(spark, base_dir, scenario_id)
    value = F.col(objective)
    order = value.desc() if OBJECTIVES[objective] == "max" else value.asc()
    # At most 17 rows per run reach this window.
    rn = F.row_number().over(Window.partitionBy("run_id").orderBy(order, F.asc("threshold")))
    return (table.withColumn("_rn", rn).filter("_rn = 1")
            .select("run_id", "threshold", value.cast("double").alias("value"), "tp", "fp", "tn", "fn"))


OPTIMAL_THRESHOLD_SQL = "WITH " + SCORED_ROWS_CTE + _GRID_SQL + """,
t AS (SELECT run_id, threshold, tp, fp, tn, fn,
        tp * (cost_of_churn - cost_of_retention) - fp * cost_of_retention AS net_savings FROM tc CROSS JOIN cost)
SELECT run_id, threshold, net_savings AS value, tp, fp, tn, fn FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY net_savings DESC, threshold) AS rn FROM t)
WHERE rn = 1"""


def _impact(counts: DataFrame, costs: Costs) -> DataFrame:
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    C, R = _d(costs.cost_of_churn), _d(costs.cost_of_retention)
    n = tp + fp + tn + fn
    P = tp + fn
    model = tp * C - (tp + fp) * R - fn * C
    none = -P * C
    everyone = P * C - n * R
    best = F.when((model > none) & (model > everyone), F.lit("model")).otherwise(F.lit("other"))
    return counts.select(
        "run_id", model.alias("model_net"), none.cast("double").alias("no_action_net"),
        everyone.alias("contact_all_net"), (model - none).alias("savings_vs_no_action"),
        (model - everyone).alias("savings_vs_contact_all"),
        (tp * C - (tp + fp) * R).alias("incremental_savings"), best.alias("best_strategy"))


def business_impact(spark: SparkSession, base_dir: str, threshold: float = 0.5, scenario_id: int = 1) -> DataFrame:
    """Net impact of acting on the scores against no action and contacting everyone."""
    counts = confusion_counts(scored_rows(spark, base_dir), RUN, threshold, inclusive=True)
    return _impact(counts, load_costs(spark, base_dir, scenario_id))


_COUNTS_GE_SQL = """,
cost AS (SELECT * FROM cost_scenarios WHERE scenario_id = 1),
k AS (SELECT run_id, count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE p < 0.5 AND label = 0) AS tn,
        count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn,
        count(*) AS n, count(*) FILTER (WHERE label = 1) AS P_ FROM scored GROUP BY run_id)"""

BUSINESS_IMPACT_SQL = "WITH " + SCORED_ROWS_CTE + _COUNTS_GE_SQL + """,
m AS (SELECT run_id, tp * cost_of_churn - (tp + fp) * cost_of_retention - fn * cost_of_churn AS model_net,
        -P_ * cost_of_churn AS no_action_net, P_ * cost_of_churn - n * cost_of_retention AS contact_all_net,
        tp * cost_of_churn - (tp + fp) * cost_of_retention AS incremental_savings FROM k CROSS JOIN cost)
SELECT run_id, model_net, no_action_net, contact_all_net, model_net - no_action_net AS savings_vs_no_action,
  model_net - contact_all_net AS savings_vs_contact_all, incremental_savings,
  CASE WHEN model_net > no_action_net AND model_net > contact_all_net THEN 'model' ELSE 'other' END AS best_strategy
FROM m"""

# Campaign strategies in report order.
STRATEGIES = ["no_action", "blanket", "targeted"]


def campaign_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per run: n, churners, contacted and reached churners of a targeted campaign (p >= threshold)."""
    flagged = F.col("p") >= threshold
    y = F.col("label") == 1
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y).alias("n_pos"),
        F.count_if(flagged).alias("targeted_contacted"), F.count_if(flagged & y).alias("targeted_reached"))


def campaign_outcomes(counts: DataFrame, cost_of_churn: Column, cost_of_retention: Column,
                      success_rate: Column) -> DataFrame:
    """One row per (run, strategy): contacted, retained, saved, lost, spend and net."""
    long = counts.select(
        "*", F.expr("stack(3, 'no_action', 0L, 0L, 'blanket', n, n_pos, "
                    "'targeted', targeted_contacted, targeted_reached) as (strategy, contacted, reached)"))
    retained = F.floor(F.col("reached") * success_rate).cast("long")
    out = long.withColumn("retained", retained)
    saved = F.col("retained") * cost_of_churn
    lost = (F.col("n_pos") - F.col("retained")) * cost_of_churn
    spend = F.col("contacted") * cost_of_retention
    return out.select("*", saved.alias("saved"), lost.alias("lost"), spend.alias("spend"),
                      (saved - spend - lost).alias("net"))


def campaign_scenarios(spark: SparkSession, base_dir: str, scenario_id: int = 1) -> DataFrame:
    costs = load_costs(spark, base_dir, scenario_id)
    counts = campaign_counts(scored_rows(spark, base_dir))
    out = campaign_outcomes(counts, _d(costs.cost_of_churn), _d(costs.cost_of_retention),
                            _d(costs.retention_success_rate))
    return out.select("run_id", "strategy", "contacted", "retained", "saved", "lost", "spend", "net")


_CAMPAIGN_SQL = _COUNTS_GE_SQL + """,
s AS (SELECT run_id, strategy, contacted, reached, P_, cost_of_churn AS C, cost_of_retention AS R,
             retention_success_rate AS sr
      FROM (SELECT run_id, 'no_action' AS strategy, 0 AS contacted, 0 AS reached, P_ FROM k
            UNION ALL SELECT run_id, 'blanket', n, P_, P_ FROM k
            UNION ALL SELECT run_id, 'targeted', tp + fp, tp, P_ FROM k) CROSS JOIN cost),
o AS (SELECT run_id, strategy, contacted, floor(reached * sr)::BIGINT AS retained, P_, C, R FROM s),
cs AS (SELECT run_id, strategy, contacted::BIGINT AS contacted, retained, retained * C AS saved,
         (P_ - retained) * C AS lost, contacted * R AS spend,
         retained * C - contacted * R - (P_ - retained) * C AS net FROM o)"""

CAMPAIGN_SCENARIOS_SQL = "WITH " + SCORED_ROWS_CTE + _CAMPAIGN_SQL + "\nSELECT * FROM cs"


def campaign_roi_table(outcomes: DataFrame, periods_per_year: Column) -> DataFrame:
    piv = outcomes.groupBy("run_id").agg(*[
        F.first(F.when(F.col("strategy") == s, F.col(c)), ignorenulls=True).alias(f"{s}_{c}")
        for s in STRATEGIES for c in ("net", "saved", "spend")])
    vs_none = F.col("targeted_net") - F.col("no_action_net")
    return piv.select(
        "run_id", vs_none.alias("saving_vs_no_action"),
        (F.col("targeted_net") - F.col("blanket_net")).alias("saving_vs_blanket"),
        F.try_divide(100.0 * vs_none, F.abs(F.col("no_action_net"))).alias("saving_pct"),
        F.try_divide((F.col("targeted_saved") - F.col("targeted_spend")) * 100.0, F.col("targeted_spend")).alias("roi_pct"),
        (vs_none * periods_per_year).alias("annual_saving"))


def campaign_roi(spark: SparkSession, base_dir: str, scenario_id: int = 1) -> DataFrame:
    costs = load_costs(spark, base_dir, scenario_id)
    periods = costs.periods_per_year if costs.periods_per_year is not None else 12
    return campaign_roi_table(campaign_scenarios(spark, base_dir, scenario_id), F.lit(periods))


CAMPAIGN_ROI_SQL = "WITH " + SCORED_ROWS_CTE + _CAMPAIGN_SQL + """,
pv AS (SELECT run_id,
  any_value(net) FILTER (WHERE strategy = 'targeted') AS tn_, any_value(net) FILTER (WHERE strategy = 'no_action') AS nn_,
  any_value(net) FILTER (WHERE strategy = 'blanket') AS bn_, any_value(saved) FILTER (WHERE strategy = 'targeted') AS ts_,
  any_value(spend) FILTER (WHERE strategy = 'targeted') AS tsp_ FROM cs GROUP BY run_id)
SELECT run_id, tn_ - nn_ AS saving_vs_no_action, tn_ - bn_ AS saving_vs_blanket,
  CASE WHEN nn_ <> 0 THEN 100.0 * (tn_ - nn_) / abs(nn_) END AS saving_pct,
  CASE WHEN tsp_ <> 0 THEN (ts_ - tsp_) * 100.0 / tsp_ END AS roi_pct,
  (tn_ - nn_) * coalesce((SELECT periods_per_year FROM cost), 12) AS annual_saving
FROM pv"""


def campaign_threshold(spark: SparkSession, base_dir: str, scenario_id: int = 1) -> DataFrame:
    """Targeted campaign net at each grid threshold per run, and the best threshold."""
    costs = load_costs(spark, base_dir, scenario_id)
    c = grid_counts(scored_rows(spark, base_dir), RUN)
    C, R, s = _d(costs.cost_of_churn), _d(costs.cost_of_retention), _d(costs.retention_success_rate)
    retained = F.floor(F.col("tp") * s)
    P = F.col("tp") + F.col("fn")
    net = retained * C - (F.col("tp") + F.col("fp")) * R - (P - retained) * C
    out = c.select("run_id", "threshold", net.alias("net"))
    rn = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("net"), F.asc("threshold")))
    return out.withColumn("is_best", rn == 1)


CAMPAIGN_THRESHOLD_SQL = "WITH " + SCORED_ROWS_CTE + _GRID_SQL + """,
t AS (SELECT run_id, threshold, floor(tp * retention_success_rate) * cost_of_churn - (tp + fp) * cost_of_retention
          - (tp + fn - floor(tp * retention_success_rate)) * cost_of_churn AS net FROM tc CROSS JOIN cost)
SELECT run_id, threshold, net, row_number() OVER (PARTITION BY run_id ORDER BY net DESC, threshold) = 1 AS is_best
FROM t"""


def cost_sensitivity_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targeted net and ROI for every (run, cost scenario): per-run counts crossed with the scenarios."""
    counts = campaign_counts(scored_rows(spark, base_dir))
    scen = read_table(spark, base_dir, "cost_scenarios").select(
        "scenario_id", "cost_of_churn", "cost_of_retention", "retention_success_rate")
    crossed = counts.crossJoin(scen)
    retained = F.floor(F.col("targeted_reached") * F.col("retention_success_rate"))
    saved = retained * F.col("cost_of_churn")
    spend = F.col("targeted_contacted") * F.col("cost_of_retention")
    lost = (F.col("n_pos") - retained) * F.col("cost_of_churn")
    return crossed.select("run_id", "scenario_id", (saved - spend - lost).alias("net"),
                          F.try_divide((saved - spend) * 100.0, spend).alias("roi_pct"))


COST_SENSITIVITY_GRID_SQL = "WITH " + SCORED_ROWS_CTE + """,
k AS (SELECT run_id, count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE p >= 0.5) AS contacted, count(*) FILTER (WHERE label = 1) AS P_
      FROM scored GROUP BY run_id),
x AS (SELECT run_id, scenario_id, floor(tp * retention_success_rate) AS r, contacted * cost_of_retention AS spend,
        cost_of_churn AS C, P_ FROM k CROSS JOIN cost_scenarios)
SELECT run_id, scenario_id, r * C - spend - (P_ - r) * C AS net,
       CASE WHEN spend <> 0 THEN (r * C - spend) * 100.0 / spend END AS roi_pct
FROM x"""
