"""Rule-based views of current subscribers: reasons, factor impacts, actions, scorecard and what-if.

All of these are projections over the current subscriber rows (one per
customer key): no shuffle beyond selecting the latest extract, and every rule
is a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.scorecard import scorecard_points
from churnlab.plans.sqlparts import CURRENT_SUBSCRIBERS_CTE
from churnlab.plans.subscribers import current_subscribers_frame

_RULE_COLUMNS = ["extracted_at", "Contract", "tenure", "TechSupport", "OnlineSecurity", "InternetService",
                 "MonthlyCharges", "PaymentMethod", "PaperlessBilling"]


def _current(spark, base_dir):
    return current_subscribers_frame(spark, base_dir, _RULE_COLUMNS)


def reason_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rule-based churn reasons per current subscriber."""
    cur = _current(spark, base_dir)
    r1 = (F.when(F.col("Contract") == "Month-to-month", "Month-to-month contract")
          .when(F.col("TechSupport") == "No", "No tech support").otherwise("Low tenure"))
    r2 = F.when(F.col("OnlineSecurity") == "No", "No online security").otherwise("High monthly charges")
    return cur.select("customer_key", r1.alias("reason_1"), r2.alias("reason_2"))


REASON_CODES_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + """
SELECT customer_key,
  CASE WHEN Contract = 'Month-to-month' THEN 'Month-to-month contract'
       WHEN TechSupport = 'No' THEN 'No tech support' ELSE 'Low tenure' END AS reason_1,
  CASE WHEN OnlineSecurity = 'No' THEN 'No online security' ELSE 'High monthly charges' END AS reason_2
FROM current_subscribers"""


def rule_factor_impacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five fixed rule impacts on churn risk per current subscriber, one row per factor."""
    cur = _current(spark, base_dir)
    impacts = F.array(
        F.struct(F.lit("contract").alias("factor"),
                 F.when(F.col("Contract").eqNullSafe("Month-to-month"), 0.25).otherwise(-0.15).alias("impact")),
        F.struct(F.lit("tenure").alias("factor"), (F.col("tenure") * -0.01).cast("double").alias("impact")),
        F.struct(F.lit("tech_support").alias("factor"),
                 F.when(F.col("TechSupport").eqNullSafe("No"), 0.10).otherwise(-0.05).alias("impact")),
        F.struct(F.lit("security").alias("factor"),
                 F.when(F.col("OnlineSecurity").eqNullSafe("No"), 0.08).otherwise(-0.03).alias("impact")),
        F.struct(F.lit("internet").alias("factor"),
                 F.when(F.col("InternetService").eqNullSafe("Fiber optic"), 0.05).otherwise(-0.02).alias("impact")))
    return cur.select("customer_key", F.inline(impacts))


RULE_FACTOR_IMPACTS_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + """
SELECT customer_key, 'contract' AS factor,
       CASE WHEN Contract = 'Month-to-month' THEN 0.25 ELSE -0.15 END::DOUBLE AS impact FROM current_subscribers
UNION ALL SELECT customer_key, 'tenure', tenure * -0.01::DOUBLE FROM current_subscribers
UNION ALL SELECT customer_key, 'tech_support', CASE WHEN TechSupport = 'No' THEN 0.10 ELSE -0.05 END::DOUBLE
FROM current_subscribers
UNION ALL SELECT customer_key, 'security', CASE WHEN OnlineSecurity = 'No' THEN 0.08 ELSE -0.03 END::DOUBLE
FROM current_subscribers
UNION ALL SELECT customer_key, 'internet', CASE WHEN InternetService = 'Fiber optic' THEN 0.05 ELSE -0.02 END::DOUBLE
FROM current_subscribers"""


def recommended_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero to four retention actions per current subscriber."""
    cur = _current(spark, base_dir)
    acts = F.array_compact(F.array(
        F.when(F.col("Contract") == "Month-to-month", F.lit("contract_upgrade")),
        F.when(F.col("TechSupport") == "No", F.lit("add_tech_support")),
        F.when(F.col("OnlineSecurity") == "No", F.lit("add_security")),
        F.when(F.col("tenure") < 12, F.lit("early_engagement"))))
    return cur.select("customer_key", F.explode(acts).alias("action"))


RECOMMENDED_ACTIONS_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + """
SELECT customer_key, 'contract_upgrade' AS action FROM current_subscribers WHERE Contract = 'Month-to-month'
UNION ALL SELECT customer_key, 'add_tech_support' FROM current_subscribers WHERE TechSupport = 'No'
UNION ALL SELECT customer_key, 'add_security' FROM current_subscribers WHERE OnlineSecurity = 'No'
UNION ALL SELECT customer_key, 'early_engagement' FROM current_subscribers WHERE tenure < 12"""


def scorecard_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule scorecard churn probability per current subscriber."""
    cur = _current(spark, base_dir)
    return cur.select("customer_key", (scorecard_points() / 1000.0).alias("p"))


_SCORECARD_SQL = """least(greatest(300
  + CASE WHEN {contract} = 'Month-to-month' THEN 250 ELSE 0 END
  + CASE WHEN {contract} = 'Two year' THEN -150 ELSE 0 END
  - 4 * tenure
  + CASE WHEN MonthlyCharges > 70 THEN 50 ELSE 0 END
  + CASE WHEN {tech} = 'No' THEN 100 ELSE 0 END
  + CASE WHEN {security} = 'No' THEN 80 ELSE 0 END
  + CASE WHEN InternetService = 'Fiber optic' THEN 50 WHEN InternetService = 'No' THEN -100 ELSE 0 END
  + CASE WHEN {payment} = 'Electronic check' THEN 50 ELSE 0 END
  + CASE WHEN contains(lower({payment}), 'automatic') THEN -50 ELSE 0 END
  + CASE WHEN PaperlessBilling = 'Yes' THEN 30 ELSE 0 END, 20), 980)"""


def scorecard_sql(contract="Contract", tech="TechSupport", security="OnlineSecurity", payment="PaymentMethod"):
    """Scorecard points in DuckDB SQL; NULL for NULL or NaN tenure or charge."""
    core = _SCORECARD_SQL.format(contract=contract, tech=tech, security=security, payment=payment)
    return f"CASE WHEN tenure IS NULL OR MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN NULL ELSE {core} END"


SCORECARD_PROBABILITY_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + """
SELECT customer_key, (""" + scorecard_sql() + """) / 1000.0 AS p FROM current_subscribers"""

# What-if scenarios: name -> (column overridden, new value), in report order.
WHAT_IF_SCENARIOS = [
    ("month_to_month", "Contract", "Month-to-month"),
    ("one_year", "Contract", "One year"),
    ("two_year", "Contract", "Two year"),
    ("tech_support", "TechSupport", "Yes"),
    ("security", "OnlineSecurity", "Yes"),
    ("bank_transfer", "PaymentMethod", "Bank transfer (automatic)"),
    ("credit_card", "PaymentMethod", "Credit card (automatic)"),
]

# Interventions compared for the best single change, in tie-break order.
INTERVENTIONS = ["two_year", "one_year", "tech_support", "security", "credit_card"]

_ARG = {"Contract": "contract", "TechSupport": "tech_support", "OnlineSecurity": "security",
        "PaymentMethod": "payment"}


def scenario_points(column: str, value: str) -> Column:
    """Scorecard points with one input column overridden by a constant."""
    return scorecard_points(**{_ARG[column]: F.lit(value)})


def what_if_frame(cur: DataFrame, scenarios=WHAT_IF_SCENARIOS) -> DataFrame:
    """One row per (customer, scenario): current and new probability and the change in points."""
    base = scorecard_points()
    items = F.array(*[F.struct(F.lit(name).alias("scenario"), scenario_points(col, val).alias("_m_new"))
                      for name, col, val in scenarios])
    out = cur.select("customer_key", base.alias("_m"), F.inline(items))
    return out.select("customer_key", "scenario", (F.col("_m") / 1000.0).alias("p"),
                      (F.col("_m_new") / 1000.0).alias("p_new"),
                      ((F.col("_m_new") - F.col("_m")) / 10.0).alias("delta_pp"))


def what_if_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current subscriber rescored under seven single changes."""
    return what_if_frame(_current(spark, base_dir))


WHAT_IF_SCENARIOS_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + ",\nw AS (" + "\nUNION ALL ".join(
    f"SELECT customer_key, '{name}' AS scenario, ({scorecard_sql()}) AS m, "
    f"({scorecard_sql(**{_ARG[col].replace('tech_support', 'tech'): repr(val)})}) AS m_new FROM current_subscribers"
    for name, col, val in WHAT_IF_SCENARIOS) + """)
SELECT customer_key, scenario, m / 1000.0 AS p, m_new / 1000.0 AS p_new, (m_new - m) / 10.0 AS delta_pp FROM w"""


def best_intervention(spark: SparkSession, base_dir: str, min_reduction_points: int = 10) -> DataFrame:
    """The single change that most reduces each subscriber's scorecard probability.

    Ties go to the earlier intervention; recommended if the reduction exceeds
    0.01 (10 points, compared exactly). One projection per row, no shuffle.
    """
    cur = _current(spark, base_dir)
    lookup = {name: (col, val) for name, col, val in WHAT_IF_SCENARIOS}
    base = scorecard_points()
    cands = F.array(*[F.struct((base - scenario_points(*lookup[name])).alias("red"),
                               F.lit(-i).alias("order"), F.lit(name).alias("scenario"))
                      for i, name in enumerate(INTERVENTIONS)])
    best = F.when(base.isNotNull(), F.array_max(cands))
    out = cur.select("customer_key", best.alias("_b"))
    return out.select("customer_key", F.col("_b.scenario").alias("scenario"),
                      (F.col("_b.red") / 1000.0).alias("reduction"),
                      (F.col("_b.red") > min_reduction_points).alias("recommended"))


BEST_INTERVENTION_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + ",\nw AS (" + "\nUNION ALL ".join(
    f"SELECT customer_key, {i} AS ord, '{name}' AS scenario, ({scorecard_sql()}) - "
    f"({scorecard_sql(**{_ARG[dict((n, c) for n, c, _ in WHAT_IF_SCENARIOS)[name]].replace('tech_support', 'tech'): repr(dict((n, v) for n, _, v in WHAT_IF_SCENARIOS)[name])})}) AS red "
    f"FROM current_subscribers"
    for i, name in enumerate(INTERVENTIONS)) + """)
SELECT customer_key, CASE WHEN max(red) IS NULL THEN NULL ELSE arg_min(scenario, (-red, ord)) END AS scenario,
       max(red) / 1000.0 AS reduction, max(red) > 10 AS recommended
FROM w GROUP BY customer_key"""
