"""Churn and retention analytics on Spark.

Cleans subscriber extracts, derives churn features, evaluates and calibrates
churn scores, explains models and turns scores into retention decisions:
cost-optimal thresholds, risk segments, campaign economics and per-customer
interventions. Every job is a Spark DataFrame plan; only model parameters and
small aggregates ever reach the Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
