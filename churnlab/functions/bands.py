"""Risk bands and cost settings, read from their settings tables as parameters.

Band definitions and cost scenarios are a handful of rows of configuration.
They are read once on the Spark driver, checked for size, and turned into
literal expressions, so assigning a band is a projection inside whole-stage
codegen rather than a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import read_table

MAX_BANDS = 1000


@dataclass(frozen=True)
class Band:
    order: int
    segment: str
    lower: float
    upper: float
    priority: int
    action: str | None


# Built-in bands, used when no band table is given: name, probability range,
# priority (1 is most urgent) and recommended action.
DEFAULT_BANDS = (
    Band(1, "Safe", 0.0, 0.2, 4, "Standard engagement, monitor for changes"),
    Band(2, "Monitor", 0.2, 0.5, 3, "Proactive check-ins, satisfaction surveys"),
    Band(3, "At Risk", 0.5, 0.8, 2, "Targeted retention campaigns, special offers"),
    Band(4, "Critical", 0.8, 1.0, 1, "Personal outreach, significant incentives"),
)


def load_bands(spark: SparkSession, base_dir: str, band_set: str = "default") -> list[Band]:
    rows = (read_table(spark, base_dir, "risk_bands").filter(F.col("band_set") == band_set)
            .dropDuplicates(["definition_order"]).limit(MAX_BANDS + 1).collect())
    if len(rows) > MAX_BANDS:
        raise ValueError(f"band set {band_set!r} has more than {MAX_BANDS} bands")
    if not rows:
        raise ValueError(f"band set {band_set!r} not found")
    return sorted((Band(r["definition_order"], r["segment"], r["lower_bound"], r["upper_bound"],
                        r["priority"], r["action"]) for r in rows), key=lambda b: b.order)


def _in_band(p: Column, b: Band) -> Column:
    inside = (p >= F.lit(b.lower)) & (p < F.lit(b.upper))
    if b.upper == 1.0:
        inside = inside | (p == F.lit(1.0))
    return inside


def band_of(p: Column, bands: list[Band] | tuple[Band, ...]) -> Column:
    """Struct (segment, priority, action) of the band holding ``p``; the latest definition wins.

    NULL when ``p`` is NULL, NaN, outside [0, 1] or in no band.
    """
    valid = p.isNotNull() & ~F.isnan(p) & (p >= 0.0) & (p <= 1.0)
    expr = None
    for b in sorted(bands, key=lambda x: -x.order):
        value = F.struct(F.lit(b.segment).alias("segment"), F.lit(b.priority).cast("int").alias("priority"),
                         F.lit(b.action).cast("string").alias("action"))
        cond = valid & _in_band(p, b)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def segment_of(p: Column, bands) -> Column:
    return band_of(p, bands)["segment"]


def bands_frame(spark: SparkSession, bands) -> DataFrame:
    return spark.createDataFrame(
        [(b.order, b.segment, b.lower, b.upper, b.priority, b.action) for b in bands],
        "definition_order int, segment string, lower_bound double, upper_bound double, priority int, action string")


@dataclass(frozen=True)
class Costs:
    scenario_id: int
    cost_of_churn: float | None
    cost_of_retention: float | None
    retention_success_rate: float | None
    cost_fp: float | None
    cost_fn: float | None
    budget: float | None
    periods_per_year: int | None


# The default business costs: churn 500, retention 100, success rate 0.5, FP 100, FN 500, 12 periods.
DEFAULT_COSTS = Costs(1, 500.0, 100.0, 0.5, 100.0, 500.0, None, 12)


def load_costs(spark: SparkSession, base_dir: str, scenario_id: int = 1) -> Costs:
    rows = (read_table(spark, base_dir, "cost_scenarios").filter(F.col("scenario_id") == scenario_id)
            .limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"cost scenario {scenario_id} not found exactly once")
    r = rows[0]
    return Costs(r["scenario_id"], r["cost_of_churn"], r["cost_of_retention"], r["retention_success_rate"],
                 r["cost_fp"], r["cost_fn"], r["budget"], r["periods_per_year"])


def lit(v) -> Column:
    return F.lit(v).cast("double")
