"""Which risk segments are worth a retention campaign, from raw subscriber rows alone.

Scores every current subscriber with the rule scorecard, assigns risk bands
and prices a campaign per band: one scan, one shuffle (the latest-extract
selection) and one small aggregate, with no model fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.bands import DEFAULT_BANDS, DEFAULT_COSTS, Costs, band_of
from churnlab.functions.scorecard import scorecard_points
from churnlab.operators.cleaning import clean_subscribers
from churnlab.operators.current import current_rows
from churnlab.plans.segments import segment_value

_SCORE_INPUTS = ["extracted_at", "Contract", "tenure", "MonthlyCharges", "TechSupport", "OnlineSecurity",
                 "InternetService", "PaymentMethod", "PaperlessBilling", "Churn"]


def segment_campaign_value(raw_subscribers: DataFrame, bands=DEFAULT_BANDS,
                           costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Per risk segment: customers, expected churners, retained customers and campaign savings."""
    cur = clean_subscribers(current_rows(raw_subscribers, _SCORE_INPUTS))
    scored = cur.select((scorecard_points() / 1000.0).alias("p")).filter(F.col("p").isNotNull())
    seg = scored.withColumn("segment", band_of(F.col("p"), bands)["segment"])
    return segment_value(seg, costs, groups=())
