"""Row-preserving cleaning and feature projection of subscriber tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.cleaning import churn_flag, clean_monthly_charges, impute_total_charges
from churnlab.functions.features import ENGINEERED_FEATURES, feature_columns


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """Parse and impute ``TotalCharges``, NaN charges to NULL, 0/1 ``Churn``; every row kept.

    One projection: no shuffle, no row dropped, column order kept. Columns
    absent from ``raw`` are skipped.
    """
    exprs = []
    for name in raw.columns:
        if name == "MonthlyCharges":
            exprs.append(clean_monthly_charges().alias(name))
        elif name == "TotalCharges":
            monthly = "MonthlyCharges" if "MonthlyCharges" in raw.columns else F.lit(None).cast("double")
            exprs.append(impute_total_charges("TotalCharges", monthly).alias(name))
        elif name == "Churn":
            if dict(raw.dtypes)[name] == "string":
                exprs.append(churn_flag().alias(name))
            else:
                exprs.append(F.col(name).cast("int").alias(name))
        else:
            exprs.append(F.col(name))
    return raw.select(*exprs)


def median_monthly_charge(cleaned: DataFrame, approximate: bool = False) -> float | None:
    """Interpolated median of non-null monthly charges (the fitted state of the features).

    The exact aggregate keeps one counter per distinct charge, so its memory
    follows the number of distinct amounts, not rows; ``approximate`` uses a
    quantile sketch instead.
    """
    col = F.col("MonthlyCharges")
    agg = F.percentile_approx(col, 0.5, 10000) if approximate else F.median(col)
    return cleaned.agg(agg.alias("m")).first()["m"]


def add_features(cleaned: DataFrame, median_monthly: float | None) -> DataFrame:
    """Append the thirteen derived features, in order, to cleaned subscriber rows."""
    m = F.lit(median_monthly).cast("double")
    feats = feature_columns(m)
    return cleaned.withColumns({name: feats[name] for name in ENGINEERED_FEATURES})
