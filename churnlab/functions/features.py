"""The thirteen derived churn features as column expressions.

All comparisons are exact and null-safe: a NULL never equals anything, and
every 0/1 flag is non-null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Services counted by ``service_count`` when equal to 'Yes'.
SERVICE_COLUMNS = [
    "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
]

# Derived feature names in the order they are appended.
ENGINEERED_FEATURES = [
    "tenure_group", "is_new_customer", "monthly_to_total_ratio", "avg_monthly_charge",
    "charge_consistency", "high_monthly_charge", "service_count", "has_premium_support",
    "has_streaming", "contract_value", "auto_payment", "has_family", "is_senior_alone",
]

FEATURE_DESCRIPTIONS = {
    "tenure_group": "Tenure band: 0-12, 13-24, 25-48, 49-72 or 72+ months",
    "is_new_customer": "1 if tenure is at most 6 months",
    "monthly_to_total_ratio": "Monthly charge divided by (total charges + 1)",
    "avg_monthly_charge": "Total charges divided by (tenure + 1)",
    "charge_consistency": "Monthly charge over the average monthly charge, 1.0 when that average is not positive",
    "high_monthly_charge": "1 if the monthly charge is above the fitted median",
    "service_count": "Number of subscribed services, 0 to 9",
    "has_premium_support": "1 with online security or tech support",
    "has_streaming": "1 with streaming TV or movies",
    "contract_value": "Contract length: month-to-month 0, one year 1, two year 2",
    "auto_payment": "1 if the payment method is automatic",
    "has_family": "1 with a partner or dependents",
    "is_senior_alone": "1 for a senior citizen without partner or dependents",
}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_yes(col: str | Column) -> Column:
    return _c(col).eqNullSafe("Yes")


def flag(cond: Column) -> Column:
    """A condition as a non-null 0/1 integer (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)


def tenure_group(tenure: str | Column = "tenure") -> Column:
    t = _c(tenure)
    return (F.when(t.isNull() | (t < 0), F.lit(None).cast("string"))
            .when(t <= 12, "0-12").when(t <= 24, "13-24").when(t <= 48, "25-48")
            .when(t <= 72, "49-72").otherwise("72+"))


def service_count() -> Column:
    total = F.lit(0)
    for name in SERVICE_COLUMNS:
        total = total + flag(is_yes(name))
    return (total + flag(~F.col("InternetService").eqNullSafe("No"))).cast("int")


def contract_value(contract: str | Column = "Contract") -> Column:
    c = _c(contract)
    return (F.when(c.eqNullSafe("One year"), 1).when(c.eqNullSafe("Two year"), 2)
            .otherwise(0)).cast("int")


def auto_payment(method: str | Column = "PaymentMethod") -> Column:
    return flag(F.coalesce(F.lower(_c(method)).contains("automatic"), F.lit(False)))


def feature_columns(median_monthly: Column) -> dict[str, Column]:
    """Derived feature expressions over cleaned columns, given the fitted median charge."""
    tenure = F.col("tenure")
    monthly = F.col("MonthlyCharges")
    total = F.col("TotalCharges")
    avg = F.try_divide(total, tenure + 1)
    return {
        "tenure_group": tenure_group(tenure),
        "is_new_customer": flag(tenure <= 6),
        "monthly_to_total_ratio": F.try_divide(monthly, total + 1),
        "avg_monthly_charge": avg,
        "charge_consistency": F.when(avg > 0, F.try_divide(monthly, avg)).otherwise(F.lit(1.0)),
        "high_monthly_charge": flag(monthly > median_monthly),
        "service_count": service_count(),
        "has_premium_support": flag(is_yes("OnlineSecurity") | is_yes("TechSupport")),
        "has_streaming": flag(is_yes("StreamingTV") | is_yes("StreamingMovies")),
        "contract_value": contract_value(),
        "auto_payment": auto_payment(),
        "has_family": flag(is_yes("Partner") | is_yes("Dependents")),
        "is_senior_alone": flag(F.col("SeniorCitizen").eqNullSafe(1)
                                & F.col("Partner").eqNullSafe("No")
                                & F.col("Dependents").eqNullSafe("No")),
    }
