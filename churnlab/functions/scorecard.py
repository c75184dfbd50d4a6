"""Rule scorecard for churn probability, computed in integer thousandths.

Working in thousandths keeps sums exact, so ties between interventions and the
0.01 recommendation cut-off are decided by the rules, not by float noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scorecard points in thousandths of probability.
BASE_POINTS = 300
MONTH_TO_MONTH_POINTS = 250
TWO_YEAR_POINTS = -150
POINTS_PER_TENURE_MONTH = -4
HIGH_CHARGE_LIMIT = 70
HIGH_CHARGE_POINTS = 50
NO_TECH_SUPPORT_POINTS = 100
NO_SECURITY_POINTS = 80
FIBER_POINTS = 50
NO_INTERNET_POINTS = -100
ELECTRONIC_CHECK_POINTS = 50
AUTOMATIC_PAYMENT_POINTS = -50
PAPERLESS_POINTS = 30
MIN_POINTS = 20
MAX_POINTS = 980


def _pts(cond: Column, points: int) -> Column:
    return F.when(cond, F.lit(points)).otherwise(F.lit(0))


def scorecard_points(contract: Column | None = None, tenure: Column | None = None,
                     monthly: Column | None = None, tech_support: Column | None = None,
                     security: Column | None = None, internet: Column | None = None,
                     payment: Column | None = None, paperless: Column | None = None) -> Column:
    """Clipped scorecard in thousandths; NULL when tenure or monthly charge is NULL.

    Each argument defaults to the subscriber column of the same meaning, so a
    what-if scenario overrides just one input.
    """
    contract = F.col("Contract") if contract is None else contract
    tenure = F.col("tenure") if tenure is None else tenure
    monthly = F.col("MonthlyCharges") if monthly is None else monthly
    tech_support = F.col("TechSupport") if tech_support is None else tech_support
    security = F.col("OnlineSecurity") if security is None else security
    internet = F.col("InternetService") if internet is None else internet
    payment = F.col("PaymentMethod") if payment is None else payment
    paperless = F.col("PaperlessBilling") if paperless is None else paperless
    raw = (F.lit(BASE_POINTS)
           + _pts(contract.eqNullSafe("Month-to-month"), MONTH_TO_MONTH_POINTS)
           + _pts(contract.eqNullSafe("Two year"), TWO_YEAR_POINTS)
           + tenure * POINTS_PER_TENURE_MONTH
           + _pts(monthly > HIGH_CHARGE_LIMIT, HIGH_CHARGE_POINTS)
           + _pts(tech_support.eqNullSafe("No"), NO_TECH_SUPPORT_POINTS)
           + _pts(security.eqNullSafe("No"), NO_SECURITY_POINTS)
           + _pts(internet.eqNullSafe("Fiber optic"), FIBER_POINTS)
           + _pts(internet.eqNullSafe("No"), NO_INTERNET_POINTS)
           + _pts(payment.eqNullSafe("Electronic check"), ELECTRONIC_CHECK_POINTS)
           + _pts(F.coalesce(F.lower(payment).contains("automatic"), F.lit(False)), AUTOMATIC_PAYMENT_POINTS)
           + _pts(paperless.eqNullSafe("Yes"), PAPERLESS_POINTS))
    clipped = F.least(F.greatest(raw, F.lit(MIN_POINTS)), F.lit(MAX_POINTS))
    valid = tenure.isNotNull() & monthly.isNotNull() & ~F.isnan(monthly.cast("double"))
    return F.when(valid, clipped).cast("int")


def points_to_probability(points: Column) -> Column:
    return points / F.lit(1000.0)
