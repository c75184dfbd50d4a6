"""Cleaning rules for raw subscriber columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def customer_key(col: str | Column) -> Column:
    """Join key of a customer ID: trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def nan_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_decimal(col: str | Column) -> Column:
    """The trimmed text as a double if it is a plain decimal number, else NULL.

    ``try_cast`` alone would accept forms such as ``1d``, ``Infinity`` or ``NaN``;
    the pattern admits only sign, digits, fraction and exponent.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def clean_monthly_charges(col: str | Column = "MonthlyCharges") -> Column:
    return nan_to_null(col)


def impute_total_charges(total: str | Column = "TotalCharges",
                         monthly: str | Column = "MonthlyCharges") -> Column:
    """Parsed total charges, or the row's monthly charge where the text is not a number."""
    return F.coalesce(parse_decimal(total), clean_monthly_charges(monthly))


def churn_flag(col: str | Column = "Churn") -> Column:
    """1 if the label is exactly ``Yes``; 0 otherwise, NULL included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe("Yes").cast("int")
