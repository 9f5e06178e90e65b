"""Per-loan derived features: ratios, account tenure and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import income_band, risk_band, round_even

DERIVED_COLUMNS = ["loan_to_income_ratio", "missed_installment_rate", "customer_tenure_years",
                   "income_band", "risk_band"]


def loan_to_income(amount, income):
    """``amount / income`` to 3 places, ties to even; null when income is null or 0."""
    return round_even(F.try_divide(amount, F.when(income != F.lit(0.0), income)), 3)


def missed_rate(missed, due):
    """``missed / due`` when something was due, else 0; unrounded."""
    return F.when(due > F.lit(0), missed / due).otherwise(F.lit(0.0))


def tenure_years(originated, opened):
    """Days from account opening to origination over 365, to 2 places, ties to even.

    Negative when the account opened after the loan; not clamped.
    """
    return round_even(F.datediff(originated, opened) / F.lit(365.0), 2)


def add_derived_features(df: DataFrame) -> DataFrame:
    """Append the five derived columns computed from the current row values."""
    return df.select(
        *df.columns,
        loan_to_income(F.col("loan_amount"), F.col("annual_income")).alias("loan_to_income_ratio"),
        missed_rate(F.col("missed_installments"), F.col("total_installments_due")).alias("missed_installment_rate"),
        tenure_years(F.col("origination_date"), F.col("account_open_date")).alias("customer_tenure_years"),
        income_band(F.col("annual_income")).alias("income_band"),
        risk_band(F.col("credit_score")).alias("risk_band"),
    )
