"""The cleaned loan-level master table.

Order of work (statistics are over loan rows, so a borrower with several
loans weighs several times):

1. one row per loan, borrower and activity record;
2. left joins on customer_id, then the per-loan repayment measures (0 when absent);
3. null income takes its employment type's median, null score the overall
   median, null education ``Unknown``;
4. income, loan amount, debt-to-income and balance are clipped to their own
   1st and 99th percentiles (computed after the income fill);
5. derived ratios, tenure and bands from the cleaned values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import (
    CAPPED_COLUMNS,
    apply_caps,
    exact_quantiles,
    group_median_fill,
    overall_median_fill,
    winsor_caps,
)
from riskloom.operators.features import add_derived_features
from riskloom.operators.joins import (
    attach_repayments,
    loan_book_join,
    unique_activity,
    unique_borrowers,
    unique_loans,
)
from riskloom.operators.repayment import repayment_summary
from riskloom.sources.tables import RawTables

MASTER_COLUMNS = [
    "loan_id", "customer_id", "age", "gender", "state", "city_tier", "employment_type", "education",
    "annual_income", "credit_score", "existing_loans_count", "existing_debt", "account_open_date",
    "loan_amount", "interest_rate", "tenure_months", "emi_amount", "loan_purpose", "origination_date",
    "dti_ratio", "loan_status", "is_default", "avg_monthly_balance", "avg_monthly_inflow",
    "avg_monthly_outflow", "num_bounced_payments_last_year", "num_active_credit_lines",
    "total_installments_due", "missed_installments", "avg_days_late", "max_days_late",
    "loan_to_income_ratio", "missed_installment_rate", "customer_tenure_years", "income_band", "risk_band",
]


def joined_loans(raw: RawTables) -> DataFrame:
    """Unique loans with borrower, activity and repayment columns, before cleaning (31 columns)."""
    book = loan_book_join(unique_loans(raw.loan_accounts), unique_borrowers(raw.borrowers),
                          unique_activity(raw.account_summaries))
    return attach_repayments(book, repayment_summary(raw.installments))


def impute(joined: DataFrame) -> DataFrame:
    """Fill income by employment-type median, score by overall median, education by ``Unknown``."""
    filled = group_median_fill(joined, "annual_income", "employment_type")
    filled = overall_median_fill(filled, "credit_score")
    return filled.fillna({"education": "Unknown"})


def clean(joined: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Impute, cap and derive: the 36-column master table from the joined loans."""
    imputed = impute(joined)
    if caps is None:
        caps = winsor_caps(imputed, CAPPED_COLUMNS)
    return add_derived_features(apply_caps(imputed, caps, CAPPED_COLUMNS)).select(*MASTER_COLUMNS)


def cleaning_statistics(joined: DataFrame) -> dict[str, DataFrame]:
    """The fill values and caps the cleaning step derives from the joined loans.

    ``employment_medians`` (employment_type, median), ``score_median`` (one
    row) and ``caps`` (column_name, lower_cap, upper_cap).  Saved next to a
    model, they let new loans be cleaned exactly like the master table.
    """
    medians = exact_quantiles(joined, "annual_income", [0.5], ["employment_type"], out="_q").select(
        "employment_type", F.col("_q")[0].alias("median"))
    score = exact_quantiles(joined, "credit_score", [0.5], out="_q").select(F.col("_q")[0].alias("median"))
    caps = winsor_caps(impute(joined), CAPPED_COLUMNS)
    return {"employment_medians": medians, "score_median": score, "caps": caps}


def apply_cleaning(joined: DataFrame, stats: dict[str, DataFrame]) -> DataFrame:
    """Clean joined loans with saved statistics (same result as :func:`clean` on the data they came from)."""
    med = stats["employment_medians"].select("employment_type", F.col("median").alias("_group_median"))
    filled = joined.join(med, "employment_type", "left").select(*[
        F.coalesce(F.col(c), F.col("_group_median")).alias(c) if c == "annual_income" else F.col(c)
        for c in joined.columns])
    score = stats["score_median"].select(F.col("median").alias("_overall_median"))
    filled = filled.join(F.broadcast(score), F.lit(True), "left").select(*[
        F.coalesce(F.col(c), F.col("_overall_median")).alias(c) if c == "credit_score" else F.col(c)
        for c in joined.columns]).fillna({"education": "Unknown"})
    return add_derived_features(apply_caps(filled, stats["caps"], CAPPED_COLUMNS)).select(*MASTER_COLUMNS)


def build_master(raw: RawTables, stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """The cleaned loan-level master table, one row per loan_id.

    ``stage`` (for example :func:`riskloom.session.stage`) materialises the
    joined loans once, so the median, cap and final passes read a written
    table instead of repeating the joins.
    """
    joined = joined_loans(raw)
    if stage is not None:
        joined = stage(joined, "joined-loans")
    return clean(joined)
