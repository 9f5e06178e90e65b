"""Joins of the loan book to borrower attributes, account activity and repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.dedupe import dedupe_first

BORROWER_ATTRIBUTES = ["age", "gender", "state", "city_tier", "employment_type", "education",
                       "annual_income", "credit_score", "existing_loans_count", "existing_debt",
                       "account_open_date"]
LOAN_ATTRIBUTES = ["loan_amount", "interest_rate", "tenure_months", "emi_amount", "loan_purpose",
                   "origination_date", "dti_ratio", "loan_status", "is_default"]
ACTIVITY_ATTRIBUTES = ["avg_monthly_balance", "avg_monthly_inflow", "avg_monthly_outflow",
                       "num_bounced_payments_last_year", "num_active_credit_lines"]
LOAN_BOOK_COLUMNS = ["loan_id", "customer_id", *BORROWER_ATTRIBUTES, *LOAN_ATTRIBUTES, *ACTIVITY_ATTRIBUTES]
REPAYMENT_MEASURES = ["total_installments_due", "missed_installments", "avg_days_late", "max_days_late"]


def unique_loans(loan_accounts: DataFrame) -> DataFrame:
    """One row per loan_id (first in ascending order of all columns, nulls last)."""
    return dedupe_first(loan_accounts, "loan_id")


def unique_borrowers(borrowers: DataFrame) -> DataFrame:
    """One row per customer_id (first in ascending order of all columns, nulls last)."""
    return dedupe_first(borrowers, "customer_id")


def unique_activity(account_summaries: DataFrame) -> DataFrame:
    """One row per customer_id of the account-activity summary."""
    return dedupe_first(account_summaries, "customer_id")


def attach_borrowers(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Left-join unique borrowers to loans on customer_id, adding a match flag.

    Both sides are keyed on customer_id, so the loan side is shuffled once and
    adaptive execution splits a borrower with very many loans.
    """
    b = borrowers.select("customer_id", *BORROWER_ATTRIBUTES, F.lit(True).alias("_borrower_found"))
    return loans.join(b, "customer_id", "left")


def loan_book_join(loans: DataFrame, borrowers: DataFrame, activity: DataFrame) -> DataFrame:
    """The 27-column loan book: each unique loan with its borrower and activity rows as stored.

    Inputs must already be unique per key.  Loans without a borrower or an
    activity row keep nulls; borrowers without loans do not appear.
    """
    b = borrowers.select("customer_id", *BORROWER_ATTRIBUTES)
    a = activity.select("customer_id", *ACTIVITY_ATTRIBUTES)
    return loans.join(b, "customer_id", "left").join(a, "customer_id", "left").select(*LOAN_BOOK_COLUMNS)


def attach_repayments(book: DataFrame, summary: DataFrame, fill_zero: bool = True) -> DataFrame:
    """Left-join the per-loan repayment measures; a loan without records gets 0s."""
    s = summary.select("loan_id", *REPAYMENT_MEASURES)
    out = book.join(s, "loan_id", "left")
    if fill_zero:
        out = out.select(*book.columns, *[
            F.coalesce(F.col(c), F.lit(0).cast(s.schema[c].dataType)).alias(c) for c in REPAYMENT_MEASURES])
    return out
