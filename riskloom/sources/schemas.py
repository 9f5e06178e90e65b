"""Declared schemas of the four raw lending tables, in table column order."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BORROWERS = _schema(
    ("customer_id", StringType()),
    ("name", StringType()),
    ("age", LongType()),
    ("gender", StringType()),
    ("state", StringType()),
    ("employment_type", StringType()),
    ("education", StringType()),
    ("annual_income", DoubleType()),
    ("credit_score", DoubleType()),
    ("existing_loans_count", LongType()),
    ("existing_debt", DoubleType()),
    ("account_open_date", DateType()),
    ("city_tier", StringType()),
)

LOAN_ACCOUNTS = _schema(
    ("loan_id", StringType()),
    ("customer_id", StringType()),
    ("loan_amount", DoubleType()),
    ("interest_rate", DoubleType()),
    ("tenure_months", LongType()),
    ("emi_amount", DoubleType()),
    ("loan_purpose", StringType()),
    ("origination_date", DateType()),
    ("dti_ratio", DoubleType()),
    ("loan_status", StringType()),
    ("is_default", IntegerType()),
)

INSTALLMENTS = _schema(
    ("loan_id", StringType()),
    ("installment_no", LongType()),
    ("due_date", DateType()),
    ("emi_amount", DoubleType()),
    ("payment_status", StringType()),
    ("days_late", LongType()),
)

ACCOUNT_SUMMARIES = _schema(
    ("customer_id", StringType()),
    ("avg_monthly_balance", DoubleType()),
    ("avg_monthly_inflow", DoubleType()),
    ("avg_monthly_outflow", DoubleType()),
    ("num_bounced_payments_last_year", LongType()),
    ("num_active_credit_lines", LongType()),
)

# Raw tables in report order, with their declared schemas.
RAW_SCHEMAS: dict[str, StructType] = {
    "borrowers": BORROWERS,
    "loan_accounts": LOAN_ACCOUNTS,
    "installments": INSTALLMENTS,
    "account_summaries": ACCOUNT_SUMMARIES,
}
RAW_TABLES = tuple(RAW_SCHEMAS)

# Key column of each raw table (its first column).
RAW_KEYS = {"borrowers": "customer_id", "loan_accounts": "loan_id",
            "installments": "loan_id", "account_summaries": "customer_id"}
