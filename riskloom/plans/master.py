"""Master-table jobs: repayment measures, imputation statistics, caps and derived features."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import (
    level_instalment,
    risk_tier,
    round_even,
    scorecard_z,
    sigmoid,
)
from riskloom.operators.cleaning import (
    CAPPED_COLUMNS,
    approx_quantiles,
    count_outside_caps,
    exact_quantiles,
    group_median_fill,
    winsor_caps as caps_of,
)
from riskloom.operators.features import add_derived_features
from riskloom.operators.joins import (
    attach_repayments,
    loan_book_join as join_loan_book,
    unique_activity,
    unique_borrowers,
    unique_loans,
)
from riskloom.operators.repayment import repayment_summary as summarise_repayments
from riskloom.operators.schedule import DEFAULT_AS_OF, installment_schedule as schedule_of, reconcile
from riskloom.plans import sql_parts as _sql
from riskloom.operators.dedupe import count_duplicates
from riskloom.operators.quality import null_profile_of
from riskloom.plans.inputs import joined_table, loans_with_borrowers, master_table, raw_tables
from riskloom.session import scratch_path


def master_quality_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """What cleaning changed: missing values per column before and after, and loan rows dropped as duplicates."""
    before = null_profile_of(joined_table(spark, data_dir), "before_cleaning")
    after = null_profile_of(master_table(spark, data_dir), "after_cleaning")
    loans = raw_tables(spark, data_dir).loan_accounts
    dropped = count_duplicates(loans, "loan_id").select(F.col("duplicate_rows").alias("loan_rows_dropped"))
    return {"null_counts": before.unionByName(after), "duplicate_loans": dropped}


def master_dataset(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The cleaned 36-column loan-level master table (written once per run).

    Also writes the cleaning reports (null counts before and after, duplicate
    loan rows dropped) under ``report_dir``.
    """
    master = master_table(spark, data_dir)
    report_dir = report_dir or scratch_path(spark, "master-reports")
    for name, df in master_quality_reports(spark, data_dir).items():
        df.write.parquet(os.path.join(report_dir, name))
    return master


def repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan_id: installments due, missed, mean and worst days late, missed rate."""
    return summarise_repayments(raw_tables(spark, data_dir).installments)


def _median_by_employment(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    joined = loans_with_borrowers(spark, data_dir).where(F.col("employment_type").isNotNull())
    counts = joined.groupBy("employment_type").agg(
        F.count(F.lit(1)).alias("loans"), F.count("annual_income").alias("income_loans"))
    q = (approx_quantiles if approximate else exact_quantiles)(joined, "annual_income", [0.5], ["employment_type"])
    return counts.join(q, "employment_type", "left").select(
        "employment_type", F.col("loans").cast("long"), F.col("income_loans").cast("long"),
        F.col("q")[0].cast("double").alias("median_income"))


def income_median_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median income per employment type over loan rows (the income fill values)."""
    return _median_by_employment(spark, data_dir, approximate=False)


def approx_income_median_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median income per employment type, rank error at most 0.1% of the group."""
    return _median_by_employment(spark, data_dir, approximate=True)


def credit_score_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall median credit score over loan rows (the score fill value)."""
    joined = loans_with_borrowers(spark, data_dir)
    counts = joined.agg(F.count(F.lit(1)).cast("long").alias("loans"),
                        F.count("credit_score").cast("long").alias("scored_loans"))
    q = exact_quantiles(joined, "credit_score", [0.5])
    return counts.join(q, F.lit(True), "left").select("loans", "scored_loans",
                                                       F.col("q")[0].cast("double").alias("median_credit_score"))


def _income_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_median_fill(joined_table(spark, data_dir), "annual_income", "employment_type")


def winsor_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st/99th percentile caps of income, amount, DTI and balance, with counts outside them."""
    filled = _income_filled(spark, data_dir)
    return count_outside_caps(filled, caps_of(filled, CAPPED_COLUMNS), CAPPED_COLUMNS)


def approx_winsor_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate caps (rank error at most 0.1% of the column) with counts outside them."""
    filled = _income_filled(spark, data_dir)
    return count_outside_caps(filled, caps_of(filled, CAPPED_COLUMNS, approximate=True), CAPPED_COLUMNS)


def loan_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios, account tenure and bands per loan from stored (uncleaned) values."""
    raw = raw_tables(spark, data_dir)
    book = join_loan_book(unique_loans(raw.loan_accounts), unique_borrowers(raw.borrowers),
                          unique_activity(raw.account_summaries))
    derived = add_derived_features(attach_repayments(book, summarise_repayments(raw.installments)))
    return derived.select("loan_id", "loan_to_income_ratio", "missed_installment_rate", "customer_tenure_years",
                          "income_band", "risk_band")


def loan_emi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed level instalment of each loan beside the booked one."""
    loans = unique_loans(raw_tables(spark, data_dir).loan_accounts)
    computed = level_instalment(F.col("loan_amount"), F.col("interest_rate"), F.col("tenure_months"))
    return loans.select("loan_id", computed.alias("computed_emi"), F.col("emi_amount").alias("booked_emi")).select(
        "loan_id", "computed_emi", "booked_emi", (F.col("booked_emi") - F.col("computed_emi")).alias("emi_gap"))


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed debt-to-income per loan beside the booked ratio.

    A missing income is read as the median joined income over all loans.
    """
    joined = loans_with_borrowers(spark, data_dir)
    med = exact_quantiles(joined, "annual_income", [0.5]).select(F.col("q")[0].alias("_median_income"))
    with_med = joined.join(F.broadcast(med), F.lit(True), "left")
    income = F.coalesce(F.col("annual_income"), F.col("_median_income"))
    debt = F.coalesce(F.col("existing_debt"), F.lit(0.0))
    emi = level_instalment(F.col("loan_amount"), F.col("interest_rate"), F.col("tenure_months"))
    dti = round_even(F.try_divide(debt + F.lit(12.0) * emi, income), 3)
    return with_med.select("loan_id", dti.alias("computed_dti"), F.col("dti_ratio").alias("booked_dti"))


def scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique loan scored by the rule-based scorecard (null without a borrower)."""
    joined = loans_with_borrowers(spark, data_dir)
    z = F.when(F.col("_borrower_found"), scorecard_z("credit_score", "dti_ratio", "employment_type",
                                                      "interest_rate", "age"))
    scored = joined.select("loan_id", "customer_id", "is_default", z.alias("z"))
    return scored.select("loan_id", "customer_id", "is_default", "z", sigmoid("z").alias("probability")).select(
        "*", risk_tier(F.col("probability")).alias("risk_tier"))


def scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard log-odds, probability of default and risk tier for every loan."""
    return scorecard_frame(spark, data_dir).select("loan_id", "z", "probability", "risk_tier")


def loan_status_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per (loan_status, is_default) pair, marking pairs that contradict each other."""
    loans = unique_loans(raw_tables(spark, data_dir).loan_accounts)
    counts = loans.groupBy("loan_status", "is_default").agg(F.count(F.lit(1)).cast("long").alias("loans"))
    status, flag = F.col("loan_status"), F.col("is_default")
    consistent = F.coalesce(((status == F.lit("Defaulted")) & (flag == 1))
                            | (F.coalesce(status != F.lit("Defaulted"), F.lit(True)) & (flag == 0)), F.lit(False))
    return counts.select("loan_status", "is_default", "loans", consistent.alias("consistent"))


def installment_schedule(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The expected monthly installment schedule of every loan up to ``as_of``."""
    return schedule_of(unique_loans(raw_tables(spark, data_dir).loan_accounts), as_of)


def schedule_reconciliation(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Missing, unexpected, repeated and conflicting installment records against the schedule."""
    raw = raw_tables(spark, data_dir)
    return reconcile(schedule_of(unique_loans(raw.loan_accounts), as_of), raw.installments)


# Expected results as DuckDB SQL over the raw tables registered as views; the tests compare each job with its statement.

MASTER_DATASET_SQL = f"WITH {_sql.MASTER_CTES}\nSELECT * FROM master"

REPAYMENT_SUMMARY_SQL = f"WITH {_sql.REPAYMENTS}\nSELECT * FROM rep"

INCOME_MEDIAN_BY_EMPLOYMENT_SQL = f"""
WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS}, {_sql.LOANS_WITH_BORROWERS}
SELECT employment_type, CAST(count(*) AS BIGINT) AS loans, CAST(count(annual_income) AS BIGINT) AS income_loans,
       quantile_cont(annual_income, 0.5) AS median_income
FROM lb WHERE employment_type IS NOT NULL GROUP BY employment_type
"""

CREDIT_SCORE_MEDIAN_SQL = f"""
WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS}, {_sql.LOANS_WITH_BORROWERS}
SELECT CAST(count(*) AS BIGINT) AS loans, CAST(count(credit_score) AS BIGINT) AS scored_loans,
       quantile_cont(credit_score, 0.5) AS median_credit_score
FROM lb
"""

WINSOR_CAPS_SQL = f"""
WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS}, {_sql.UNIQUE_ACTIVITY}, {_sql.REPAYMENTS}, {_sql.BOOK},
{_sql.JOINED}, {_sql.INCOME_FILLED},
v AS (SELECT column_name, value FROM (SELECT annual_income, loan_amount, dti_ratio, avg_monthly_balance FROM filled)
      UNPIVOT (value FOR column_name IN (annual_income, loan_amount, dti_ratio, avg_monthly_balance))),
c AS (SELECT column_name, quantile_cont(value, 0.01) AS lower_cap, quantile_cont(value, 0.99) AS upper_cap
      FROM v WHERE value IS NOT NULL GROUP BY column_name)
SELECT c.column_name, c.lower_cap, c.upper_cap,
       CAST(count(*) FILTER (WHERE v.value < c.lower_cap) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE v.value > c.upper_cap) AS BIGINT) AS above
FROM c JOIN v ON c.column_name = v.column_name GROUP BY c.column_name, c.lower_cap, c.upper_cap
"""

LOAN_DERIVED_FEATURES_SQL = f"""
WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS}, {_sql.UNIQUE_ACTIVITY}, {_sql.REPAYMENTS}, {_sql.BOOK},
{_sql.JOINED}
SELECT loan_id, loan_to_income_ratio, missed_installment_rate, customer_tenure_years, income_band, risk_band
FROM ({_sql.derived_select('joined')})
"""

LOAN_EMI_SQL = f"""
WITH {_sql.UNIQUE_LOANS},
e AS (SELECT loan_id, emi_amount AS booked_emi,
             round_even(CASE WHEN interest_rate = 0 THEN loan_amount / tenure_months
                  ELSE loan_amount * (interest_rate / 1200e0) * pow(1e0 + interest_rate / 1200e0, tenure_months)
                       / (pow(1e0 + interest_rate / 1200e0, tenure_months) - 1e0) END * 100e0, 0) / 100e0 AS computed_emi
      FROM loans_u)
SELECT loan_id, computed_emi, booked_emi, booked_emi - computed_emi AS emi_gap FROM e
"""

DEBT_TO_INCOME_SQL = f"""
WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS}, {_sql.LOANS_WITH_BORROWERS},
m AS (SELECT quantile_cont(annual_income, 0.5) AS med FROM lb),
e AS (SELECT lb.*, m.med,
             round_even(CASE WHEN interest_rate = 0 THEN loan_amount / tenure_months
                  ELSE loan_amount * (interest_rate / 1200e0) * pow(1e0 + interest_rate / 1200e0, tenure_months)
                       / (pow(1e0 + interest_rate / 1200e0, tenure_months) - 1e0) END * 100e0, 0) / 100e0 AS emi
      FROM lb, m)
SELECT loan_id,
       round_even((coalesce(existing_debt, 0e0) + 12e0 * emi) / coalesce(annual_income, med) * 1000e0, 0) / 1000e0
         AS computed_dti,
       dti_ratio AS booked_dti
FROM e
"""

SCORECARD_SCORES_SQL = f"WITH {_sql.SCORECARD}\nSELECT loan_id, z, probability, risk_tier FROM scores"

LOAN_STATUS_CONSISTENCY_SQL = f"""
WITH {_sql.UNIQUE_LOANS}
SELECT loan_status, is_default, CAST(count(*) AS BIGINT) AS loans,
       coalesce((loan_status = 'Defaulted' AND is_default = 1)
                OR (coalesce(loan_status <> 'Defaulted', true) AND is_default = 0), false) AS consistent
FROM loans_u GROUP BY loan_status, is_default
"""

INSTALLMENT_SCHEDULE_SQL = f"""
WITH {_sql.UNIQUE_LOANS},
s AS (SELECT loan_id, CAST(i AS BIGINT) AS installment_no,
             CAST(origination_date + to_months(CAST(i AS INTEGER)) AS DATE) AS due_date, emi_amount
      FROM loans_u, range(1, CAST(greatest(tenure_months, 0) AS BIGINT) + 1) t(i))
SELECT * FROM s WHERE due_date <= DATE '2026-06-24'
"""

SCHEDULE_RECONCILIATION_SQL = f"""
WITH {_sql.UNIQUE_LOANS},
s AS (SELECT loan_id, CAST(i AS BIGINT) AS installment_no,
             CAST(origination_date + to_months(CAST(i AS INTEGER)) AS DATE) AS due_date
      FROM loans_u, range(1, CAST(greatest(tenure_months, 0) AS BIGINT) + 1) t(i)),
ex AS (SELECT DISTINCT loan_id, installment_no FROM s WHERE due_date <= DATE '2026-06-24'),
rec AS (SELECT loan_id, installment_no, CAST(sum(c) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS m
        FROM (SELECT loan_id, installment_no, due_date, emi_amount, payment_status, days_late, count(*) AS c
              FROM installments WHERE installment_no IS NOT NULL
              GROUP BY ALL)
        GROUP BY loan_id, installment_no),
j AS (SELECT coalesce(ex.loan_id, rec.loan_id) AS loan_id, coalesce(ex.installment_no, rec.installment_no) AS installment_no,
             ex.loan_id IS NOT NULL AS expected, coalesce(rec.n, 0) AS n, coalesce(rec.m, 0) AS m
      FROM ex FULL OUTER JOIN rec ON ex.loan_id = rec.loan_id AND ex.installment_no = rec.installment_no)
SELECT loan_id, installment_no,
       CASE WHEN NOT expected AND n > 0 THEN 'unexpected' WHEN expected AND n = 0 THEN 'missing'
            WHEN expected AND m > 1 THEN 'conflicting' WHEN expected AND n > 1 AND m = 1 THEN 'repeated' END AS issue,
       n AS records
FROM j WHERE issue IS NOT NULL
"""
