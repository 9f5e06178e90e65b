"""Ingest and data-quality jobs over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import income_band, risk_band
from riskloom.operators.dedupe import dedupe_first
from riskloom.operators.joins import loan_book_join as join_loan_book
from riskloom.operators.joins import unique_activity, unique_borrowers, unique_loans
from riskloom.operators.quality import (
    borrower_rules,
    ingest_quality,
    key_repeats,
    loan_rules,
    null_profile as profile_nulls,
    table_shapes as shapes_of,
    validate,
)
from riskloom.operators.sampling import mask_shares
from riskloom.operators.spellings import blank_outside, replaced_spellings, unify_spellings
from riskloom.plans.inputs import raw_tables
from riskloom.plans import sql_parts as _sql
from riskloom.session import scratch_path
from riskloom.sources.schemas import LOAN_ACCOUNTS
from riskloom.sources.tables import read_csv, write_csv


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table, and all rows together."""
    return shapes_of(raw_tables(spark, data_dir).as_dict())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every raw table and per table in total."""
    return profile_nulls(raw_tables(spark, data_dir).as_dict())


def raw_ingest_quality(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Row counts, exact repeats, conflicting keys and dangling references per raw table.

    Reading fails if a table's stored schema differs from its declared one.
    The report is written to ``out_path`` (a new folder under the work root
    by default) and read back.
    """
    raw = raw_tables(spark, data_dir)
    parts = [
        ingest_quality("borrowers", raw.borrowers, "customer_id", None),
        ingest_quality("loan_accounts", raw.loan_accounts, "loan_id",
                       ("customer_id", raw.borrowers, "customer_id")),
        ingest_quality("installments", raw.installments, "loan_id", ("loan_id", raw.loan_accounts, "loan_id")),
        ingest_quality("account_summaries", raw.account_summaries, "customer_id",
                       ("customer_id", raw.borrowers, "customer_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = out_path or scratch_path(spark, "raw-ingest-quality")
    out.write.parquet(path)
    return spark.read.parquet(path)


def dedupe_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan_id with the count of extra rows it had."""
    return dedupe_first(raw_tables(spark, data_dir).loan_accounts, "loan_id", count_col="duplicate_rows")


def dedupe_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer_id with the count of extra rows it had."""
    return dedupe_first(raw_tables(spark, data_dir).borrowers, "customer_id", count_col="duplicate_rows")


def masked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique borrowers with 2% of incomes, 1.5% of scores and 1% of educations blanked by hash order."""
    borrowers = unique_borrowers(raw_tables(spark, data_dir).borrowers)
    masked = mask_shares(borrowers.select("customer_id", "annual_income", "credit_score", "education"),
                         "customer_id", {"annual_income": 0.02, "credit_score": 0.015, "education": 0.01}, seed=1)
    return masked.select("customer_id", "annual_income", "credit_score", "education", "masked_columns")


def borrower_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income band and credit risk band of every unique borrower from stored values."""
    b = unique_borrowers(raw_tables(spark, data_dir).borrowers)
    return b.select("customer_id", "annual_income", "credit_score",
                    income_band(F.col("annual_income")).alias("income_band"),
                    risk_band(F.col("credit_score")).alias("risk_band"))


def loan_book_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unique loan with its borrower and account-activity columns as stored."""
    raw = raw_tables(spark, data_dir)
    return join_loan_book(unique_loans(raw.loan_accounts), unique_borrowers(raw.borrowers),
                          unique_activity(raw.account_summaries))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw loan book written as header CSV and read back with its declared schema."""
    path = scratch_path(spark, "loan-accounts-csv")
    write_csv(raw_tables(spark, data_dir).loan_accounts, path)
    return read_csv(spark, path, LOAN_ACCOUNTS)


def standardized_borrowers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unique borrowers with one spelling per category and without impossible ages and scores.

    Names the changed columns of each borrower, and writes every replaced spelling with its row count.
    """
    path = os.path.join(out_dir or scratch_path(spark, "standardized-borrowers"), "replaced_spellings")
    borrowers = raw_tables(spark, data_dir).borrowers
    texts = ["gender", "state", "city_tier", "employment_type", "education"]
    replaced_spellings(borrowers, texts).write.parquet(path)
    unique = dedupe_first(borrowers, "customer_id").select("customer_id", *texts, "age", "credit_score")
    out = unify_spellings(unique, texts, spark.read.parquet(path))
    out = blank_outside(blank_outside(out, "age", 18, 100), "credit_score", 300, 900)
    changed = F.concat_ws(",", *[F.when(F.col(f"_changed_{c}"), F.lit(c)) for c in [*texts, "age", "credit_score"]])
    return out.select("customer_id", *texts, "age", "credit_score", changed.alias("changed_columns"))


def _write_validated(checked: DataFrame, out_dir: str, clean_name: str, quarantine_name: str,
                     key: str) -> DataFrame:
    checked.where(F.col("failed_rules").isNull()).drop("failed_rules", "_repeated_key", "_known").write.parquet(
        os.path.join(out_dir, clean_name))
    checked.where(F.col("failed_rules").isNotNull()).select(key, "failed_rules").write.parquet(
        os.path.join(out_dir, quarantine_name))
    return checked.sparkSession.read.parquet(os.path.join(out_dir, quarantine_name))


def validate_borrowers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every borrower row; write passing rows and the quarantined rows with reasons.

    Returns the quarantine table: customer_id and the failed rule names.
    """
    b = raw_tables(spark, data_dir).borrowers
    flagged = b.join(key_repeats(b, "customer_id"), "customer_id", "left")
    checked = validate(flagged, "customer_id", borrower_rules(F.coalesce(F.col("_repeated_key"), F.lit(False))))
    return _write_validated(checked, out_dir or scratch_path(spark, "borrower-validation"),
                            "borrowers_clean", "borrowers_quarantine", "customer_id")


def validate_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every loan row against value and reference rules; write clean and quarantine tables."""
    raw = raw_tables(spark, data_dir)
    loans = raw.loan_accounts
    known = raw.borrowers.select("customer_id").distinct().select("customer_id", F.lit(True).alias("_known"))
    flagged = loans.join(key_repeats(loans, "loan_id"), "loan_id", "left").join(known, "customer_id", "left")
    rules = loan_rules(F.coalesce(F.col("_repeated_key"), F.lit(False)), F.coalesce(F.col("_known"), F.lit(False)))
    checked = validate(flagged.select(*loans.columns, "_repeated_key", "_known"), "loan_id", rules)
    return _write_validated(checked, out_dir or scratch_path(spark, "loan-validation"),
                            "loans_clean", "loans_quarantine", "loan_id")


# Expected results as DuckDB SQL over the raw tables registered as views; the tests compare each job with its statement.

TABLE_SHAPES_SQL = """
WITH s AS (
  SELECT 'borrowers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM borrowers
  UNION ALL SELECT 'loan_accounts', count(*), 11 FROM loan_accounts
  UNION ALL SELECT 'installments', count(*), 6 FROM installments
  UNION ALL SELECT 'account_summaries', count(*), 6 FROM account_summaries)
SELECT * FROM s UNION ALL SELECT 'all', CAST(sum(row_count) AS BIGINT), CAST(NULL AS INTEGER) FROM s
"""

NULL_PROFILE_SQL = """
WITH cells AS (
  SELECT 'borrowers' AS table_name, column_name, null_count FROM (
    SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE name IS NULL) AS name,
           count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE gender IS NULL) AS gender,
           count(*) FILTER (WHERE state IS NULL) AS state,
           count(*) FILTER (WHERE employment_type IS NULL) AS employment_type,
           count(*) FILTER (WHERE education IS NULL) AS education,
           count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS annual_income,
           count(*) FILTER (WHERE credit_score IS NULL OR isnan(credit_score)) AS credit_score,
           count(*) FILTER (WHERE existing_loans_count IS NULL) AS existing_loans_count,
           count(*) FILTER (WHERE existing_debt IS NULL OR isnan(existing_debt)) AS existing_debt,
           count(*) FILTER (WHERE account_open_date IS NULL) AS account_open_date,
           count(*) FILTER (WHERE city_tier IS NULL) AS city_tier FROM borrowers)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'loan_accounts', column_name, null_count FROM (
    SELECT count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE loan_amount IS NULL OR isnan(loan_amount)) AS loan_amount,
           count(*) FILTER (WHERE interest_rate IS NULL OR isnan(interest_rate)) AS interest_rate,
           count(*) FILTER (WHERE tenure_months IS NULL) AS tenure_months,
           count(*) FILTER (WHERE emi_amount IS NULL OR isnan(emi_amount)) AS emi_amount,
           count(*) FILTER (WHERE loan_purpose IS NULL) AS loan_purpose,
           count(*) FILTER (WHERE origination_date IS NULL) AS origination_date,
           count(*) FILTER (WHERE dti_ratio IS NULL OR isnan(dti_ratio)) AS dti_ratio,
           count(*) FILTER (WHERE loan_status IS NULL) AS loan_status,
           count(*) FILTER (WHERE is_default IS NULL) AS is_default FROM loan_accounts)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'installments', column_name, null_count FROM (
    SELECT count(*) FILTER (WHERE loan_id IS NULL) AS loan_id,
           count(*) FILTER (WHERE installment_no IS NULL) AS installment_no,
           count(*) FILTER (WHERE due_date IS NULL) AS due_date,
           count(*) FILTER (WHERE emi_amount IS NULL OR isnan(emi_amount)) AS emi_amount,
           count(*) FILTER (WHERE payment_status IS NULL) AS payment_status,
           count(*) FILTER (WHERE days_late IS NULL) AS days_late FROM installments)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'account_summaries', column_name, null_count FROM (
    SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE avg_monthly_balance IS NULL OR isnan(avg_monthly_balance)) AS avg_monthly_balance,
           count(*) FILTER (WHERE avg_monthly_inflow IS NULL OR isnan(avg_monthly_inflow)) AS avg_monthly_inflow,
           count(*) FILTER (WHERE avg_monthly_outflow IS NULL OR isnan(avg_monthly_outflow)) AS avg_monthly_outflow,
           count(*) FILTER (WHERE num_bounced_payments_last_year IS NULL) AS num_bounced_payments_last_year,
           count(*) FILTER (WHERE num_active_credit_lines IS NULL) AS num_active_credit_lines FROM account_summaries)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM cells
UNION ALL
SELECT table_name, '*', CAST(sum(null_count) AS BIGINT) FROM cells GROUP BY table_name
"""

RAW_INGEST_QUALITY_SQL = """
WITH b AS (SELECT customer_id, count(*) AS c FROM (SELECT DISTINCT * FROM borrowers) GROUP BY customer_id),
l AS (SELECT loan_id, count(*) AS c FROM (SELECT DISTINCT * FROM loan_accounts) GROUP BY loan_id),
i AS (SELECT loan_id, count(*) AS c FROM (SELECT DISTINCT * FROM installments) GROUP BY loan_id),
a AS (SELECT customer_id, count(*) AS c FROM (SELECT DISTINCT * FROM account_summaries) GROUP BY customer_id)
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM borrowers) AS row_count,
       (SELECT count(*) FROM borrowers) - (SELECT sum(c) FROM b) AS repeated_rows,
       (SELECT count(*) FROM b) AS key_count, (SELECT count(*) FILTER (WHERE c >= 2) FROM b) AS conflicting_keys,
       0 AS dangling_rows
UNION ALL
SELECT 'loan_accounts', (SELECT count(*) FROM loan_accounts), (SELECT count(*) FROM loan_accounts) - (SELECT sum(c) FROM l),
       (SELECT count(*) FROM l), (SELECT count(*) FILTER (WHERE c >= 2) FROM l),
       (SELECT count(*) FROM loan_accounts x WHERE NOT EXISTS (SELECT 1 FROM borrowers y WHERE y.customer_id = x.customer_id))
UNION ALL
SELECT 'installments', (SELECT count(*) FROM installments), (SELECT count(*) FROM installments) - (SELECT sum(c) FROM i),
       (SELECT count(*) FROM i), (SELECT count(*) FILTER (WHERE c >= 2) FROM i),
       (SELECT count(*) FROM installments x WHERE NOT EXISTS (SELECT 1 FROM loan_accounts y WHERE y.loan_id = x.loan_id))
UNION ALL
SELECT 'account_summaries', (SELECT count(*) FROM account_summaries),
       (SELECT count(*) FROM account_summaries) - (SELECT sum(c) FROM a),
       (SELECT count(*) FROM a), (SELECT count(*) FILTER (WHERE c >= 2) FROM a),
       (SELECT count(*) FROM account_summaries x WHERE NOT EXISTS (SELECT 1 FROM borrowers y WHERE y.customer_id = x.customer_id))
"""

DEDUPE_LOANS_SQL = f"""
WITH {_sql.UNIQUE_LOANS},
n AS (SELECT loan_id, CAST(count(*) - 1 AS BIGINT) AS duplicate_rows FROM loan_accounts GROUP BY loan_id)
SELECT u.*, n.duplicate_rows FROM loans_u u JOIN n USING (loan_id)
"""

DEDUPE_BORROWERS_SQL = f"""
WITH {_sql.UNIQUE_BORROWERS},
n AS (SELECT customer_id, CAST(count(*) - 1 AS BIGINT) AS duplicate_rows FROM borrowers GROUP BY customer_id)
SELECT u.*, n.duplicate_rows FROM borrowers_u u JOIN n USING (customer_id)
"""

MASKED_BORROWERS_SQL = f"""
WITH {_sql.UNIQUE_BORROWERS},
r AS (SELECT *, row_number() OVER (ORDER BY md5('1:' || customer_id), customer_id) AS rk,
             count(*) OVER () AS n FROM borrowers_u)
SELECT customer_id,
       CASE WHEN rk <= round_even(0.02e0 * n, 0) THEN NULL ELSE annual_income END AS annual_income,
       CASE WHEN rk <= round_even(0.015e0 * n, 0) THEN NULL ELSE credit_score END AS credit_score,
       CASE WHEN rk <= round_even(0.01e0 * n, 0) THEN NULL ELSE education END AS education,
       CAST((rk <= round_even(0.02e0 * n, 0))::INT + (rk <= round_even(0.015e0 * n, 0))::INT
            + (rk <= round_even(0.01e0 * n, 0))::INT AS INTEGER) AS masked_columns
FROM r
"""

BORROWER_BANDS_SQL = f"""
WITH {_sql.UNIQUE_BORROWERS}
SELECT customer_id, annual_income, credit_score,
       {_sql.INCOME_BAND.format(x='annual_income')} AS income_band,
       {_sql.RISK_BAND.format(x='credit_score')} AS risk_band
FROM borrowers_u
"""

LOAN_BOOK_JOIN_SQL = f"""
WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS}, {_sql.UNIQUE_ACTIVITY}, {_sql.BOOK}
SELECT * FROM book
"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM loan_accounts"

BORROWER_VALIDATION_SQL = """
WITH k AS (SELECT customer_id, count(*) AS c FROM borrowers GROUP BY customer_id),
f AS (
  SELECT b.customer_id, list_filter([
    CASE WHEN b.age < 18 OR b.age > 100 THEN 'bad_age' END,
    CASE WHEN b.credit_score IS NOT NULL AND (b.credit_score < 300 OR b.credit_score > 900) THEN 'bad_score' END,
    CASE WHEN b.annual_income IS NOT NULL AND NOT (b.annual_income > 0) THEN 'bad_income' END,
    CASE WHEN regexp_matches(b.gender, '^\\s|\\s$') OR regexp_matches(b.state, '^\\s|\\s$')
           OR regexp_matches(b.employment_type, '^\\s|\\s$') OR regexp_matches(b.city_tier, '^\\s|\\s$')
           OR b.gender <> trim(b.gender, ' ' || chr(160)) OR b.state <> trim(b.state, ' ' || chr(160))
           OR b.employment_type <> trim(b.employment_type, ' ' || chr(160)) OR b.city_tier <> trim(b.city_tier, ' ' || chr(160))
         THEN 'untrimmed_text' END,
    CASE WHEN coalesce(b.gender NOT IN ('Male', 'Female', 'Other'), true)
           OR coalesce(b.employment_type NOT IN ('Salaried', 'Self-Employed', 'Business Owner', 'Unemployed', 'Retired'), true)
           OR coalesce(b.city_tier NOT IN ('Tier 1', 'Tier 2', 'Tier 3'), true)
           OR (b.education IS NOT NULL AND b.education NOT IN ('High School', 'Bachelor''s', 'Master''s', 'PhD', 'Diploma'))
         THEN 'unknown_category' END,
    CASE WHEN k.c > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS rules
  FROM borrowers b JOIN k ON b.customer_id = k.customer_id)
SELECT customer_id, array_to_string(rules, ',') AS failed_rules FROM f WHERE len(rules) > 0
"""

LOAN_VALIDATION_SQL = """
WITH k AS (SELECT loan_id, count(*) AS c FROM loan_accounts GROUP BY loan_id),
known AS (SELECT DISTINCT customer_id FROM borrowers),
f AS (
  SELECT l.loan_id, list_filter([
    CASE WHEN coalesce(NOT (l.loan_amount > 0), true) THEN 'bad_amount' END,
    CASE WHEN l.interest_rate < 0 OR l.interest_rate > 100 THEN 'bad_rate' END,
    CASE WHEN coalesce(l.tenure_months NOT IN (6, 12, 18, 24, 36, 48, 60), true) THEN 'bad_tenure' END,
    CASE WHEN coalesce(l.loan_status NOT IN ('Defaulted', 'Closed - Paid', 'Active'), true) THEN 'bad_status' END,
    CASE WHEN (l.loan_status = 'Defaulted' AND l.is_default = 0)
           OR (coalesce(l.loan_status <> 'Defaulted', true) AND l.is_default = 1) THEN 'status_conflict' END,
    CASE WHEN l.loan_purpose IS NULL THEN 'missing_purpose' END,
    CASE WHEN kn.customer_id IS NULL THEN 'unknown_customer' END,
    CASE WHEN k.c > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS rules
  FROM loan_accounts l JOIN k ON l.loan_id = k.loan_id LEFT JOIN known kn ON l.customer_id = kn.customer_id)
SELECT loan_id, array_to_string(rules, ',') AS failed_rules FROM f WHERE len(rules) > 0
"""

_TEXTS = ["gender", "state", "city_tier", "employment_type", "education"]
_KEY = r"lower(regexp_replace({c}, '[-\t\n\x0B\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]', '', 'g'))"

STANDARDIZED_BORROWERS_SQL = "WITH " + ",\n".join(
    f"""{c}_names AS (SELECT key, CASE WHEN key <> '' THEN first(name ORDER BY n DESC, name) END AS name
  FROM (SELECT {_KEY.format(c=c)} AS key, {c} AS name, count(*) AS n FROM borrowers WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY key)"""
    for c in _TEXTS) + f""",
b AS (SELECT * FROM ({DEDUPE_BORROWERS_SQL})),
s AS (SELECT b.customer_id, {', '.join(f'{c}_names.name AS {c}, b.{c} AS old_{c}' for c in _TEXTS)},
  CASE WHEN b.age BETWEEN 18 AND 100 THEN b.age END AS age, b.age AS old_age,
  CASE WHEN b.credit_score BETWEEN 300 AND 900 THEN b.credit_score END AS credit_score, b.credit_score AS old_credit_score
  FROM b {' '.join(f'LEFT JOIN {c}_names ON {c}_names.key = ' + _KEY.format(c='b.' + c) for c in _TEXTS)})
SELECT customer_id, {', '.join(_TEXTS)}, age, credit_score, concat_ws(',', {', '.join(
    f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in [*_TEXTS, 'age', 'credit_score'])}) AS changed_columns
FROM s"""
