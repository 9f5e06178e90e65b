"""Shared DuckDB SQL fragments for the expected-result statements of the jobs.

The expected-result statements state each job's result in plain SQL over the four raw
tables registered as views under their own names.  The tests run them in
DuckDB and compare with the Spark jobs.  Fragments are common table
expressions; each statement starts with ``WITH`` and joins the ones it needs.
"""

LOAN_ORDER = ("customer_id, loan_amount, interest_rate, tenure_months, emi_amount, loan_purpose, "
              "origination_date, dti_ratio, loan_status, is_default")
BORROWER_ORDER = ("name, age, gender, state, employment_type, education, annual_income, credit_score, "
                  "existing_loans_count, existing_debt, account_open_date, city_tier")
ACTIVITY_ORDER = ("avg_monthly_balance, avg_monthly_inflow, avg_monthly_outflow, "
                  "num_bounced_payments_last_year, num_active_credit_lines")


def _nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


def first_per_key(table: str, key: str, order: str) -> str:
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {_nulls_last(order)}) AS _rn FROM {table}) WHERE _rn = 1")


UNIQUE_LOANS = f"loans_u AS ({first_per_key('loan_accounts', 'loan_id', LOAN_ORDER)})"
UNIQUE_BORROWERS = f"borrowers_u AS ({first_per_key('borrowers', 'customer_id', BORROWER_ORDER)})"
UNIQUE_ACTIVITY = f"activity_u AS ({first_per_key('account_summaries', 'customer_id', ACTIVITY_ORDER)})"

REPAYMENTS = """rep AS (
  SELECT loan_id,
         CAST(count(*) AS BIGINT) AS total_installments_due,
         CAST(count(*) FILTER (WHERE payment_status = 'Missed') AS BIGINT) AS missed_installments,
         CASE WHEN count(days_late) > 0 THEN
           CAST((200 * abs(sum(days_late)) + count(days_late)) // (2 * count(days_late)) AS DOUBLE)
             * sign(sum(days_late)) / 100.0 END AS avg_days_late,
         max(days_late) AS max_days_late,
         CAST(count(*) FILTER (WHERE payment_status = 'Missed') AS DOUBLE) / count(*) AS missed_installment_rate
  FROM (SELECT DISTINCT * FROM installments) GROUP BY loan_id)"""

BOOK = """book AS (
  SELECT l.loan_id, l.customer_id, b.age, b.gender, b.state, b.city_tier, b.employment_type, b.education,
         b.annual_income, b.credit_score, b.existing_loans_count, b.existing_debt, b.account_open_date,
         l.loan_amount, l.interest_rate, l.tenure_months, l.emi_amount, l.loan_purpose, l.origination_date,
         l.dti_ratio, l.loan_status, l.is_default, a.avg_monthly_balance, a.avg_monthly_inflow,
         a.avg_monthly_outflow, a.num_bounced_payments_last_year, a.num_active_credit_lines
  FROM loans_u l LEFT JOIN borrowers_u b ON l.customer_id = b.customer_id
                 LEFT JOIN activity_u a ON l.customer_id = a.customer_id)"""

JOINED = """joined AS (
  SELECT k.*, coalesce(r.total_installments_due, 0) AS total_installments_due,
         coalesce(r.missed_installments, 0) AS missed_installments,
         coalesce(r.avg_days_late, 0) AS avg_days_late, coalesce(r.max_days_late, 0) AS max_days_late
  FROM book k LEFT JOIN rep r ON k.loan_id = r.loan_id)"""

INCOME_FILLED = """emp_med AS (
  SELECT employment_type, quantile_cont(annual_income, 0.5) AS med FROM joined
  WHERE employment_type IS NOT NULL GROUP BY employment_type),
filled AS (
  SELECT j.* REPLACE (coalesce(j.annual_income, e.med) AS annual_income)
  FROM joined j LEFT JOIN emp_med e ON j.employment_type = e.employment_type)"""

IMPUTED = """score_med AS (SELECT quantile_cont(credit_score, 0.5) AS m FROM filled),
imputed AS (
  SELECT f.* REPLACE (coalesce(f.credit_score, s.m) AS credit_score, coalesce(f.education, 'Unknown') AS education)
  FROM filled f, score_med s)"""


def _cap(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} < {c}_lo THEN {c}_lo "
            f"WHEN {c} > {c}_hi THEN {c}_hi ELSE {c} END AS {c}")


CAPPED_COLS = ["annual_income", "loan_amount", "dti_ratio", "avg_monthly_balance"]

CAPS = "caps AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.01) AS {c}_lo, quantile_cont({c}, 0.99) AS {c}_hi" for c in CAPPED_COLS) + " FROM imputed)"

CAPPED = ("capped AS (SELECT i.* REPLACE (" + ", ".join(_cap(c) for c in CAPPED_COLS) +
          ") FROM imputed i, caps)")

INCOME_BAND = """CASE WHEN {x} > 0 AND {x} <= 300000 THEN 'Low (<3L)'
     WHEN {x} > 300000 AND {x} <= 600000 THEN 'Mid (3-6L)'
     WHEN {x} > 600000 AND {x} <= 1200000 THEN 'High (6-12L)'
     WHEN {x} > 1200000 THEN 'Very High (12L+)' END"""
RISK_BAND = """CASE WHEN {x} > 0 AND {x} <= 600 THEN 'High Risk'
     WHEN {x} > 600 AND {x} <= 700 THEN 'Moderate Risk'
     WHEN {x} > 700 AND {x} <= 750 THEN 'Low Risk'
     WHEN {x} > 750 AND {x} <= 900 THEN 'Prime' END"""
RISK_TIER = """CASE WHEN {x} > 0 AND {x} <= 0.1 THEN 'Low'
     WHEN {x} > 0.1 AND {x} <= 0.25 THEN 'Medium'
     WHEN {x} > 0.25 AND {x} <= 0.5 THEN 'High'
     WHEN {x} > 0.5 AND {x} <= 1 THEN 'Very High' END"""


def derived_select(src: str) -> str:
    """The five derived columns over ``src`` (a relation with the 31 joined columns)."""
    return f"""SELECT *,
  round_even(annual_income_nz_ratio * 1000e0, 0) / 1000e0 AS loan_to_income_ratio,
  CASE WHEN total_installments_due > 0 THEN CAST(missed_installments AS DOUBLE) / total_installments_due
       ELSE 0e0 END AS missed_installment_rate,
  round_even(date_diff('day', account_open_date, origination_date) / 365e0 * 100e0, 0) / 100e0
      AS customer_tenure_years,
  {INCOME_BAND.format(x='annual_income')} AS income_band,
  {RISK_BAND.format(x='credit_score')} AS risk_band
FROM (SELECT *, loan_amount / CASE WHEN annual_income <> 0 THEN annual_income END AS annual_income_nz_ratio
      FROM {src})"""


MASTER_COLUMNS = ("loan_id, customer_id, age, gender, state, city_tier, employment_type, education, annual_income, "
                  "credit_score, existing_loans_count, existing_debt, account_open_date, loan_amount, interest_rate, "
                  "tenure_months, emi_amount, loan_purpose, origination_date, dti_ratio, loan_status, is_default, "
                  "avg_monthly_balance, avg_monthly_inflow, avg_monthly_outflow, num_bounced_payments_last_year, "
                  "num_active_credit_lines, total_installments_due, missed_installments, avg_days_late, "
                  "max_days_late, loan_to_income_ratio, missed_installment_rate, customer_tenure_years, "
                  "income_band, risk_band")

MASTER = f"master AS (SELECT {MASTER_COLUMNS} FROM ({derived_select('capped')}))"

MASTER_CTES = ",\n".join([UNIQUE_LOANS, UNIQUE_BORROWERS, UNIQUE_ACTIVITY, REPAYMENTS, BOOK, JOINED,
                          INCOME_FILLED, IMPUTED, CAPS, CAPPED, MASTER])

LOANS_WITH_BORROWERS = """lb AS (
  SELECT l.*, b.age, b.gender, b.state, b.city_tier, b.employment_type, b.education, b.annual_income,
         b.credit_score, b.existing_loans_count, b.existing_debt, b.account_open_date,
         b.customer_id IS NOT NULL AS borrower_found
  FROM loans_u l LEFT JOIN borrowers_u b ON l.customer_id = b.customer_id)"""


def scorecard_select(src: str) -> str:
    """Scorecard z, probability and tier over ``src`` (loans with borrower columns)."""
    z = ("CASE WHEN borrower_found THEN -2.6e0 - 0.012e0 * (coalesce(credit_score, 680e0) - 650e0)"
         " + 1.6e0 * CASE WHEN dti_ratio IS NULL THEN NULL WHEN dti_ratio < 0 THEN 0e0 WHEN dti_ratio > 3 THEN 3e0"
         " ELSE dti_ratio END"
         " + CASE employment_type WHEN 'Salaried' THEN -0.3e0 WHEN 'Self-Employed' THEN 0.1e0"
         " WHEN 'Unemployed' THEN 0.9e0 WHEN 'Retired' THEN -0.1e0 ELSE 0e0 END"
         " + 0.02e0 * (interest_rate - 13e0) - 0.008e0 * (age - 38e0) END")
    return (f"SELECT loan_id, customer_id, is_default, z, 1e0 / (1e0 + exp(-z)) AS probability FROM "
            f"(SELECT *, {z} AS z FROM {src})")


SCORECARD = ",\n".join([UNIQUE_LOANS, UNIQUE_BORROWERS, LOANS_WITH_BORROWERS]) + (
    ",\nscores AS (SELECT *, " + RISK_TIER.format(x="probability") + " AS risk_tier FROM ("
    + scorecard_select("lb") + "))")
