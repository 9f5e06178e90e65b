"""Portfolio statistics jobs over the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import portfolio as pf
from riskloom.plans import sql_parts as _sql
from riskloom.plans.inputs import master_table


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count, total disbursed, default rate, mean credit score and mean DTI."""
    return pf.portfolio_kpis(master_table(spark, data_dir))


def default_rate_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per non-null credit risk band of the master table."""
    return pf.default_rate_by(master_table(spark, data_dir), "risk_band")


def default_rate_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per employment type as stored (spelling variants apart)."""
    return pf.default_rate_by(master_table(spark, data_dir), "employment_type")


def default_rate_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per non-null income band of the master table."""
    return pf.default_rate_by(master_table(spark, data_dir), "income_band")


def default_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate for every state as stored, not only the highest."""
    return pf.default_rate_by(master_table(spark, data_dir), "state")


def missed_rate_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk band: loans, mean missed-installment rate, mean days late and default rate."""
    return pf.missed_rate_by_risk_band(master_table(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outliers of loan amount and DTI by default flag."""
    return pf.box_stats(master_table(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics from approximate quartiles (rank error at most 0.1% of the group)."""
    return pf.box_stats(master_table(spark, data_dir), approximate=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among nine risk drivers and the default flag, 81 ordered pairs."""
    return pf.correlation_matrix(master_table(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, disbursed amount and default rate per origination month that has loans ('yyyy-MM')."""
    return pf.monthly_trends(master_table(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free month-start series of loans, disbursed amount and default rate (the forecast input)."""
    return pf.monthly_series(master_table(spark, data_dir))


def monthly_series_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly origination series per state, each over its own month range."""
    return pf.monthly_series(master_table(spark, data_dir), ["state"])


def monthly_series_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly origination series per loan purpose, each over its own month range."""
    return pf.monthly_series(master_table(spark, data_dir), ["loan_purpose"])


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """History month starts (last, partial month dropped) and the six months that follow."""
    return pf.forecast_calendar(pf.monthly_series(master_table(spark, data_dir)))


def portfolio_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every portfolio statistic and write each as a table under ``out_dir``.

    Returns an index of the written tables (table_name, row_count).
    """
    import os

    from riskloom.session import scratch_path
    master = master_table(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "portfolio-report")
    tables = {
        "portfolio_kpis": pf.portfolio_kpis(master),
        "default_rate_by_risk_band": pf.default_rate_by(master, "risk_band"),
        "default_rate_by_employment": pf.default_rate_by(master, "employment_type"),
        "default_rate_by_income_band": pf.default_rate_by(master, "income_band"),
        "default_rate_by_state": pf.default_rate_by(master, "state"),
        "monthly_trends": pf.monthly_trends(master),
        "box_stats": pf.box_stats(master),
        "correlation_matrix": pf.correlation_matrix(master),
    }
    counts = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Expected results as DuckDB SQL over the raw tables registered as views; the tests compare each job with its statement.

_M = f"WITH {_sql.MASTER_CTES}\n"

PORTFOLIO_KPIS_SQL = _M + """SELECT CAST(count(*) AS BIGINT) AS loans, coalesce(sum(loan_amount), 0e0) AS total_disbursed,
  avg(is_default) AS default_rate, avg(credit_score) AS avg_credit_score, avg(dti_ratio) AS avg_dti FROM master"""


def _by(key: str) -> str:
    return _M + f"""SELECT {key}, CAST(count(*) AS BIGINT) AS loans, CAST(sum(is_default) AS BIGINT) AS defaults,
  CAST(sum(is_default) AS DOUBLE) / count(*) AS default_rate FROM master WHERE {key} IS NOT NULL GROUP BY {key}"""


DEFAULT_RATE_BY_RISK_BAND_SQL = _by("risk_band")
DEFAULT_RATE_BY_EMPLOYMENT_SQL = _by("employment_type")
DEFAULT_RATE_BY_INCOME_BAND_SQL = _by("income_band")
DEFAULT_RATE_BY_STATE_SQL = _by("state")

MISSED_RATE_BY_RISK_BAND_SQL = _M + """SELECT risk_band, CAST(count(*) AS BIGINT) AS loans,
  avg(missed_installment_rate) AS mean_missed_rate, avg(avg_days_late) AS mean_days_late,
  avg(is_default) AS default_rate FROM master WHERE risk_band IS NOT NULL GROUP BY risk_band"""

BOX_STATS_SQL = _M + """, v AS (
  SELECT column_name, is_default, value FROM (SELECT is_default, loan_amount, dti_ratio FROM master)
  UNPIVOT (value FOR column_name IN (loan_amount, dti_ratio)) WHERE value IS NOT NULL),
q AS (SELECT column_name, is_default, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name, is_default),
f AS (SELECT *, q1 - 1.5e0 * (q3 - q1) AS lo, q3 + 1.5e0 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.is_default, CAST(count(*) AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS BIGINT) AS outliers
FROM f JOIN v ON f.column_name = v.column_name AND f.is_default = v.is_default
GROUP BY f.column_name, f.is_default, f.q1, f.median, f.q3"""

_VARS = ["credit_score", "dti_ratio", "loan_amount", "interest_rate", "annual_income", "missed_installment_rate",
         "avg_days_late", "num_bounced_payments_last_year", "is_default"]

CORRELATION_MATRIX_SQL = _M + ", pairs AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS row_name, '{b}' AS column_name,
  CASE WHEN '{a}' = '{b}' THEN CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 THEN 1e0 END
       WHEN stddev_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) * stddev_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
            / (stddev_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) * stddev_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL))
  END AS correlation FROM master""" for a in _VARS for b in _VARS) + ")\nSELECT * FROM pairs"

MONTHLY_TRENDS_SQL = _M + """SELECT strftime(origination_date, '%Y-%m') AS origination_month,
  CAST(count(*) AS BIGINT) AS loans_originated, sum(loan_amount) AS total_disbursed, avg(is_default) AS default_rate
FROM master GROUP BY origination_month"""


def _series(key: str | None) -> str:
    k = f"{key}, " if key else ""
    where = f"WHERE {key} IS NOT NULL" if key else ""
    join_k = f"c.{key} = m.{key} AND " if key else ""
    return _M + f""", m AS (
  SELECT {k}CAST(date_trunc('month', origination_date) AS DATE) AS ds, CAST(count(*) AS BIGINT) AS n,
         sum(loan_amount) AS amt, avg(is_default) AS rate FROM master {where} GROUP BY ALL),
r AS (SELECT {k}min(ds) AS lo, max(ds) AS hi FROM m GROUP BY ALL),
c AS (SELECT {k}CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ds FROM r)
SELECT {('c.' + key + ', ') if key else ''}c.ds, coalesce(m.n, 0) AS loans_originated, coalesce(m.amt, 0e0) AS total_disbursed,
       m.rate AS default_rate
FROM c LEFT JOIN m ON {join_k}c.ds = m.ds"""


MONTHLY_SERIES_SQL = _series(None)
MONTHLY_SERIES_BY_STATE_SQL = _series("state")
MONTHLY_SERIES_BY_PURPOSE_SQL = _series("loan_purpose")

FORECAST_CALENDAR_SQL = _M + """, b AS (SELECT min(CAST(date_trunc('month', origination_date) AS DATE)) AS lo,
                max(CAST(date_trunc('month', origination_date) AS DATE)) AS hi FROM master)
SELECT CAST(unnest(generate_series(lo, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS ds, false AS is_future FROM b
UNION ALL
SELECT CAST(unnest(generate_series(hi, hi + INTERVAL 5 MONTH, INTERVAL 1 MONTH)) AS DATE), true FROM b"""


def vintage_delinquency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative delinquency by origination quarter and month on book, from installment records."""
    from riskloom.operators.joins import unique_loans
    from riskloom.plans.inputs import raw_tables
    raw = raw_tables(spark, data_dir)
    return pf.vintage_delinquency(unique_loans(raw.loan_accounts), raw.installments)


VINTAGE_DELINQUENCY_CURVE_SQL = f"""WITH {_sql.UNIQUE_LOANS},
r AS (SELECT DISTINCT * FROM installments WHERE installment_no IS NOT NULL),
p AS (SELECT loan_id, max(installment_no) AS observed,
             min(installment_no) FILTER (WHERE payment_status = 'Missed') AS first_missed FROM r GROUP BY loan_id),
c AS (SELECT l.loan_id, CAST(year(l.origination_date) AS VARCHAR) || '-Q' || CAST(quarter(l.origination_date) AS VARCHAR)
             AS cohort, p.observed, p.first_missed FROM loans_u l JOIN p ON l.loan_id = p.loan_id WHERE p.observed >= 1),
e AS (SELECT cohort, first_missed, k FROM c, range(1, observed + 1) t(k))
SELECT cohort, CAST(k AS INTEGER) AS months_on_book, CAST(count(*) AS BIGINT) AS loans_observed,
       CAST(count(*) FILTER (WHERE first_missed <= k) AS BIGINT) AS delinquent_loans,
       CAST(count(*) FILTER (WHERE first_missed <= k) AS DOUBLE) / count(*) AS delinquency_rate
FROM e GROUP BY cohort, k"""


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions between repayment states from one installment to the next, with their shares."""
    from riskloom.operators.repayment import roll_rates
    from riskloom.plans.inputs import raw_tables
    return roll_rates(raw_tables(spark, data_dir).installments)


DELINQUENCY_ROLL_RATES_SQL = """WITH
rec AS (SELECT * FROM installments WHERE installment_no IS NOT NULL AND payment_status IN ('Paid', 'Missed')),
per AS (SELECT loan_id, installment_no,
               max(CASE WHEN payment_status = 'Paid' THEN coalesce(days_late, 0) END) AS paid_late,
               count(*) FILTER (WHERE payment_status = 'Paid') AS paid
        FROM rec GROUP BY loan_id, installment_no),
st AS (SELECT loan_id, installment_no,
              CASE WHEN paid = 0 THEN 'missed' WHEN paid_late <= 0 THEN 'on_time' WHEN paid_late <= 30 THEN 'late_1_30'
                   WHEN paid_late <= 60 THEN 'late_31_60' ELSE 'late_61_plus' END AS state FROM per),
mv AS (SELECT installment_no, state AS to_state,
              lag(state) OVER (PARTITION BY loan_id ORDER BY installment_no) AS from_state,
              lag(installment_no) OVER (PARTITION BY loan_id ORDER BY installment_no) AS prev_no FROM st),
c AS (SELECT from_state, to_state, CAST(count(*) AS BIGINT) AS transitions FROM mv
      WHERE from_state IS NOT NULL AND installment_no = prev_no + 1 GROUP BY from_state, to_state)
SELECT from_state, to_state, transitions, transitions / sum(transitions) OVER (PARTITION BY from_state) AS share FROM c"""
