"""Streaming jobs over a folder of raw tables (each table file read as a stream source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import sql_parts as _sql
from riskloom.plans.inputs import raw_tables
from riskloom.session import scratch_path
from riskloom.sources.tables import table_path
from riskloom.streaming import jobs


def streaming_installment_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct installment records, each appended once, from the installment stream."""
    return jobs.installment_dedupe_stream(spark, table_path(data_dir, "installments"),
                                          out_dir or scratch_path(spark, "installment-dedupe"))


def streaming_repayment_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-loan repayment summary kept current from the installment stream."""
    return jobs.repayment_summary_stream(spark, table_path(data_dir, "installments"),
                                         out_dir or scratch_path(spark, "repayment-stream"))


def streaming_origination_trends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly origination trends kept current from the loan stream."""
    return jobs.origination_trends_stream(spark, table_path(data_dir, "loan_accounts"),
                                          out_dir or scratch_path(spark, "origination-stream"))


def streaming_default_rate_by_risk_band(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default rate per stored-score risk band kept current from the loan stream."""
    return jobs.default_rate_by_band_stream(spark, table_path(data_dir, "loan_accounts"),
                                            raw_tables(spark, data_dir).borrowers,
                                            out_dir or scratch_path(spark, "band-stream"))


def streaming_loan_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streamed loans scored once each by the saved default model."""
    from riskloom.plans.modeling import load_scoring_model, trained
    model, cleaning = load_scoring_model(spark, trained(spark, data_dir).model_path)
    raw = raw_tables(spark, data_dir)
    return jobs.loan_scoring_stream(spark, table_path(data_dir, "loan_accounts"), raw.borrowers,
                                    raw.account_summaries, raw.installments, model, cleaning,
                                    out_dir or scratch_path(spark, "scoring-stream"))


# Expected final results as DuckDB SQL over the raw tables registered as views; the tests compare each job with its statement.

STREAMING_ORIGINATION_TRENDS_SQL = f"""WITH {_sql.UNIQUE_LOANS}
SELECT strftime(origination_date, '%Y-%m') AS origination_month, CAST(count(*) AS BIGINT) AS loans_originated,
       sum(loan_amount) AS total_disbursed, avg(is_default) AS default_rate
FROM loans_u GROUP BY origination_month"""

STREAMING_DEFAULT_RATE_BY_RISK_BAND_SQL = f"""WITH {_sql.UNIQUE_LOANS}, {_sql.UNIQUE_BORROWERS},
b AS (SELECT l.is_default, {_sql.RISK_BAND.format(x='u.credit_score')} AS risk_band
      FROM loans_u l JOIN borrowers_u u ON l.customer_id = u.customer_id)
SELECT risk_band, CAST(count(*) AS BIGINT) AS loans, CAST(sum(is_default) AS BIGINT) AS defaults,
       CAST(sum(is_default) AS DOUBLE) / count(*) AS default_rate
FROM b WHERE risk_band IS NOT NULL GROUP BY risk_band"""

STREAMING_INSTALLMENT_DEDUPE_SQL = "SELECT DISTINCT * FROM installments"
