"""Portfolio statistics over the master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import approx_quantiles, exact_quantiles
from riskloom.session import stage

CORRELATION_VARIABLES = ["credit_score", "dti_ratio", "loan_amount", "interest_rate", "annual_income",
                         "missed_installment_rate", "avg_days_late", "num_bounced_payments_last_year", "is_default"]
BOX_COLUMNS = ["loan_amount", "dti_ratio"]


def portfolio_kpis(master: DataFrame) -> DataFrame:
    """Loan count, total disbursed, default rate, mean score and mean DTI in one row."""
    return master.agg(
        F.count(F.lit(1)).cast("long").alias("loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_disbursed"),
        F.avg("is_default").alias("default_rate"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("dti_ratio").alias("avg_dti"),
    )


def default_rate_by(master: DataFrame, key: str) -> DataFrame:
    """Loans, defaults and default rate per non-null value of ``key`` (text as stored)."""
    return (master.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).cast("long").alias("loans"),
                 F.coalesce(F.sum("is_default"), F.lit(0)).cast("long").alias("defaults"))
            .select(key, "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate")))


def missed_rate_by_risk_band(master: DataFrame) -> DataFrame:
    """Repayment behaviour and default rate per credit risk band."""
    return (master.where(F.col("risk_band").isNotNull()).groupBy("risk_band")
            .agg(F.count(F.lit(1)).cast("long").alias("loans"),
                 F.avg("missed_installment_rate").alias("mean_missed_rate"),
                 F.avg("avg_days_late").alias("mean_days_late"),
                 F.avg("is_default").alias("default_rate")))


def _stack(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    return df.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.column_name", by, "_kv.value").where(F.col("value").isNotNull())


def box_stats(master: DataFrame, cols: Sequence[str] = BOX_COLUMNS, by: str = "is_default", *,
              approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles, Tukey whiskers (furthest values within 1.5 IQR) and outlier count per column and group."""
    stacked = _stack(master, cols, by)
    if approximate:
        q = approx_quantiles(stacked, "value", [0.25, 0.5, 0.75], ["column_name", by], accuracy=accuracy)
    else:
        q = exact_quantiles(stacked, "value", [0.25, 0.5, 0.75], ["column_name", by])
    stats = q.select("column_name", by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    stats = stats.withColumn("lo_fence", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "hi_fence", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    # Written first, so Spark knows that it is small enough to broadcast to the rows.
    stats = stage(stats, "box-quartiles")
    v = F.col("value")
    tails = (stacked.join(stats, ["column_name", by])
             .groupBy("column_name", by)
             .agg(F.count(F.lit(1)).cast("long").alias("n"),
                  F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
                  F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
                  F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).cast("long").alias("outliers")))
    return stats.join(tails, ["column_name", by]).select(
        "column_name", by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def correlation_matrix(master: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both values are present.

    Each row is unpivoted into one (pair, x, y) record per unordered pair and
    the pairs are aggregated together; partial aggregation leaves one small
    row per pair and task before the shuffle.  A pair with under two rows or
    a constant variable gives null instead of a division error.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]

    def record(a: str, b: str):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                        F.when(both, F.col(a).cast("double")).alias("x"),
                        F.when(both, F.col(b).cast("double")).alias("y"))

    stacked = master.select(F.explode(F.array(*[record(a, b) for a, b in pairs])).alias("p")).select("p.*")
    stats = stacked.groupBy("a", "b").agg(F.covar_samp("x", "y").alias("cov"), F.stddev_samp("x").alias("sx"),
                                          F.stddev_samp("y").alias("sy"))
    sd = F.col("sx") * F.col("sy")
    r = F.when(F.col("a") == F.col("b"), F.when(F.col("sx") > 0, F.lit(1.0))).otherwise(
        F.when(sd > 0, F.try_divide(F.col("cov"), sd)))
    upper = stats.select(F.col("a").alias("row_name"), F.col("b").alias("column_name"), r.alias("correlation"))
    lower = upper.where(F.col("row_name") != F.col("column_name")).select(
        F.col("column_name").alias("row_name"), F.col("row_name").alias("column_name"), "correlation")
    return upper.unionByName(lower)


def monthly_trends(master: DataFrame) -> DataFrame:
    """Loans, disbursed amount and default rate per origination month that has loans."""
    return (master.groupBy(F.date_format("origination_date", "yyyy-MM").alias("origination_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("loans_originated"),
                 F.sum("loan_amount").alias("total_disbursed"),
                 F.avg("is_default").alias("default_rate")))


def monthly_series(master: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Gap-free month-start series per key group, from its first to its last origination month.

    An empty month has 0 loans, 0 disbursed and a null default rate.  The
    calendar is built per group from its own range with ``sequence``.
    """
    keys = list(keys)
    base = master.where(F.col("origination_date").isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    monthly = (base.groupBy(*keys, F.trunc("origination_date", "month").alias("ds"))
               .agg(F.count(F.lit(1)).cast("long").alias("loans_originated"),
                    F.sum("loan_amount").alias("total_disbursed"),
                    F.avg("is_default").alias("default_rate")))
    ranges = monthly.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    calendar = ranges.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("ds"))
    return calendar.join(monthly, [*keys, "ds"], "left").select(
        *keys, "ds",
        F.coalesce("loans_originated", F.lit(0)).cast("long").alias("loans_originated"),
        F.coalesce("total_disbursed", F.lit(0.0)).alias("total_disbursed"),
        F.col("default_rate"))


def forecast_calendar(series: DataFrame, periods: int = 6, keys: Sequence[str] = ()) -> DataFrame:
    """History month starts (all but the last, partial month) and the next ``periods`` month starts."""
    keys = list(keys)
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    history = series.join(last, keys, "inner") if keys else series.crossJoin(last)
    history = history.where(F.col("ds") < F.col("_last")).select(*keys, "ds", F.lit(False).alias("is_future"))
    future = last.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("_i"), "_last").select(
        *keys, F.add_months("_last", F.col("_i")).alias("ds"), F.lit(True).alias("is_future"))
    return history.unionByName(future)


def vintage_delinquency(loans: DataFrame, installments: DataFrame) -> DataFrame:
    """Cumulative delinquency per origination-quarter cohort and month on book.

    For month on book ``k``: loans of the cohort with at least ``k``
    installments on record, how many of them had missed an installment
    numbered ``k`` or lower, and that share.  Per-loan counters are reduced
    first (map-side combined), then each loan contributes one row per month
    it has been observed, aggregated per (cohort, month).
    """
    recorded = installments.where(F.col("installment_no").isNotNull()).distinct()
    per_loan = recorded.groupBy("loan_id").agg(
        F.max("installment_no").alias("observed"),
        F.min(F.when(F.col("payment_status") == F.lit("Missed"), F.col("installment_no"))).alias("first_missed"))
    cohorts = loans.select("loan_id", F.concat(F.year("origination_date").cast("string"), F.lit("-Q"),
                                                F.quarter("origination_date").cast("string")).alias("cohort"))
    joined = cohorts.join(per_loan, "loan_id", "inner").where(F.col("observed") >= 1)
    exploded = joined.select("cohort", "first_missed",
                             F.explode(F.sequence(F.lit(1).cast("long"), F.col("observed"))).alias("months_on_book"))
    return (exploded.groupBy("cohort", "months_on_book")
            .agg(F.count(F.lit(1)).cast("long").alias("loans_observed"),
                 F.count_if(F.col("first_missed") <= F.col("months_on_book")).cast("long").alias("delinquent_loans"))
            .select("cohort", F.col("months_on_book").cast("int"), "loans_observed", "delinquent_loans",
                    (F.col("delinquent_loans") / F.col("loans_observed")).alias("delinquency_rate")))
