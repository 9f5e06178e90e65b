"""Outstanding principal, calibrated default probability and worsening repayment of running loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.cleaning import exact_quantiles


def outstanding_principal(amount: Column, annual_rate: Column, tenure: Column, paid: Column) -> Column:
    """What a level-payment loan owes after ``paid`` of ``tenure`` payments; null without a tenure of 1 or more.

    ``annual_rate`` is in percent; a loan without interest is repaid in equal parts.
    """
    growth = 1 + annual_rate / 1200
    whole, done = F.pow(growth, tenure), F.pow(growth, paid)
    owed = F.when(annual_rate == 0, 1 - F.try_divide(paid, tenure)).otherwise(F.try_divide(whole - done, whole - 1))
    return F.when(tenure >= 1, amount * owed)


def paid_installments(installments: DataFrame) -> DataFrame:
    """Distinct installments with a paid record per loan."""
    paid = installments.where("payment_status = 'Paid' and installment_no is not null")
    return paid.select("loan_id", "installment_no").distinct().groupBy("loan_id").agg(F.count("*").alias("paid_installments"))


def calibrate(scores: DataFrame, test: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``: the default share of the test loans in the same score bin.

    Bins are cut at the nine deciles of the test scores, the upper end included. A score whose
    bin has no test loan gets null. Both tables have default_probability; ``test`` has is_default.
    """
    deciles = exact_quantiles(test, "default_probability", [i / 10 for i in range(1, 10)], out="deciles").select("deciles")

    def binned(df: DataFrame) -> DataFrame:
        above = F.filter("deciles", lambda d: F.col("default_probability") > d)
        return df.join(F.broadcast(deciles), F.lit(True), "left").withColumn("_bin", F.size(above)).drop("deciles")

    shares = binned(test).groupBy("_bin").agg(F.avg("is_default").alias("calibrated_probability"))
    return binned(scores).join(F.broadcast(shares), "_bin", "left").drop("_bin")


def worsening_loans(installments: DataFrame) -> DataFrame:
    """Loans whose last three installments each went worse than the one before.

    An installment is paid if any of its records says so, with the longest delay of those, else missed.
    A missed one is worse than any; a paid one is worse than a paid one with fewer days late. Returns loan_id,
    last_installment_no, missed_of_last_three and last_days_late (null if the last was missed).
    """
    records = installments.where("installment_no is not null and payment_status in ('Paid', 'Missed')")
    each = records.groupBy("loan_id", "installment_no").agg(
        F.max(F.col("payment_status") == "Paid").alias("paid"), F.max(F.expr("if(payment_status = 'Paid', days_late, null)")).alias("late"))
    order = Window.partitionBy("loan_id").orderBy("installment_no")
    now = F.struct("paid", "late")
    rows = each.select("loan_id", "installment_no", now.alias("last"), F.lag(now, 1).over(order).alias("second"),
                       F.lag(now, 2).over(order).alias("first"), F.lead("installment_no").over(order).alias("next"))

    def worse(a: str, b: str) -> Column:
        return ~F.col(f"{a}.paid") | F.coalesce(F.col(f"{b}.paid") & (F.col(f"{a}.late") > F.col(f"{b}.late")), F.lit(False))

    missed = sum((~F.col(f"{c}.paid")).cast("int") for c in ("first", "second", "last"))
    return rows.where(F.col("next").isNull() & F.col("first").isNotNull() & worse("last", "second") & worse("second", "first")).select(
        "loan_id", F.col("installment_no").alias("last_installment_no"), missed.cast("int").alias("missed_of_last_three"),
        F.col("last.late").alias("last_days_late"))
