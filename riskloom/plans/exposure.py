"""Jobs on running loans: expected credit loss, and the watchlist for collections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import exposure
from riskloom.operators.joins import unique_loans
from riskloom.plans.inputs import later_snapshot, master_table, raw_tables
from riskloom.plans.modeling import trained
from riskloom.session import scratch_path


def expected_credit_loss(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected loss of every active loan: what it still owes times its calibrated default probability.

    Writes the loans and, by state and loan purpose, their totals. Nothing is assumed to be recovered.
    """
    out_dir = out_dir or scratch_path(spark, "expected-credit-loss")
    raw, models = raw_tables(spark, data_dir), trained(spark, data_dir)
    test = models.splits.where("split = 'test'").select("loan_id").join(models.scores, "loan_id")
    probabilities = exposure.calibrate(models.scores.select("loan_id", "default_probability"), test)
    booked = unique_loans(raw.loan_accounts).select("loan_id", F.col("loan_amount").alias("principal"))
    active = master_table(spark, data_dir).where("loan_status = 'Active'").select(
        "loan_id", "customer_id", "state", "loan_purpose", "interest_rate", "tenure_months")
    loans = (active.join(booked, "loan_id").join(exposure.paid_installments(raw.installments), "loan_id", "left")
             .join(probabilities, "loan_id", "left")
             .withColumn("paid_installments", F.least(F.coalesce("paid_installments", F.lit(0)), "tenure_months"))
             .withColumn("outstanding_principal", exposure.outstanding_principal(*map(
                 F.col, ["principal", "interest_rate", "tenure_months", "paid_installments"])))
             .withColumn("expected_loss", F.col("outstanding_principal") * F.col("calibrated_probability")))
    loans.select("loan_id", "customer_id", "paid_installments", "outstanding_principal", "default_probability",
                 "calibrated_probability", "expected_loss", "state", "loan_purpose").write.parquet(os.path.join(out_dir, "loans"))
    written = spark.read.parquet(os.path.join(out_dir, "loans"))
    written.groupBy("state", "loan_purpose").agg(*[F.sum(c).alias(c) for c in ("outstanding_principal", "expected_loss")]).write.parquet(
        os.path.join(out_dir, "totals"))
    return written.drop("state", "loan_purpose")


def early_delinquency_watchlist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active loans of the later extract that pay worse each time while the model still rates them Low or Medium."""
    snapshot = later_snapshot(spark, data_dir)
    active = master_table(spark, snapshot).where("loan_status = 'Active'").select("loan_id", "customer_id")
    rated = trained(spark, snapshot).scores.where(F.col("predicted_risk_tier").isin("Low", "Medium")).select(
        "loan_id", "default_probability", "predicted_risk_tier")
    found = exposure.worsening_loans(raw_tables(spark, snapshot).installments).join(active, "loan_id").join(rated, "loan_id")
    path = os.path.join(out_dir or scratch_path(spark, "watchlist"), "early_delinquency_watchlist")
    found.select("loan_id", "customer_id", "last_installment_no", "missed_of_last_three", "last_days_late",
                 "default_probability", "predicted_risk_tier").write.parquet(path)
    return spark.read.parquet(path)
