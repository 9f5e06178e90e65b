"""Incremental maintenance of the repayment summary from monthly installment deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.repayment import finish_summary, repayment_partials
from riskloom.plans.inputs import raw_tables
from riskloom.session import scratch_path
from riskloom.sources.store import VersionedTable
from riskloom.streaming.jobs import add_partials, current_partials


def apply_delivery(table: VersionedTable, delivery: DataFrame, delivery_id: str) -> bool:
    """Add one delivery of installment records to the summary counters, keyed by loan_id.

    Only the delivery's own counters are written; readers add them up.
    Exact repeats inside the delivery count once.  The ids of applied
    deliveries are stored with each version, so applying a delivery again
    changes nothing.  Returns whether a new version was committed.
    """
    latest = table.latest_version()
    applied = table.meta().get("applied", []) if latest is not None else []
    if delivery_id in applied:
        return False
    add_partials(table, repayment_partials(delivery.distinct()), (latest or 0) + 1, {"applied": [*applied, delivery_id]})
    return True


def current_summary(table: VersionedTable) -> DataFrame | None:
    """The repayment summary as of the last committed delivery (readable between deliveries)."""
    latest = current_partials(table)
    return None if latest is None else finish_summary(latest)


def repayment_summary_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the installment records month by month (by due date) as merges; return the final summary.

    The records are first laid out by due month in one pass, so each
    delivery reads only its own month.
    """
    out_dir = out_dir or scratch_path(spark, "repayment-upsert")
    inst = raw_tables(spark, data_dir).installments.withColumn(
        "_due_month", F.date_format(F.trunc("due_date", "month"), "yyyy-MM"))
    by_month = os.path.join(out_dir, "deliveries")
    inst.write.partitionBy("_due_month").parquet(by_month)
    months = sorted(r["_due_month"] for r in spark.read.parquet(by_month).select("_due_month").distinct().collect())
    table = VersionedTable(spark, os.path.join(out_dir, "summary"))
    deliveries = spark.read.parquet(by_month)
    for m in months:
        apply_delivery(table, deliveries.where(F.col("_due_month") == m).drop("_due_month"), m)
    return current_summary(table)
