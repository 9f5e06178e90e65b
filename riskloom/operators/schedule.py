"""Expected installment schedules and their reconciliation with recorded installments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 6, 24)


def installment_schedule(loans: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per loan and installment ``i = 1..tenure`` due on or before ``as_of``.

    Each due date is origination plus ``i`` calendar months, counted from the
    origination date every time (31 Jan gives 29 Feb, then 31 Mar).  Loans with
    a tenure below 1 have no rows.
    """
    base = loans.where(F.col("tenure_months") >= 1).where(F.col("origination_date") <= F.lit(as_of))
    exploded = base.select("loan_id", "origination_date", "emi_amount",
                           F.explode(F.sequence(F.lit(1).cast("long"), F.col("tenure_months").cast("long")))
                           .alias("installment_no"))
    due = exploded.select("loan_id", "installment_no",
                          F.add_months("origination_date", F.col("installment_no").cast("int")).alias("due_date"),
                          "emi_amount")
    return due.where(F.col("due_date") <= F.lit(as_of))


def reconcile(expected: DataFrame, installments: DataFrame) -> DataFrame:
    """Installment keys whose records are missing, unexpected, repeated or conflicting.

    ``records`` is the number of records for the key; a key that is expected
    and recorded exactly once is not reported.  ``expected`` holds each key
    once, as :func:`installment_schedule` of unique loans does.
    """
    recorded = installments.where(F.col("installment_no").isNotNull())
    per_row = recorded.groupBy(*recorded.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("loan_id", "installment_no").agg(
        F.sum("_copies").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("m"))
    keys = expected.select("loan_id", "installment_no", F.lit(True).alias("_expected"))
    both = keys.join(per_key, ["loan_id", "installment_no"], "full_outer")
    exp = F.coalesce(F.col("_expected"), F.lit(False))
    n = F.coalesce(F.col("n"), F.lit(0))
    m = F.coalesce(F.col("m"), F.lit(0))
    issue = (F.when(~exp & (n > 0), F.lit("unexpected"))
             .when(exp & (n == 0), F.lit("missing"))
             .when(exp & (m > 1), F.lit("conflicting"))
             .when(exp & (n > 1) & (m == 1), F.lit("repeated")))
    return both.select("loan_id", "installment_no", issue.alias("issue"), n.cast("long").alias("records")).where(
        F.col("issue").isNotNull())
