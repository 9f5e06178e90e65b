"""Per-loan repayment behaviour from installment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import round_half_up_ratio

SUMMARY_COLUMNS = ["loan_id", "total_installments_due", "missed_installments", "avg_days_late",
                   "max_days_late", "missed_installment_rate"]


#: Loans whose records are spread over several tasks: those with the most.
SPREAD_LOANS = 100
#: Parts of a spread loan.
LOAN_PARTS = 1000


def distinct_installments(installments: DataFrame) -> DataFrame:
    """Drop exact re-deliveries: rows equal in all six columns count once.

    Rows are shuffled first and compared then. Few are copies, so looking for them before the shuffle would fill memory
    for nothing. The suspense loan id, which holds a large share of all records, is spread over many tasks.
    """
    return installments.repartition("loan_id", "installment_no", "due_date", "payment_status", "days_late").distinct()


def repayment_partials(installments: DataFrame, *by: str) -> DataFrame:
    """Additive counters per loan (and ``by``): rows, missed rows, sum and count of days late, worst delay.

    These merge by addition (and ``max``), so batches or deliveries can be
    combined before the final ratios are taken.
    """
    return installments.groupBy("loan_id", *by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("payment_status") == F.lit("Missed")).alias("missed"),
        F.sum("days_late").alias("late_sum"),
        F.count("days_late").alias("late_count"),
        F.max("days_late").alias("late_max"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine additive repayment counters into one row per loan (sums add, maxima take the larger).

    A grouped aggregate: rows are combined map-side before the shuffle, so a
    loan id with very many records stays cheap.
    """
    return partials.groupBy("loan_id").agg(
        F.sum("rows").alias("rows"), F.sum("missed").alias("missed"), F.sum("late_sum").alias("late_sum"),
        F.sum("late_count").alias("late_count"), F.max("late_max").alias("late_max"))


def finish_summary(partials: DataFrame) -> DataFrame:
    """Turn additive counters into the per-loan repayment summary."""
    return partials.select(
        "loan_id",
        F.col("rows").cast("long").alias("total_installments_due"),
        F.col("missed").cast("long").alias("missed_installments"),
        round_half_up_ratio("late_sum", "late_count", 2).alias("avg_days_late"),
        F.col("late_max").cast("long").alias("max_days_late"),
        (F.col("missed") / F.col("rows")).alias("missed_installment_rate"),
    )


def repayment_summary(installments: DataFrame) -> DataFrame:
    """Installments due, missed, mean and worst days late, and missed rate per loan_id.

    Exact repeats are removed first; differing records of one installment each
    count.  The mean is the exact mean of non-null ``days_late`` rounded half
    away from zero to 2 places.  Every loan id with records appears, including
    ids unknown to the loan book.

    A loan's records go to one task, which drops the repeats and counts the rest, so they are shuffled once. Only the
    loans with the most records are dealt out in parts, whose counters are added up.
    """
    most = installments.agg(F.expr(f"approx_top_k(loan_id, {SPREAD_LOANS})").alias("found")).first()["found"]
    large = F.col("loan_id").isNull() | F.col("loan_id").isin([r["item"] for r in most if r["item"] is not None])
    part = F.pmod(F.xxhash64("installment_no", "due_date", "payment_status", "days_late"), F.lit(LOAN_PARTS))
    dealt = installments.withColumn("_part", F.when(large, part).otherwise(0)).repartition("loan_id", "_part")
    return finish_summary(merge_partials(repayment_partials(dealt.distinct(), "_part")))


REPAYMENT_STATES = ["on_time", "late_1_30", "late_31_60", "late_61_plus", "missed"]


def installment_states(installments: DataFrame) -> DataFrame:
    """One repayment state per (loan_id, installment_no).

    A paid record wins over a missed one (a later payment of a missed
    installment); the state of a paid installment is its days-late band, the
    worst band when it was recorded more than once.
    """
    rec = installments.where(F.col("installment_no").isNotNull() & F.col("payment_status").isin("Paid", "Missed"))
    per = rec.groupBy("loan_id", "installment_no").agg(
        F.max(F.when(F.col("payment_status") == "Paid", F.coalesce(F.col("days_late"), F.lit(0)))).alias("paid_late"),
        F.count_if(F.col("payment_status") == "Paid").alias("paid"))
    late = F.col("paid_late")
    state = (F.when(F.col("paid") == 0, F.lit("missed"))
             .when(late <= 0, F.lit("on_time")).when(late <= 30, F.lit("late_1_30"))
             .when(late <= 60, F.lit("late_31_60")).otherwise(F.lit("late_61_plus")))
    return per.select("loan_id", "installment_no", state.alias("state"))


def roll_rates(installments: DataFrame) -> DataFrame:
    """How often a loan moves from one repayment state to the next from one installment to the following one.

    The previous state comes from a ``lag`` window per loan ordered by
    installment number; a loan has at most its tenure of installments, so
    each window partition is small even when the table is huge.
    """
    from pyspark.sql import Window
    states = installment_states(installments)
    w = Window.partitionBy("loan_id").orderBy("installment_no")
    moves = states.select("loan_id", "installment_no", F.lag("state").over(w).alias("from_state"),
                          F.lag("installment_no").over(w).alias("_prev_no"), F.col("state").alias("to_state"))
    moves = moves.where(F.col("from_state").isNotNull() & (F.col("installment_no") == F.col("_prev_no") + 1))
    counts = moves.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).cast("long").alias("transitions"))
    totals = counts.groupBy("from_state").agg(F.sum("transitions").alias("_from_total"))
    return counts.join(totals, "from_state").select(
        "from_state", "to_state", "transitions", (F.col("transitions") / F.col("_from_total")).alias("share"))
