"""Classifier evaluation: exact ROC AUC, ROC curve, confusion matrix and report.

All metrics start from one reduction: labelled rows are counted per distinct
score, so later steps work on at most one row per distinct score and the
running sums over scores are computed by range buckets (no single-task window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import running_totals


def score_counts(scored: DataFrame, label: str = "is_default", score: str = "probability") -> DataFrame:
    """Positives and negatives per distinct non-null score."""
    return (scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
            .groupBy(F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("pos"),
                 F.count_if(F.col(label) == 0).cast("long").alias("neg")))


def roc_auc(scored: DataFrame, label: str = "is_default", score: str = "probability") -> DataFrame:
    """positives, negatives and the exact AUC (ties count half; null without both classes)."""
    counts = score_counts(scored, label, score)
    below = running_totals(counts, "score", ["neg"], inclusive=False)
    parts = below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg").cast("double") + F.lit(0.5) * F.col("neg"))).alias("_wins"))
    return parts.select("positives", "negatives", F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"))


def roc_curve(scored: DataFrame, label: str = "is_default", score: str = "probability") -> DataFrame:
    """(0, 0) with a null threshold, then one point per distinct score: rates at ``score >= t``."""
    counts = score_counts(scored, label, score)
    above = running_totals(counts, "score", ["pos", "neg"], descending=True, inclusive=True)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = above.crossJoin(F.broadcast(totals)).select(
        F.col("score").alias("threshold"),
        F.when(F.col("_N") > 0, F.col("cum_neg") / F.col("_N")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("cum_pos") / F.col("_P")).alias("tpr"))
    start = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def confusion_matrix(scored: DataFrame, label: str = "is_default", score: str = "probability",
                     threshold: float = 0.5) -> DataFrame:
    """Counts per (actual, predicted) in {0,1} x {0,1}, zeros included; predicted = score > threshold."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    one = rows.agg(*[F.count_if((F.col(label) == a) & ((F.col(score) > threshold) == (p == 1))).cast("long")
                     .alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("loans"))
        for a in (0, 1) for p in (0, 1)])).alias("c")).select("c.actual", "c.predicted", "c.loans")


def classification_report(matrix: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and macro/weighted means.

    A ratio with a zero divisor is 0.
    """
    m = matrix.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("loans")))
                     .cast("double").alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)]).na.fill(0.0)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    c00, c01, c10, c11 = (F.col(x) for x in ("c00", "c01", "c10", "c11"))
    p0, r0 = ratio(c00, c00 + c10), ratio(c00, c00 + c01)
    p1, r1 = ratio(c11, c11 + c01), ratio(c11, c11 + c10)
    f0, f1 = ratio(F.lit(2.0) * p0 * r0, p0 + r0), ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    s0, s1 = c00 + c01, c10 + c11
    n = s0 + s1
    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), ratio(c00 + c11, n), n),
        ("macro avg", (p0 + p1) / F.lit(2.0), (r0 + r1) / F.lit(2.0), (f0 + f1) / F.lit(2.0), n),
        ("weighted avg", ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n), ratio(f0 * s0 + f1 * s1, n), n),
    ]
    return m.select(F.explode(F.array(*[
        F.struct(F.lit(lbl).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 s.cast("long").alias("support")) for lbl, p, r, f, s in rows])).alias("r")).select("r.*")


def calibration_by_decile(scored: DataFrame, label: str = "is_default", score: str = "probability",
                          key: str = "loan_id", groups: int = 10) -> DataFrame:
    """Mean predicted probability beside the observed default rate per score group of equal size.

    Rows are ranked by score (ties by ``key``) with the distributed global
    ranking, so group ``g`` holds ranks ``(g-1)*n/groups < rank <= g*n/groups``.
    """
    from riskloom.operators.ranking import global_row_number, quantile_splits, range_bucket
    rows = scored.where(F.col(score).isNotNull())
    n = rows.count()
    splits = quantile_splits(rows, score, 256)
    ranked = global_row_number(rows, [score, key], range_bucket(F.col(score), splits), out="_rank")
    group = F.ceil(F.col("_rank") * F.lit(groups) / F.lit(max(n, 1))).cast("int")
    return (ranked.withColumn("score_group", group).groupBy("score_group")
            .agg(F.count(F.lit(1)).cast("long").alias("loans"),
                 F.min(score).alias("min_probability"), F.max(score).alias("max_probability"),
                 F.avg(score).alias("mean_probability"),
                 F.avg(F.col(label).cast("double")).alias("observed_default_rate")))
