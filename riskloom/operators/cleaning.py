"""Exact and approximate quantiles, imputation and capping.

Exact quantiles interpolate linearly between order statistics (the value at position ``p * (n - 1)``). Values are
counted per narrow range of values. The counts of the ranges tell which of them hold the wanted positions, and only
the values of those are shuffled and sorted. So no task holds all distinct values of a group. The
approximate variants use ``percentile_approx`` with a bounded relative rank error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stage

CAPPED_COLUMNS = ["annual_income", "loan_amount", "dti_ratio", "avg_monthly_balance"]


def _value_range(value: Column) -> Column:
    """Number of the range that holds a value: it never falls as values grow. A range spans 1/40 percent of its values' size."""
    size = F.floor(F.least(F.ln(F.abs(value)) + 745, F.lit(1500.0)) * 4096) + 1
    return F.when(value == 0, 0).when(value < 0, -size).otherwise(size)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    out: str = "q") -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group (nulls ignored).

    Returns the group columns and an array column ``out`` with one value per
    probability; groups without values are absent. Null is a group of its own.
    """
    by = list(by)
    values = (df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .withColumn("_range", _value_range(F.col("_v"))))
    positions = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    ends = [(F.floor(x), F.ceil(x)) for x in positions]

    def held(position: Column, size: str) -> Column:
        return (position >= F.col("_end") - F.col(size)) & (position < F.col("_end"))

    group = Window.partitionBy(*by)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    ranges = values.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "*", F.sum("_size").over(group.orderBy("_range").rowsBetween(*so_far)).alias("_end"), F.sum("_size").over(group).alias("_total"))
    needed = ranges.where(reduce(or_, (held(x, "_size") for pair in ends for x in pair))).select(
        *(F.col(c).alias(f"_by{i}") for i, c in enumerate(by)), F.col("_range").alias("_needed"),
        (F.col("_end") - F.col("_size")).alias("_before"), "_total")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)), F.col("_range") == F.col("_needed"))
    within = Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(*so_far)
    # At most two ranges per group and probability: sent to the values, so that only theirs are shuffled.
    held_values = values.join(F.broadcast(needed), same).groupBy(*by, "_range", "_before", "_total", "_v").agg(F.count(F.lit(1)).alias("_n"))
    counted = held_values.withColumn("_end", F.col("_before") + F.sum("_n").over(within))
    found = counted.groupBy(*by, "_total").agg(*(
        F.max(F.when(held(x, "_n"), F.col("_v"))).alias(f"_{side}{i}") for i, pair in enumerate(ends) for side, x in zip(("low", "high"), pair)))
    return found.select(*by, F.array(*(
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
            (high - x) * F.col(f"_low{i}") + (x - low) * F.col(f"_high{i}"))
        for i, (x, (low, high)) in enumerate(zip(positions, ends)))).alias(out))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     out: str = "q", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles: each returned value is a member of the group whose rank
    is within ``n / accuracy`` of the exact position."""
    by = list(by)
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias(out)))


def group_median_fill(df: DataFrame, value: str, by: str, *, approximate: bool = False) -> DataFrame:
    """Fill nulls in ``value`` with the median of its ``by`` group.

    Rows whose group key is null keep their value (filled or not).  The median
    table has one row per distinct group and is written first, so Spark knows
    its size: it broadcasts a small one and the rows stay where they are.
    """
    q = (approx_quantiles if approximate else exact_quantiles)(df, value, [0.5], [by], out="_med")
    medians = stage(q.select(by, F.col("_med")[0].alias("_group_median")), "group-medians")
    joined = df.join(medians, by, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col("_group_median")).alias(c) if c == value else F.col(c)
                           for c in df.columns])


def overall_median_fill(df: DataFrame, value: str) -> DataFrame:
    """Fill nulls in ``value`` with the median over all rows (one-row broadcast)."""
    med = exact_quantiles(df, value, [0.5], out="_med").select(F.col("_med")[0].alias("_overall_median"))
    # An empty input gives no median row; the left join keeps every row then too.
    joined = df.join(F.broadcast(med), F.lit(True), "left")
    return joined.select(*[F.coalesce(F.col(c), F.col("_overall_median")).alias(c) if c == value else F.col(c)
                           for c in df.columns])


def winsor_caps(df: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS, lo: float = 0.01, hi: float = 0.99,
                *, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Lower and upper caps (the ``lo`` and ``hi`` quantiles) of each column, one row per column.

    The columns are unpivoted into (column_name, value) so a single pass
    computes all caps.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")
    if approximate:
        q = approx_quantiles(stacked, "value", [lo, hi], ["column_name"], accuracy=accuracy)
    else:
        q = exact_quantiles(stacked, "value", [lo, hi], ["column_name"])
    return q.select("column_name", F.col("q")[0].alias("lower_cap"), F.col("q")[1].alias("upper_cap"))


def caps_row(caps: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Pivot the per-column caps into one row ``<col>_lo, <col>_hi`` (bounded: one row)."""
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("lower_cap"))).alias(f"{c}__lo"))
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("upper_cap"))).alias(f"{c}__hi"))
    return caps.agg(*aggs)


def apply_caps(df: DataFrame, caps: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Clip each column to its caps; nulls stay null.  ``caps`` is one row, broadcast."""
    row = caps_row(caps, cols)
    joined = df.join(F.broadcast(row), F.lit(True), "left")
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
            x = F.col(c)
            capped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
            out.append(F.when(x.isNull(), F.lit(None)).otherwise(capped).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def count_outside_caps(df: DataFrame, caps: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Per column: caps, and how many values fall below and above them."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")
    counts = (stacked.join(F.broadcast(caps), "column_name")
              .groupBy("column_name")
              .agg(F.count_if(F.col("value") < F.col("lower_cap")).alias("below"),
                   F.count_if(F.col("value") > F.col("upper_cap")).alias("above")))
    return caps.join(counts, "column_name", "left").select(
        "column_name", "lower_cap", "upper_cap",
        F.coalesce("below", F.lit(0)).cast("long").alias("below"),
        F.coalesce("above", F.lit(0)).cast("long").alias("above"))


__all__ = ["CAPPED_COLUMNS", "exact_quantiles", "approx_quantiles", "group_median_fill",
           "overall_median_fill", "winsor_caps", "caps_row", "apply_caps", "count_outside_caps"]
