"""Global ranks and running totals without a single-partition window.

A window with no partition key sends the whole table through one task.  The
helpers here split the ordered key into range buckets, total each bucket (a
table bounded by the bucket count), turn the totals into per-bucket offsets,
and finish with a window partitioned by bucket.  Every step is distributed;
only the bucket totals, whose size is fixed by the bucket count, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEX_BUCKET_DIGITS = 4  # 65,536 buckets over a uniform hex hash


def hex_bucket(hex_col: Column | str, digits: int = HEX_BUCKET_DIGITS) -> Column:
    """Bucket of a lowercase hex string by its leading digits; preserves the text order."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("int")


def global_row_number(df: DataFrame, order: Sequence[str], bucket: Column, by: Sequence[str] = (),
                      out: str = "rank") -> DataFrame:
    """1-based row number of each row in ascending ``order`` within ``by`` groups.

    ``bucket`` must be an integer that never decreases along ``order``.
    """
    by = list(by)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", F.coalesce(F.sum("_bucket_rows").over(w), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    joined = b.join(F.broadcast(offsets), [*by, "_bucket"], "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.row_number().over(within)).cast("long").alias(out))


def quantile_splits(df: DataFrame, value: str, buckets: int, accuracy: int = 10000) -> list[float]:
    """About ``buckets`` increasing split points of ``value`` from approximate quantiles.

    Only the split points (at most ``buckets - 1`` numbers) reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(value), probs, accuracy).alias("q")).first()
    qs = row["q"] if row and row["q"] else []
    return sorted(set(float(q) for q in qs if q is not None))


def range_bucket(value: Column | str, splits: Sequence[float]) -> Column:
    """Index of the range holding ``value``: the number of split points at or below it.

    A balanced tree of comparisons (depth log2 of the split count), so it stays
    a plain code-generated expression.
    """
    v = F.col(value) if isinstance(value, str) else value
    pts = [float(x) for x in splits]

    def tree(lo: int, hi: int) -> Column:
        # splits[lo:hi] undecided; values below splits[lo] were ruled out by the caller.
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v < F.lit(pts[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(pts)).cast("int")


def running_totals(df: DataFrame, order: str, sums: Sequence[str], *, descending: bool = False,
                   inclusive: bool = True, buckets: int = 256) -> DataFrame:
    """Cumulative sums of ``sums`` along ``order`` over the whole table.

    ``df`` should hold one row per distinct ``order`` value (aggregate first).
    With ``inclusive`` the row's own values are included; otherwise only rows
    strictly before it.  Adds ``cum_<name>`` columns.
    """
    splits = quantile_splits(df, order, buckets)
    b = df.withColumn("_bucket", range_bucket(order, splits))
    if descending:
        b = b.withColumn("_bucket", F.lit(len(splits)) - F.col("_bucket"))
    totals = b.groupBy("_bucket").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{s}").over(w), F.lit(0)).alias(f"_o_{s}")
                                         for s in sums])
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    frame = Window.partitionBy("_bucket").orderBy(ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    joined = b.join(F.broadcast(offsets), "_bucket", "inner")
    return joined.select(*df.columns, *[
        (F.col(f"_o_{s}") + F.coalesce(F.sum(s).over(frame), F.lit(0))).alias(f"cum_{s}") for s in sums])
