"""Reduce a table to one row per key with a fixed, order-free rule.

The kept row is the first in ascending order of all other columns, nulls last.
The rule is an aggregate (``min`` over a struct of the columns), not a window:
Spark combines rows map-side before the shuffle, so a key that holds a third
of the table is reduced in every task rather than sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_struct(cols: Sequence[str]) -> Column:
    """A struct that orders rows by ``cols`` ascending with nulls last.

    Each value is preceded by its null flag, so ``false`` (present) sorts
    before ``true`` (missing).  Text compares by code point.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def dedupe_first(df: DataFrame, keys: str | Sequence[str], *, count_col: str | None = None) -> DataFrame:
    """One row per key: the first in ascending order of the other columns, nulls last.

    With ``count_col`` set, adds the number of extra rows the key had
    (rows minus one, exact copies included).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.min(nulls_last_struct(others)).alias("_first")]
    if count_col:
        aggs.append((F.count(F.lit(1)) - F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    kept = [F.col(f"_first.v{i}").alias(c) for i, c in enumerate(others)]
    extra = [F.col(count_col)] if count_col else []
    return grouped.select(*[F.col(k) for k in keys], *kept, *extra).select(*keys, *others, *([count_col] if count_col else []))


def count_duplicates(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows after the first for each key, summed over the table (one row)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    per_key = df.groupBy(*keys).count()
    return per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
