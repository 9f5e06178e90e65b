"""One spelling per category: unify values that differ only in case, hyphens or white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hyphens and Unicode white space, no-break spaces included.
SEPARATORS = r"[-\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def category_key(value: Column) -> Column:
    """What all spellings of a category have in common."""
    return F.lower(F.regexp_replace(value, SEPARATORS, ""))


def replaced_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, spelling, replacement and row_count of every value that isn't its category's usual spelling.

    The usual spelling is the most frequent one, the first by code point among equals. A value of
    separators alone has a null replacement. Rows are counted before categories are formed, so a
    frequent value costs one row per task.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])).alias("v")).select("v.*")
    counts = values.where("spelling is not null").groupBy("column_name", "spelling").agg(F.count("*").alias("row_count"))
    keyed = counts.withColumn("key", category_key(F.col("spelling")))
    usual = keyed.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("row_count"), "spelling")).alias("first")).select(
        "column_name", "key", F.when(F.col("key") != "", F.col("first.spelling")).alias("replacement"))
    return keyed.join(usual, ["column_name", "key"]).where(~F.col("spelling").eqNullSafe(F.col("replacement"))).select(
        "column_name", "spelling", "replacement", "row_count")


def unify_spellings(df: DataFrame, columns: Sequence[str], replaced: DataFrame) -> DataFrame:
    """``df`` with replaced spellings, and a flag ``_changed_<column>`` for each column.

    ``replaced`` should be a written table, so that Spark knows its size when it chooses the joins.
    """
    for c in columns:
        new = replaced.where(F.col("column_name") == c).select(
            F.col("spelling").alias(c), F.col("replacement").alias("_new"), F.lit(True).alias(f"_changed_{c}"))
        df = df.join(new, c, "left").withColumn(c, F.when(F.col(f"_changed_{c}"), F.col("_new")).otherwise(F.col(c))).drop("_new")
    return df


def blank_outside(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """``df`` with values outside low..high made null, and a flag ``_changed_<column>``."""
    outside = (F.col(column) < low) | (F.col(column) > high)
    return df.withColumn(f"_changed_{column}", outside).withColumn(column, F.when(~outside, F.col(column)))
