"""How far the distribution of a table's columns has moved from a reference.

The population stability index compares, bin by bin, the shares of reference and new rows. Numbers are binned by the
deciles of the reference, text by its values; missing values have a bin of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import exact_quantiles
from riskloom.session import stage

#: An empty bin counts as this share, so that the index stays finite.
EMPTY_SHARE = 0.0001


def _long(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per row and feature, with its ``number`` or its ``text``."""
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    cells = [(c, {**none, "number": F.col(c).cast("double")}) for c in numeric] + [(c, {**none, "text": F.col(c)}) for c in text]
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), *[v.alias(k) for k, v in cell.items()]) for c, cell in cells])))


def histograms(df: DataFrame, deciles: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Rows per feature and bin: ``bin`` is the place among the deciles, ``text`` the value, both null for missing values."""
    long = _long(df, numeric, text).join(F.broadcast(deciles), "feature", "left")
    edges = F.coalesce("deciles", F.array().cast("array<double>"))
    place = F.when(F.col("number").isNotNull(), F.size(F.filter(edges, lambda e: e < F.col("number"))))
    return long.groupBy("feature", place.alias("bin"), "text").agg(F.count("*").alias("loans"))


def reference_deciles(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """The nine deciles of every number, equal ones merged: one row per feature, written, so small enough to broadcast."""
    found = exact_quantiles(_long(df, numeric, []), "number", [i / 10 for i in range(1, 10)], ["feature"], out="deciles")
    return stage(found.select("feature", F.array_distinct("deciles").alias("deciles")), "reference-deciles")


def stability(reference: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """The stability index of every feature from two sets of histograms; null if either holds no rows."""
    sides = [df.withColumn("new", F.lit(flag)) for df, flag in ((reference, False), (new, True))]
    bins = sides[0].unionByName(sides[1]).groupBy("feature", "bin", "text").agg(
        *[F.coalesce(F.sum(F.when(F.col("new") == flag, F.col("loans"))), F.lit(0)).alias(c)
          for c, flag in (("baseline", False), ("fresh", True))])
    totals = bins.groupBy("feature").agg(F.sum("baseline").alias("baseline_loans"), F.sum("fresh").alias("new_loans"))

    def share(part: str, whole: str):
        return F.when(F.col(part) == 0, F.lit(EMPTY_SHARE)).otherwise(F.try_divide(F.col(part), F.col(whole)))

    p, q = share("baseline", "baseline_loans"), share("fresh", "new_loans")
    psi = bins.join(F.broadcast(totals), "feature").groupBy("feature", "baseline_loans", "new_loans").agg(
        F.sum((q - p) * F.ln(q / p)).alias("psi"))
    names = reference.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("baseline_loans", "new_loans")]
    both = (F.col("baseline_loans") > 0) & (F.col("new_loans") > 0)
    return names.join(psi, "feature", "left").select("feature", *counts, F.when(both, F.col("psi")).alias("psi"))
