"""Reproducible hash-ordered sampling: stratified splits and masking.

Rows are ordered by the md5 of ``'<seed>:' || key``, which any engine can
reproduce and which does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import hash_order_key
from riskloom.operators.ranking import global_row_number, hex_bucket


def class_quotas(counts: dict, test_share: float) -> dict:
    """Test places per class: floor shares, then largest remainders (ties to the larger class).

    ``n_test = ceil(test_share * n)``.
    """
    n = sum(counts.values())
    n_test = math.ceil(test_share * n) if n else 0
    base = {c: (n_test * k) // n if n else 0 for c, k in counts.items()}
    frac = {c: (n_test * k) % n if n else 0 for c, k in counts.items()}  # remainder over n, exact
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-frac[c], -counts[c], str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.25, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Label each row 'test' or 'train' with exact class shares.

    Class counts (a few numbers) reach the driver to fix the quotas; the
    ranking itself is distributed (see :func:`global_row_number`).
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_share)
    h = df.withColumn("_h", hash_order_key(seed, F.col(key)))
    ranked = global_row_number(h, ["_h", key], hex_bucket("_h"), by=[label], out="_rank")
    quota = None
    for c, q in quotas.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        quota = F.when(cond, F.lit(q)) if quota is None else quota.when(cond, F.lit(q))
    quota = F.lit(0) if quota is None else quota.otherwise(F.lit(0))
    return ranked.select(*df.columns, F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train")).alias(out))


def mask_shares(df: DataFrame, key: str, shares: dict[str, float], seed: int = 1,
                flag: str = "masked_columns") -> DataFrame:
    """Blank exact shares of columns on the rows that come first in hash order.

    Column ``c`` becomes null on ranks up to ``round(shares[c] * n)`` (half to
    even), so with one seed the blanked row sets are nested.  ``flag`` counts
    how many columns the rule blanked on the row.
    """
    n = df.count()
    limits = {c: round(share * n) for c, share in shares.items()}
    h = df.withColumn("_h", hash_order_key(seed, F.col(key)))
    ranked = global_row_number(h, ["_h", key], hex_bucket("_h"), out="_rank")
    cols = []
    for c in df.columns:
        if c in limits:
            cols.append(F.when(F.col("_rank") <= F.lit(limits[c]), F.lit(None).cast(df.schema[c].dataType))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    masked = sum((F.when(F.col("_rank") <= F.lit(limits[c]), F.lit(1)).otherwise(F.lit(0)) for c in limits),
                 F.lit(0)).cast("int").alias(flag)
    return ranked.select(*cols, masked)


__all__: Sequence[str] = ["class_quotas", "stratified_split", "mask_shares"]
