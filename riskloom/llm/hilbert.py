"""Order rows along a Hilbert curve over several metadata columns and cut them into shards.

Rows that are near each other in all columns come to lie near each other in the order,
so each shard covers a small range of every column, and readers can skip shards by the
minimum and maximum of any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import stage

#: Cells per column are 2 ** BITS.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the curve of every row of cell numbers, by Skilling's transposed form (2004)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            set_ = (x[i] >> level) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> level) & 1
    return out


def ordinal(column: Column, kind: str) -> Column:
    """A number in the order of the column's values: of a string, by its first letters and digits."""
    if kind != "string":
        return F.coalesce(column.cast("double"), F.lit(0.0))
    start = F.rpad(F.coalesce(column, F.lit("")), 7, "\x00")
    return F.conv(F.substring(F.hex(F.encode(start, "UTF-8")), 1, 14), 16, 10).cast("double")


def hilbert_shards(rows: DataFrame, dimensions: list[str], key: str, shards: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot`` columns: shards of equal row counts, cut from the Hilbert order.

    Each column is quantised at its approximate quantiles over all rows, so that cells hold
    similar numbers of rows. Rows of one cell are ordered by ``key``, then by all other columns, so a
    cell that holds a large share of the rows is spread over shards like any other run. Row counts of
    shards differ by one at most; slots count from 0 in each shard. Nulls count as zero or as an
    empty text. Repeated rows get slots of their own. An empty table gives no rows.

    ``rows`` should hold metadata only: it is sorted by range across the cluster and written once to
    shared storage. What is broadcast is one count per written partition.
    """
    kinds = dict(rows.dtypes)
    numbers = [ordinal(F.col(c), kinds[c]) for c in dimensions]
    steps = [k / 2**BITS for k in range(1, 2**BITS)]
    cuts = rows.agg(*(F.percentile_approx(n, F.array(*map(F.lit, steps)), 10_000).alias(f"q{i}")
                      for i, n in enumerate(numbers))).first()
    cuts = [np.unique(q or []) for q in cuts]

    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(q, c.to_numpy(), side="left") for q, c in zip(cuts, columns)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1)))

    order = ["curve", key, *(c for c in rows.columns if c != key)]
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = rows.withColumn("curve", place(*numbers)).repartitionByRange(int(parts), *order).sortWithinPartitions(*order)
    placed = stage(placed.withColumn("at", F.monotonically_increasing_id()), "hilbert-order")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    counts = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    total = sum(n for _, n in counts)
    before = np.cumsum([0, *(n for _, n in counts)]).tolist()
    offsets = rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(counts, before)], "part bigint, before bigint")
    small, larger = divmod(total, shards)
    rank = F.col("before") + within
    edge = larger * (small + 1)
    shard = F.when(rank < edge, F.floor(rank / (small + 1))).otherwise(larger + F.floor((rank - edge) / max(1, small)))
    start = F.col("shard") * small + F.least("shard", F.lit(larger))
    return (placed.withColumn("part", part).join(F.broadcast(offsets), "part")
            .withColumn("shard", shard.cast("int")).withColumn("slot", (rank - start).cast("bigint"))
            .drop("part", "before", "at", "curve"))
