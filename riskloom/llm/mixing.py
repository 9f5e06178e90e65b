"""Mix the sources of a corpus to target weights.

Every source gets a budget of words. Its documents lie in the order of a hash of their keys, and a running total
over the sorted corpus tells how many words of its source come before each. So every document knows on its own
how much of it the budget covers: a small source is repeated whole as often as its budget holds it, and the
last pass over each source is cut at the exact word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import stage

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Write ``rows`` in a global order, with a column ``before``: the sum of ``value`` over all earlier rows.

    Rows are sorted by range across the cluster, and each task adds up its own range. What is broadcast is one
    sum for each range.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False)
            sums = total + np.cumsum(values)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums - values), pa.array(np.full(len(sums), part))],
                                             names=[*batch.schema.names, "before", "range"])
            total = int(sums[-1]) if len(sums) else total

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = stage(placed.mapInArrow(add_up, f"{schema}, before bigint, range bigint"), "running-total")
    sums = sorted(tuple(r) for r in placed.groupBy("range").agg(F.sum(value)).collect())
    earlier = np.append(0, np.cumsum([s for _, s in sums])).tolist()
    offsets = rows.sparkSession.createDataFrame([(r, e) for (r, _), e in zip(sums, earlier)], "range bigint, earlier bigint")
    return placed.join(F.broadcast(offsets), "range").withColumn("before", F.col("before") + F.col("earlier")).drop("range", "earlier")


def cycled_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """A weight for every source: the sources in the order of their code points, null last, take ``weights`` by turns."""
    sources = docs.select("source", F.lit(1).cast("bigint").alias("one")).distinct()
    ranked = running_total(sources, [F.col("source").asc_nulls_last()], "one")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int")).alias("weight"))


def budgets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources (size, weight): together ``share`` times all sizes, by weight, each ``most`` times its size at most.

    What a source can't take goes to the others by weight. The common level of words per weight rises until
    that changes nothing, each time from two sums over all sources.
    """
    cap, weight = F.col("size") * float(most), F.col("weight")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = cap <= level * weight
        taken, left = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        before, level = level, (total - (taken or 0)) / left if left else float("inf")
    return sources.withColumn("target", F.least(cap, F.lit(level) * weight))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` has doc_id, source and text; ``weights`` has one weight for each source, and sources without one are left
    out of the mix. The mix holds ``share`` times the words of all its sources, but no source more than ``most`` times.
    Returns doc_id, source, size (words of the text), source_size, target (words of the mix from this source) and taken: whole
    passes over the document and, at the cut of the last pass, its first words.

    A null text has no words. A null source is a source. Rows that share a doc_id are documents of their own. The order
    depends on doc_id and size alone, so reruns take the same words. An empty table gives no rows. Texts are read once;
    only ids, sources and sizes are shuffled, in ranges that also part a source with most of the rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # Written first, since a sort by range reads its input twice.
    rows = stage(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("draw")), "document-sizes")
    placed = running_total(rows, [F.col("source").asc_nulls_last(), F.col("draw"), F.col("doc_id"), F.col("size")], "size")
    sources = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("before").alias("first"))
    known = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    sources = stage(sources.join(known, F.col("source").eqNullSafe(F.col("name"))), "source-sizes")
    targets = budgets(sources, share, most).select("name", F.col("size").alias("source_size"), "first", "target")
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - (F.col("before") - F.col("first"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_texts(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents of a mix, one row for each pass over one, with its number in ``pass``; all other columns stay.

    ``taken`` is what ``mix`` returned, for documents whose doc_id is unique. A text that is
    cut has its first words, joined by single spaces. Documents without words aren't in the mix.
    """
    need = taken.where("taken > 0").select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    left = F.col("_taken") - F.col("_pass") * F.col("_size")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    text = F.when(left >= F.col("_size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.greatest(left, F.lit(0)).cast("int")), " "))
    passes = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_taken") - 1) / F.col("_size")))
    return docs.join(need, "doc_id").withColumn("_pass", F.explode(passes)).withColumn("text", text).select(*docs.columns, F.col("_pass").alias("pass"))
