"""Connected components of a large graph by label propagation over stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stage


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table (a, b) with the smallest node that it is connected to.

    Alternates two steps until nothing changes. Each node links its larger neighbours to
    the smallest node it knows, then its smaller neighbours likewise, so paths turn into stars in a
    number of rounds that grows with the logarithm of their length. Each round is written
    to shared storage, which keeps plans short and survives lost executors. Nodes without
    an edge don't appear; an empty table gives no rows.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node")
        edges = stage(smaller.where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                      .unionAll(smaller.select("node", F.col("low").alias("to"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == seen:
            return edges.select("node", F.col("to").alias("label"))
        seen = now
