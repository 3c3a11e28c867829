"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import matched, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``edges`` (``a``, ``b``; long).

    Each round first points every node's larger neighbours at its smallest one, then
    its smaller neighbours and itself.  Stars grow together this way, and the number
    of rounds grows with the logarithm of the longest chain.  It ends when a round
    changes nothing.
    """
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        seen = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 1_000_033)).first()
        if seen == state:
            break
        state = seen
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = matched(both, lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = matched(large, lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        pairs = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
