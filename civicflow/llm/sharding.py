"""Shards by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from civicflow.llm.storage import stored


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for a row's key.

    Every shard draws ``-ln(u) / weight`` with ``u`` hashed from key and shard
    number, and the lowest draw wins.  A shard thus gets keys in proportion to
    its weight, and an added shard takes keys only into itself.  Null keys
    hash like any other value, so equal keys always share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
        cost = -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))
        return F.struct(cost.alias("cost"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within_shards(rows: DataFrame) -> DataFrame:
    """Add ``slot``: each row's place in its ``shard``, gapless from 0.

    The rows are stored with the number of the task that wrote them.  A count
    for each shard and task gives the first slot of each such piece, and rows
    are numbered inside their piece, so no task ever holds a whole shard.
    ``rows`` should be narrow.  An existing ``slot`` column is replaced.
    """
    kept = [c for c in rows.columns if c != "slot"]
    placed = stored(
        rows.select(
            F.struct(*kept).alias("row"),
            F.col("shard").alias("in_shard"),
            F.spark_partition_id().alias("piece"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "shard-rows",
    )
    before = W.partitionBy("in_shard").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("in_shard", "piece")
        .count()
        .select("in_shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(W.partitionBy("in_shard", "piece").orderBy("place")) - 1
    return (
        placed.withColumn("within", within)
        .join(firsts, ["in_shard", "piece"])
        .select("row.*", (F.col("first") + F.col("within")).alias("slot"))
    )
