"""Neighbour lookups within ordered groups that tolerate very large groups.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
Here each key is split into time buckets (for example a day): rows are
hash-partitioned once by (key, bucket), the neighbour is looked up inside
the bucket, and only the rows at a bucket edge take their neighbour from the
adjacent non-empty bucket, found from a per-(key, bucket) summary that is
small whatever the key's size.  The window and the summary reuse that one
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering_struct(order: list, carry: list) -> Column:
    """Struct of the order columns then the carried ones; NULL sorts lowest."""
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry if c not in order])


def bucketed(df: DataFrame, key: str, bucket: Column, distinct: bool = False) -> DataFrame:
    """Add ``_bucket`` and hash-partition by (key, bucket), optionally dropping copies.

    Copies are dropped first, and in every task before the shuffle, so a row
    repeated many times never reaches one task.
    """
    rows = df.dropDuplicates() if distinct else df
    return rows.withColumn("_bucket", bucket).repartition(key, "_bucket")


def with_previous(b: DataFrame, key: str, order: list, carry: list, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value in the previous row.

    ``b`` comes from :func:`bucketed`.  ``order`` names columns sorted
    ascending with NULL first, unique within ``key``; the bucket must not
    decrease in that order.  The first row of a key gets NULLs.
    """
    inner = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = b.withColumns({f"_lag_{c}": F.lag(c).over(inner) for c in carry}).withColumn(
        "_edge", F.row_number().over(inner) == 1
    )
    last = b.groupBy(key, "_bucket").agg(F.max(_ordering_struct(order, carry)).alias("_last"))
    prior = last.select(
        key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_prior")
    )
    joined = local.join(prior, [key, "_bucket"], "left")
    out = joined.withColumns(
        {f"{prefix}{c}": F.when(F.col("_edge"), F.col(f"_prior.{c}")).otherwise(F.col(f"_lag_{c}")) for c in carry}
    )
    return out.drop("_bucket", "_edge", "_prior", *[f"_lag_{c}" for c in carry])


def with_next_and_position(b: DataFrame, key: str, order: list, carry: list, prefix: str = "next_") -> DataFrame:
    """Add the next row's carried values and the 1-based ``position`` in the key."""
    inner = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = b.withColumns({f"_lead_{c}": F.lead(c).over(inner) for c in carry}).withColumns(
        {"_rank": F.row_number().over(inner), "_tail": F.lead(F.lit(1)).over(inner).isNull()}
    )
    summary = b.groupBy(key, "_bucket").agg(
        F.min(_ordering_struct(order, carry)).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    following = summary.select(
        key,
        "_bucket",
        F.lead("_first").over(across).alias("_following"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    joined = local.join(following, [key, "_bucket"], "left")
    out = joined.withColumns(
        {f"{prefix}{c}": F.when(F.col("_tail"), F.col(f"_following.{c}")).otherwise(F.col(f"_lead_{c}")) for c in carry}
    ).withColumn("position", (F.col("_before") + F.col("_rank")).cast("int"))
    return out.drop("_bucket", "_rank", "_tail", "_following", "_before", *[f"_lead_{c}" for c in carry])
