"""Stored tables: marts partitioned by year and clustered within each year."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, partition_col: str, cluster_keys: tuple, split_keys: tuple = ()) -> DataFrame:
    """Range-partition and sort so each file holds one contiguous key range.

    Sorting by the clustering keys inside each year lets Parquet min/max
    statistics skip row groups.  A key is the name of a column or a function that
    gives an expression, which is not stored.  ``split_keys`` extend the range key so
    a single very frequent clustering value still spreads over many tasks.
    """
    keys = (partition_col, *[key() if callable(key) else key for key in cluster_keys])
    return df.repartitionByRange(*keys, *split_keys).sortWithinPartitions(*keys, *split_keys)


def write_version(
    df: DataFrame,
    path: str,
    partition_col: str = "year",
    cluster_keys: tuple = (),
    split_keys: tuple = (),
) -> str:
    """Write a new version of the table at ``path`` beside the current one; return its name."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    clustered(df, partition_col, cluster_keys, split_keys).write.partitionBy(partition_col).parquet(f"{path}/{version}")
    return version


def publish_version(spark: SparkSession, path: str, version: str, parts: list[int] | None = None) -> None:
    """Make a completely written version the one that readers of ``path`` get.

    With ``parts``, it replaces only those values of the partition column.
    """
    row = spark.range(1).select(
        F.lit(version).alias("version"), F.current_timestamp().alias("published_at"), F.lit(parts).cast("array<bigint>").alias("parts")
    )
    row.coalesce(1).write.mode("append").parquet(f"{path}/_versions")


def replace_partitioned_table(
    df: DataFrame,
    path: str,
    partition_col: str = "year",
    cluster_keys: tuple = (),
    split_keys: tuple = (),
) -> None:
    """Replace the table at ``path`` as a whole.

    Readers keep the old version until the new one is complete, and a failed write
    leaves it in place.  Old versions stay for storage lifecycle rules to expire.
    """
    publish_version(df.sparkSession, path, write_version(df, path, partition_col, cluster_keys, split_keys))


def current_path(spark: SparkSession, path: str) -> str:
    """The folder of the latest whole version, for tables that are registered over their files."""
    versions = spark.read.schema("version string, published_at timestamp, parts array<bigint>").parquet(f"{path}/_versions")
    return f"{path}/{versions.where('parts is null').agg(F.max_by('version', 'published_at')).first()[0]}"


def read_partitioned_table(spark: SparkSession, path: str, schema=None, partition_col: str = "year") -> DataFrame:
    """The current version of a stored table, with its declared schema (partition column last) or that of its files.

    Where later versions replaced single parts, each part comes from the latest version that has it.
    """
    versions = spark.read.schema("version string, published_at timestamp, parts array<bigint>").parquet(f"{path}/_versions")
    whole = versions.where("parts is null").agg(F.max(F.struct("published_at", "version")).alias("last")).first()["last"]
    later = versions.where((F.col("published_at") > F.lit(whole.published_at)) & F.col("parts").isNotNull()).orderBy(F.desc("published_at")).collect()
    reader = spark.read if schema is None else spark.read.schema(schema)
    table, replaced = None, []
    for row in later:
        own = [part for part in row.parts if part not in replaced]
        if own:
            part = reader.parquet(f"{path}/{row.version}").where(F.col(partition_col).isin(own))
            table = part if table is None else table.unionByName(part)
            replaced += own
    rest = reader.parquet(f"{path}/{whole.version}")
    return rest if table is None else table.unionByName(rest.where(~F.col(partition_col).isin(replaced)))
