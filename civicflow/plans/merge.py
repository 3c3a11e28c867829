"""Apply the status change feed to the staged requests as a new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.changefeed import merge_status_updates, unknown_update_keys
from civicflow.schema import STAGED_SCHEMA


def write_merged_version(spark: SparkSession, staged: DataFrame, updates: DataFrame, table_root: str, version: int) -> DataFrame:
    """Write ``version`` of the request table and a report of unknown feed keys.

    The version folder is written in full (overwrite), so rerunning the same
    merge reproduces the same version; merging the same feed into its own
    output changes nothing.
    """
    path = f"{table_root}/v={version}"
    merge_status_updates(staged, updates).write.mode("overwrite").parquet(path)
    merged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    # The written version holds exactly the staged keys; reading its key column
    # is far cheaper than staging the lake again.
    unknown = unknown_update_keys(merged, updates).agg(F.count(F.lit(1)).alias("unknown_keys"))
    unknown.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(f"{table_root}/_report/v={version}")
    return merged
