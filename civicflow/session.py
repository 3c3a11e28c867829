"""Session settings for running the pipeline on a large cluster.

The defaults favour adaptive execution: shuffle partitions are coalesced or
split at run time, skewed join partitions are split, and scans read 256 MB
splits.  ``shuffle_partitions`` should be chosen so that the largest shuffle
(the de-duplication of the lake by request key) lands at roughly 128-256 MB
per partition before adaptive coalescing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def scale_settings(shuffle_partitions: int = 2000) -> dict:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.session.timeZone": "UTC",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 2000) -> SparkSession.Builder:
    """Apply :func:`scale_settings` to a session builder."""
    for key, value in scale_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder
