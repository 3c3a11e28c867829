"""Idempotent sinks for micro-batch outputs.

``BatchLogSink`` appends each micro-batch under ``{path}/log/batch_id=N``
with dynamic partition overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it.  Readers take the
row of the highest batch per key (merge on read).  ``compact_batch_log``
writes the merged state up to batch M under ``{path}/snapshot/upto=M``;
readers then combine the newest snapshot with only the batches after M, so a
read costs the size of the state plus the recent batches, not the whole
history.  Older batch folders are left in place (pruned by the partition
filter) for storage lifecycle rules to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


class BatchLogSink:
    """``foreachBatch`` target that stores every batch under ``batch_id=N``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.path}/log")
        )


def _keys(key) -> list:
    return [key] if isinstance(key, str) else list(key)


def _latest_snapshot(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot (as rows tagged with its batch) and its batch id."""
    try:
        snapshots = spark.read.schema(f"{schema}, upto bigint").parquet(f"{path}/snapshot")
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    rows = snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    return rows, int(upto)


def current_rows(spark: SparkSession, path: str, key, columns: list, schema: str) -> DataFrame:
    """Current table of a batch log: each key's row from its highest batch.

    ``key`` is a column name or a list of them.
    """
    keys = _keys(key)
    snapshot, upto = _latest_snapshot(spark, path, schema)
    try:
        log = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/log").where(F.col("batch_id") > upto)
    except AnalysisException:  # no batch has been written yet
        log = spark.createDataFrame([], f"{schema}, batch_id bigint")
    rows = log if snapshot is None else snapshot.unionByName(log)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


def compact_batch_log(spark: SparkSession, path: str, key, columns: list, schema: str) -> int:
    """Write the merged state up to the newest committed batch as a snapshot.

    Returns that batch id.  Rerunning before new batches arrive rewrites the
    same snapshot with the same rows.
    """
    try:
        log = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/log")
    except AnalysisException:  # no batch has been written yet
        return -1
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    state = current_rows(spark, path, key, columns, schema)
    (
        state.withColumn("upto", F.lit(upto).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(f"{path}/snapshot")
    )
    return int(upto)

