"""Continuous ingestion of fetched pages into the lake.

Two streaming queries share the page stream: one writes the typed objects of
good pages, partitioned by the year and month of their creation date, the
other writes bad pages to a quarantine.  Both use the file sink, whose
metadata log makes output exactly-once across restarts: files of a batch
that failed before its commit are never listed to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.schema import REQUEST_PAGES_SCHEMA
from civicflow.sources.pages import page_objects, typed_fields, with_page_checks

INGESTED_COLUMNS = (
    "page_id", "run_id", "object_index", "unique_key", "created_date", "status", "borough",
    "complaint_type", "year", "month",
)
INGESTED_SCHEMA = (
    "page_id bigint, run_id bigint, object_index bigint, unique_key string, created_date timestamp_ntz, "
    "status string, borough string, complaint_type string, year bigint, month bigint"
)
QUARANTINE_SCHEMA = "page_id bigint, run_id bigint, http_status int, reason string, body_chars bigint"


def read_pages(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(REQUEST_PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def ingested_rows(pages: DataFrame) -> DataFrame:
    """Typed objects of good pages with the year and month of creation."""
    objects = page_objects(pages)
    typed = objects.select("page_id", "run_id", "object_index", *typed_fields("_o"))
    return typed.select(
        "page_id",
        "run_id",
        "object_index",
        "unique_key",
        "created_date",
        "status",
        "borough",
        "complaint_type",
        F.year("created_date").cast("bigint").alias("year"),
        F.month("created_date").cast("bigint").alias("month"),
    )


def quarantined(pages: DataFrame) -> DataFrame:
    checked = with_page_checks(pages)
    return checked.where(~F.col("good")).select(
        "page_id", "run_id", "http_status", "reason", F.length("body").cast("bigint").alias("body_chars")
    )


def run_page_ingest(spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Process all available page files; return the ingested rows."""
    pages = read_pages(spark, source)
    rows = (
        ingested_rows(pages)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/rows")
        .partitionBy("year", "month")
        .trigger(availableNow=True)
        .start()
    )
    bad = (
        quarantined(pages)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    rows.awaitTermination()
    bad.awaitTermination()
    return read_ingested(spark, output)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(output).select(*INGESTED_COLUMNS)
