"""Streaming jobs over the status change feed.

The feed is stored as it arrives: each micro-batch is written under its own number,
so a batch replayed after a failure replaces its first attempt.  Replayed updates
are exact copies with the same ``update_id``; they are merged when the table is read
or compacted, however far apart they arrive, and no update is ever dropped for
lateness.  Only the hourly counts, which must become final, use a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import columns as C
from civicflow.schema import STATUS_UPDATES_SCHEMA
from civicflow.streaming.sinks import BatchLogSink, compact_batch_log, current_rows

UPDATE_COLUMNS = ["unique_key", "observed_at", "received_at", "status", "closed_date"]
UPDATE_SCHEMA = (
    "update_id bigint, unique_key string, observed_at timestamp_ntz, received_at timestamp_ntz, "
    "status string, closed_date timestamp_ntz"
)


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a stream, with a declared schema; by default a batch takes all new files."""
    reader = spark.readStream.schema(STATUS_UPDATES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stored_updates(spark: SparkSession, output: str) -> DataFrame:
    """Every update stored so far, replays merged."""
    return current_rows(spark, output, "update_id", UPDATE_COLUMNS, UPDATE_SCHEMA)


def compact_updates(spark: SparkSession, output: str) -> int:
    """Merge the stored batches into one snapshot; returns the last batch in it."""
    return compact_batch_log(spark, output, "update_id", UPDATE_COLUMNS, UPDATE_SCHEMA)


def latest_status_updates(updates: DataFrame) -> DataFrame:
    """Per key: the latest update by (observed_at, update_id) and the number of updates."""
    latest = F.max(F.struct("observed_at", "update_id", "status", "closed_date")).alias("_u")
    grouped = updates.groupBy("unique_key").agg(latest, F.count(F.lit(1)).alias("updates"))
    return grouped.select(
        "unique_key",
        F.col("_u.update_id").alias("update_id"),
        F.col("_u.observed_at").alias("observed_at"),
        F.col("_u.status").alias("status"),
        C.clean_status(F.col("_u.status")).alias("status_clean"),
        F.col("_u.closed_date").alias("closed_date"),
        "updates",
    )


def daily_closures(updates: DataFrame) -> DataFrame:
    """Closing updates per day of event time; late ones count for their own day."""
    day = F.to_date("observed_at")
    late = F.col("received_at") >= F.date_add(day, 1).cast("timestamp_ntz")
    per_request = (
        updates.where(C.clean_status("status") == "closed")
        .groupBy(day.alias("day"), "unique_key")
        .agg(F.count(F.lit(1)).alias("closures"), F.count_if(late).alias("late_arrivals"))
    )
    return per_request.groupBy("day").agg(
        F.sum("closures").cast("bigint").alias("closures"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("late_arrivals").cast("bigint").alias("late_arrivals"),
    )


def _instant(c: str) -> Column:
    """A zone-free time as the instant with that clock time in UTC, which watermarks need."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros((C.seconds_between(epoch, c) * 1_000_000).cast("bigint"))


def _clock_time(c: str) -> Column:
    """The inverse of :func:`_instant`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(F.unix_micros(c) / 1_000_000).cast("decimal(18, 6)"))


def final_hourly_closures(feed: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Closing updates per hour and request, emitted once when the hour is final.

    An update is too late if it was received ``lateness`` or more after the end of
    its hour, which depends on the update alone and not on how arrivals are split
    into batches.  In arrival order the watermark can't pass the hour of an update
    that is in time.
    """
    hour = F.window("_event", "1 hour")
    in_time = (F.col("observed_at") <= F.col("received_at")) & (_instant("received_at") < F.col("_hour.end") + F.expr(f"INTERVAL '{lateness}'"))
    closing = feed.where(C.clean_status("status") == "closed").withColumn("_event", _instant("observed_at"))
    closing = closing.withColumn("_hour", F.struct((F.date_trunc("hour", "_event") + F.expr("INTERVAL '1 hour'")).alias("end")))
    counted = closing.where(in_time).withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["update_id"])
    counts = counted.groupBy(hour, "unique_key").agg(F.count(F.lit(1)).alias("closures"))
    return counts.select(
        _clock_time("window.start").alias("hour_start"), _clock_time("window.end").alias("hour_end"), "unique_key", "closures"
    )


def run_to_end(query_builder, checkpoint: str):
    """Start a query that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def update_writer(spark: SparkSession, source: str, output: str):
    """Stream writer that stores the feed's updates at ``output``."""
    updates = read_feed(spark, source).select("update_id", *UPDATE_COLUMNS)
    return updates.writeStream.foreachBatch(BatchLogSink(output))


def start_storing_updates(spark: SparkSession, source: str, output: str, checkpoint: str, every: str = "1 minute"):
    """Store the feed continuously; returns the StreamingQuery."""
    return update_writer(spark, source, output).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def run_latest_status(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Store all available feed files; return the latest status of every request."""
    run_to_end(update_writer(spark, source, output), checkpoint)
    return latest_status_updates(stored_updates(spark, output))


def run_daily_closures(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Store all available feed files; return the closures of every day."""
    run_to_end(update_writer(spark, source, output), checkpoint)
    return daily_closures(stored_updates(spark, output))


def run_watermarked_closures(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Process all available feed files, in arrival order; return the hours that are final."""
    stream = final_hourly_closures(read_feed(spark, source))
    run_to_end(stream.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    final = spark.read.schema("hour_start timestamp_ntz, hour_end timestamp_ntz, unique_key string, closures bigint").parquet(output)
    return final.groupBy("hour_start", "hour_end").agg(
        F.sum("closures").cast("bigint").alias("closures"), F.count(F.lit(1)).alias("requests")
    )
