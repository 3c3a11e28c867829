"""The status change feed: replays, transitions, lateness and the upsert.

Replays are exact copies that share an ``update_id``; they are removed with a
keyed de-duplication (or made harmless by ``max`` aggregates) before anything
is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import columns as C
from civicflow.operators.sequences import bucketed, with_previous
from civicflow.operators.marts import RESPONSE_TIME_MART_BODY_SQL
from civicflow.operators.staging import ENRICHED_CTE, STAGED_CTE
from civicflow.schema import RAW_COLUMNS


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (replays are exact copies)."""
    return updates.dropDuplicates(["update_id"])


def latest_update_struct() -> F.Column:
    """Struct ordered by (observed_at, update_id): its max is the latest update."""
    return F.struct("observed_at", "update_id", "status", "closed_date", "resolution_description")


def status_update_orphans(updates: DataFrame, raw: DataFrame) -> DataFrame:
    """Change-feed keys with no stored request.

    Both sides are reduced to one row per key before the anti join, so a key
    with very many rows costs one row on each side.
    """
    per_key = updates.groupBy("unique_key").agg(
        F.count_distinct("update_id").alias("updates"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    stored = raw.where(F.col("unique_key").isNotNull()).select("unique_key").distinct()
    return per_key.join(stored, "unique_key", "left_anti")


def status_transition_counts(updates: DataFrame) -> DataFrame:
    """Counts of consecutive (from, to) status pairs per key in event order."""
    # Replays are exact copies, so whole-row de-duplication inside the
    # (key, day) partitioning removes them without a shuffle on update_id.
    b = bucketed(updates, "unique_key", F.to_date("observed_at"), distinct=True)
    cleaned = b.select(
        "unique_key", "observed_at", "update_id", "_bucket", F.coalesce(C.clean_status("status"), F.lit("none")).alias("_status")
    )
    paired = with_previous(cleaned, "unique_key", ["observed_at", "update_id"], ["_status"])
    pairs = paired.where(F.col("prev__status").isNotNull())
    return pairs.groupBy(F.col("prev__status").alias("from_status"), F.col("_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("unique_key").alias("keys")
    )


# Arrival-lag buckets: (label, lower bound in seconds, upper bound or None).
LAG_BUCKETS = (("lt_1m", None, 60), ("1m_1h", 60, 3600), ("1h_1d", 3600, 86400), ("1d_7d", 86400, 604800), ("gt_7d", 604800, None))


def update_arrival_lag(updates: DataFrame) -> DataFrame:
    """How late updates arrive after they happen, in fixed buckets."""
    seconds = C.seconds_between("observed_at", "received_at")
    bucket = None
    for label, lo, hi in LAG_BUCKETS:
        cond = seconds < hi if lo is None else (seconds >= lo if hi is None else (seconds >= lo) & (seconds < hi))
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    rows = distinct_updates(updates).select(bucket.alias("bucket"), seconds.alias("_lag"))
    counts = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("updates"), F.floor(F.max("_lag")).cast("bigint").alias("max_lag_seconds")
    )
    total = F.sum("updates").over(Window.partitionBy())
    return counts.select("bucket", "updates", (F.col("updates") / total).alias("share"), "max_lag_seconds")


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update per key: largest observed_at, ties to the largest id."""
    return updates.groupBy("unique_key").agg(F.max(latest_update_struct()).alias("_u"))


def merge_status_updates(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the feed into staged requests: latest status, close date and text.

    The latest update of a key applies only when it was observed at or after
    the request's creation.  Updates of unknown keys are dropped by the left
    join.  Re-applying the same feed yields the same rows.
    """
    latest = latest_updates(updates)
    joined = staged.join(latest, "unique_key", "left")
    applies = F.col("_u").isNotNull() & (F.col("_u.observed_at") >= F.col("created_date"))
    merged = joined.withColumns(
        {
            "status": F.when(applies, F.lower(F.col("_u.status"))).otherwise(F.col("status")),
            "closed_date": F.when(applies, F.col("_u.closed_date")).otherwise(F.col("closed_date")),
            "resolution_description": F.when(applies, F.col("_u.resolution_description")).otherwise(
                F.col("resolution_description")
            ),
        }
    )
    return merged.select(*RAW_COLUMNS)


def unknown_update_keys(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Feed keys that match no staged request (reported, not merged)."""
    keys = updates.select("unique_key").distinct()
    return keys.join(staged.select("unique_key"), "unique_key", "left_anti")


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

_CLEAN_STATUS_SQL = r"lower(regexp_replace(status, '^[\x{09}-\x{0D}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{85}\p{Z}]+$', '', 'g'))"

STATUS_UPDATE_ORPHANS_SQL = """
SELECT unique_key, count(DISTINCT update_id) AS updates, min(observed_at) AS first_observed,
  max(observed_at) AS last_observed
FROM status_updates u
WHERE NOT EXISTS (SELECT 1 FROM raw_requests r WHERE r.unique_key = u.unique_key)
GROUP BY unique_key"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM status_updates),
s AS (
  SELECT unique_key, COALESCE({_CLEAN_STATUS_SQL}, 'none') AS st,
    lag(COALESCE({_CLEAN_STATUS_SQL}, 'none')) OVER (PARTITION BY unique_key ORDER BY observed_at, update_id) AS prev
  FROM u
)
SELECT prev AS from_status, st AS to_status, count(*) AS transitions, count(DISTINCT unique_key) AS keys
FROM s WHERE prev IS NOT NULL GROUP BY prev, st"""

UPDATE_ARRIVAL_LAG_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates),
l AS (SELECT (epoch_us(received_at) - epoch_us(observed_at)) / 1000000.0 AS lag FROM u),
b AS (
  SELECT CASE WHEN lag < 60 THEN 'lt_1m' WHEN lag < 3600 THEN '1m_1h' WHEN lag < 86400 THEN '1h_1d'
              WHEN lag < 604800 THEN '1d_7d' ELSE 'gt_7d' END AS bucket, lag FROM l
)
SELECT bucket, count(*) AS updates, count(*) / sum(count(*)) OVER () AS share,
  CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds
FROM b GROUP BY bucket"""

MERGE_STATUS_UPDATES_SQL = "WITH " + STAGED_CTE + """,
u AS (SELECT DISTINCT * FROM status_updates),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY observed_at DESC, update_id DESC) AS r FROM u)
  WHERE r = 1
)
SELECT s.unique_key, s.created_date,
  CASE WHEN l.observed_at >= s.created_date THEN l.closed_date ELSE s.closed_date END AS closed_date,
  s.due_date, s.complaint_type, s.descriptor, s.descriptor_2,
  CASE WHEN l.observed_at >= s.created_date THEN l.resolution_description ELSE s.resolution_description END
    AS resolution_description,
  s.location_type,
  CASE WHEN l.observed_at >= s.created_date THEN lower(l.status) ELSE s.status END AS status,
  s.agency, s.borough, s.incident_zip, s.community_board, s.council_district, s.police_precinct, s.city,
  s.latitude, s.longitude, s.year, s.month
FROM staged s LEFT JOIN latest l ON l.unique_key = s.unique_key"""

RESPONSE_TIME_MART_CURRENT_SQL = (
    f"WITH merged AS (\n{MERGE_STATUS_UPDATES_SQL}\n),\nstaged AS (SELECT * FROM merged),"
    + ENRICHED_CTE
    + RESPONSE_TIME_MART_BODY_SQL
)
