"""Staged and enriched request models.

Staging keeps the latest stored version of every request, then filters and
cleans it.  Enrichment appends six derived columns without dropping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.schema import RAW_COLUMNS
from civicflow.sources.tables import written

# Version order within a key: newest created_date, then newest closed_date,
# then every other column greatest first.  NULL is lowest everywhere.
VERSION_ORDER = ("created_date", "closed_date") + tuple(
    c for c in RAW_COLUMNS if c not in ("unique_key", "created_date", "closed_date")
)


def version_rank_struct() -> F.Column:
    """A struct whose natural ordering is the version order of a key.

    Spark orders structs field by field with NULL lowest, strings by code
    point and NaN above every number, which is exactly the version order
    (descending, NULL last, in the window of :func:`latest_per_key`).
    """
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_per_key(raw: DataFrame) -> DataFrame:
    """One row per ``unique_key`` (NULL keys form one group): its latest version.

    A top-1 window in the version order.  Spark plans it with a partial
    ``WindowGroupLimit`` before the shuffle, so every map task forwards only
    its best row per key: exact copies and older versions are dropped before
    the shuffle, and a key with millions of copies costs at most one row per
    map task after it.  Only filters on the key itself may move below it.
    """
    order = Window.partitionBy("unique_key").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_ORDER])
    return raw.withColumn("_version_rank", F.row_number().over(order)).where(F.col("_version_rank") == 1).select(*RAW_COLUMNS)


MOST_BROADCAST_KEYS = 1_000_000


def latest_columns(raw: DataFrame, columns: tuple) -> DataFrame:
    """``unique_key``, both dates and ``columns`` of the row that :func:`latest_per_key` picks.

    Rows without a key are left out.  The shuffle carries these columns and a hash of
    the row; texts that only settle ties stay behind.  The hash tells copies from
    versions that differ although both dates are equal.  Keys with such versions are
    very few, and only they are compared column by column.  The picked rows are stored,
    so several marts can be built from them.
    """
    dates = ("created_date", "closed_date")
    rest = [c for c in VERSION_ORDER if c not in dates]
    wanted = [c for c in RAW_COLUMNS if c in columns and c not in ("unique_key", *dates)]
    # A hash passes over NULLs, so where they are is hashed too.
    digest = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])
    rows = raw.where(F.col("unique_key").isNotNull()).select("unique_key", *dates, digest.alias("_digest"), *wanted)
    best = rows.groupBy("unique_key").agg(
        F.max(F.struct(*dates, "_digest", *wanted)).alias("_top"),
        F.max(F.struct(*dates, F.bitwise_not("_digest").alias("_digest"))).alias("_other"),
    )
    tied = F.col("_top._digest") != F.bitwise_not(F.col("_other._digest"))
    best = written(best.select("unique_key", *[F.col(f"_top.{c}").alias(c) for c in (*dates, *wanted)], tied.alias("_tied")), "latest")
    keys = best.where("_tied").select("unique_key")
    number = keys.count()
    settled = best.where(~F.col("_tied")).drop("_tied")
    if not number:
        return settled
    versions = raw.join(F.broadcast(keys) if number <= MOST_BROADCAST_KEYS else keys, "unique_key", "left_semi")
    return settled.unionByName(latest_per_key(versions).select(*settled.columns))


def valid_version(df: DataFrame | None = None, config: PipelineConfig = DEFAULT_CONFIG) -> F.Column:
    """The staging filter: key and created date present, known borough."""
    return (
        F.col("unique_key").isNotNull()
        & F.col("created_date").isNotNull()
        & C.clean_borough("borough").isin(*config.boroughs)
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """Staged projection of the columns at hand: lower status, clean borough, parse district/precinct."""
    cleaned = {
        "status": F.lower("status"),
        "borough": C.clean_borough("borough"),
        "council_district": C.first_integer("council_district"),
        "police_precinct": C.first_integer("police_precinct"),
    }
    return df.withColumns({c: e for c, e in cleaned.items() if c in df.columns}).select(*[c for c in RAW_COLUMNS if c in df.columns])


def stage_requests(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deduplicate to the latest version per key, *then* filter and clean.

    The filter runs after deduplication on purpose: a key whose newest
    version is invalid disappears even if an older version was valid.
    """
    latest = latest_per_key(raw)
    return clean_columns(latest.where(valid_version(config=config)))


def enrich(staged: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append category, duration, flags, time-of-day band and weekday."""
    days = C.resolution_days("created_date", "closed_date")
    return staged.withColumns(
        {
            "complaint_category": C.complaint_category("complaint_type", config),
            "resolution_days": days,
        }
    ).withColumns(
        {
            "is_resolved": C.is_resolved("status"),
            "resolved_within_30_days": C.within_days("resolution_days", config.within_days),
            "time_of_day": C.time_of_day("created_date"),
            "day_of_week": C.day_of_week("created_date"),
        }
    )


def enrich_requests(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged and enriched requests straight from the raw table."""
    return enrich(stage_requests(raw, config), config)


def enrich_columns(raw: DataFrame, columns: tuple, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged and enriched requests with only some of the raw columns; see :func:`latest_columns`."""
    needed = {*columns, "complaint_type", "status", "borough"}
    return enrich(clean_columns(latest_columns(raw, tuple(needed)).where(valid_version(config=config))), config)


def housing_only(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose complaint type is in the housing list (case-sensitive)."""
    return enriched.where(F.col("complaint_type").isin(*config.housing_types))


def timed_resolutions(enriched: DataFrame) -> DataFrame:
    """Resolved rows that have a valid duration."""
    return enriched.where(F.col("is_resolved") & F.col("resolution_days").isNotNull())


# --- cross-check SQL (DuckDB dialect) -------------------------------------------
# Independent statements of the staged and enriched models over a table named
# raw_requests; tests compare the DataFrame code with them.

UNICODE_TRIM_SQL = r"'^[\x{09}-\x{0D}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{85}\p{Z}]+$'"

RANKED_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key
    ORDER BY created_date DESC NULLS LAST, closed_date DESC NULLS LAST, due_date DESC NULLS LAST,
      complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, descriptor_2 DESC NULLS LAST,
      resolution_description DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST,
      agency DESC NULLS LAST, borough DESC NULLS LAST, incident_zip DESC NULLS LAST,
      community_board DESC NULLS LAST, council_district DESC NULLS LAST, police_precinct DESC NULLS LAST,
      city DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
      year DESC NULLS LAST, month DESC NULLS LAST) AS version_rank
  FROM raw_requests
)"""

STAGED_CTE = RANKED_CTE + f""",
staged AS (
  SELECT unique_key, created_date, closed_date, due_date, complaint_type, descriptor, descriptor_2,
    resolution_description, location_type, lower(status) AS status, agency,
    upper(regexp_replace(borough, {UNICODE_TRIM_SQL}, '', 'g')) AS borough,
    incident_zip, community_board,
    TRY_CAST(regexp_extract(council_district, '[0-9]+') AS BIGINT) AS council_district,
    TRY_CAST(regexp_extract(police_precinct, '[0-9]+') AS BIGINT) AS police_precinct,
    city, latitude, longitude, year, month
  FROM ranked
  WHERE version_rank = 1 AND unique_key IS NOT NULL AND created_date IS NOT NULL
    AND upper(regexp_replace(borough, {UNICODE_TRIM_SQL}, '', 'g'))
        IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
)"""

ENRICHED_CTE = """
enriched AS (
  SELECT *,
    CASE WHEN complaint_type = 'HEAT/HOT WATER' THEN 'HEAT_HOTWATER'
         WHEN complaint_type IN ('PLUMBING', 'WATER LEAK') THEN 'PLUMBING_WATERLEAK'
         WHEN complaint_type IN ('ELECTRIC', 'APPLIANCE') THEN 'ELECTRIC_APPLIANCE'
         WHEN complaint_type = 'Elevator' THEN 'ELEVATOR'
         ELSE 'OTHER' END AS complaint_category,
    CASE WHEN closed_date >= created_date
         THEN CAST(date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE)) AS BIGINT) END
      AS resolution_days,
    COALESCE(status = 'closed', false) AS is_resolved,
    COALESCE(closed_date >= created_date
             AND date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE)) <= 30, false)
      AS resolved_within_30_days,
    CASE WHEN hour(created_date) BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour(created_date) BETWEEN 12 AND 17 THEN 'afternoon'
         WHEN hour(created_date) BETWEEN 18 AND 21 THEN 'evening'
         ELSE 'night' END AS time_of_day,
    dayname(created_date) AS day_of_week
  FROM staged
)"""

# The housing complaint types as an SQL list.
HOUSING_TYPES_SQL = (
    "('HEAT/HOT WATER', 'PLUMBING', 'WATER LEAK', 'FLOORING/STAIRS', 'ELECTRIC', 'APPLIANCE', "
    "'PAINT/PLASTER', 'DOOR/WINDOW', 'UNSANITARY CONDITION', 'GENERAL', 'Elevator')"
)

WITH_ENRICHED = "WITH " + STAGED_CTE + "," + ENRICHED_CTE

STAGED_REQUESTS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"
ENRICHED_REQUESTS_SQL = WITH_ENRICHED + "\nSELECT * FROM enriched"


def page_of(staged: DataFrame, offset: int, limit: int) -> DataFrame:
    """One page of staged requests in (created_date, unique_key) order.

    Planned as a distributed top-(offset + limit) followed by the offset, so
    no task sorts the whole table; ``position`` is numbered over the page.
    Deep pages are better fetched by key (created_date, unique_key) > last.
    """
    order = [F.col("created_date").asc(), F.col("unique_key").asc()]
    page = staged.select("unique_key", "created_date").orderBy(*order).limit(offset + limit).offset(offset)
    position = F.row_number().over(Window.orderBy(*order)) + offset
    return page.select(position.cast("bigint").alias("position"), "unique_key", "created_date")
