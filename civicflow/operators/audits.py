"""Audits of the raw lake: versions, normalisation and parsing.

They read the raw table directly and explain what staging does with it:
which keys repeat, which spellings clean to what, which texts parse to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.staging import (
    RANKED_CTE,
    STAGED_CTE,
    UNICODE_TRIM_SQL,
    VERSION_ORDER,
    latest_per_key,
    valid_version,
    version_rank_struct,
)
from civicflow.operators.sequences import bucketed, with_next_and_position
from civicflow.schema import RAW_COLUMNS


def lake_partition_counts(raw: DataFrame) -> DataFrame:
    """Rows, distinct keys and NULL keys per lake month.

    Two-level aggregation: (month, key) first, so repeated keys collapse on
    the map side before the month totals are formed.
    """
    per_key = raw.groupBy("year", "month", "unique_key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("unique_key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("unique_key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def duplicate_versions_audit(raw: DataFrame) -> DataFrame:
    """Keys stored more than once: copies, months and same-time variants.

    Distinct full rows are formed by grouping on all 21 columns (grouping
    treats NULL as equal to NULL and NaN as equal to NaN), which also
    collapses exact copies before any per-key work.  Every later step is an
    aggregation to one row per key (or per key and value), so no key's rows
    are ever gathered in one place.
    """
    distinct_rows = raw.where(F.col("unique_key").isNotNull()).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_created = distinct_rows.groupBy("unique_key", "created_date").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    per_key = per_created.groupBy("unique_key").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        F.count("created_date").alias("created_values"),
        F.coalesce(F.max_by("variants", "created_date"), F.lit(0)).cast("bigint").alias("tied_latest"),
    )
    months = (
        distinct_rows.select("unique_key", "year", "month")
        .distinct()
        .groupBy("unique_key")
        .agg(F.count(F.lit(1)).alias("months"))
    )
    repeated = per_key.where(F.col("rows") > 1).join(months, "unique_key")
    return repeated.select("unique_key", "rows", "distinct_rows", "months", "created_values", "tied_latest")


def superseded_key_loss(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys dropped by staging although an older stored version was valid."""
    valid = valid_version(config=config)
    per_key = raw.where(F.col("unique_key").isNotNull()).groupBy("unique_key").agg(
        F.max(version_rank_struct()).alias("_w"),
        F.count_if(valid).alias("valid_versions"),
    )
    winner_valid = F.coalesce(
        F.col("_w.created_date").isNotNull() & C.clean_borough(F.col("_w.borough")).isin(*config.boroughs), F.lit(False)
    )
    return per_key.where(~winner_valid & (F.col("valid_versions") > 0)).select(
        "unique_key",
        F.col("_w.borough").alias("winner_borough"),
        F.col("_w.created_date").alias("winner_created"),
        "valid_versions",
    )


def borough_normalization_audit(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = raw.groupBy(F.col("borough").alias("raw_borough")).agg(F.count(F.lit(1)).alias("rows"))
    cleaned = C.clean_borough("raw_borough")
    return counts.select(
        "raw_borough",
        cleaned.alias("cleaned"),
        F.coalesce(cleaned.isin(*config.boroughs), F.lit(False)).alias("accepted"),
        "rows",
    )


def status_normalization_audit(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw status spellings among the rows staging keeps, before lower-casing."""
    kept = latest_per_key(raw).where(valid_version(config=config))
    counts = kept.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    lowered = F.lower("raw_status")
    return counts.select(
        "raw_status",
        lowered.alias("lowered"),
        lowered.isin(*config.accepted_statuses).alias("accepted"),
        C.is_resolved(lowered).alias("resolved"),
        "rows",
    )


def late_partition_rows(raw: DataFrame) -> DataFrame:
    """Stored rows whose creation month differs from their month folder."""
    cy, cm = F.year("created_date").cast("bigint"), F.month("created_date").cast("bigint")
    rows = raw.where(F.col("created_date").isNotNull() & ((cy != F.col("year")) | (cm != F.col("month"))))
    return rows.select(
        "unique_key",
        "created_date",
        "year",
        "month",
        cy.alias("created_year"),
        cm.alias("created_month"),
        (F.col("year") * 12 + F.col("month") - (cy * 12 + cm)).alias("months_late"),
    )


def district_parse_audit(raw: DataFrame) -> DataFrame:
    """How council district and precinct texts parse, one pass over the table."""
    pairs = F.array(
        F.struct(F.lit("council_district").alias("field"), F.col("council_district").alias("raw_value")),
        F.struct(F.lit("police_precinct").alias("field"), F.col("police_precinct").alias("raw_value")),
    )
    counts = raw.select(F.inline(pairs)).groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("field", "raw_value", C.first_integer("raw_value").alias("parsed"), "rows")


def request_version_history(raw: DataFrame) -> DataFrame:
    """Validity intervals of each key's distinct stored versions.

    Versions ascend by the staging order, so the version staging keeps is
    last and current.  Rows are partitioned once by (key, creation day), exact
    copies collapse there, and the neighbour lookup works per day, so a key
    with very many versions is still spread over many tasks.
    """
    present = raw.where(F.col("unique_key").isNotNull() & F.col("created_date").isNotNull())
    versions = bucketed(present, "unique_key", F.to_date("created_date"), distinct=True)
    linked = with_next_and_position(versions, "unique_key", list(VERSION_ORDER), ["created_date"])
    return linked.select(
        "unique_key",
        F.col("position").alias("version"),
        F.col("created_date").alias("valid_from"),
        F.col("next_created_date").alias("valid_to"),
        F.col("next_created_date").isNull().alias("is_current"),
        "status",
        "closed_date",
        "borough",
        "year",
        "month",
    )


# --- cross-check SQL (DuckDB dialect) -------------------------------------------


LAKE_PARTITION_COUNTS_SQL = """
SELECT year, month, count(*) AS rows, count(DISTINCT unique_key) AS distinct_keys,
  count(*) FILTER (WHERE unique_key IS NULL) AS null_keys
FROM raw_requests GROUP BY year, month"""

DUPLICATE_VERSIONS_AUDIT_SQL = """
WITH k AS (SELECT unique_key FROM raw_requests WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1),
d AS (SELECT DISTINCT r.* FROM raw_requests r JOIN k USING (unique_key)),
latest AS (SELECT unique_key, max(created_date) AS mx FROM d GROUP BY unique_key)
SELECT k.unique_key,
  (SELECT count(*) FROM raw_requests r WHERE r.unique_key = k.unique_key) AS rows,
  (SELECT count(*) FROM d WHERE d.unique_key = k.unique_key) AS distinct_rows,
  (SELECT count(DISTINCT (year, month)) FROM d WHERE d.unique_key = k.unique_key) AS months,
  (SELECT count(DISTINCT created_date) FROM d WHERE d.unique_key = k.unique_key) AS created_values,
  (SELECT count(*) FROM d JOIN latest l USING (unique_key) WHERE d.unique_key = k.unique_key AND d.created_date = l.mx)
    AS tied_latest
FROM k"""

SUPERSEDED_KEY_LOSS_SQL = "WITH " + RANKED_CTE + f""",
clean AS (
  SELECT *, upper(regexp_replace(borough, {UNICODE_TRIM_SQL}, '', 'g')) IN
    ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND') AS good_borough
  FROM ranked WHERE unique_key IS NOT NULL
)
SELECT w.unique_key, w.borough AS winner_borough, w.created_date AS winner_created,
  (SELECT count(*) FROM clean c WHERE c.unique_key = w.unique_key AND c.created_date IS NOT NULL AND c.good_borough)
    AS valid_versions
FROM clean w
WHERE w.version_rank = 1 AND NOT (w.created_date IS NOT NULL AND COALESCE(w.good_borough, false))
  AND EXISTS (SELECT 1 FROM clean c WHERE c.unique_key = w.unique_key AND c.created_date IS NOT NULL AND c.good_borough)"""

BOROUGH_NORMALIZATION_AUDIT_SQL = f"""
SELECT borough AS raw_borough, upper(regexp_replace(borough, {UNICODE_TRIM_SQL}, '', 'g')) AS cleaned,
  COALESCE(upper(regexp_replace(borough, {UNICODE_TRIM_SQL}, '', 'g'))
           IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND'), false) AS accepted,
  count(*) AS rows
FROM raw_requests GROUP BY borough"""

STATUS_NORMALIZATION_AUDIT_SQL = "WITH " + RANKED_CTE + f"""
SELECT status AS raw_status, lower(status) AS lowered,
  lower(status) IN ('open', 'closed', 'pending', 'in progress', 'assigned', 'started', 'unspecified') AS accepted,
  COALESCE(lower(status) = 'closed', false) AS resolved, count(*) AS rows
FROM ranked
WHERE version_rank = 1 AND unique_key IS NOT NULL AND created_date IS NOT NULL
  AND upper(regexp_replace(borough, {UNICODE_TRIM_SQL}, '', 'g')) IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
GROUP BY status"""

LATE_PARTITION_ROWS_SQL = """
SELECT unique_key, created_date, year, month, CAST(year(created_date) AS BIGINT) AS created_year,
  CAST(month(created_date) AS BIGINT) AS created_month,
  (year * 12 + month) - (year(created_date) * 12 + month(created_date)) AS months_late
FROM raw_requests
WHERE created_date IS NOT NULL AND (year(created_date) <> year OR month(created_date) <> month)"""

DISTRICT_PARSE_AUDIT_SQL = """
SELECT field, raw_value, TRY_CAST(regexp_extract(raw_value, '[0-9]+') AS BIGINT) AS parsed, count(*) AS rows
FROM (SELECT 'council_district' AS field, council_district AS raw_value FROM raw_requests
      UNION ALL SELECT 'police_precinct', police_precinct FROM raw_requests)
GROUP BY field, raw_value"""

REQUEST_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_requests WHERE unique_key IS NOT NULL AND created_date IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS version, lead(created_date) OVER w AS valid_to
  FROM v
  WINDOW w AS (PARTITION BY unique_key ORDER BY created_date ASC NULLS FIRST, closed_date ASC NULLS FIRST,
    due_date ASC NULLS FIRST, complaint_type ASC NULLS FIRST, descriptor ASC NULLS FIRST, descriptor_2 ASC NULLS FIRST,
    resolution_description ASC NULLS FIRST, location_type ASC NULLS FIRST, status ASC NULLS FIRST, agency ASC NULLS FIRST,
    borough ASC NULLS FIRST, incident_zip ASC NULLS FIRST, community_board ASC NULLS FIRST,
    council_district ASC NULLS FIRST, police_precinct ASC NULLS FIRST, city ASC NULLS FIRST,
    latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST)
)
SELECT unique_key, CAST(version AS INT) AS version, created_date AS valid_from, valid_to, valid_to IS NULL AS is_current,
  status, closed_date, borough, year, month
FROM o"""

RAW_SCHEMA_DRIFT_SQL = """
SELECT year, month, column_name, rows FROM (
  SELECT year, month, count(*) AS rows,
    count(unique_key) AS unique_key, count(created_date) AS created_date, count(closed_date) AS closed_date,
    count(due_date) AS due_date, count(complaint_type) AS complaint_type, count(descriptor) AS descriptor,
    count(descriptor_2) AS descriptor_2, count(resolution_description) AS resolution_description,
    count(location_type) AS location_type, count(status) AS status, count(agency) AS agency, count(borough) AS borough,
    count(incident_zip) AS incident_zip, count(community_board) AS community_board,
    count(council_district) AS council_district, count(police_precinct) AS police_precinct, count(city) AS city,
    count(latitude) AS latitude, count(longitude) AS longitude
  FROM raw_requests GROUP BY year, month
) UNPIVOT (present FOR column_name IN (unique_key, created_date, closed_date, due_date, complaint_type, descriptor,
  descriptor_2, resolution_description, location_type, status, agency, borough, incident_zip, community_board,
  council_district, police_precinct, city, latitude, longitude))
WHERE present = 0"""

REQUEST_PAGE_SLICE_SQL = "WITH " + STAGED_CTE + """
SELECT position, unique_key, created_date FROM (
  SELECT row_number() OVER (ORDER BY created_date, unique_key) AS position, unique_key, created_date FROM staged)
WHERE position BETWEEN 1001 AND 1500"""
