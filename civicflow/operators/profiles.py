"""Request-level profiles over enriched requests.

Every report is one grouped aggregation with map-side partial aggregation;
where a share of a parent total is needed, the window runs over the already
aggregated rows, never over requests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.staging import HOUSING_TYPES_SQL, STAGED_CTE, WITH_ENRICHED, housing_only, timed_resolutions


def _timed_days() -> F.Column:
    return F.when(F.col("is_resolved") & F.col("resolution_days").isNotNull(), F.col("resolution_days"))


def _mean_timed_days() -> F.Column:
    return C.exact_mean(_timed_days())


def _resolved() -> F.Column:
    return F.count_if(F.col("is_resolved"))


def agency_performance(enriched: DataFrame) -> DataFrame:
    """Yearly volume and resolution metrics per agency (NULL agency is a group)."""
    return enriched.groupBy("agency", "year").agg(
        F.count(F.lit(1)).alias("total"),
        _resolved().alias("resolved"),
        F.count_if(F.col("resolved_within_30_days")).alias("within_30"),
        _mean_timed_days().alias("avg_resolution_days"),
        (_resolved() / F.count(F.lit(1)) * 100).alias("pct_resolved"),
    )


# Resolution-day buckets: (label, lowest day, highest day or None).
DAY_BUCKETS = (("0", 0, 0), ("1", 1, 1), ("2-3", 2, 3), ("4-7", 4, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31-90", 31, 90), ("91+", 91, None))


def day_bucket(days) -> F.Column:
    d = C.col(days)
    expr = None
    for label, lo, hi in DAY_BUCKETS:
        cond = d >= lo if hi is None else d.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def resolution_days_histogram(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distribution of resolution days per housing category in fixed buckets."""
    rows = timed_resolutions(housing_only(enriched, config))
    counts = rows.groupBy("complaint_category", day_bucket("resolution_days").alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("complaint_category")))


def time_of_day_profile(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy("complaint_category", "time_of_day").agg(
        F.count(F.lit(1)).alias("requests"), _resolved().alias("resolved")
    )
    return counts.withColumn(
        "share_of_category", F.col("requests") / F.sum("requests").over(Window.partitionBy("complaint_category"))
    )


def day_of_week_profile(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("borough", "day_of_week").agg(
        F.min(C.weekday_index("created_date")).alias("weekday_index"),
        F.count(F.lit(1)).alias("requests"),
        _mean_timed_days().alias("avg_resolution_days"),
    ).select("borough", "day_of_week", "weekday_index", "requests", "avg_resolution_days")


def borough_disparity(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Borough mean resolution days against the city mean per category and year."""
    rows = timed_resolutions(housing_only(enriched, config))
    groups = rows.groupBy("complaint_category", "year", "borough").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("resolution_days").alias("_sum")
    )
    city = Window.partitionBy("complaint_category", "year")
    city_avg = F.sum("_sum").over(city) / F.sum("requests").over(city)
    return groups.select(
        "complaint_category",
        "year",
        "borough",
        "requests",
        (F.col("_sum") / F.col("requests")).alias("borough_avg"),
        city_avg.alias("city_avg"),
    ).withColumn("gap_days", F.col("borough_avg") - F.col("city_avg"))


def _month_number(ts) -> F.Column:
    """Month index (year*12 + month - 1) of a timestamp."""
    t = C.col(ts)
    return F.year(t) * 12 + F.month(t) - 1


def open_backlog_by_month(staged: DataFrame, config: PipelineConfig = DEFAULT_CONFIG, as_of: _dt.date | None = None) -> DataFrame:
    """Requests open at each month end, per borough, from created and closed dates.

    A request is open at the end of month L when it was created in or before
    L and closed after L ends (or never, or with a close before its creation).
    Each request is therefore open over a contiguous range of month labels.
    Requests are first reduced to (borough, first label, last label) with a
    count and the oldest creation time, a table bounded by boroughs x months^2
    whatever the data size; only that table is expanded over its months.
    """
    as_of = as_of or config.as_of
    first = config.history_start.year * 12 + config.history_start.month - 1
    last = as_of.year * 12 + as_of.month - 2
    created_m = _month_number("created_date")
    closed_m = _month_number("closed_date")
    still_open = F.col("closed_date").isNull() | (F.col("closed_date") < F.col("created_date"))
    start = F.greatest(created_m, F.lit(first))
    end = F.least(F.when(still_open, F.lit(last)).otherwise(closed_m - 1), F.lit(last))
    intervals = (
        staged.select("borough", "created_date", start.alias("s"), end.alias("e"))
        .where(F.col("s") <= F.col("e"))
        .groupBy("borough", "s", "e")
        .agg(F.count(F.lit(1)).alias("n"), F.min("created_date").alias("oldest"))
    )
    per_month = (
        intervals.select("borough", F.explode(F.sequence("s", "e")).alias("m"), "n", "oldest")
        .groupBy("borough", "m")
        .agg(F.sum("n").cast("bigint").alias("open_requests"), F.min("oldest").alias("oldest_open_created"))
    )
    opened = (
        staged.select("borough", created_m.alias("m"))
        .where(F.col("m").between(first, last))
        .groupBy("borough", "m")
        .agg(F.count(F.lit(1)).alias("opened_in_month"))
    )
    joined = per_month.join(opened, ["borough", "m"], "left")
    return joined.select(
        "borough",
        F.floor(F.col("m") / 12).cast("bigint").alias("year"),
        (F.col("m") % 12 + 1).cast("bigint").alias("month"),
        "open_requests",
        F.coalesce("opened_in_month", F.lit(0)).cast("bigint").alias("opened_in_month"),
        "oldest_open_created",
    )


def overdue_requests(staged: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """How often requests with a target date miss it, per agency and year."""
    cutoff = C.lit_timestamp(as_of)
    overdue = (F.col("closed_date").isNull() & (F.col("due_date") < cutoff)) | (F.col("closed_date") > F.col("due_date"))
    grouped = staged.where(F.col("due_date").isNotNull()).groupBy("agency", "year").agg(
        F.count(F.lit(1)).alias("with_due"), F.count_if(overdue).alias("overdue")
    )
    return grouped.withColumn("pct_overdue", F.col("overdue") / F.col("with_due") * 100)


def closed_date_anomalies(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("borough", "complaint_category").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("closed_date") < F.col("created_date")).alias("closed_before_created"),
        F.count_if(F.col("is_resolved") & F.col("closed_date").isNull()).alias("resolved_without_date"),
        F.count_if(~F.col("is_resolved") & F.col("closed_date").isNotNull()).alias("open_with_date"),
    )


def complaint_type_catalog(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every complaint type exactly as stored, with housing membership and category."""
    ym = F.col("year") * 100 + F.col("month")
    grouped = enriched.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("requests"),
        _resolved().alias("resolved"),
        F.min(ym).alias("first_month"),
        F.max(ym).alias("last_month"),
    )
    return grouped.select(
        "complaint_type",
        "requests",
        F.coalesce(F.col("complaint_type").isin(*config.housing_types), F.lit(False)).alias("is_housing"),
        C.complaint_category("complaint_type", config).alias("complaint_category"),
        "resolved",
        "first_month",
        "last_month",
    )


def _volume_by(enriched: DataFrame, keys: list, with_within: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total"), _resolved().alias("resolved")]
    if with_within:
        aggs.append(F.count_if(F.col("resolved_within_30_days")).alias("within_30"))
    aggs.append(_mean_timed_days().alias("avg_resolution_days"))
    return enriched.groupBy(*keys).agg(*aggs)


def location_type_summary(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return _volume_by(housing_only(enriched, config), ["location_type"])


def descriptor_breakdown(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return _volume_by(housing_only(enriched, config), ["complaint_type", "descriptor", "year"], with_within=True)


def precinct_summary(enriched: DataFrame) -> DataFrame:
    return _volume_by(enriched, ["police_precinct", "year"], with_within=True)


def community_board_summary(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Housing volume per community board as stored; borough is the most frequent one."""
    is_heat = F.col("complaint_type") == config.heat_type
    grouped = housing_only(enriched, config).groupBy("community_board").agg(
        F.mode("borough", True).alias("borough"),
        F.count(F.lit(1)).alias("total"),
        _resolved().alias("resolved"),
        _mean_timed_days().alias("avg_resolution_days"),
        F.count_if(is_heat).alias("_heat"),
    )
    return grouped.select(
        "community_board", "borough", "total", "resolved", "avg_resolution_days", (F.col("_heat") / F.col("total")).alias("heat_share")
    )


def council_district_summary(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    is_heat = F.col("complaint_type") == config.heat_type
    return housing_only(enriched, config).groupBy("council_district", "year").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_heat).alias("heat"),
        _resolved().alias("resolved"),
        (_resolved() / F.count(F.lit(1)) * 100).alias("pct_resolved"),
    )


def exact_resolution_by_borough(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Request-weighted mean resolution days per borough and housing category."""
    return housing_only(enriched, config).groupBy("borough", "complaint_category").agg(
        F.count(F.lit(1)).alias("total"),
        _resolved().alias("resolved"),
        F.count(_timed_days()).alias("timed"),
        _mean_timed_days().alias("avg_resolution_days"),
    )


# Age buckets of open requests: (label, lowest age, highest age or None).
AGE_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("366+", 366, None))


def open_request_aging(enriched: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Age profile of requests open at ``as_of`` per agency."""
    cutoff = C.lit_timestamp(as_of)
    age = F.datediff(F.to_date(cutoff), F.to_date("created_date"))
    bucket = None
    for label, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    open_rows = enriched.where((F.col("created_date") < cutoff) & ~F.col("is_resolved"))
    return open_rows.groupBy("agency", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("created_date").alias("oldest_created")
    )


def complaints_per_capita_by_zip(enriched: DataFrame, zip_areas: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Housing complaints per thousand residents and per km2 for every known ZIP.

    Requests first meet the (checked, broadcast) ZIP table in a map-side
    semi-join, so unknown or dirty ZIP texts are dropped before any shuffle;
    the aggregate then has one row per known ZIP, and joining it back to the
    ZIP table (which keeps ZIPs without complaints) is a join of two small
    tables.
    """
    is_heat = F.col("complaint_type") == config.heat_type
    known = zip_areas.select("incident_zip")
    per_zip = (
        housing_only(enriched, config)
        .join(known, "incident_zip", "left_semi")
        .groupBy("incident_zip")
        .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(is_heat).alias("heat_complaints"))
    )
    joined = zip_areas.join(per_zip, "incident_zip", "left")
    complaints = F.coalesce("complaints", F.lit(0)).cast("bigint")
    return joined.select(
        "incident_zip",
        "borough",
        "population",
        complaints.alias("complaints"),
        F.coalesce("heat_complaints", F.lit(0)).cast("bigint").alias("heat_complaints"),
        F.when(F.col("population") > 0, complaints * 1000 / F.col("population")).alias("per_1000"),
        (complaints / F.col("land_area_km2")).alias("per_km2"),
    )


def top_zips_per_borough(enriched: DataFrame, k: int = 5, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top ``k`` ZIP codes by housing complaints in each borough."""
    per_zip = (
        housing_only(enriched, config)
        .where(F.col("incident_zip").isNotNull())
        .groupBy("borough", "incident_zip")
        .agg(F.count(F.lit(1)).alias("complaints"), _resolved().alias("resolved"))
    )
    order = Window.partitionBy("borough").orderBy(F.desc("complaints"), F.asc("incident_zip"))
    ranked = per_zip.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("borough", "rank", "incident_zip", "complaints", "resolved")


def resolution_percentiles_approx(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 of resolution days per borough and category."""
    rows = timed_resolutions(housing_only(enriched, config))
    grouped = rows.groupBy("borough", "complaint_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("resolution_days", [0.5, 0.9], accuracy).alias("_p"),
    )
    return grouped.select(
        "borough", "complaint_category", "n", F.col("_p")[0].cast("bigint").alias("p50"), F.col("_p")[1].cast("bigint").alias("p90")
    )


def exact_median_resolution(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact lower median (rank ceil(n/2)) per response-mart group.

    ``percentile_disc`` keeps a value -> count map per group, which merges
    map-side and stays bounded by the number of distinct durations.
    """
    days = _timed_days()
    grouped = housing_only(enriched, config).groupBy("borough", "complaint_category", "year", "month").agg(
        F.count(days).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN is_resolved THEN resolution_days END)").alias(
            "_median"
        ),
    )
    return grouped.select(
        "borough", "complaint_category", "year", "month", "n", F.col("_median").cast("double").alias("median_days")
    )


def invalid_coordinates_audit(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Housing requests the map drops, by borough and first failing reason."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(F.isnan(lat) | F.isnan(lon), "nan")
        .when((lat == 0) & (lon == 0), "zero")
        .when(
            ~lat.between(config.min_latitude, config.max_latitude) | ~lon.between(config.min_longitude, config.max_longitude),
            "out_of_box",
        )
    )
    dropped = housing_only(enriched, config).where(~C.in_bounding_box("latitude", "longitude", config))
    return dropped.groupBy("borough", reason.alias("reason")).agg(F.count(F.lit(1)).alias("requests"))


# --- cross-check SQL (DuckDB dialect) -------------------------------------------


_TIMED = "is_resolved AND resolution_days IS NOT NULL"
_MEAN_TIMED = f"sum(resolution_days) FILTER (WHERE {_TIMED}) / count(resolution_days) FILTER (WHERE {_TIMED})"

AGENCY_PERFORMANCE_SQL = WITH_ENRICHED + f"""
SELECT agency, year, count(*) AS total, count(*) FILTER (WHERE is_resolved) AS resolved,
  count(*) FILTER (WHERE resolved_within_30_days) AS within_30, {_MEAN_TIMED} AS avg_resolution_days,
  count(*) FILTER (WHERE is_resolved) / count(*) * 100 AS pct_resolved
FROM enriched GROUP BY agency, year"""

RESOLUTION_DAYS_HISTOGRAM_SQL = WITH_ENRICHED + f"""
SELECT complaint_category, bucket, count(*) AS requests,
  count(*) / sum(count(*)) OVER (PARTITION BY complaint_category) AS share
FROM (SELECT complaint_category,
        CASE WHEN resolution_days = 0 THEN '0' WHEN resolution_days = 1 THEN '1'
             WHEN resolution_days <= 3 THEN '2-3' WHEN resolution_days <= 7 THEN '4-7'
             WHEN resolution_days <= 14 THEN '8-14' WHEN resolution_days <= 30 THEN '15-30'
             WHEN resolution_days <= 90 THEN '31-90' ELSE '91+' END AS bucket
      FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} AND {_TIMED})
GROUP BY complaint_category, bucket"""

TIME_OF_DAY_PROFILE_SQL = WITH_ENRICHED + """
SELECT complaint_category, time_of_day, count(*) AS requests, count(*) FILTER (WHERE is_resolved) AS resolved,
  count(*) / sum(count(*)) OVER (PARTITION BY complaint_category) AS share_of_category
FROM enriched GROUP BY complaint_category, time_of_day"""

DAY_OF_WEEK_PROFILE_SQL = WITH_ENRICHED + f"""
SELECT borough, day_of_week, CAST(min(isodow(created_date)) AS INT) AS weekday_index, count(*) AS requests,
  {_MEAN_TIMED} AS avg_resolution_days
FROM enriched GROUP BY borough, day_of_week"""

BOROUGH_DISPARITY_SQL = WITH_ENRICHED + f"""
, g AS (
  SELECT complaint_category, year, borough, count(*) AS requests, sum(resolution_days) AS s
  FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} AND {_TIMED}
  GROUP BY complaint_category, year, borough
)
SELECT complaint_category, year, borough, requests, s / requests AS borough_avg,
  sum(s) OVER (PARTITION BY complaint_category, year) / sum(requests) OVER (PARTITION BY complaint_category, year) AS city_avg,
  s / requests - sum(s) OVER (PARTITION BY complaint_category, year) / sum(requests) OVER (PARTITION BY complaint_category, year)
    AS gap_days
FROM g"""

OPEN_BACKLOG_BY_MONTH_SQL = "WITH " + STAGED_CTE + """,
month_ends AS (
  SELECT CAST(d AS TIMESTAMP) AS e FROM range(TIMESTAMP '2020-02-01', TIMESTAMP '2026-03-02', INTERVAL 1 MONTH) t(d)
),
open_at AS (
  SELECT s.borough, m.e, s.created_date
  FROM staged s JOIN month_ends m
    ON s.created_date < m.e AND (s.closed_date IS NULL OR s.closed_date >= m.e OR s.closed_date < s.created_date)
),
backlog AS (
  SELECT borough, e, count(*) AS open_requests, min(created_date) AS oldest_open_created FROM open_at GROUP BY borough, e
),
opened AS (
  SELECT borough, date_trunc('month', created_date) AS m, count(*) AS n FROM staged GROUP BY borough, m
)
SELECT b.borough, CAST(year(b.e - INTERVAL 1 MONTH) AS BIGINT) AS year, CAST(month(b.e - INTERVAL 1 MONTH) AS BIGINT) AS month,
  b.open_requests, CAST(COALESCE(o.n, 0) AS BIGINT) AS opened_in_month, b.oldest_open_created
FROM backlog b LEFT JOIN opened o ON o.borough = b.borough AND o.m = b.e - INTERVAL 1 MONTH"""

OVERDUE_REQUESTS_SQL = "WITH " + STAGED_CTE + """
SELECT agency, year, count(*) AS with_due,
  count(*) FILTER (WHERE (closed_date IS NULL AND due_date < TIMESTAMP '2026-03-02 00:00:00') OR closed_date > due_date)
    AS overdue,
  count(*) FILTER (WHERE (closed_date IS NULL AND due_date < TIMESTAMP '2026-03-02 00:00:00') OR closed_date > due_date)
    / count(*) * 100 AS pct_overdue
FROM staged WHERE due_date IS NOT NULL GROUP BY agency, year"""

CLOSED_DATE_ANOMALIES_SQL = WITH_ENRICHED + """
SELECT borough, complaint_category, count(*) AS total,
  count(*) FILTER (WHERE closed_date < created_date) AS closed_before_created,
  count(*) FILTER (WHERE is_resolved AND closed_date IS NULL) AS resolved_without_date,
  count(*) FILTER (WHERE NOT is_resolved AND closed_date IS NOT NULL) AS open_with_date
FROM enriched GROUP BY borough, complaint_category"""

COMPLAINT_TYPE_CATALOG_SQL = WITH_ENRICHED + f"""
SELECT complaint_type, count(*) AS requests, COALESCE(complaint_type IN {HOUSING_TYPES_SQL}, false) AS is_housing,
  min(complaint_category) AS complaint_category, count(*) FILTER (WHERE is_resolved) AS resolved,
  min(year * 100 + month) AS first_month, max(year * 100 + month) AS last_month
FROM enriched GROUP BY complaint_type"""

LOCATION_TYPE_SUMMARY_SQL = WITH_ENRICHED + f"""
SELECT location_type, count(*) AS total, count(*) FILTER (WHERE is_resolved) AS resolved, {_MEAN_TIMED} AS avg_resolution_days
FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} GROUP BY location_type"""

DESCRIPTOR_BREAKDOWN_SQL = WITH_ENRICHED + f"""
SELECT complaint_type, descriptor, year, count(*) AS total, count(*) FILTER (WHERE is_resolved) AS resolved,
  count(*) FILTER (WHERE resolved_within_30_days) AS within_30, {_MEAN_TIMED} AS avg_resolution_days
FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} GROUP BY complaint_type, descriptor, year"""

PRECINCT_SUMMARY_SQL = WITH_ENRICHED + f"""
SELECT police_precinct, year, count(*) AS total, count(*) FILTER (WHERE is_resolved) AS resolved,
  count(*) FILTER (WHERE resolved_within_30_days) AS within_30, {_MEAN_TIMED} AS avg_resolution_days
FROM enriched GROUP BY police_precinct, year"""

COMMUNITY_BOARD_SUMMARY_SQL = WITH_ENRICHED + f"""
, housing AS (SELECT * FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL}),
modes AS (
  SELECT community_board, borough FROM (
    SELECT community_board, borough,
      row_number() OVER (PARTITION BY community_board ORDER BY count(*) DESC, borough) AS r
    FROM housing GROUP BY community_board, borough)
  WHERE r = 1
)
SELECT h.community_board, m.borough, count(*) AS total, count(*) FILTER (WHERE is_resolved) AS resolved,
  {_MEAN_TIMED} AS avg_resolution_days,
  count(*) FILTER (WHERE complaint_type = 'HEAT/HOT WATER') / count(*) AS heat_share
FROM housing h LEFT JOIN modes m ON m.community_board IS NOT DISTINCT FROM h.community_board
GROUP BY h.community_board, m.borough"""

COUNCIL_DISTRICT_SUMMARY_SQL = WITH_ENRICHED + f"""
SELECT council_district, year, count(*) AS total, count(*) FILTER (WHERE complaint_type = 'HEAT/HOT WATER') AS heat,
  count(*) FILTER (WHERE is_resolved) AS resolved, count(*) FILTER (WHERE is_resolved) / count(*) * 100 AS pct_resolved
FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} GROUP BY council_district, year"""

EXACT_RESOLUTION_BY_BOROUGH_SQL = WITH_ENRICHED + f"""
SELECT borough, complaint_category, count(*) AS total, count(*) FILTER (WHERE is_resolved) AS resolved,
  count(*) FILTER (WHERE {_TIMED}) AS timed, {_MEAN_TIMED} AS avg_resolution_days
FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} GROUP BY borough, complaint_category"""

OPEN_REQUEST_AGING_SQL = WITH_ENRICHED + """
SELECT agency, bucket, count(*) AS requests, min(created_date) AS oldest_created
FROM (SELECT agency, created_date,
        CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
             WHEN age <= 365 THEN '91-365' ELSE '366+' END AS bucket
      FROM (SELECT *, date_diff('day', CAST(created_date AS DATE), DATE '2026-03-01') AS age FROM enriched)
      WHERE created_date < TIMESTAMP '2026-03-01 00:00:00' AND NOT is_resolved)
GROUP BY agency, bucket"""

COMPLAINTS_PER_CAPITA_BY_ZIP_SQL = WITH_ENRICHED + f"""
, per_zip AS (
  SELECT incident_zip, count(*) AS complaints, count(*) FILTER (WHERE complaint_type = 'HEAT/HOT WATER') AS heat
  FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} GROUP BY incident_zip
)
SELECT z.incident_zip, z.borough, z.population, CAST(COALESCE(p.complaints, 0) AS BIGINT) AS complaints,
  CAST(COALESCE(p.heat, 0) AS BIGINT) AS heat_complaints,
  CASE WHEN z.population > 0 THEN COALESCE(p.complaints, 0) * 1000 / z.population END AS per_1000,
  COALESCE(p.complaints, 0) / z.land_area_km2 AS per_km2
FROM zip_areas z LEFT JOIN per_zip p ON p.incident_zip = z.incident_zip"""

TOP_ZIPS_PER_BOROUGH_SQL = WITH_ENRICHED + f"""
SELECT borough, rank, incident_zip, complaints, resolved FROM (
  SELECT borough, incident_zip, count(*) AS complaints, count(*) FILTER (WHERE is_resolved) AS resolved,
    CAST(row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, incident_zip) AS INT) AS rank
  FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} AND incident_zip IS NOT NULL
  GROUP BY borough, incident_zip)
WHERE rank <= 5"""

EXACT_MEDIAN_RESOLUTION_SQL = WITH_ENRICHED + f"""
SELECT borough, complaint_category, year, month, count(resolution_days) FILTER (WHERE is_resolved) AS n,
  CAST(quantile_disc(resolution_days, 0.5) FILTER (WHERE {_TIMED}) AS DOUBLE) AS median_days
FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL}
GROUP BY borough, complaint_category, year, month"""

INVALID_COORDINATES_AUDIT_SQL = WITH_ENRICHED + f"""
SELECT borough, reason, count(*) AS requests FROM (
  SELECT borough,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
         WHEN isnan(latitude) OR isnan(longitude) THEN 'nan'
         WHEN latitude = 0 AND longitude = 0 THEN 'zero'
         WHEN NOT (latitude BETWEEN 40.4 AND 40.95) OR NOT (longitude BETWEEN -74.3 AND -73.65) THEN 'out_of_box' END AS reason
  FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL})
WHERE reason IS NOT NULL GROUP BY borough, reason"""

SEASONALITY_INDEX_SQL = WITH_ENRICHED + f"""
SELECT complaint_category, heat_season_avg, other_avg,
  CASE WHEN other_avg <> 0 THEN heat_season_avg / other_avg END AS ratio
FROM (SELECT complaint_category,
        count(*) FILTER (WHERE month IN (10, 11, 12, 1, 2, 3, 4, 5)) / CAST(50 AS DOUBLE) AS heat_season_avg,
        count(*) FILTER (WHERE month NOT IN (10, 11, 12, 1, 2, 3, 4, 5)) / CAST(24 AS DOUBLE) AS other_avg
      FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} AND year * 12 + month BETWEEN 2020 * 12 + 1 AND 2026 * 12 + 2
      GROUP BY complaint_category)"""
