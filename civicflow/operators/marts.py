"""The three reporting marts built from enriched requests.

Each mart is one ``groupBy().agg()`` (or one filter) so Spark computes every
metric in a single pass with map-side partial aggregation; a hot group never
gathers its rows in one task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.staging import HOUSING_TYPES_SQL, WITH_ENRICHED, housing_only

# Relative accuracy of the approximate median: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000

HEAT_MART_COLUMNS = (
    "borough", "year", "month", "season", "total_complaints", "resolved_complaints",
    "open_complaints", "pct_resolved", "avg_resolution_days", "resolved_within_30_days",
    "pct_resolved_within_30_days",
)
RESPONSE_MART_COLUMNS = (
    "borough", "complaint_category", "year", "month", "total_complaints", "resolved_complaints",
    "open_complaints", "pct_resolved", "avg_resolution_days", "median_resolution_days",
    "resolved_within_30_days", "pct_resolved_within_30_days",
)
GEO_MART_COLUMNS = (
    "unique_key", "complaint_type", "descriptor", "borough", "incident_zip", "community_board",
    "council_district", "police_precinct", "latitude", "longitude", "created_date", "year",
    "month", "is_resolved", "resolution_days",
)
# Raw columns that the monthly marts and the geo mart are built from, besides those of every staged request.
MONTHLY_SOURCE = ("year", "month")
GEO_SOURCE = (
    "year", "month", "descriptor", "incident_zip", "community_board", "council_district", "police_precinct",
    "latitude", "longitude",
)


def _timed_days() -> F.Column:
    return F.when(F.col("is_resolved") & F.col("resolution_days").isNotNull(), F.col("resolution_days"))


def resolution_aggregates(with_median: bool = False) -> list:
    """Partial-aggregable metrics shared by the heat and response-time marts."""
    days = _timed_days()
    aggs = [
        F.count("unique_key").alias("total_complaints"),
        F.count_if(F.col("is_resolved")).alias("resolved_complaints"),
        F.count_if(~F.col("is_resolved")).alias("open_complaints"),
        F.sum(days).alias("_days_sum"),
        F.count(days).alias("_days_n"),
        F.count_if(F.col("resolved_within_30_days")).alias("resolved_within_30_days"),
    ]
    if with_median:
        aggs.append(F.percentile_approx(days, 0.5, MEDIAN_ACCURACY).cast("double").alias("median_resolution_days"))
    return aggs


def resolution_metrics() -> dict:
    """Rounded rates and means computed from the aggregates above."""
    return {
        "pct_resolved": C.rounded_ratio("resolved_complaints", "total_complaints", 100, 2),
        "avg_resolution_days": C.rounded_ratio("_days_sum", "_days_n", 1, 1),
        "pct_resolved_within_30_days": C.rounded_ratio("resolved_within_30_days", "resolved_complaints", 100, 2),
    }


def heat_mart(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly heat and hot water metrics per borough with the season flag."""
    heat = enriched.where(F.col("complaint_type") == config.heat_type)
    grouped = heat.groupBy("borough", "year", "month").agg(*resolution_aggregates())
    return grouped.withColumns(resolution_metrics()).withColumn("season", C.season("month", config)).select(
        *HEAT_MART_COLUMNS
    )


def response_time_mart(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly housing metrics per borough and category, with approximate median."""
    grouped = (
        housing_only(enriched, config)
        .groupBy("borough", "complaint_category", "year", "month")
        .agg(*resolution_aggregates(with_median=True))
    )
    return grouped.withColumns(resolution_metrics()).select(*RESPONSE_MART_COLUMNS)


def geo_mart(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Housing requests with usable in-box coordinates, one row per request."""
    return (
        housing_only(enriched, config)
        .where(C.in_bounding_box("latitude", "longitude", config))
        .withColumn("created_date", F.to_date("created_date"))
        .select(*GEO_MART_COLUMNS)
    )


# --- additive counts ----------------------------------------------------------

# Housing requests with equal values in these columns count as one row.  Durations are
# whole days, so the number of rows is bounded by the calendar and not by the requests.
COUNT_KEYS = (
    "borough", "complaint_type", "complaint_category", "year", "month", "is_resolved", "resolved_within_30_days",
    "resolution_days",
)


def complaint_counts(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many housing requests share each combination of what the monthly marts look at.

    Counts can be added and taken away, and every figure of the monthly marts follows
    from them, medians included.
    """
    return housing_only(enriched, config).groupBy(*COUNT_KEYS).agg(F.count("unique_key").alias("requests"))


def change_counts(counts: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts after some requests came and others went."""
    signed = counts.unionByName(added).unionByName(removed.withColumn("requests", -F.col("requests")))
    return signed.groupBy(*COUNT_KEYS).agg(F.sum("requests").alias("requests")).where("requests <> 0")


def timed_requests() -> F.Column:
    """Requests of a row of counts that are resolved and have a duration."""
    return F.when(F.col("is_resolved") & F.col("resolution_days").isNotNull(), F.col("requests")).otherwise(0)


def metrics_from_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sums of the monthly marts, and the exact lower median, for each group of ``keys``."""
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "_timed": timed_requests(),
            "_up_to": F.sum(timed_requests()).over(group.orderBy(F.asc_nulls_last("resolution_days"))),
            "_all": F.sum(timed_requests()).over(group),
        }
    )
    total = lambda flag: F.sum(F.when(flag, F.col("requests")).otherwise(0))
    return ranked.groupBy(*keys).agg(
        F.sum("requests").alias("total_complaints"),
        total(F.col("is_resolved")).alias("resolved_complaints"),
        total(~F.col("is_resolved")).alias("open_complaints"),
        F.coalesce(F.sum(F.col("resolution_days") * F.col("_timed")), F.lit(0)).alias("_days_sum"),
        F.sum("_timed").alias("_days_n"),
        F.min(F.when((F.col("_timed") > 0) & (2 * F.col("_up_to") >= F.col("_all")), F.col("resolution_days"))).alias("_median"),
        total(F.col("resolved_within_30_days")).alias("resolved_within_30_days"),
    )


def heat_mart_from_counts(counts: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The heat mart, from counts instead of requests."""
    sums = metrics_from_counts(counts.where(F.col("complaint_type") == config.heat_type), "borough", "year", "month")
    return sums.withColumns(resolution_metrics()).withColumn("season", C.season("month", config)).select(*HEAT_MART_COLUMNS)


def response_time_mart_from_counts(counts: DataFrame) -> DataFrame:
    """The response-time mart, from counts instead of requests; its median is exact."""
    sums = metrics_from_counts(counts, "borough", "complaint_category", "year", "month")
    metrics = {**resolution_metrics(), "median_resolution_days": F.col("_median").cast("double")}
    return sums.withColumns(metrics).select(*RESPONSE_MART_COLUMNS)


def resolution_rollup(counts: DataFrame) -> DataFrame:
    """Mean and median resolution days for every borough, category and year, and for all of each (NULL)."""
    keys = ("borough", "complaint_category", "year")
    timed = counts.where(timed_requests() > 0).groupBy(*keys, "resolution_days", "is_resolved").agg(F.sum("requests").alias("requests"))
    for key in keys:
        timed = timed.withColumn(key, F.explode(F.array(F.col(key), F.lit(None))))
    timed = timed.groupBy(*keys, "resolution_days", "is_resolved").agg(F.sum("requests").alias("requests"))
    sums = metrics_from_counts(timed.withColumn("resolved_within_30_days", F.lit(False)), *keys)
    return sums.select(*keys, F.col("_days_n").alias("n"), (F.col("_days_sum") / F.col("_days_n")).alias("avg_days"), F.col("_median").alias("median_days"))


# Clustering keys of each stored mart, after the ``year`` partition column.
# The geo mart follows a curve over the map, so that a map section reads few row groups.
MART_CLUSTERING = {
    "heat_mart": ("borough", "month"),
    "response_time_mart": ("borough", "complaint_category"),
    "geo_mart": (partial(C.map_curve, "latitude", "longitude"),),
    "complaint_counts": ("borough", "complaint_category"),
}
# Extra range key that lets one hot cluster value span several files.
MART_SPLIT_KEYS = {"geo_mart": ("unique_key",)}


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

# Group counts and sums shared by the heat and response-time marts.
_METRIC_COUNTS = """
    count(unique_key) AS total_complaints,
    count(*) FILTER (WHERE is_resolved) AS resolved_complaints,
    count(*) FILTER (WHERE NOT is_resolved) AS open_complaints,
    sum(resolution_days) FILTER (WHERE is_resolved AND resolution_days IS NOT NULL) AS days_sum,
    count(resolution_days) FILTER (WHERE is_resolved) AS days_n,
    count(*) FILTER (WHERE resolved_within_30_days) AS resolved_within_30_days"""

# Half-up rounding of exact ratios with integer arithmetic.
_METRIC_RATES = """
    CAST((resolved_complaints * 20000 + total_complaints) // (2 * total_complaints) AS DOUBLE) / 100
      AS pct_resolved,
    CASE WHEN days_n > 0 THEN CAST((days_sum * 20 + days_n) // (2 * days_n) AS DOUBLE) / 10 END
      AS avg_resolution_days"""
_PCT_WITHIN = """
    CASE WHEN resolved_complaints > 0
         THEN CAST((resolved_within_30_days * 20000 + resolved_complaints) // (2 * resolved_complaints) AS DOUBLE) / 100
    END AS pct_resolved_within_30_days"""

HEAT_MART_SQL = WITH_ENRICHED + f""",
grouped AS (
  SELECT borough, year, month, {_METRIC_COUNTS}
  FROM enriched WHERE complaint_type = 'HEAT/HOT WATER'
  GROUP BY borough, year, month
)
SELECT borough, year, month,
  CASE WHEN month IN (10, 11, 12, 1, 2, 3, 4, 5) THEN 'heat season' ELSE 'non-heat season' END AS season,
  total_complaints, resolved_complaints, open_complaints, {_METRIC_RATES},
  resolved_within_30_days, {_PCT_WITHIN}
FROM grouped"""

# Body over a CTE named enriched; composes with other staged inputs.
RESPONSE_TIME_MART_BODY_SQL = f""",
grouped AS (
  SELECT borough, complaint_category, year, month, {_METRIC_COUNTS},
    CAST(quantile_disc(resolution_days, 0.5) FILTER (WHERE is_resolved AND resolution_days IS NOT NULL) AS DOUBLE)
      AS median_resolution_days
  FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL}
  GROUP BY borough, complaint_category, year, month
)
SELECT borough, complaint_category, year, month, total_complaints, resolved_complaints, open_complaints,
  {_METRIC_RATES}, median_resolution_days, resolved_within_30_days, {_PCT_WITHIN}
FROM grouped"""
RESPONSE_TIME_MART_SQL = WITH_ENRICHED + RESPONSE_TIME_MART_BODY_SQL

GEO_MART_SQL = WITH_ENRICHED + f"""
SELECT unique_key, complaint_type, descriptor, borough, incident_zip, community_board, council_district,
  police_precinct, latitude, longitude, CAST(created_date AS DATE) AS created_date, year, month,
  is_resolved, resolution_days
FROM enriched
WHERE complaint_type IN {HOUSING_TYPES_SQL}
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.65"""

RESOLUTION_ROLLUP_SQL = WITH_ENRICHED + f"""
SELECT borough, complaint_category, year, count(*) AS n, avg(resolution_days) AS avg_days,
  quantile_disc(resolution_days, 0.5) AS median_days
FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} AND is_resolved AND resolution_days IS NOT NULL
GROUP BY CUBE (borough, complaint_category, year) HAVING count(*) > 0"""
