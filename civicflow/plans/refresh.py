"""Rebuild the marts from the lake, gated by the staging checks.

Order of work: stage and enrich once, store the enriched requests in the
run's folder (this also cuts the lineage, so a lost executor recomputes from
the stored table, not from the raw scan), run the nine staged checks, and only
when they all pass replace the three mart tables and check them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.operators import dashboard as D
from civicflow.operators import marts as M
from civicflow.operators import quality as Q
from civicflow.operators.staging import STAGED_REQUESTS_SQL, enrich, housing_only, stage_requests
from civicflow.schema import RAW_COLUMNS
from civicflow.sources.warehouse import current_path, publish_version, read_partitioned_table, write_version

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType(), False),
        T.StructField("written", T.BooleanType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("staged_failures", T.LongType(), False),
    ]
)

MART_BUILDERS = (
    ("heat_mart", M.heat_mart, Q.HEAT_CHECKS, M.HEAT_MART_COLUMNS),
    ("response_time_mart", M.response_time_mart, Q.RESPONSE_CHECKS, M.RESPONSE_MART_COLUMNS),
    ("geo_mart", M.geo_mart, Q.GEO_CHECKS, M.GEO_MART_COLUMNS),
)


# Additive counts behind the monthly marts, stored beside them.
COUNTS = "complaint_counts"


def set_aside_path(warehouse: str) -> str:
    return f"{warehouse}/_set_aside"


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored mart as last published."""
    return read_partitioned_table(spark, f"{warehouse}/{name}")


@dataclass
class RefreshResult:
    summary: DataFrame
    staged_failures: int
    mart_paths: dict


def materialize_enriched(spark: SparkSession, raw: DataFrame, path: str, config: PipelineConfig) -> DataFrame:
    """Stage and enrich once, store the result, and read it back."""
    enrich(stage_requests(raw, config), config).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BLOCK, SET_ASIDE, BUILD_ANYWAY = "block", "set aside", "build anyway"


def refresh_marts(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: str,
    config: PipelineConfig = DEFAULT_CONFIG,
    failures: str = BLOCK,
) -> RefreshResult:
    """Stage, enrich, check, then replace the three marts under ``warehouse``.

    ``failures`` says what becomes of requests that fail a staged check.  They
    ``block`` the refresh, so that no mart is written or changed; they are ``set
    aside`` with the checks that they fail, and the marts are built from the others;
    or the marts are built anyway.  The marts switch to their new versions only when
    all are complete.  The quality report is stored on every run, so it always tells
    of the latest one.
    """
    enriched = materialize_enriched(spark, raw, f"{warehouse}/_enriched", config)
    if failures == SET_ASIDE:
        marked = enriched.withColumn("failed_checks", Q.failed_checks(Q.STAGED_CHECKS))
        marked.where(F.size("failed_checks") > 0).write.mode("overwrite").parquet(set_aside_path(warehouse))
        enriched = marked.where(F.size("failed_checks") == 0).drop("failed_checks")
    report = Q.run_checks(enriched.select(*RAW_COLUMNS), Q.STAGED_CHECKS)
    staged_failures = Q.total_failures(report)

    paths = {name: f"{warehouse}/{name}" for name, *_ in MART_BUILDERS}
    rows = [(name, False, None, staged_failures) for name in paths]
    if not staged_failures or failures == BUILD_ANYWAY:
        rows, versions, schemas = [], {}, {}
        for name, build, _checks, _columns in MART_BUILDERS:
            mart = build(enriched, config)
            versions[name] = write_version(mart, paths[name], "year", M.MART_CLUSTERING[name], M.MART_SPLIT_KEYS.get(name, ()))
            schemas[name] = mart.schema
        counts = M.complaint_counts(enriched, config)
        versions[COUNTS] = write_version(counts, f"{warehouse}/{COUNTS}", "year", M.MART_CLUSTERING[COUNTS])
        for name, version in versions.items():
            publish_version(spark, f"{warehouse}/{name}", version)
        for name, _build, checks, columns in MART_BUILDERS:
            table = read_partitioned_table(spark, paths[name], schemas[name]).select(*columns)
            rows.append((name, True, table.count(), staged_failures))
            report = report.unionByName(Q.run_checks(table, checks))
    report.write.mode("overwrite").parquet(f"{warehouse}/_quality_report")

    summary = spark.createDataFrame(rows, REFRESH_SCHEMA)
    return RefreshResult(summary, staged_failures, paths)


def response_times_with_set_aside(spark: SparkSession, warehouse: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The response-time mart with ``set_aside``, the housing requests that each group misses.

    Groups whose requests were all set aside have counts of 0.
    """
    keys = ["borough", "complaint_category", "year", "month"]
    missing = housing_only(spark.read.parquet(set_aside_path(warehouse)), config)
    missing = missing.groupBy(*keys).agg(F.count(F.lit(1)).alias("set_aside"))
    joined = read_mart(spark, warehouse, "response_time_mart").join(missing, keys, "full_outer")
    counts = ("total_complaints", "resolved_complaints", "open_complaints", "resolved_within_30_days", "set_aside")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts}).select(*M.RESPONSE_MART_COLUMNS, "set_aside")


def publish_dashboard(spark: SparkSession, warehouse: str, as_of: _dt.date) -> DataFrame:
    """Write the four dashboard tiles from the stored marts; return all their figures.

    Each tile replaces its last version under ``dashboard/tile_<n>``.
    """
    heat, response, geo = (read_mart(spark, warehouse, name) for name, *_ in MART_BUILDERS)
    figures = []
    for number, tile in enumerate(D.tiles(heat, response, geo, as_of), start=1):
        path = f"{warehouse}/dashboard/tile_{number}"
        tile.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(tile.schema).parquet(path)
        columns = [F.col(c) if c in stored.columns else F.lit(None).cast(kind).alias(c) for c, kind in D.TILE_COLUMNS]
        figures.append(stored.select(F.lit(number).alias("tile"), *columns))
    return reduce(DataFrame.unionByName, figures)


LAYERS = ("raw_requests", "stage_requests", "enrich_requests", "heat_mart", "response_time_mart", "geo_mart")


def expose_layers(spark: SparkSession, lake_root: str, warehouse: str, config: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Make every layer available to SQL under its name in :data:`LAYERS`.

    The lake and the marts become tables over their files; staged and enriched requests
    are views that store nothing.  Views and external tables of these names are
    replaced, which removes no files; a managed table stops the call.
    """
    marts = {name: current_path(spark, f"{warehouse}/{name}") for name, *_ in MART_BUILDERS}
    for name, path in {"raw_requests": lake_root, **marts}.items():
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
    staged = stage_requests(spark.table("raw_requests"), config)
    staged.createOrReplaceTempView("stage_requests")
    enrich(spark.table("stage_requests"), config).createOrReplaceTempView("enrich_requests")


def model_catalog(spark: SparkSession) -> DataFrame:
    """Rows and latest month of every layer that :func:`expose_layers` named, asked by name."""
    parts = []
    for name in LAYERS:
        stored = spark.catalog.getTable(name).tableType != "TEMPORARY"
        latest = F.max(F.struct(F.col("year").cast("bigint").alias("year"), F.col("month").cast("bigint").alias("month")))
        found = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), latest.alias("latest"))
        kind = F.lit("table" if stored else "view").alias("kind")
        parts.append(found.select(F.lit(name).alias("layer"), kind, "row_count", F.col("latest.year").alias("latest_year"), F.col("latest.month").alias("latest_month")))
    return reduce(DataFrame.unionByName, parts)


def expose_views(spark: SparkSession, raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Register the staged and enriched layers as views, without storing them."""
    staged = stage_requests(raw, config)
    staged.createOrReplaceTempView("staged_requests")
    enrich(staged, config).createOrReplaceTempView("enriched_requests")


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

REFRESH_MARTS_SQL = f"""
WITH report AS (
{Q.QUALITY_REPORT_SQL}
),
staged_failures AS (SELECT CAST(sum(failures) AS BIGINT) AS n FROM report WHERE model = 'staged'),
heat AS (
{M.HEAT_MART_SQL}
),
response AS (
{M.RESPONSE_TIME_MART_SQL}
),
geo AS (
{M.GEO_MART_SQL}
),
sizes AS (
  SELECT 'heat_mart' AS mart, count(*) AS n FROM heat
  UNION ALL SELECT 'response_time_mart', count(*) FROM response
  UNION ALL SELECT 'geo_mart', count(*) FROM geo
)
SELECT mart, f.n = 0 AS written, CASE WHEN f.n = 0 THEN CAST(sizes.n AS BIGINT) END AS rows, f.n AS staged_failures
FROM sizes, staged_failures f"""

MODEL_CATALOG_SQL = f"""
WITH layers AS (
  SELECT 'raw_requests' AS layer, 'table' AS kind, year, month FROM raw_requests
  UNION ALL SELECT 'stage_requests', 'view', year, month FROM ({STAGED_REQUESTS_SQL})
  UNION ALL SELECT 'enrich_requests', 'view', year, month FROM ({STAGED_REQUESTS_SQL})
  UNION ALL SELECT 'heat_mart', 'table', year, month FROM ({M.HEAT_MART_SQL})
  UNION ALL SELECT 'response_time_mart', 'table', year, month FROM ({M.RESPONSE_TIME_MART_SQL})
  UNION ALL SELECT 'geo_mart', 'table', year, month FROM ({M.GEO_MART_SQL})
)
SELECT layer, kind, count(*) AS row_count, max(year * 12 + month - 1) // 12 AS latest_year, max(year * 12 + month - 1) % 12 + 1 AS latest_month
FROM layers GROUP BY layer, kind"""

_PASSES_SQL = f"complaint_type IS NOT NULL AND agency IS NOT NULL AND COALESCE(status IN {Q.sql_list(Q.ACCEPTED_STATUSES)}, false)"
REFRESH_WITH_QUARANTINE_SQL = M.WITH_ENRICHED + f""",
every AS (
  SELECT borough, complaint_category, year, month, count(*) FILTER (WHERE NOT ({_PASSES_SQL})) AS set_aside
  FROM enriched WHERE complaint_type IN {M.HOUSING_TYPES_SQL} GROUP BY ALL
),
passing AS (SELECT * FROM enriched WHERE {_PASSES_SQL}),
mart AS (WITH enriched AS (SELECT * FROM passing){M.RESPONSE_TIME_MART_BODY_SQL})
SELECT e.borough, e.complaint_category, e.year, e.month, COALESCE(total_complaints, 0) AS total_complaints,
  COALESCE(resolved_complaints, 0) AS resolved_complaints, COALESCE(open_complaints, 0) AS open_complaints, pct_resolved,
  avg_resolution_days, median_resolution_days, COALESCE(resolved_within_30_days, 0) AS resolved_within_30_days,
  pct_resolved_within_30_days, set_aside
FROM every e LEFT JOIN mart USING (borough, complaint_category, year, month)"""

PUBLISH_DASHBOARD_SQL = f"""
WITH heat AS ({M.HEAT_MART_SQL}), response AS ({M.RESPONSE_TIME_MART_SQL}), geo AS ({M.GEO_MART_SQL}), figures AS (
  SELECT 1 AS tile, NULL AS borough, complaint_category, year, month, NULL AS cell_lat, NULL AS cell_lon, sum(total_complaints) AS value
  FROM response WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 36 AND 2026 * 12 + 2 GROUP BY complaint_category, year, month
  UNION ALL
  SELECT 2, borough, NULL, year, month, NULL, NULL, total_complaints FROM heat WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 36 AND 2026 * 12 + 2
  UNION ALL
  SELECT 3, borough, complaint_category, NULL, NULL, NULL, NULL, avg(avg_resolution_days)
  FROM response WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 12 AND 2026 * 12 + 2 GROUP BY borough, complaint_category
  UNION ALL
  SELECT 4, NULL, NULL, NULL, NULL, CAST(floor(latitude * 100) AS BIGINT) AS a, CAST(floor(longitude * 100) AS BIGINT) AS b, count(*)
  FROM geo WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 36 AND 2026 * 12 + 2 GROUP BY a, b
)
SELECT tile, borough, complaint_category, year, month, cell_lat, cell_lon, CAST(value AS DOUBLE) AS value FROM figures"""
