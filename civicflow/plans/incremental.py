"""Bring the marts up to date by what changed, instead of rebuilding them.

Reloading a month changes which version of a request is the latest one.  The requests
that the month held before and holds now are looked at with their versions in other
months.  What was latest and no longer is leaves the marts, and what is latest now
enters them.  The monthly marts follow from additive counts, so this touches only the
groups of those requests.  In the geo mart only their years are rewritten.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.operators import marts as M
from civicflow.operators import quality as Q
from civicflow.operators.staging import enrich_columns
from civicflow.plans.refresh import BUILD_ANYWAY, COUNTS, read_mart, refresh_marts
from civicflow.schema import RAW_COLUMNS
from civicflow.sources import lake as L
from civicflow.sources import loader as LD
from civicflow.sources.tables import written
from civicflow.sources.warehouse import publish_version, write_version

MOST_RANGES = 32
# Raw columns that the marts and the staged checks look at.
COMPARED = (*M.MONTHLY_SOURCE, *M.GEO_SOURCE, "agency")
RESPONSE_KEYS = ("borough", "complaint_category", "year", "month")


def _refresh_log(warehouse: str) -> str:
    return f"{warehouse}/_refreshes"


def record_refresh(spark: SparkSession, warehouse: str, at: _dt.datetime) -> None:
    """Note when a refresh began; the next one looks at what was fetched since then."""
    spark.createDataFrame([(at,)], "refreshed_at timestamp_ntz").coalesce(1).write.mode("append").parquet(_refresh_log(warehouse))


def last_refresh(spark: SparkSession, warehouse: str) -> _dt.datetime:
    return spark.read.schema("refreshed_at timestamp_ntz").parquet(_refresh_log(warehouse)).agg(F.max("refreshed_at")).first()[0]


def start_marts(spark: SparkSession, lake_root: str, warehouse: str, at: _dt.datetime, config: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Build all marts from the lake once, so that later refreshes can go on from them."""
    refresh_marts(spark, L.read_lake(spark, lake_root), warehouse, config, failures=BUILD_ANYWAY)
    record_refresh(spark, warehouse, at)


def _within_ranges(keys: DataFrame) -> F.Column:
    """A filter that all ``keys`` pass and that Parquet's statistics can use.

    Keys ascend over time, so a month's keys lie close together and other months' files
    are skipped, all but those that share requests with it.
    """
    bounds = [F.min("unique_key").alias("low"), F.max("unique_key").alias("high")]
    ranges = keys.groupBy(F.substring("unique_key", 1, 4)).agg(*bounds).limit(MOST_RANGES + 1).collect()
    if len(ranges) > MOST_RANGES:
        ranges = keys.agg(*bounds).collect()
    return reduce(lambda a, b: a | b, [F.col("unique_key").between(r.low, r.high) for r in ranges], F.lit(False))


def apply_changes(
    spark: SparkSession, lake: DataFrame, before: DataFrame, months: list[tuple[int, int]], warehouse: str, config: PipelineConfig = DEFAULT_CONFIG
) -> None:
    """Update the marts after ``months`` of the lake changed from ``before`` to what ``lake`` has now."""
    changed = reduce(lambda a, b: a | b, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
    after = lake.where(changed)
    keys = written(before.select("unique_key").union(after.select("unique_key")).where("unique_key is not null").distinct(), "changed-keys")
    elsewhere = written(lake.where(~changed & _within_ranges(keys)).join(keys, "unique_key", "left_semi").select(*RAW_COLUMNS), "elsewhere")
    gone, come = (written(enrich_columns(rows.select(*RAW_COLUMNS).unionByName(elsewhere), COMPARED, config), "latest") for rows in (before, after))

    counts = M.change_counts(read_mart(spark, warehouse, COUNTS), M.complaint_counts(come, config), M.complaint_counts(gone, config))
    counts = written(counts, "counts")
    heat, response = M.heat_mart_from_counts(counts, config), M.response_time_mart_from_counts(counts)
    versions = [
        (name, write_version(table, f"{warehouse}/{name}", "year", M.MART_CLUSTERING[name]), None)
        for name, table in ((COUNTS, counts), ("heat_mart", heat), ("response_time_mart", response))
    ]

    old, new = M.geo_mart(gone, config), M.geo_mart(come, config)
    left, entered = written(old.exceptAll(new), "left"), written(new.exceptAll(old), "entered")
    years = [r.year for r in left.select("year").union(entered.select("year")).distinct().collect()]
    if years:
        stored = read_mart(spark, warehouse, "geo_mart").where(F.col("year").isin(years)).select(*M.GEO_MART_COLUMNS)
        table = stored.join(left.select("unique_key"), "unique_key", "left_anti").select(*M.GEO_MART_COLUMNS).unionByName(entered)
        path = f"{warehouse}/geo_mart"
        versions.append(("geo_mart", write_version(table, path, "year", M.MART_CLUSTERING["geo_mart"], M.MART_SPLIT_KEYS["geo_mart"]), years))

    report = written(spark.read.parquet(f"{warehouse}/_quality_report"), "report")
    parts = [Q.run_checks(heat, Q.HEAT_CHECKS), Q.run_checks(response, Q.RESPONSE_CHECKS)]
    for checks, came, went in ((Q.STAGED_CHECKS, come, gone), (Q.GEO_CHECKS, entered, left)):
        parts.append(Q.changed_report(report.where(F.col("model") == checks.model), Q.run_checks(came, checks), Q.run_checks(went, checks)))
    report = written(reduce(DataFrame.unionByName, parts), "report")

    for name, version, replaced in versions:
        publish_version(spark, f"{warehouse}/{name}", version, replaced)
    report.write.mode("overwrite").parquet(f"{warehouse}/_quality_report")


def refresh_changed_months(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    lake_root: str,
    warehouse: str,
    at: _dt.datetime,
    since: _dt.datetime | None = None,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the months fetched anew since the last refresh and update the marts.

    Returns the response-time mart with ``changed``: whether a group is new or a figure
    other than the median differs from before.  A month whose fetch is bad or empty
    keeps its rows.  Failing checks are reported and block nothing.
    """
    since = since or last_refresh(spark, warehouse)
    due = runs.where(F.col("started_at") >= F.lit(since).cast("timestamp_ntz")).select("year", "month").distinct()
    published = written(read_mart(spark, warehouse, "response_time_mart").select(*M.RESPONSE_MART_COLUMNS), "published")
    # A month whose fetch is bad or empty keeps its rows, so it changes nothing in the marts.
    plan, todo = LD.plan_backfill(spark, runs, pages, lake_root, as_of, config, only=due)
    months = [(r.year, r.month) for r in todo.collect()]
    if months:
        held = reduce(lambda a, b: a | b, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
        before = written(L.read_lake(spark, lake_root).where(held), "before")
    lake = LD.load_planned(spark, plan, todo, lake_root)
    if months:
        apply_changes(spark, lake, before, months, warehouse, config)
    record_refresh(spark, warehouse, at)
    figures = F.struct(*[c for c in M.RESPONSE_MART_COLUMNS if c not in (*RESPONSE_KEYS, "median_resolution_days")])
    current = read_mart(spark, warehouse, "response_time_mart").select(*M.RESPONSE_MART_COLUMNS)
    joined = current.join(published.select(*RESPONSE_KEYS, figures.alias("_before")), list(RESPONSE_KEYS), "left")
    return joined.select(*M.RESPONSE_MART_COLUMNS, (~figures.eqNullSafe(F.col("_before"))).alias("changed"))
