"""Scheduled and manual entry points: backfill or reload, then rebuild marts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.plans.refresh import refresh_marts
from civicflow.sources import lake as L
from civicflow.sources import loader as LD
from civicflow.sources.api import RequestApi
from civicflow.sources.loadlog import month_calendar
from civicflow.sources.tables import read_table


def validate_month_args(year, month, required: bool) -> None:
    """Reject half a (year, month) pair, or a month outside 1-12."""
    if (year is None) != (month is None):
        raise ValueError("give both year and month, or neither")
    if year is None and required:
        raise ValueError("year and month are required")
    if month is not None and not 1 <= int(month) <= 12:
        raise ValueError("month must be between 1 and 12")


def full_refresh(
    spark: SparkSession,
    folder: str,
    lake_root: str,
    warehouse: str,
    year: int | None = None,
    month: int | None = None,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Backfill every completed month, then rebuild and check the marts.

    With both ``year`` and ``month`` it reloads that month only.
    """
    validate_month_args(year, month, required=False)
    if year is not None:
        return refresh_single_month(spark, folder, lake_root, warehouse, year, month, config)
    runs, pages = read_table(spark, folder, "load_runs"), read_table(spark, folder, "request_pages")
    LD.backfill(spark, runs, pages, lake_root, as_of or config.as_of, config)
    return refresh_marts(spark, L.read_lake(spark, lake_root), warehouse, config).summary


def refresh_single_month(
    spark: SparkSession,
    folder: str,
    lake_root: str,
    warehouse: str,
    year: int | None,
    month: int | None,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reload one month (failing on a bad fetch), then rebuild all marts."""
    validate_month_args(year, month, required=True)
    runs, pages = read_table(spark, folder, "load_runs"), read_table(spark, folder, "request_pages")
    LD.load_month(spark, runs, pages, lake_root, int(year), int(month))
    return refresh_marts(spark, L.read_lake(spark, lake_root), warehouse, config).summary


def api_to_marts(
    spark: SparkSession,
    api: RequestApi,
    lake_root: str,
    warehouse: str,
    year: int | None = None,
    month: int | None = None,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fetch every completed month into the lake, then check and build the marts.

    With both ``year`` and ``month`` it fetches that month only.  The summary of the
    marts also tells how many months were loaded, empty and failed; the lake's load
    log has the reasons.
    """
    validate_month_args(year, month, required=False)
    if year is not None:
        months = [(int(year), int(month))]
    else:
        calendar = month_calendar(spark, config.history_start, as_of or config.as_of)
        months = [(r.year, r.month) for r in calendar.orderBy("year", "month").collect()]
    if not months:
        raise ValueError("no month is complete yet")
    outcomes = LD.backfill_from_api(spark, api, months, lake_root)
    counts = outcomes.agg(
        *[F.count_if(F.col("outcome") == o).alias(f"months_{name}") for o, name in (("ok", "loaded"), ("empty", "empty"), ("failed", "failed"))]
    ).first()
    summary = refresh_marts(spark, L.read_lake(spark, lake_root), warehouse, config).summary
    return summary.withColumns({name: F.lit(n).cast("bigint") for name, n in counts.asDict().items()})
