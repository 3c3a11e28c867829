"""Loading fetched months into the lake.

``load_month`` and ``backfill`` share one plan: pick each slice's latest
succeeded run, check every page of those runs, and turn their objects into
raw rows for the month.  Months whose fetch is complete and non-empty replace
their lake partition (dynamic overwrite); other months keep their rows.
Every attempt is recorded in the load log stored beside the lake.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.schema import RAW_SCHEMA
from civicflow.sources import lake as L
from civicflow.sources.api import RequestApi, fetch_months, fetched_requests
from civicflow.sources.loadlog import SUCCEEDED, month_calendar, resume_backfill, slice_runs
from civicflow.sources.pages import as_raw_rows, page_objects, typed_fields, with_page_checks
from civicflow.sources.tables import ensure_checkpoint_dir, new_work_folder

LOAD_LOG_SCHEMA = (
    "year bigint, month bigint, outcome string, rows bigint, runs array<bigint>, recorded_at timestamp_ntz, reason string"
)


class LoadError(RuntimeError):
    """A month could not be loaded; the lake was left unchanged."""


@dataclass
class MonthPlan:
    """Per-month outcome of a fetch: ``ok``, ``empty``, ``no_runs`` or a failure."""

    months: DataFrame  # year, month, outcome, objects, runs
    used: DataFrame  # the run that each slice loads
    pages: DataFrame

    def rows(self, months: DataFrame | None = None) -> DataFrame:
        """Raw rows of the months whose outcome is ok, or of some of them; only their pages are parsed."""
        ok = self.months.where(F.col("outcome") == "ok").select("year", "month")
        if months is not None:
            ok = ok.join(months, ["year", "month"], "left_semi")
        runs = self.used.join(ok, ["year", "month"], "left_semi").select("run_id", "year", "month")
        objects = page_objects(self.pages.join(runs, "run_id"), ("year", "month"))
        return as_raw_rows(objects.select("year", "month", *typed_fields("_o")), F.col("year"), F.col("month"))


def plan_months(runs: DataFrame, pages: DataFrame, months: DataFrame) -> MonthPlan:
    """Decide, for every month at once, what a load would write.

    Outcomes: ``no_runs`` (nothing fetched), ``missing_slice`` (a slice has no
    succeeded run), ``bad_page`` (a used run has an error or cut-off page),
    ``empty`` (used runs hold no object) and ``ok``.
    """
    slices = slice_runs(runs).join(months, ["year", "month"], "left_semi")
    used = slices.where(F.col("latest_ok").isNotNull()).select(
        "year", "month", "slice_id", F.col("latest_ok.run_id").alias("run_id")
    )
    checked = with_page_checks(pages.join(used.select("run_id"), "run_id", "left_semi"))
    per_run = checked.groupBy("run_id").agg(
        F.count_if(~F.col("good")).alias("bad_pages"),
        F.coalesce(F.sum(F.when(F.col("good"), F.size("_objects"))), F.lit(0)).alias("objects"),
    )
    per_month = (
        slices.join(used.select("slice_id", "run_id"), "slice_id", "left")
        .join(per_run, "run_id", "left")
        .groupBy("year", "month")
        .agg(
            F.count_if(F.col("run_id").isNull()).alias("missing_slices"),
            F.coalesce(F.sum("bad_pages"), F.lit(0)).alias("bad_pages"),
            F.coalesce(F.sum("objects"), F.lit(0)).cast("bigint").alias("objects"),
            F.array_sort(F.collect_set("run_id")).alias("runs"),
        )
    )
    outcome = (
        F.when(F.col("missing_slices").isNull(), "no_runs")
        .when(F.col("missing_slices") > 0, "missing_slice")
        .when(F.col("bad_pages") > 0, "bad_page")
        .when(F.col("objects") == 0, "empty")
        .otherwise("ok")
    )
    status = months.join(per_month, ["year", "month"], "left").select(
        "year", "month", outcome.alias("outcome"), F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"), "runs"
    )
    # One row a month: kept, so that writing the rows doesn't check all pages again.
    ensure_checkpoint_dir(runs.sparkSession)
    status = status.checkpoint()
    return MonthPlan(status, used, pages)


def _record(spark: SparkSession, root: str, status: DataFrame) -> None:
    """Append the outcome of each attempted month to the load log."""
    (
        status.select(
            "year",
            "month",
            "outcome",
            F.when(F.col("outcome") == "ok", F.col("objects")).alias("rows"),
            F.coalesce("runs", F.array().cast("array<bigint>")).alias("runs"),
            F.localtimestamp().alias("recorded_at"),
            (F.col("reason") if "reason" in status.columns else F.lit(None).cast("string")).alias("reason"),
        )
        .write.mode("append")
        .parquet(load_log_path(root))
    )


def load_log_path(root: str) -> str:
    # Folders starting with "_" are invisible to lake scans.
    return f"{root.rstrip('/')}/_load_log"


def load_month(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    root: str,
    year: int,
    month: int,
) -> DataFrame:
    """Load one month into the lake at ``root``; return that month's lake rows.

    Raises ``LoadError`` (after recording it, with the lake unchanged) when a
    slice has no succeeded run or a used page is bad.  An empty fetch writes
    nothing, so the month keeps its old rows.
    """
    if not (isinstance(year, int) and isinstance(month, int)) or not 1 <= month <= 12:
        raise ValueError("year and month must be integers with month in 1-12")
    months = spark.createDataFrame([(year, month)], "year bigint, month bigint")
    plan = plan_months(runs, pages, months)
    outcome = plan.months.first().outcome
    if outcome == "ok":
        L.write_months(plan.rows(), root)
    _record(spark, root, plan.months)  # only now: a month counts as loaded once its rows are stored
    if outcome in ("missing_slice", "bad_page"):
        raise LoadError(f"{year}-{month:02d}: {outcome}")
    return L.read_lake_month(spark, root, year, month)


def backfill(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    root: str,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
    only: DataFrame | None = None,
) -> DataFrame:
    """Reload every completed month since the history start; return the lake.

    Pages are checked in one pass and parsed in another, whatever the number of
    years.  The parsed rows are stored by year.  Then each calendar year is written
    into the lake and logged before the next one starts, so a failure keeps the years
    already written, and a rerun skips months whose used runs the log has as loaded.
    Failing months keep their rows and do not stop the others.  ``only`` limits the
    run to some months, such as those that :func:`resume_backfill` lists.
    """
    return load_planned(spark, *plan_backfill(spark, runs, pages, root, as_of, config, only), root)


def plan_backfill(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    root: str,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
    only: DataFrame | None = None,
) -> tuple[MonthPlan, DataFrame]:
    """What :func:`backfill` makes of each month, and the months whose rows it will replace."""
    as_of = as_of or config.as_of
    months = month_calendar(spark, config.history_start, as_of)
    if only is not None:
        months = months.join(only, ["year", "month"], "left_semi")
    plan = plan_months(runs, pages, months)
    todo = plan.months.where(F.col("outcome") == "ok").join(_already_loaded(spark, root), ["year", "month", "runs"], "left_anti")
    return plan, todo.checkpoint()


def load_planned(spark: SparkSession, plan: MonthPlan, todo: DataFrame, root: str) -> DataFrame:
    """Do what :func:`plan_backfill` found; return the lake."""
    _record(spark, root, plan.months.where(F.col("outcome") != "ok"))
    years = [r.year for r in todo.select("year").distinct().orderBy("year").collect()]
    parsed = f"{new_work_folder(spark, 'parsed')}/requests"
    if years:
        plan.rows(todo).write.partitionBy("year").parquet(parsed)
    for year in years:
        L.write_months(spark.read.schema(RAW_SCHEMA).parquet(parsed).where(F.col("year") == year), root)
        _record(spark, root, todo.where(F.col("year") == year))
    return L.read_lake(spark, root)


def finish_backfill(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    root: str,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """After new fetches, load only the months that a stopped backfill left open."""
    open_months = resume_backfill(spark, runs, L.read_lake(spark, root), as_of, config)
    return backfill(spark, runs, pages, root, as_of, config, only=open_months)


def _already_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Months whose recorded successful load used exactly the given runs."""
    try:
        log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(load_log_path(root))
    except AnalysisException:  # the log does not exist before the first load
        return spark.createDataFrame([], "year bigint, month bigint, runs array<bigint>")
    return log.where(F.col("outcome") == "ok").select("year", "month", "runs").distinct()


def load_from_api(spark: SparkSession, api: RequestApi, months: list[tuple[int, int]], root: str) -> DataFrame:
    """Fetch months from the API into the lake; return what became of each one.

    A month whose scans all succeed and hold requests replaces its stored rows
    (``ok``).  An ``empty`` or ``failed`` month keeps them and stops no other one.
    The load log gets every outcome, with the reasons of failures, once the rows are
    stored.
    """
    pages = fetch_months(spark, api, months)
    objects = F.when(F.col("reason").isNull(), F.json_array_length("body"))
    per_month = pages.groupBy("year", "month").agg(
        F.sum(objects).cast("bigint").alias("objects"), F.array_join(F.array_sort(F.collect_set("reason")), "; ").alias("reason")
    )
    outcome = F.when(F.col("reason") != "", "failed").when(F.coalesce("objects", F.lit(0)) == 0, "empty").otherwise("ok")
    status = per_month.select(
        "year", "month", outcome.alias("outcome"), "objects", F.lit(None).cast("array<bigint>").alias("runs"), F.nullif("reason", F.lit("")).alias("reason")
    )
    ensure_checkpoint_dir(spark)
    status = status.checkpoint()
    loaded = pages.join(status.where(F.col("outcome") == "ok").select("year", "month"), ["year", "month"], "left_semi")
    L.write_months(fetched_requests(loaded), root)
    _record(spark, root, status)
    return status.select("year", "month", "outcome", "objects", "reason")


def backfill_from_api(
    spark: SparkSession, api: RequestApi, months: list[tuple[int, int]], root: str, months_at_once: int = 12
) -> DataFrame:
    """Load many months from the API; return what became of each one.

    ``months_at_once`` are fetched, stored and logged before the next ones start, so
    an interrupted run keeps them.
    """
    parts = [load_from_api(spark, api, months[i : i + months_at_once], root) for i in range(0, len(months), months_at_once)]
    return reduce(DataFrame.unionByName, parts)


def latest_loadable_month(spark: SparkSession, runs: DataFrame, pages: DataFrame) -> tuple[int, int] | None:
    """(year, month) with a complete, non-empty fetch whose last run is most recent."""
    months = runs.select("year", "month").distinct()
    plan = plan_months(runs, pages, months)
    status = plan.months.where(F.col("outcome") == "ok")
    latest = runs.where(F.col("state") == SUCCEEDED).groupBy("year", "month").agg(F.max("started_at").alias("_at"))
    row = status.join(latest, ["year", "month"]).orderBy(F.desc("_at"), F.desc("year"), F.desc("month")).first()
    return None if row is None else (int(row.year), int(row.month))
