"""The fetch log: run health, month status, resumable months and reload diffs.

A month is fetched as slices; each slice may be fetched by several runs.
The run a load uses for a slice is its latest succeeded one (latest
``started_at``, then highest ``run_id``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.sources.pages import GOOD_PAGE_SQL, page_object_counts, page_objects
from civicflow.schema import REQUEST_FIELDS

SUCCEEDED, FAILED, STARTED = "succeeded", "failed", "started"


def _run_order(*extra: str) -> F.Column:
    """Struct whose max is the latest run (started_at, then run_id)."""
    return F.struct("started_at", "run_id", *extra)


def slice_runs(runs: DataFrame) -> DataFrame:
    """Per slice: its month, its latest run and its latest succeeded run."""
    return runs.groupBy("year", "month", "slice_id").agg(
        F.max(_run_order("state", "rows_fetched")).alias("latest"),
        F.max(F.when(F.col("state") == SUCCEEDED, _run_order("rows_fetched"))).alias("latest_ok"),
        F.count_if(F.col("state") == SUCCEEDED).alias("succeeded_runs"),
    )


def month_calendar(spark: SparkSession, start: _dt.date, as_of: _dt.date) -> DataFrame:
    """Months from ``start`` while the month's first day precedes as_of's month."""
    first = _dt.date(start.year, start.month, 1)
    end = _dt.date(as_of.year, as_of.month, 1)
    if first >= end:
        return spark.createDataFrame([], "year bigint, month bigint")
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.add_months(F.lit(end), -1), F.expr("INTERVAL 1 MONTH"))).alias("d")
    )
    return months.select(F.year("d").cast("bigint").alias("year"), F.month("d").cast("bigint").alias("month"))


def month_load_status(runs: DataFrame) -> DataFrame:
    """Slices, runs and outcomes per month of the load log."""
    per_slice = runs.groupBy("year", "month", "slice_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(_run_order("state")).alias("latest"),
        F.max(F.when(F.col("state") == SUCCEEDED, _run_order("rows_fetched"))).alias("latest_ok"),
        F.count_if(F.col("state") == FAILED).alias("failed_runs"),
        F.count_if(F.col("state") == STARTED).alias("stopped_runs"),
    )
    return per_slice.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("slices"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.count_if(F.col("latest.state") == SUCCEEDED).alias("slices_ok"),
        F.count_if(F.col("latest_ok").isNotNull()).alias("slices_with_success"),
        F.sum("latest_ok.rows_fetched").cast("bigint").alias("success_rows"),
        F.sum("failed_runs").cast("bigint").alias("failed_runs"),
        F.sum("stopped_runs").cast("bigint").alias("stopped_runs"),
    )


def page_completeness_check(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: pages, good pages, objects, contiguity, a short last page, log match."""
    counted = page_object_counts(pages).join(runs.select("run_id", "page_limit"), "run_id")
    L = F.col("page_limit")
    per_run = counted.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("good")).alias("good_pages"),
        F.coalesce(F.sum("objects"), F.lit(0)).cast("bigint").alias("objects"),
        F.count_distinct("page_offset").alias("_distinct_offsets"),
        F.min("page_offset").alias("_min_offset"),
        F.max("page_offset").alias("_max_offset"),
        F.count_if(F.col("page_offset") % L != 0).alias("_off_grid"),
        F.max_by(F.struct("good", "objects"), "page_offset").alias("_last"),
        F.count_if(F.col("objects") == L).alias("_full_pages"),
    )
    joined = runs.select("run_id", "page_limit", "rows_fetched").join(per_run, "run_id", "left")
    pages_n = F.coalesce("pages", F.lit(0))
    contiguous = F.coalesce(
        (pages_n > 0)
        & (F.col("_distinct_offsets") == pages_n)
        & (F.col("_min_offset") == 0)
        & (F.col("_off_grid") == 0)
        & (F.col("_max_offset") == (pages_n - 1) * L),
        F.lit(False),
    )
    ends_short = F.coalesce(F.col("_last.good") & (F.col("_last.objects") < L), F.lit(False))
    complete = contiguous & ends_short & (F.col("good_pages") == pages_n) & (F.col("_full_pages") == pages_n - 1)
    objects = F.coalesce("objects", F.lit(0)).cast("bigint")
    return joined.select(
        "run_id",
        pages_n.cast("bigint").alias("pages"),
        F.coalesce("good_pages", F.lit(0)).cast("bigint").alias("good_pages"),
        objects.alias("objects"),
        contiguous.alias("contiguous"),
        ends_short.alias("ends_short"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.when(F.col("rows_fetched").isNotNull(), objects == F.col("rows_fetched")).alias("matches_log"),
    )


def resume_backfill(
    spark: SparkSession,
    runs: DataFrame,
    lake: DataFrame,
    as_of: _dt.date | None = None,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Months of the backfill range that still need loading, with the reason."""
    as_of = as_of or config.as_of
    months = month_calendar(spark, config.history_start, as_of)
    per_slice = runs.groupBy("year", "month", "slice_id").agg(F.max(_run_order("state")).alias("latest"))
    per_month = per_slice.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("slices"),
        F.count_if(F.col("latest.state") != SUCCEEDED).alias("pending_slices"),
        F.count_if(F.col("latest.state") == FAILED).alias("failed_slices"),
    )
    stored = lake.groupBy("year", "month").agg(F.count(F.lit(1)).alias("lake_rows"))
    joined = months.join(per_month, ["year", "month"], "left").join(stored, ["year", "month"], "left")
    has_runs = F.col("slices").isNotNull()
    reason = (
        F.when(has_runs & (F.col("failed_slices") > 0), "failed")
        .when(has_runs & (F.col("pending_slices") > 0), "stopped")
        .when(~has_runs & F.col("lake_rows").isNull(), "missing")
    )
    return joined.select(
        "year", "month", reason.alias("reason"), F.coalesce("pending_slices", F.lit(0)).cast("bigint").alias("pending_slices")
    ).where(F.col("reason").isNotNull())


def reload_month_diff(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Requests added, removed or changed between a slice's last two good fetches.

    Objects are compared by raw text (absent equals NULL); identical repeats
    of a key count once.  Per (run, key) each field is reduced to its sorted
    set of values, so keys are compared field by field in one join.
    """
    ok_runs = runs.where(F.col("state") == SUCCEEDED).select("slice_id", "year", "month", "run_id", "started_at")
    order = F.struct("started_at", "run_id")
    ranked = ok_runs.groupBy("slice_id", "year", "month").agg(
        F.max_by("run_id", order).alias("latest_run_id"),
        F.count(F.lit(1)).alias("_n"),
        F.collect_list(order).alias("_all"),
    )
    pairs = ranked.where(F.col("_n") >= 2).select(
        "slice_id",
        "year",
        "month",
        "latest_run_id",
        F.element_at(F.array_sort("_all"), -2)["run_id"].alias("previous_run_id"),
    )
    used = pairs.select("slice_id", F.col("latest_run_id").alias("run_id"), F.lit("new").alias("side")).unionByName(
        pairs.select("slice_id", F.col("previous_run_id").alias("run_id"), F.lit("old").alias("side"))
    )
    objects = page_objects(pages.join(used.select("run_id").distinct(), "run_id", "left_semi"))
    keyed = objects.join(used, "run_id").where(F.col("_o.unique_key").isNotNull())
    fields = [f for f in REQUEST_FIELDS if f != "unique_key"]
    sides = keyed.groupBy("slice_id", "side", F.col("_o.unique_key").alias("unique_key")).agg(
        *[F.array_sort(F.collect_set(F.struct(F.col(f"_o.{f}").alias("v")))).alias(f) for f in fields]
    )
    old = sides.where(F.col("side") == "old").drop("side")
    new = sides.where(F.col("side") == "new").drop("side")
    joined = old.alias("o").join(new.alias("n"), ["slice_id", "unique_key"], "full_outer")
    changed = F.filter(
        F.array(*[F.when(~(F.col(f"o.{f}") == F.col(f"n.{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    in_old = F.col(f"o.{fields[0]}").isNotNull()
    in_new = F.col(f"n.{fields[0]}").isNotNull()
    change = F.when(in_old & in_new, "changed").when(in_new, "added").otherwise("removed")
    diffs = joined.select(
        "slice_id",
        "unique_key",
        change.alias("change"),
        F.when(in_old & in_new, F.array_sort(changed)).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    ).where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
    return diffs.join(pairs, "slice_id").select(
        "slice_id", "year", "month", "unique_key", "change", "changed_fields", "latest_run_id", "previous_run_id"
    )


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

MONTH_LOAD_STATUS_SQL = """
WITH s AS (
  SELECT year, month, slice_id, count(*) AS runs,
    arg_max(state, (started_at, run_id)) AS latest_state,
    arg_max(rows_fetched, (started_at, run_id)) FILTER (WHERE state = 'succeeded') AS ok_rows,
    count(*) FILTER (WHERE state = 'succeeded') AS ok_runs,
    count(*) FILTER (WHERE state = 'failed') AS failed_runs,
    count(*) FILTER (WHERE state = 'started') AS stopped_runs
  FROM load_runs GROUP BY year, month, slice_id
)
SELECT year, month, count(*) AS slices, CAST(sum(runs) AS BIGINT) AS runs,
  count(*) FILTER (WHERE latest_state = 'succeeded') AS slices_ok,
  count(*) FILTER (WHERE ok_runs > 0) AS slices_with_success,
  CAST(sum(ok_rows) AS BIGINT) AS success_rows,
  CAST(sum(failed_runs) AS BIGINT) AS failed_runs, CAST(sum(stopped_runs) AS BIGINT) AS stopped_runs
FROM s GROUP BY year, month"""

RESUME_BACKFILL_SQL = """
WITH months AS (
  SELECT CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month
  FROM range(DATE '2020-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(d)
),
s AS (SELECT year, month, slice_id, arg_max(state, (started_at, run_id)) AS latest FROM load_runs GROUP BY ALL),
m AS (
  SELECT year, month, count(*) FILTER (WHERE latest <> 'succeeded') AS pending,
    count(*) FILTER (WHERE latest = 'failed') AS failed
  FROM s GROUP BY year, month
),
lake AS (SELECT DISTINCT year, month FROM raw_requests),
r AS (
  SELECT months.year, months.month,
    CASE WHEN m.year IS NOT NULL AND m.failed > 0 THEN 'failed'
         WHEN m.year IS NOT NULL AND m.pending > 0 THEN 'stopped'
         WHEN m.year IS NULL AND lake.year IS NULL THEN 'missing' END AS reason,
    CAST(COALESCE(m.pending, 0) AS BIGINT) AS pending_slices
  FROM months LEFT JOIN m USING (year, month) LEFT JOIN lake USING (year, month)
)
SELECT * FROM r WHERE reason IS NOT NULL"""

PAGE_COMPLETENESS_CHECK_SQL = f"""
WITH p AS (
  SELECT p.run_id, p.page_offset, r.page_limit AS l, {GOOD_PAGE_SQL} AS good,
    CASE WHEN {GOOD_PAGE_SQL} THEN json_array_length(body) END AS objects
  FROM request_pages p JOIN load_runs r USING (run_id)
),
agg AS (
  SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE good) AS good_pages,
    COALESCE(sum(objects), 0) AS objects, count(DISTINCT page_offset) AS distinct_offsets,
    min(page_offset) AS min_offset, max(page_offset) AS max_offset,
    count(*) FILTER (WHERE page_offset % l <> 0) AS off_grid,
    arg_max(good, page_offset) AS last_good, arg_max(objects, page_offset) AS last_objects,
    count(*) FILTER (WHERE objects = l) AS full_pages
  FROM p GROUP BY run_id
),
j AS (
  SELECT r.run_id, r.page_limit AS l, r.rows_fetched, COALESCE(a.pages, 0) AS pages,
    COALESCE(a.good_pages, 0) AS good_pages, CAST(COALESCE(a.objects, 0) AS BIGINT) AS objects,
    COALESCE(a.pages > 0 AND a.distinct_offsets = a.pages AND a.min_offset = 0 AND a.off_grid = 0
             AND a.max_offset = (a.pages - 1) * r.page_limit, false) AS contiguous,
    COALESCE(a.last_good AND a.last_objects < r.page_limit, false) AS ends_short, a.full_pages
  FROM load_runs r LEFT JOIN agg a USING (run_id)
)
SELECT run_id, pages, good_pages, objects, contiguous, ends_short,
  COALESCE(contiguous AND ends_short AND good_pages = pages AND full_pages = pages - 1, false) AS complete,
  CASE WHEN rows_fetched IS NOT NULL THEN objects = rows_fetched END AS matches_log
FROM j"""


def _value_sets_sql() -> str:
    """Per field, the sorted distinct raw texts of a key in one fetch (NULL kept)."""
    return ",\n    ".join(
        f"list_sort(list_distinct(list(COALESCE(json_extract_string(o, '$.{f}'), chr(0))))) AS {f}"
        for f in REQUEST_FIELDS
        if f != "unique_key"
    )


def _changed_sql() -> str:
    cases = ", ".join(
        f"CASE WHEN o.{f} <> n.{f} THEN '{f}' END" for f in REQUEST_FIELDS if f != "unique_key"
    )
    return f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"


RELOAD_MONTH_DIFF_SQL = f"""
WITH ok AS (
  SELECT slice_id, year, month, run_id,
    row_number() OVER (PARTITION BY slice_id ORDER BY started_at DESC, run_id DESC) AS k
  FROM load_runs WHERE state = 'succeeded'
),
pairs AS (
  SELECT a.slice_id, a.year, a.month, a.run_id AS latest_run_id, b.run_id AS previous_run_id
  FROM ok a JOIN ok b ON a.slice_id = b.slice_id AND a.k = 1 AND b.k = 2
),
used AS (
  SELECT slice_id, latest_run_id AS run_id, 'new' AS side FROM pairs
  UNION ALL SELECT slice_id, previous_run_id, 'old' FROM pairs
),
objects AS (
  SELECT u.slice_id, u.side, unnest(from_json(p.body, '["json"]')) AS o
  FROM request_pages p JOIN used u USING (run_id)
  WHERE {GOOD_PAGE_SQL}
),
sides AS (
  SELECT slice_id, side, json_extract_string(o, '$.unique_key') AS unique_key,
    {_value_sets_sql()}
  FROM objects WHERE json_extract_string(o, '$.unique_key') IS NOT NULL
  GROUP BY slice_id, side, json_extract_string(o, '$.unique_key')
),
o AS (SELECT * FROM sides WHERE side = 'old'),
n AS (SELECT * FROM sides WHERE side = 'new'),
diff AS (
  SELECT COALESCE(o.slice_id, n.slice_id) AS slice_id, COALESCE(o.unique_key, n.unique_key) AS unique_key,
    CASE WHEN o.unique_key IS NOT NULL AND n.unique_key IS NOT NULL THEN 'changed'
         WHEN n.unique_key IS NOT NULL THEN 'added' ELSE 'removed' END AS change,
    CASE WHEN o.unique_key IS NOT NULL AND n.unique_key IS NOT NULL THEN {_changed_sql()}
         ELSE CAST([] AS VARCHAR[]) END AS changed_fields
  FROM o FULL OUTER JOIN n ON o.slice_id = n.slice_id AND o.unique_key = n.unique_key
)
SELECT d.slice_id, p.year, p.month, d.unique_key, d.change, d.changed_fields, p.latest_run_id, p.previous_run_id
FROM diff d JOIN pairs p USING (slice_id)
WHERE d.change <> 'changed' OR len(d.changed_fields) > 0"""
