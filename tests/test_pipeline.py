"""Refresh gating, quality checks, the status merge and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.config import ACCEPTED_STATUSES
from civicflow.operators import marts as M
from civicflow.operators import quality as Q
from civicflow.operators.changefeed import merge_status_updates
from civicflow.operators.staging import enrich, stage_requests
from civicflow.plans.entrypoints import validate_month_args
from civicflow.plans.refresh import refresh_marts
from civicflow.schema import RAW_COLUMNS
from civicflow.sources.tables import new_work_folder, read_table
from civicflow.sources.warehouse import read_partitioned_table
from tests.compare import spark_rows


def clean_raw(spark, folder):
    """Raw rows whose status and agency pass the staged checks."""
    raw = read_table(spark, folder, "raw_requests")
    return raw.where(F.lower("status").isin(*ACCEPTED_STATUSES) & F.col("agency").isNotNull() & F.col("complaint_type").isNotNull())


def test_refresh_writes_marts_when_checks_pass_and_is_repeatable(spark, folder):
    warehouse = new_work_folder(spark, "test-warehouse")
    raw = clean_raw(spark, folder)
    first = {r.mart: r for r in refresh_marts(spark, raw, warehouse).summary.collect()}
    assert all(r.written and r.staged_failures == 0 for r in first.values())
    e = enrich(stage_requests(raw))
    assert first["heat_mart"].rows == M.heat_mart(e).count()
    assert first["geo_mart"].rows == M.geo_mart(e).count()
    stored = read_partitioned_table(spark, f"{warehouse}/heat_mart").select(*M.HEAT_MART_COLUMNS)
    assert spark_rows(stored) == spark_rows(M.heat_mart(e))
    again = {r.mart: r.rows for r in refresh_marts(spark, raw, warehouse).summary.collect()}
    assert again == {m: r.rows for m, r in first.items()}
    report = spark.read.parquet(f"{warehouse}/_quality_report")
    assert report.count() == 27 and report.where(~F.col("passed")).count() == 0


def test_failing_staged_check_leaves_marts_unchanged(spark, folder):
    warehouse = new_work_folder(spark, "test-warehouse")
    raw = clean_raw(spark, folder)
    refresh_marts(spark, raw, warehouse)
    before = spark_rows(read_partitioned_table(spark, f"{warehouse}/response_time_mart"))
    broken = raw.withColumn("status", F.when(F.col("month") == 5, F.lit("cancelled")).otherwise(F.col("status")))
    summary = refresh_marts(spark, broken, warehouse).summary.collect()
    assert all(not r.written and r.rows is None and r.staged_failures > 0 for r in summary)
    after = spark_rows(read_partitioned_table(spark, f"{warehouse}/response_time_mart"))
    assert before == after
    report = spark.read.parquet(f"{warehouse}/_quality_report")
    assert report.where(~F.col("passed")).count() > 0  # the stored report tells of the blocked run


def test_a_failed_mart_write_leaves_all_marts_readable(spark, folder, monkeypatch):
    from civicflow.plans import refresh as R

    warehouse = new_work_folder(spark, "test-warehouse")
    raw = clean_raw(spark, folder).limit(200)
    refresh_marts(spark, raw, warehouse)
    names = [name for name, *_ in R.MART_BUILDERS]
    before = [spark_rows(read_partitioned_table(spark, f"{warehouse}/{name}")) for name in names]

    def broken(enriched, config):
        raise RuntimeError("made-up failure of the last mart")

    monkeypatch.setattr(R, "MART_BUILDERS", (*R.MART_BUILDERS[:2], ("geo_mart", broken, *R.MART_BUILDERS[2][2:])))
    with pytest.raises(RuntimeError):
        refresh_marts(spark, raw.limit(20), warehouse)
    assert before == [spark_rows(read_partitioned_table(spark, f"{warehouse}/{name}")) for name in names]


def test_quality_report_has_27_checks_and_catches_each_kind(spark, folder):
    report = jobs.quality_report(spark, folder)
    rows = report.collect()
    assert len(rows) == 27
    assert {(r.model, r.check_name) for r in rows} >= {("staged", "unique"), ("geo", "unique"), ("heat", "accepted_values")}
    raw = read_table(spark, folder, "raw_requests")
    failures = {(r.column_name, r.check_name): r.failures for r in Q.run_checks(raw, Q.STAGED_CHECKS).collect()}
    assert failures[("unique_key", "unique")] > 0
    assert failures[("unique_key", "not_null")] > 0
    assert failures[("borough", "accepted_values")] > 0
    assert failures[("status", "accepted_values")] > 0


def test_mart_consistency(spark, folder):
    rows = jobs.mart_consistency_check(spark, folder).collect()
    assert rows and all(r.matches and r.sums_ok for r in rows)


def test_merge_is_idempotent_and_ignores_unknown_keys(spark, folder):
    staged = jobs.stage_requests(spark, folder)
    updates = read_table(spark, folder, "status_updates")
    merged = merge_status_updates(staged, updates)
    assert merged.count() == staged.count()
    twice = merge_status_updates(merged, updates)
    assert spark_rows(twice) == spark_rows(merged)


@pytest.mark.parametrize("year,month", [(2020, None), (None, 3), (2020, 13)])
def test_refresh_arguments_rejected(year, month):
    with pytest.raises(ValueError):
        validate_month_args(year, month, required=True)


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stage_requests", "enrich_requests"])
def test_models_stay_in_the_jvm(spark, folder, name):
    plan = _physical(getattr(jobs, name)(spark, folder))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_marts_stay_in_the_jvm_and_push_filters(spark, folder):
    e = jobs.enriched(spark, folder)
    for df in (M.heat_mart(e), M.response_time_mart(e), M.geo_mart(e)):
        plan = _physical(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "PushedFilters: [IsNotNull(unique_key)]" in plan


def test_stored_mart_reads_prune_years(spark, folder):
    from civicflow.operators.dashboard import trailing_months
    import datetime as dt

    warehouse = new_work_folder(spark, "test-warehouse")
    refresh_marts(spark, clean_raw(spark, folder), warehouse)
    stored = spark.read.parquet(f"{warehouse}/response_time_mart")
    plan = _physical(trailing_months(stored, dt.date(2026, 3, 2)))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_dedup_keeps_one_row_per_key_before_the_shuffle(spark, folder):
    plan = _physical(jobs.stage_requests(spark, folder))
    assert plan.count("WindowGroupLimit") == 2 and plan.count("Exchange hashpartitioning(unique_key") == 1


def test_raw_columns_kept_by_staging(spark, folder):
    assert tuple(jobs.stage_requests(spark, folder).columns) == RAW_COLUMNS


def test_each_mart_check_kind_fails_on_bad_rows(spark):
    # Made-up mart rows, each breaking one kind of check.
    heat = spark.createDataFrame(
        [("BRONX", 2020, 1, "heat season", 5), ("bronx", 2020, 2, "winter", 3), (None, 2020, 3, None, None)],
        "borough string, year bigint, month bigint, season string, total_complaints bigint",
    )
    got = {(r.column_name, r.check_name): r.failures for r in Q.run_checks(heat, Q.HEAT_CHECKS).collect()}
    assert got[("borough", "accepted_values")] == 1 and got[("season", "accepted_values")] == 1
    assert got[("borough", "not_null")] == 1 and got[("total_complaints", "not_null")] == 1
    geo = spark.createDataFrame(
        [("k1", 40.7, -73.9, "BRONX", "PLUMBING"), ("k1", 40.7, -73.9, "BRONX", "PLUMBING"), (None, None, -73.9, "BRONX", "PLUMBING")],
        "unique_key string, latitude double, longitude double, borough string, complaint_type string",
    )
    got = {(r.column_name, r.check_name): r.failures for r in Q.run_checks(geo, Q.GEO_CHECKS).collect()}
    assert got[("unique_key", "unique")] == 2 and got[("unique_key", "not_null")] == 1 and got[("latitude", "not_null")] == 1


def test_command_line_runs_a_job(spark, folder):
    from civicflow.__main__ import available_jobs, main

    assert {"heat_mart", "stage_requests", "open_backlog_by_month"} <= set(available_jobs())
    out = f"{new_work_folder(spark, 'test-cli')}/backlog"
    assert main(["run", "open_backlog_by_month", "--input", folder, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.open_backlog_by_month(spark, folder).count()
