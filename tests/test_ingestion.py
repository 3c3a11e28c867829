"""Page parsing, quarantine, month loads, backfill and the load log."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicflow.config import PipelineConfig
from civicflow.schema import RAW_SCHEMA
from civicflow.sources import lake as L
from civicflow.sources import loader as LD
from civicflow.sources import loadlog as LL
from civicflow.sources import pages as PG
from civicflow.sources.tables import new_work_folder
from tests.compare import spark_rows
from tests.pages import FetchLog, request_object
from tests.rows import raw_frame


def objects(prefix: str, n: int, month: int = 1) -> list:
    """Made-up request objects for a month."""
    return [request_object(f"{prefix}{i}", f"2020-{month:02d}-{i + 1:02d}T10:00:00.000") for i in range(n)]


def fresh_lake(spark, rows=None):
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    seed = raw_frame(spark, rows or [dict(unique_key="old1", created_date="2020-03-02 10:00", month=3)])
    L.write_months(seed, root)
    return root


def test_quarantine_reasons_and_good_pages(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 1, objects("a", 2))
    # Made-up broken bodies: a page cut off mid-object and an error response.
    log.run(2, 2, 2020, 1, [], bodies=['[{"unique_key": "x", "created_da'])
    log.run(3, 3, 2020, 1, [], bodies=['{"error": true}'], status=500)
    log.run(4, 4, 2020, 1, [], bodies=["[]"])
    _, pages = log.frames(spark)
    bad = {r.run_id: (r.reason, r.body_chars) for r in PG.quarantine_bad_pages(pages).collect()}
    assert bad == {2: ("malformed", 32), 3: ("http_error", 15)}
    parsed = PG.parse_pages(pages).collect()
    assert sorted((r.run_id, r.object_index, r.unique_key) for r in parsed) == [(1, 0, "a0"), (1, 1, "a1")]


def test_page_field_parsing(spark):
    body = json.dumps(
        [
            {"unique_key": "k", "created_date": "2021-02-30T01:00:00.000", "latitude": "NaN", "longitude": "abc",
             "status": " Closed ", "extra": "ignored", "city": "Ñew York"},
            {"unique_key": "j", "created_date": "", "latitude": "40.5", "council_district": "07", "due_date": None},
        ]
    )
    log = FetchLog().run(1, 1, 2021, 2, [], bodies=[body])
    _, pages = log.frames(spark)
    rows = {r.unique_key: r for r in PG.parse_pages(pages).collect()}
    assert rows["k"].created_date is None and rows["k"].latitude is None and rows["k"].longitude is None
    assert rows["k"].status == " Closed " and rows["k"].city == "Ñew York"
    assert rows["j"].created_date is None and rows["j"].latitude == 40.5 and rows["j"].council_district == "07"


@pytest.mark.parametrize("n,pages", [(0, 1), (2, 1), (3, 2), (7, 3)])
def test_run_page_counts(spark, n, pages):
    log = FetchLog().run(1, 1, 2020, 1, objects("p", n))
    runs, page_df = log.frames(spark)
    check = LL.page_completeness_check(page_df, runs).first()
    assert check.pages == pages and check.objects == n
    assert check.contiguous and check.ends_short and check.complete and check.matches_log


def test_completeness_flags_gaps_and_missing_last_page(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 1, objects("g", 6), state="started")
    runs, pages = log.frames(spark)
    pages = pages.where(F.col("page_offset") != 3)  # a gap
    check = LL.page_completeness_check(pages, runs).first()
    assert not check.contiguous and not check.complete and check.matches_log is None


def test_load_month_replaces_only_that_month_and_is_repeatable(spark):
    log = FetchLog().run(1, 1, 2020, 1, objects("m", 7))
    runs, pages = log.frames(spark)
    root = fresh_lake(spark)
    first = LD.load_month(spark, runs, pages, root, 2020, 1)
    assert first.count() == 7
    again = LD.load_month(spark, runs, pages, root, 2020, 1)
    assert again.count() == 7
    lake = L.read_lake(spark, root)
    assert {(r.year, r.month): r["count"] for r in lake.groupBy("year", "month").count().collect()} == {
        (2020, 1): 7,
        (2020, 3): 1,
    }


def test_empty_fetch_keeps_old_rows(spark):
    log = FetchLog().run(1, 1, 2020, 3, [])
    runs, pages = log.frames(spark)
    root = fresh_lake(spark)
    assert [r.unique_key for r in LD.load_month(spark, runs, pages, root, 2020, 3).collect()] == ["old1"]


def test_bad_page_fails_without_writing(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 3, [], bodies=[json.dumps(objects("z", 3, 3)), '[{"unique_key": "z9"'])
    runs, pages = log.frames(spark)
    root = fresh_lake(spark)
    with pytest.raises(LD.LoadError):
        LD.load_month(spark, runs, pages, root, 2020, 3)
    assert [r.unique_key for r in L.read_lake_month(spark, root, 2020, 3).collect()] == ["old1"]


def test_latest_succeeded_run_of_each_slice_is_used(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 1, objects("v1-", 2))
    log.run(2, 1, 2020, 1, objects("v2-", 3))
    log.run(3, 1, 2020, 1, objects("v3-", 4), state="failed")
    log.run(4, 2, 2020, 1, objects("s2-", 1))
    runs, pages = log.frames(spark)
    keys = sorted(r.unique_key for r in LD.load_month(spark, runs, pages, fresh_lake(spark), 2020, 1).collect())
    assert keys == ["s2-0", "v2-0", "v2-1", "v2-2"]


def test_month_arguments_are_validated(spark):
    with pytest.raises(ValueError):
        LD.load_month(spark, None, None, "unused", 2020, 13)


def test_backfill_is_repeatable_and_keeps_failed_months(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 1, objects("b", 4))
    log.run(2, 2, 2020, 2, objects("c", 2, 2), state="failed")
    runs, pages = log.frames(spark)
    seed = [
        dict(unique_key="keep-feb", created_date="2020-02-03 10:00", month=2),
        dict(unique_key="old-jan", created_date="2020-01-03 10:00", month=1),
    ]
    root = fresh_lake(spark, seed)
    config = PipelineConfig(history_start=dt.date(2020, 1, 1))
    first = sorted(r.unique_key for r in LD.backfill(spark, runs, pages, root, dt.date(2020, 4, 2), config).collect())
    again = sorted(r.unique_key for r in LD.backfill(spark, runs, pages, root, dt.date(2020, 4, 2), config).collect())
    assert first == again == ["b0", "b1", "b2", "b3", "keep-feb"]


def test_month_calendar(spark):
    months = LL.month_calendar(spark, dt.date(2020, 1, 15), dt.date(2020, 3, 1)).collect()
    assert [(r.year, r.month) for r in months] == [(2020, 1), (2020, 2)]
    assert LL.month_calendar(spark, dt.date(2020, 1, 1), dt.date(2020, 1, 1)).count() == 0
    assert LL.month_calendar(spark, dt.date(2020, 1, 1), dt.date(2026, 3, 2)).count() == 74


def test_resume_backfill_reasons(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 1, objects("r", 2))
    log.run(2, 2, 2020, 2, [], state="failed")
    log.run(3, 3, 2020, 3, [], state="started")
    runs, _ = log.frames(spark)
    lake = raw_frame(spark, [dict(unique_key="x", created_date="2020-04-02 10:00", month=4)])
    config = PipelineConfig(history_start=dt.date(2020, 1, 1))
    got = {(r.month, r.reason, r.pending_slices) for r in LL.resume_backfill(spark, runs, lake, dt.date(2020, 6, 1), config).collect()}
    assert got == {(2, "failed", 1), (3, "stopped", 1), (5, "missing", 0)}


def test_reload_diff(spark):
    log = FetchLog()
    log.run(1, 7, 2020, 1, [request_object("k1", "2020-01-01T00:00:00.000"), request_object("k2", "2020-01-02T00:00:00.000")])
    log.run(
        2,
        7,
        2020,
        1,
        [
            request_object("k1", "2020-01-01T00:00:00.000", status="Closed"),
            request_object("k3", "2020-01-03T00:00:00.000"),
            request_object("k3", "2020-01-03T00:00:00.000"),
        ],
    )
    runs, pages = log.frames(spark)
    got = {(r.unique_key, r.change, tuple(r.changed_fields), r.latest_run_id, r.previous_run_id) for r in LL.reload_month_diff(pages, runs).collect()}
    assert got == {("k1", "changed", ("status",), 2, 1), ("k2", "removed", (), 2, 1), ("k3", "added", (), 2, 1)}


def test_lake_round_trip_and_registration(spark):
    rows = [
        dict(unique_key="a", created_date="2020-01-03 10:00", month=1, resolution_description="x" * 5000 + "é"),
        dict(unique_key="a", created_date="2020-01-03 10:00", month=1, resolution_description="x" * 5000 + "é"),
        dict(unique_key="b", created_date="2020-11-03 10:00", month=11, borough=" bronx\t"),
    ]
    df = raw_frame(spark, rows)
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    L.import_into_lake(df, root)
    table = L.register_lake_table(spark, root, "test_lake_table")
    assert table.schema == RAW_SCHEMA
    assert spark_rows(table) == spark_rows(df)
    compacted = L.compact_lake(spark, root, "test_lake_table", "v1")
    assert spark_rows(compacted) == spark_rows(df)
    sizes = {(r.year, r.month): r.files for r in L.month_bytes(spark, root).collect()}
    assert sizes == {(2020, 1): 1, (2020, 11): 1}
    # A reload after compaction shows by name and by path, and so after the next compaction.
    new = raw_frame(spark, [dict(unique_key="c", created_date="2020-11-04 10:00", month=11)])
    expected = spark_rows(df.where("month = 1").unionByName(new))
    L.write_months(new, root)
    spark.catalog.refreshTable("test_lake_table")
    assert spark_rows(spark.table("test_lake_table")) == spark_rows(L.read_lake(spark, root)) == expected
    one = L.compact_lake(spark, root, "test_lake_table", "v2", months=[(2020, 11)])
    assert spark_rows(one) == spark_rows(L.read_lake(spark, root)) == expected


def test_compaction_shuffles_the_rows_once(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    df = raw_frame(spark, [dict(unique_key=str(i), created_date="2020-01-03 10:00", month=1 + i % 2) for i in range(60)])
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    L.import_into_lake(df, root)
    L.register_lake_table(spark, root, "test_compaction_table")
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    size = max(r.bytes for r in L.month_bytes(spark, root).collect())
    compacted = L.compact_lake(spark, root, "test_compaction_table", "v1", target_bytes=size // 3)
    assert spark_rows(compacted) == spark_rows(df)
    assert sum(p.count("Exchange hashpartitioning") for p in plans) == 1
    assert all(r.files <= 5 for r in L.month_bytes(spark, root).collect())


def test_a_backfill_after_a_broken_write_loads_the_rest(spark, monkeypatch):
    from civicflow.sources import loader as LD

    log = FetchLog()
    log.run(1, 1, 2020, 1, [request_object("a", "2020-01-05T10:00:00.000")])
    log.run(2, 2, 2021, 1, [request_object("b", "2021-01-05T10:00:00.000")])
    runs, pages = log.frames(spark)
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    old = [dict(unique_key="old", created_date="2021-01-02 10:00", year=2021), dict(unique_key="kept", created_date="2022-01-02 10:00", year=2022)]
    L.import_into_lake(raw_frame(spark, old), root)
    write, written = L.write_months, []

    def breaks_once(rows, target):
        if written == [1]:
            written.append("broken")
            raise OSError("made-up storage failure")
        write(rows, target)
        written.append(1)

    monkeypatch.setattr(L, "write_months", breaks_once)
    with pytest.raises(OSError):
        LD.backfill(spark, runs, pages, root, dt.date(2021, 6, 1))
    assert {r.unique_key for r in L.read_lake(spark, root).collect()} == {"a", "old", "kept"}
    again = LD.backfill(spark, runs, pages, root, dt.date(2021, 6, 1))
    assert {r.unique_key for r in again.collect()} == {"a", "b", "kept"}
    assert written == [1, "broken", 1]  # the finished year isn't loaded twice


def test_only_whole_arrays_of_objects_are_good_pages(spark):
    # Made-up bodies with text before, after or inside the array.
    good = ['[{"unique_key": "a"}]', '[{"unique_key": "a"}]\n', ' [{"unique_key": "a"}] ', "[]"]
    bad = ["[{}][{}]", "[{}] junk ]", "[{}],[{}]", '[{}],"q":[{}]', "[{}", "[null]", "[1]", "{}", "", "x", "[{}]]", '"[]"']
    log = FetchLog()
    for i, body in enumerate(good + bad):
        log.run(i, i, 2021, 3, [], bodies=[body])
    _, pages = log.frames(spark)
    assert {r.run_id for r in PG.quarantine_bad_pages(pages).collect()} == set(range(len(good), len(good + bad)))


def test_field_text_with_a_final_line_break_is_no_value(spark):
    log = FetchLog()
    log.run(1, 1, 2021, 3, [request_object("a", "2021-03-01T00:00:00.000\n", latitude="40.7\n", longitude="-73.9")])
    row = PG.parse_pages(log.frames(spark)[1]).first()
    assert (row.created_date, row.latitude, row.longitude) == (None, None, -73.9)


def test_month_without_a_field_reads_as_typed_null(spark):
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    full = raw_frame(spark, [dict(unique_key="f", created_date="2021-08-02 10:00", year=2021, month=8, descriptor_2="d")])
    L.write_months(full, root)
    # A month written by a fetch that returned no descriptor_2 at all.
    thin = raw_frame(spark, [dict(unique_key="t", created_date="2020-01-02 10:00")]).drop("descriptor_2", "year", "month")
    thin.write.mode("overwrite").parquet(f"{root}/year=2020/month=01")
    lake = L.read_lake(spark, root)
    assert lake.schema == RAW_SCHEMA
    rows = {r.unique_key: r for r in lake.collect()}
    assert rows["t"].descriptor_2 is None and rows["t"].month == 1 and rows["f"].descriptor_2 == "d"
    drift = {(r.year, r.month, r.column_name) for r in L.missing_fields_by_month(lake).collect()}
    assert (2020, 1, "descriptor_2") in drift and (2021, 8, "descriptor_2") not in drift


def test_views_over_the_lake(spark):
    from civicflow.plans.refresh import expose_views

    expose_views(spark, raw_frame(spark, [dict(unique_key="j1", created_date="2020-01-05 10:00")]))
    assert spark.table("staged_requests").count() == spark.table("enriched_requests").count() == 1


def test_page_rules_match_cross_check_sql_on_odd_bodies(spark):
    import duckdb

    from tests.compare import assert_same

    # Made-up bodies: good, cut off, non-object element, trailing junk, object, empty, error.
    bodies = [
        (200, json.dumps([{"unique_key": "a", "created_date": "2021-02-30T01:00:00.000", "latitude": "NaN", "longitude": "-73.9"}])),
        (200, '[{"unique_key": "b", "created_da'),
        (200, '[{"unique_key": "c"}, 7]'),
        (200, '[{"unique_key": "d"}] junk'),
        (200, '{"unique_key": "e"}'),
        (200, "[]"),
        (429, "Too Many Requests"),
        (200, json.dumps([{"unique_key": "f", "created_date": "2021-03-01T00:00:00.000", "latitude": "40.7", "city": "Ñ"}])),
    ]
    log = FetchLog()
    for i, (status, body) in enumerate(bodies):
        log.run(i + 1, i + 1, 2021, 3, [], bodies=[body], status=status)
    _, pages = log.frames(spark)
    path = f"{new_work_folder(spark, 'test-pages')}/request_pages"
    pages.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW request_pages AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_same(PG.parse_pages(pages), con, PG.PARSE_PAGES_SQL)
    assert_same(PG.quarantine_bad_pages(pages), con, PG.QUARANTINE_BAD_PAGES_SQL)
    assert {r.run_id for r in PG.quarantine_bad_pages(pages).collect()} == {2, 3, 4, 5, 7}
