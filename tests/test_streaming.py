"""Streaming jobs: restart without loss or double counting, equal to batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.schema import STATUS_UPDATES_SCHEMA
from civicflow.sources import pages as PG
from civicflow.sources.tables import new_work_folder
from civicflow.streaming import feed as FD
from civicflow.streaming import pages as SP
from tests.compare import spark_rows
from tests.pages import FetchLog, request_object

T0 = dt.datetime(2024, 3, 1, 8, 0)


def _update(uid, key, observed_h, received_h, status, closed=None):
    return (
        uid,
        key,
        T0 + dt.timedelta(hours=observed_h),
        T0 + dt.timedelta(hours=received_h),
        status,
        T0 + dt.timedelta(hours=closed) if closed is not None else None,
        None,
    )


# Invented feed: a replay (id 2 twice), a late update (id 5 observed before id 4
# but received two days later), a tie on observed_at (ids 6 and 7).
WAVE_1 = [
    _update(1, "k1", 0, 0.1, "Open"),
    _update(2, "k1", 5, 5.2, " Closed ", closed=5),
    _update(2, "k1", 5, 5.2, " Closed ", closed=5),
    _update(4, "k2", 30, 30.5, "In Progress"),
]
WAVE_2 = [
    _update(5, "k2", 26, 80, "CLOSED", closed=26),
    _update(6, "k3", 40, 81, "Closed", closed=40),
    _update(7, "k3", 40, 81.5, "Started"),
    _update(2, "k1", 5, 5.2, " Closed ", closed=5),
]


def _write_wave(spark, source, wave, rows):
    spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{source}/wave={wave}")


def _batch_latest(df):
    latest = df.groupBy("unique_key").agg(
        F.max(F.struct("observed_at", "update_id", "status", "closed_date")).alias("u"),
        F.countDistinct("update_id").alias("updates"),
    )
    return latest.select(
        "unique_key",
        "u.update_id",
        "u.observed_at",
        "u.status",
        F.lower(F.trim("u.status")).alias("status_clean"),
        "u.closed_date",
        "updates",
    )


def test_latest_status_survives_restart(spark):
    work = new_work_folder(spark, "test-stream")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    _write_wave(spark, source, 0, WAVE_1)
    FD.run_latest_status(spark, source, out, ckpt)
    compacted_at = FD.compact_updates(spark, out)
    assert compacted_at >= 0
    _write_wave(spark, source, 1, WAVE_2)
    result = FD.run_latest_status(spark, source, out, ckpt)
    FD.run_latest_status(spark, source, out, ckpt)  # nothing new: no change
    everything = spark.createDataFrame(WAVE_1 + WAVE_2, STATUS_UPDATES_SCHEMA)
    assert spark_rows(result) == spark_rows(_batch_latest(everything))
    rows = {r.unique_key: r for r in result.collect()}
    assert rows["k1"].updates == 2 and rows["k2"].update_id == 4 and rows["k3"].update_id == 7


def test_daily_closures_count_late_arrivals(spark):
    work = new_work_folder(spark, "test-stream")
    source = f"{work}/source"
    _write_wave(spark, source, 0, WAVE_1)
    FD.run_daily_closures(spark, source, f"{work}/out", f"{work}/ckpt")
    _write_wave(spark, source, 1, WAVE_2)
    got = {r.day: (r.closures, r.requests, r.late_arrivals) for r in FD.run_daily_closures(spark, source, f"{work}/out", f"{work}/ckpt").collect()}
    assert got == {dt.date(2024, 3, 1): (1, 1, 0), dt.date(2024, 3, 2): (1, 1, 1), dt.date(2024, 3, 3): (1, 1, 1)}


def test_page_ingest_exactly_once_and_quarantine(spark):
    log = FetchLog()
    log.run(1, 1, 2020, 1, [request_object(f"a{i}", f"2020-01-0{i + 1}T10:00:00.000") for i in range(5)])
    log.run(2, 2, 2020, 2, [], bodies=['[{"unique_key": "cut'])  # made-up truncated page
    runs, pages = log.frames(spark)
    work = new_work_folder(spark, "test-stream")
    source = f"{work}/source"
    ordered = pages.orderBy("page_id").collect()
    half = len(ordered) // 2
    for wave, chunk in enumerate((ordered[:half], ordered[half:])):
        spark.createDataFrame(chunk, pages.schema).write.mode("overwrite").parquet(f"{source}/wave={wave}")
        result = SP.run_page_ingest(spark, source, f"{work}/out", f"{work}/quarantine", f"{work}/ckpt")
    expected = PG.parse_pages(pages).select(
        "page_id", "run_id", "object_index", "unique_key", "created_date", "status", "borough", "complaint_type",
        F.year("created_date").cast("bigint").alias("year"), F.month("created_date").cast("bigint").alias("month"),
    )
    assert spark_rows(result) == spark_rows(expected)
    bad = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(r.run_id, r.reason) for r in bad] == [(2, "malformed")]


def test_compaction_keeps_the_current_rows(spark):
    work = new_work_folder(spark, "test-stream")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    _write_wave(spark, source, 0, WAVE_1)
    _write_wave(spark, source, 1, WAVE_2)
    before = spark_rows(FD.run_latest_status(spark, source, out, ckpt))
    first = FD.compact_updates(spark, out)
    again = FD.compact_updates(spark, out)
    assert first == again
    assert spark_rows(FD.latest_status_updates(FD.stored_updates(spark, out))) == before


def test_continuous_latest_status_query_starts_and_stops(spark):
    work = new_work_folder(spark, "test-stream")
    source = f"{work}/source"
    _write_wave(spark, source, 0, WAVE_1)
    query = FD.start_storing_updates(spark, source, f"{work}/out", f"{work}/ckpt", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.unique_key for r in FD.stored_updates(spark, f"{work}/out").collect()}
    assert got == {"k1", "k2"}


def test_empty_feed_gives_an_empty_table(spark):
    work = new_work_folder(spark, "test-stream")
    source = f"{work}/source"
    spark.createDataFrame([], STATUS_UPDATES_SCHEMA).write.parquet(f"{source}/wave=0")
    assert FD.run_latest_status(spark, source, f"{work}/out", f"{work}/ckpt").count() == 0
    assert FD.stored_updates(spark, f"{work}/out").count() == 0


def test_a_feed_file_delivered_ten_days_late_counts(spark):
    work = new_work_folder(spark, "test-stream")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    _write_wave(spark, source, 0, [_update(20, "new", 300, 300, "Open")])
    FD.run_latest_status(spark, source, out, ckpt)
    _write_wave(spark, source, 1, WAVE_1)
    got = {r.unique_key: r.updates for r in FD.run_latest_status(spark, source, out, ckpt).collect()}
    assert got == {"new": 1, "k1": 2, "k2": 1}


def test_final_hours_do_not_depend_on_batches_or_time_zone(spark):
    # Hours after T0. Id 3 is received just in time, id 4 exactly two days after its hour ends.
    feed = [
        _update(1, "a", 0.5, 1, "Closed"), _update(1, "a", 0.5, 1, "Closed"), _update(2, "a", 0.6, 2, "closed "), _update(3, "b", 0.1, 48.9, "CLOSED"),
        _update(4, "c", 0.1, 49, "Closed"), _update(5, "d", 60, 59, "Closed"), _update(6, "e", 52, 52, "Closed"), _update(7, "f", 2, 3, "Open"),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session, cut in (("UTC", 4), ("America/New_York", 2)):
            spark.conf.set("spark.sql.session.timeZone", session)
            work = new_work_folder(spark, "test-stream")
            for wave, rows in enumerate((feed[:cut], feed[cut:])):
                _write_wave(spark, f"{work}/source", wave, rows)
                result = FD.run_watermarked_closures(spark, f"{work}/source", f"{work}/out", f"{work}/ckpt")
            assert [tuple(r) for r in result.collect()] == [(T0, T0 + dt.timedelta(hours=1), 3, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
