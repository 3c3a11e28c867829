"""Marts updated by changes equal marts rebuilt from the whole lake."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from civicflow.operators import marts as M
from civicflow.operators.staging import enrich_requests
from civicflow.plans import incremental as I
from civicflow.plans.refresh import BUILD_ANYWAY, read_mart, refresh_marts
from civicflow.sources import lake as L
from civicflow.sources.tables import new_work_folder, read_table, written
from tests.compare import spark_rows
from tests.pages import FetchLog, request_object
from tests.rows import raw_frame

MARTS = {"heat_mart": M.HEAT_MART_COLUMNS, "response_time_mart": M.RESPONSE_MART_COLUMNS, "geo_mart": M.GEO_MART_COLUMNS}


def stored_marts(spark, warehouse):
    marts = {name: spark_rows(read_mart(spark, warehouse, name).select(*columns)) for name, columns in MARTS.items()}
    return marts | {"report": spark_rows(spark.read.parquet(f"{warehouse}/_quality_report"))}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_reloads_give_what_a_full_rebuild_gives(spark, folder, seed):
    raw = read_table(spark, folder, "raw_requests")
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    live, full = new_work_folder(spark, "test-live"), new_work_folder(spark, "test-full")
    L.import_into_lake(raw, root)
    I.start_marts(spark, root, live, dt.datetime(2026, 1, 1))
    pick = random.Random(seed)
    for turn in range(2):
        months = sorted({(pick.randint(2020, 2025), pick.randint(1, 12)) for _ in range(2)})
        lake = L.read_lake(spark, root)
        held = F.lit(False)
        for year, month in months:
            held = held | ((F.col("year") == year) & (F.col("month") == month))
        before = written(lake.where(held), "test-before")
        # Invented reloads: some requests vanish, some close or move, and some of other months turn up here.
        part = F.pmod(F.crc32(F.concat("unique_key", F.lit(str(turn))).cast("binary")), F.lit(10))
        reloaded = before.where(part > 1).withColumn("status", F.when(part > 6, "Closed").otherwise(F.col("status")))
        reloaded = reloaded.withColumn("borough", F.when(part == 5, "nowhere").otherwise(F.col("borough")))
        late = lake.where(~held & (F.col("year") == months[0][0])).where(part == 0).withColumns(
            {"year": F.lit(months[0][0]).cast("bigint"), "month": F.lit(months[0][1]).cast("bigint"), "closed_date": F.col("created_date") + F.expr("INTERVAL 3 DAYS")}
        )
        L.write_months(written(reloaded.unionByName(late), "test-reloaded"), root)
        I.apply_changes(spark, L.read_lake(spark, root), before, months, live)
    refresh_marts(spark, L.read_lake(spark, root), full, failures=BUILD_ANYWAY)
    assert stored_marts(spark, live) == stored_marts(spark, full)


def test_one_month_reads_only_files_that_can_share_its_requests(spark, folder):
    raw = read_table(spark, folder, "raw_requests").where("unique_key is not null")
    keys = raw.where("year = 2023 and month = 5").select("unique_key")
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    L.import_into_lake(raw, root)
    near = L.read_lake(spark, root).where(I._within_ranges(keys))
    assert near.select("year", "month").distinct().count() < 15
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(unique_key" in plan and "LessThanOrEqual(unique_key" in plan


def test_counts_give_the_marts_and_any_rollup(spark, folder):
    enriched = written(enrich_requests(read_table(spark, folder, "raw_requests")), "test-enriched")
    counts = M.complaint_counts(enriched)
    assert spark_rows(M.heat_mart_from_counts(counts)) == spark_rows(M.heat_mart(enriched))
    assert spark_rows(M.response_time_mart_from_counts(counts)) == spark_rows(M.response_time_mart(enriched))
    assert M.change_counts(counts, counts, counts).exceptAll(counts).count() == 0


def test_a_part_replaced_later_comes_from_its_latest_version(spark):
    from civicflow.sources import warehouse as W

    path = f"{new_work_folder(spark, 'test-parts')}/table"
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "value string, year bigint")
    W.replace_partitioned_table(rows(("a", 2020), ("b", 2021), ("c", 2022)), path)
    W.publish_version(spark, path, W.write_version(rows(("d", 2021), ("e", 2022)), path), [2021, 2022])
    W.publish_version(spark, path, W.write_version(rows(("f", 2022)), path), [2022])
    read = lambda: {(r.value, r.year) for r in W.read_partitioned_table(spark, path).collect()}
    assert read() == {("a", 2020), ("d", 2021), ("f", 2022)}
    W.replace_partitioned_table(rows(("g", 2020)), path)
    assert read() == {("g", 2020)}


def test_only_replaced_months_are_compared(spark, monkeypatch):
    log = FetchLog()
    log.run(1, 1, 2020, 1, [request_object("a", "2020-01-05T10:00:00.000", agency="HPD")])
    log.run(2, 2, 2020, 2, [request_object("b", "2020-02-05T10:00:00.000", agency="HPD")], bodies=["[{cut off"])
    log.run(3, 3, 2020, 3, [])
    root, warehouse = f"{new_work_folder(spark, 'test-lake')}/requests", new_work_folder(spark, "test-marts")
    L.import_into_lake(raw_frame(spark, [dict(unique_key=f"old{m}", created_date=f"2020-0{m}-02 10:00", month=m) for m in (1, 2, 3)]), root)
    I.start_marts(spark, root, warehouse, dt.datetime(2026, 1, 1))
    compared, apply = [], I.apply_changes
    monkeypatch.setattr(I, "apply_changes", lambda *args: compared.append(args[3]) or apply(*args))
    refresh = lambda at: I.refresh_changed_months(spark, *log.frames(spark), root, warehouse, at, since=dt.datetime(2026, 1, 1))
    found = {(r.month, r.open_complaints, r.changed) for r in refresh(dt.datetime(2026, 3, 2)).collect()}
    assert found == {(1, 1, True), (2, 0, False), (3, 0, False)}
    assert {r.changed for r in refresh(dt.datetime(2026, 3, 3)).collect()} == {False}
    assert compared == [[(2020, 1)]]
