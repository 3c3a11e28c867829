"""The paged API data source and its loads, against a file-backed API."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from civicflow.plans.entrypoints import api_to_marts
from civicflow.sources import lake as L
from civicflow.sources.api import FetchError, RequestApi, RequestApiReader, failed_scans, fetch_months, fetched_requests, patient_fetch, resume_fetch, resumed_pages
from civicflow.sources.loader import backfill_from_api, load_from_api, load_log_path
from civicflow.sources.tables import new_work_folder
from tests.rows import raw_frame


def _objects(month: str, n: int) -> list:
    # Invented requests for the test.
    return [
        {"unique_key": f"{month}-{i}", "created_date": f"{month}-{i + 1:02d}T08:00:00.000", "borough": "QUEENS", "latitude": "40.7", "status": "Open"}
        for i in range(n)
    ]


def fake_api(data: dict, **options) -> RequestApi:
    path = os.path.join(tempfile.mkdtemp(prefix="civicflow-api-"), "api.json")
    with open(path, "w") as fh:
        json.dump(data, fh)
    return RequestApi(("http://unused",), 3, wait=0.001, connect="tests.fake_api:connect", connect_config=path, **options)


def _lake(spark) -> str:
    root = f"{new_work_folder(spark, 'test-lake')}/requests"
    L.write_months(raw_frame(spark, [dict(unique_key="stored", created_date="2020-01-02 10:00", month=1)]), root)
    return root


def _by_month(rows) -> dict:
    return {(r.year, r.month): r["count"] for r in rows.groupBy("year", "month").count().collect()}


def test_pages_every_month_and_waits_while_busy(spark):
    api = fake_api({"busy": 3, "2020-01": [], "2020-02": _objects("2020-02", 2), "2020-03": _objects("2020-03", 3), "2020-04": _objects("2020-04", 7)})
    pages = fetch_months(spark, api, [(2020, 1), (2020, 2), (2020, 3), (2020, 4)])
    assert failed_scans(pages).count() == 0
    rows = fetched_requests(pages)
    assert _by_month(rows) == {(2020, 2): 2, (2020, 3): 3, (2020, 4): 7}
    places = {(r.page_offset, r.object_index) for r in rows.where(F.col("month") == 4).collect()}
    assert places == {(0, 0), (0, 1), (0, 2), (3, 0), (3, 1), (3, 2), (6, 0)}
    typed = rows.where(F.col("month") == 2).orderBy("unique_key").first()
    assert typed.latitude == 40.7 and typed.created_date.day == 1


def test_failed_scan_is_reported_and_stops_no_other(spark):
    pages = fetch_months(spark, fake_api({"2020-01": 500, "2020-02": _objects("2020-02", 4)}), [(2020, 1), (2020, 2)])
    (failure,) = failed_scans(pages).collect()
    assert failure.month == 1 and "HTTP 500" in failure.reason
    assert _by_month(fetched_requests(pages)) == {(2020, 2): 4}


def test_patience_ends():
    api = RequestApi(("http://unused",), wait=0.001, patience=0.01)
    asked = []
    busy = lambda url, *_: (asked.append(url), (429, ""))[1]
    with pytest.raises(FetchError, match="429"):
        patient_fetch(api, busy, "http://unused", {})
    assert len(asked) > 2


def test_requests_at_once_are_limited(spark):
    options = {"months": json.dumps([(2020, m) for m in range(1, 13)])}
    for limit, slices, scans in ((5, 0, 12), (3, 7, 60)):
        api = fake_api({}, at_once=limit, days_per_slice=slices)
        parts = RequestApiReader({**options, "api": json.dumps(asdict(api))}).partitions()
        assert len(parts) == limit and sum(len(p.value) for p in parts) == scans


def test_day_slices_return_the_same_rows(spark):
    data = {"2020-04": _objects("2020-04", 7)}
    whole, sliced = (fetched_requests(fetch_months(spark, fake_api(data, days_per_slice=n), [(2020, 4)])) for n in (0, 2))
    assert sorted(r.unique_key for r in sliced.collect()) == sorted(r.unique_key for r in whole.collect())


def test_load_keeps_months_that_come_back_empty_or_fail(spark):
    for january in ([], 500):
        root = _lake(spark)
        api = fake_api({"2020-01": january, "2020-02": _objects("2020-02", 4)})
        for _ in range(2):  # loading twice gives the same lake
            got = load_from_api(spark, api, [(2020, 1), (2020, 2)], root)
            assert {r.month: r.outcome for r in got.collect()} == {1: "failed" if january else "empty", 2: "ok"}
            assert _by_month(L.read_lake(spark, root)) == {(2020, 1): 1, (2020, 2): 4}
        log = spark.read.parquet(load_log_path(root))
        assert log.count() == 4 and log.where("reason like '%HTTP 500%'").count() == (2 if january else 0)


def test_backfill_stores_the_months_before_a_later_failure(spark):
    root = _lake(spark)
    api = fake_api({"2020-02": _objects("2020-02", 4), "2020-03": 500})
    got = backfill_from_api(spark, api, [(2020, 2), (2020, 3)], root, months_at_once=1)
    assert {r.month: r.objects for r in got.collect()} == {2: 4, 3: None}
    assert _by_month(L.read_lake(spark, root)) == {(2020, 1): 1, (2020, 2): 4}


def test_one_command_goes_from_the_api_to_marts(spark):
    heat = [dict(o, complaint_type="HEAT/HOT WATER", agency="HPD", latitude="40.7", longitude="-73.9") for o in _objects("2020-02", 4)]
    folder = lambda: new_work_folder(spark, "test-run")
    got = api_to_marts(spark, fake_api({"2020-02": heat, "2020-03": 500}), f"{folder()}/lake", folder(), as_of=dt.date(2020, 4, 5))
    rows = {r.mart: r for r in got.collect()}
    assert {m: (r.written, r.rows) for m, r in rows.items()} == {"heat_mart": (True, 1), "response_time_mart": (True, 1), "geo_mart": (True, 4)}
    assert all((r.months_loaded, r.months_empty, r.months_failed) == (1, 1, 1) for r in rows.values())
    single = api_to_marts(spark, fake_api({}), f"{folder()}/lake", folder(), 2020, 1).collect()
    assert {(r.rows, r.months_loaded, r.months_empty) for r in single} == {(0, 0, 1)}
    with pytest.raises(ValueError):
        api_to_marts(spark, fake_api({}), folder(), folder(), year=2020)


@pytest.mark.parametrize("by_key", [False, True])
def test_a_broken_fetch_goes_on_at_the_first_page_not_stored(spark, by_key):
    data = {"2020-01": _objects("2020-01", 3), "2020-02": _objects("2020-02", 20), "2020-03": 500, "2020-04": []}
    api, months = fake_api(data, by_key=by_key), [(2020, m) for m in range(1, 5)]
    store = f"{new_work_folder(spark, 'test-store')}/pages"
    assert not resume_fetch(spark, api, months, store, pages_per_run=2)
    # Made-up break: the next run may only ask for what is missing.
    stored = {(r.month, r.page_offset) for r in resumed_pages(spark, store).collect()}
    assert stored == {(1, 0), (1, 3), (2, 0), (2, 3), (3, 0), (4, 0)}
    while not resume_fetch(spark, api, months, store, pages_per_run=2):
        pass
    pages = resumed_pages(spark, store)
    assert pages.groupBy("month", "page_offset").count().where("count > 1").count() == 0
    assert {(r.page_offset, r.run) for r in pages.where("month = 2").collect()} == {(3 * i, 1 + i // 2) for i in range(7)}
    (failure,) = failed_scans(pages).collect()
    assert failure.month == 3 and "HTTP 500" in failure.reason
    rows = fetched_requests(pages)
    assert sorted(r.unique_key for r in rows.collect()) == sorted(o["unique_key"] for m in ("2020-01", "2020-02") for o in data[m])
    assert resume_fetch(spark, api, months, store) and resumed_pages(spark, store).count() == pages.count()


def test_a_resumed_fetch_never_reads_all_stored_pages(spark, monkeypatch):
    api, store = fake_api({"2020-02": _objects("2020-02", 11)}), f"{new_work_folder(spark, 'test-store')}/pages"
    read = []
    monkeypatch.setattr("civicflow.sources.api.resumed_pages", lambda *args: (read.append(args), resumed_pages(*args))[1])
    runs = 1
    while not resume_fetch(spark, api, [(2020, 2)], store, pages_per_run=1):
        runs += 1
    assert runs == 4 and not read
    assert sorted((r.run, r.page_offset) for r in resumed_pages(spark, store).collect()) == [(1, 0), (2, 3), (3, 6), (4, 9)]
    # New months join a fetch whose other scans have ended.
    assert resume_fetch(spark, api, [(2020, 2), (2020, 3)], store)
    assert [(r.month, r.page_offset) for r in resumed_pages(spark, store).where("run = 5").collect()] == [(3, 0)]
