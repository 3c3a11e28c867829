"""Paged REST API scan as a Spark Python data source.

One scan pages through one month (or some days of it) of one API with
``$select``, ``$where`` (half-open range of ``created_date``), ``$order``
(``created_date, unique_key``: a total order, so pages neither repeat nor skip
rows), ``$limit`` and ``$offset``, and stops at a short page.  Python only asks
and waits: pages leave the executors as text, are stored as they come, and are
parsed by Spark.  A scan that fails says so in a row of its own and stops no other.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civicflow.schema import REQUEST_FIELDS
from civicflow.sources.pages import WIRE_ARRAY, typed_fields
from civicflow.sources.tables import new_work_folder

SOURCE_NAME = "civicflow_requests_api"
SCAN = ("url", "year", "month")
# ``reason`` is set in the last row of a failed scan, which has no body.
PAGE_SCHEMA = "url string, year bigint, month bigint, page_offset bigint, body string, reason string"
TOO_MANY_REQUESTS = 429
LONGEST_WAIT = 60.0

Fetch = Callable[[str, dict, dict, float], tuple[int, str]]


@dataclass(frozen=True)
class RequestApi:
    """The APIs to read and how gently to ask them.

    At most ``at_once`` requests run at the same time.  A request answered with 429
    is repeated after ``wait`` seconds, then after twice as long, up to a minute;
    its scan fails when that would take more than ``patience`` seconds in all.
    ``days_per_slice`` splits months, so that several tasks page through a large one.
    With ``by_key`` a page is asked for as what follows the last request of the page
    before, which spares the API from counting through all earlier rows.
    ``connect`` names a ``module:function`` importable on the executors.  It gets
    ``connect_config`` once per scan and returns the function that sends requests.
    """

    urls: tuple[str, ...]
    page_size: int = 50_000
    at_once: int = 4
    wait: float = 1.0
    patience: float = 3600.0
    timeout: float = 60.0
    token: str | None = None
    days_per_slice: int = 0
    by_key: bool = False
    connect: str = "civicflow.sources.api:http"
    connect_config: str | None = None


class FetchError(RuntimeError):
    """A page could not be fetched or was not a JSON array of objects."""


def http(config: str | None = None) -> Fetch:
    """Requests over HTTP."""

    def get(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return get


def month_bounds(year: int, month: int) -> tuple[_dt.date, _dt.date]:
    """First day of the month and first day of the next month."""
    return _dt.date(year, month, 1), _dt.date(year + (month == 12), month % 12 + 1, 1)


def page_params(start: _dt.date, end: _dt.date, page_size: int, offset: int, after: tuple[str, str] | None = None) -> dict:
    """Query of one page of the half-open creation range [start, end).

    ``after`` is the creation time and key of the last request before the page; it
    takes the place of the offset.
    """
    if after:
        created, key = (str(value).replace("'", "''") for value in after)
        return page_params(start, end, page_size, 0) | {
            "$where": f"created_date >= '{start.isoformat()}T00:00:00' AND created_date < '{end.isoformat()}T00:00:00'"
            f" AND (created_date > '{created}' OR (created_date = '{created}' AND unique_key > '{key}'))"
        }
    return {
        "$select": ",".join(REQUEST_FIELDS),
        "$where": f"created_date >= '{start.isoformat()}T00:00:00' AND created_date < '{end.isoformat()}T00:00:00'",
        "$order": "created_date, unique_key",
        "$limit": str(page_size),
        "$offset": str(offset),
    }


def patient_fetch(api: RequestApi, fetch: Fetch, url: str, params: dict) -> str:
    """The body of a page, asked for again while the API is busy."""
    headers = {"X-App-Token": api.token} if api.token else {}
    wait, waited = api.wait, 0.0
    while True:
        try:
            status, body = fetch(url, params, headers, api.timeout)
        except OSError as err:
            raise FetchError(f"no answer: {err}") from err
        if status == 200:
            return body
        if status != TOO_MANY_REQUESTS or waited + wait > api.patience:
            raise FetchError(f"HTTP {status}")
        time.sleep(wait)
        waited, wait = waited + wait, min(2 * wait, LONGEST_WAIT)


def scan_pages(
    api: RequestApi, url: str, start: _dt.date, end: _dt.date, offset: int = 0, after: tuple[str, str] | None = None, pages: int = 0
) -> Iterator[tuple[int, str | None, str | None]]:
    """Offset and body of every page of a creation range; if it fails, a last row with the reason.

    A scan can go on at an ``offset``, and stop after some ``pages``.
    """
    module, name = api.connect.split(":")
    fetch = getattr(importlib.import_module(module), name)(api.connect_config)
    last = offset + (pages - 1) * api.page_size
    while True:
        try:
            body = patient_fetch(api, fetch, url, page_params(start, end, api.page_size, offset, after))
            page = json.loads(body)
            if not isinstance(page, list) or not all(isinstance(o, dict) for o in page):
                raise FetchError("not an array of objects")
        except (FetchError, json.JSONDecodeError) as err:
            yield offset, None, f"{start} offset {offset}: {err}"
            return
        yield offset, body, None
        if len(page) < api.page_size or offset == last:
            return
        offset += api.page_size
        after = (page[-1].get("created_date"), page[-1].get("unique_key")) if api.by_key else None


class ScanPartition(InputPartition):
    """Scans that one task does one after the other."""

    def __init__(self, scans: list[tuple]):
        super().__init__(scans)


class RequestApiReader(DataSourceReader):
    def __init__(self, options: dict):
        api = json.loads(options["api"])
        self.api = RequestApi(**{**api, "urls": tuple(api["urls"])})
        self.months = json.loads(options.get("months", "[]"))
        self.resumed = json.loads(options.get("resumed", "[]"))

    def partitions(self) -> list[ScanPartition]:
        """All scans, dealt to as many tasks as requests may run at once."""
        # Scans that go on ask for one page each.
        scans = [(url, year, month, *month_bounds(year, month), offset, after, 1) for url, year, month, offset, after in self.resumed]
        for year, month in self.months:
            start, end = month_bounds(year, month)
            step = _dt.timedelta(days=self.api.days_per_slice) if self.api.days_per_slice > 0 else end - start
            while start < end:
                until = min(start + step, end)
                scans += [(url, year, month, start, until) for url in self.api.urls]
                start = until
        tasks = max(1, min(self.api.at_once, len(scans)))
        return [ScanPartition(scans[i::tasks]) for i in range(tasks)]

    def read(self, partition: ScanPartition) -> Iterator[tuple]:
        for url, year, month, *scan in partition.value:
            for offset, body, reason in scan_pages(self.api, url, *scan):
                yield url, year, month, offset, body, reason


class RequestApiSource(DataSource):
    """``spark.read.format("civicflow_requests_api")`` over a list of months."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> RequestApiReader:
        return RequestApiReader(self.options)


def fetch_months(spark: SparkSession, api: RequestApi, months: list[tuple[int, int]]) -> DataFrame:
    """Fetch months and store their pages; return the stored pages and failures.

    Storing them first means that no later step asks the API again.
    """
    spark.dataSource.register(RequestApiSource)
    reader = spark.read.format(SOURCE_NAME).option("api", json.dumps(asdict(api))).option("months", json.dumps(months))
    path = f"{new_work_folder(spark, 'api-pages')}/pages"
    reader.load().write.parquet(path)
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


LAST_PAGE = "page struct<page_offset: bigint, objects: int, reason: string, created: string, key: string>"
PROGRESS_SCHEMA = f"url string, year bigint, month bigint, {LAST_PAGE}, run bigint"


def _page_ends(pages: DataFrame) -> DataFrame:
    """For each stored page, what decides whether and where its scan goes on."""
    last = F.try_element_at(F.from_json("body", WIRE_ARRAY), F.lit(-1))
    page = F.struct("page_offset", F.json_array_length("body").alias("objects"), "reason", last["created_date"].alias("created"), last["unique_key"].alias("key"))
    return pages.select(*SCAN, page.alias("page"))


def _by_scan(rows: DataFrame) -> dict[tuple, Row]:
    """Rows by scan, of which there are as many as months and URLs."""
    return {(r.url, r.year, r.month): r.page for r in rows.collect()}


def _open_scans(api: RequestApi, months: list[tuple[int, int]], reached: dict[tuple, Row]) -> list[tuple]:
    """Scans that have neither ended nor failed, each with the offset and the request to go on after."""
    scans = []
    for url in api.urls:
        for year, month in months:
            page = reached.get((url, year, month))
            if page is None:
                scans.append((url, year, month, 0, None))
            elif page.reason is None and page.objects >= api.page_size:
                after = (page.created, page.key) if api.by_key else None
                scans.append((url, year, month, page.page_offset + api.page_size, after))
    return scans


def _progress_path(store: str) -> str:
    # Folders starting with "_" are invisible to readers of the stored pages.
    return f"{store.rstrip('/')}/_progress"


def _stored_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing is stored before the first run
        return spark.createDataFrame([], schema)


def _next_run(spark: SparkSession, store: str) -> tuple[int, dict[tuple, Row]]:
    """The number of the next run and the last stored page of every scan.

    Every run but the first notes how far the scans had come when it began.  So only the
    pages of the latest run are looked at, however many there are by now.
    """
    notes = _stored_if_any(spark, _progress_path(store), PROGRESS_SCHEMA)
    noted = notes.groupBy(*SCAN).agg(F.max_by("page", "run").alias("page"), F.max("run").alias("run")).collect()
    run = max((r.run for r in noted), default=1)
    reached = {(r.url, r.year, r.month): r.page for r in noted}
    pages = _page_ends(_stored_if_any(spark, f"{store}/run={run}", f"{PAGE_SCHEMA}, step bigint"))
    since = _by_scan(pages.groupBy(*SCAN).agg(F.max("page").alias("page")))
    if not since:  # that run broke off before it stored a page
        return run, reached
    reached |= since
    progress = spark.createDataFrame([(*scan, page, run + 1) for scan, page in reached.items()], PROGRESS_SCHEMA)
    progress.coalesce(1).write.mode("append").parquet(_progress_path(store))
    return run + 1, reached


def resume_fetch(spark: SparkSession, api: RequestApi, months: list[tuple[int, int]], store: str, pages_per_run: int | None = None) -> bool:
    """Go on with a fetch of whole months at the first page that ``store`` lacks.

    All open scans ask for their next page, and those are stored before any scan asks
    again.  So a run that breaks off loses at most one page a scan, and no stored page
    is requested twice.  A failed scan leaves its reason there and isn't taken up again.
    Returns whether all scans have ended or failed; ``pages_per_run`` limits what one
    call fetches of each.
    """
    spark.dataSource.register(RequestApiSource)
    run, reached = _next_run(spark, store)
    step = 0
    while (scans := _open_scans(api, months, reached)) and step != pages_per_run:
        reader = spark.read.format(SOURCE_NAME).option("api", json.dumps(asdict(api))).option("resumed", json.dumps(scans))
        path = f"{store}/run={run}/step={step}"
        reader.load().write.mode("append").parquet(path)
        # Each scan has stored one page in this step.
        reached |= _by_scan(_page_ends(spark.read.schema(PAGE_SCHEMA).parquet(path)))
        step += 1
    return not scans


def resumed_pages(spark: SparkSession, store: str) -> DataFrame:
    """The pages and failures that runs of :func:`resume_fetch` have stored, with the number of the run."""
    return _stored_if_any(spark, store, f"{PAGE_SCHEMA}, run bigint, step bigint").drop("step")


def failed_scans(pages: DataFrame) -> DataFrame:
    """Scans that failed, with the reason."""
    return pages.where(F.col("reason").isNotNull()).select(*SCAN, "page_offset", "reason")


def fetched_requests(pages: DataFrame) -> DataFrame:
    """One typed row per object of every scan that did not fail, repeats kept."""
    failed = failed_scans(pages).select(*SCAN).distinct()
    objects = F.from_json("body", WIRE_ARRAY, {"mode": "FAILFAST"})
    run = [c for c in ("run",) if c in pages.columns]
    rows = pages.join(failed, list(SCAN), "left_anti").select(*SCAN, "page_offset", *run, F.posexplode(objects).alias("object_index", "_o"))
    return rows.select(*SCAN, "page_offset", F.col("object_index").cast("bigint").alias("object_index"), *run, *typed_fields("_o"))
