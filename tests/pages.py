"""Builders for invented fetch runs and pages (page size 3) used by tests."""

from __future__ import annotations

import datetime as dt
import json

from civicflow.schema import LOAD_RUNS_SCHEMA, REQUEST_PAGES_SCHEMA

PAGE = 3


def request_object(key: str, created: str, **fields) -> dict:
    obj = {"unique_key": key, "created_date": created, "complaint_type": "HEAT/HOT WATER", "borough": "BRONX", "status": "Open"}
    obj.update(fields)
    return {k: v for k, v in obj.items() if v is not None}


class FetchLog:
    """Accumulates runs and their pages, as a loader would record them."""

    def __init__(self):
        self.runs, self.pages = [], []
        self._page_id = 0

    def run(self, run_id, slice_id, year, month, objects, state="succeeded", started=None, bodies=None, status=200):
        started = started or dt.datetime(2026, 3, 1) + dt.timedelta(hours=run_id)
        chunks = [objects[i : i + PAGE] for i in range(0, len(objects), PAGE)]
        if len(objects) % PAGE == 0:
            chunks.append([])  # a complete run ends with a short or empty page
        bodies = bodies or [json.dumps(c) for c in chunks]
        for i, body in enumerate(bodies):
            self._page_id += 1
            self.pages.append((self._page_id, run_id, i * PAGE, started, status, body))
        rows = len(objects) if state == "succeeded" else None
        finished = started + dt.timedelta(minutes=5) if state != "started" else None
        self.runs.append((run_id, slice_id, year, month, started, finished, state, PAGE, rows))
        return self

    def frames(self, spark):
        return (
            spark.createDataFrame(self.runs, LOAD_RUNS_SCHEMA),
            spark.createDataFrame(self.pages, REQUEST_PAGES_SCHEMA),
        )
