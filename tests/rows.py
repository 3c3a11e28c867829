"""Builders for small made-up request rows used by the edge-case tests."""

from __future__ import annotations

import datetime as dt

from civicflow.schema import RAW_COLUMNS, RAW_SCHEMA


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def raw_row(**values) -> tuple:
    base = {c: None for c in RAW_COLUMNS}
    base.update(
        {
            "complaint_type": "HEAT/HOT WATER",
            "borough": "BRONX",
            "status": "Closed",
            "agency": "HPD",
            "year": 2020,
            "month": 1,
        }
    )
    base.update(values)
    for c in ("created_date", "closed_date", "due_date"):
        if isinstance(base[c], str):
            base[c] = ts(base[c])
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA)
