"""Audits of the lake and of the change feed over made-up rows, against results worked out by hand."""

from __future__ import annotations

import pytest

from civicflow.operators import audits as A
from civicflow.operators import changefeed as CF
from civicflow.schema import STATUS_UPDATES_SCHEMA
from tests.rows import raw_frame, ts
from tests.test_hand_computed import same

FIRST = dict(unique_key="A", created_date="2023-01-05 08:00", status="Open", month=1)
REQUESTS = [
    # An exact copy, then two versions of one time in the next month.
    FIRST,
    FIRST,
    dict(unique_key="A", created_date="2023-02-01 09:00", closed_date="2023-02-03 09:00", month=2),
    dict(unique_key="A", created_date="2023-02-01 09:00", status="open ", month=2),
    # The newer version has no known borough, and lies a month late.
    dict(unique_key="B", created_date="2023-01-10 10:00", status="CLOSED", borough=" queens\t", council_district="07", month=1),
    dict(unique_key="B", created_date="2023-03-01 10:00", borough="Unspecified", month=4),
    dict(unique_key=None, created_date="2023-01-11 10:00", council_district="N/A", police_precinct="Precinct 44", month=1),
]
REPORTS = [
    (A.lake_partition_counts, [(2023, 1, 4, 2, 1), (2023, 2, 2, 1, 0), (2023, 4, 1, 1, 0)]),
    (A.duplicate_versions_audit, [("A", 4, 3, 2, 2, 2), ("B", 2, 2, 2, 2, 1)]),
    (A.superseded_key_loss, [("B", "Unspecified", ts("2023-03-01 10:00"), 1)]),
    (
        A.borough_normalization_audit,
        [("BRONX", "BRONX", True, 5), (" queens\t", "QUEENS", True, 1), ("Unspecified", "UNSPECIFIED", False, 1)],
    ),
    (A.status_normalization_audit, [("Closed", "closed", True, True, 1)]),
    (A.late_partition_rows, [("B", ts("2023-03-01 10:00"), 2023, 4, 2023, 3, 1)]),
    (
        A.district_parse_audit,
        [
            ("council_district", "07", 7, 1), ("council_district", "N/A", None, 1), ("council_district", None, None, 5),
            ("police_precinct", "Precinct 44", 44, 1), ("police_precinct", None, None, 6),
        ],
    ),
    (
        A.request_version_history,
        [
            ("A", 1, ts("2023-01-05 08:00"), ts("2023-02-01 09:00"), False, "Open", None, "BRONX", 2023, 1),
            ("A", 2, ts("2023-02-01 09:00"), ts("2023-02-01 09:00"), False, "open ", None, "BRONX", 2023, 2),
            ("A", 3, ts("2023-02-01 09:00"), None, True, "Closed", ts("2023-02-03 09:00"), "BRONX", 2023, 2),
            ("B", 1, ts("2023-01-10 10:00"), ts("2023-03-01 10:00"), False, "CLOSED", None, " queens\t", 2023, 1),
            ("B", 2, ts("2023-03-01 10:00"), None, True, "Closed", None, "Unspecified", 2023, 4),
        ],
    ),
]
UPDATES = [
    (1, "X", "2023-01-01 10:00:00", "2023-01-01 10:00:30", "Open"),
    (2, "X", "2023-01-01 11:00:00", "2023-01-01 12:00:00", "In Progress "),
    (2, "X", "2023-01-01 11:00:00", "2023-01-01 12:00:00", "In Progress "),  # a replay
    (3, "X", "2023-01-05 09:00:00", "2023-01-07 09:00:00", "CLOSED"),
    (4, "Y", "2023-01-01 00:00:00", "2023-01-01 00:00:10", "open"),
    (5, "Y", "2023-01-02 00:00:00", "2023-01-02 00:05:00", None),
    (6, "Z", "2023-01-01 00:00:00", "2023-01-09 00:00:00", "Closed"),
]


@pytest.fixture(scope="module")
def updates(spark):
    rows = [(i, key, ts(seen), ts(received), status, None, None) for i, key, seen, received, status in UPDATES]
    return spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA)


@pytest.mark.parametrize("report,rows", REPORTS, ids=lambda value: getattr(value, "__name__", ""))
def test_lake_audits(spark, report, rows):
    same(report(raw_frame(spark, [{"year": 2023, **r} for r in REQUESTS])), rows)


def test_status_transitions_skip_replays(updates):
    same(CF.status_transition_counts(updates), [("open", "in progress", 1, 1), ("in progress", "closed", 1, 1), ("open", "none", 1, 1)])


def test_arrival_lag(updates):
    rows = [("lt_1m", 2, 1 / 3, 30), ("1m_1h", 1, 1 / 6, 300), ("1h_1d", 1, 1 / 6, 3600), ("1d_7d", 1, 1 / 6, 172800), ("gt_7d", 1, 1 / 6, 691200)]
    same(CF.update_arrival_lag(updates), rows)


def test_updates_of_unknown_requests(spark, updates):
    known = raw_frame(spark, [dict(unique_key="Y"), dict(unique_key="Z"), dict(unique_key="Z"), dict(unique_key=None)])
    same(CF.status_update_orphans(updates, known), [("X", 3, ts("2023-01-01 10:00"), ts("2023-01-05 09:00"))])
