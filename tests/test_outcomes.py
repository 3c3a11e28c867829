"""Outcome reports on small made-up requests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.operators import outcomes as O
from civicflow.operators.staging import enrich_requests
from tests.rows import raw_frame


def _requests(spark, rows):
    return enrich_requests(raw_frame(spark, [dict(unique_key=str(i), **row) for i, row in enumerate(rows)]))


def test_gap_separates_mix_from_handling(spark):
    heat = dict(complaint_type="PLUMBING", created_date="2024-01-01 08:00")
    rows = [
        dict(heat, borough="BRONX", descriptor="leak", closed_date="2024-01-03 08:00"),  # 2 days
        dict(heat, borough="BRONX", descriptor=None, closed_date="2024-01-11 08:00"),  # 10 days
        dict(heat, borough="QUEENS", descriptor="leak", closed_date="2024-01-05 08:00"),  # 4 days
        dict(heat, borough="QUEENS", descriptor="leak", status="Open"),
    ]
    got = {r.borough: r for r in O.borough_gap_explained(_requests(spark, rows)).collect()}
    assert {b: r.requests for b, r in got.items()} == {"BRONX": 2, "QUEENS": 1}
    # A leak takes 3 days citywide, the other kind 10.
    assert (got["BRONX"].borough_avg, got["BRONX"].expected_avg) == (6, 6.5)
    assert (got["QUEENS"].borough_avg, got["QUEENS"].expected_avg) == (4, 3)
    assert got["BRONX"].city_avg == got["QUEENS"].city_avg == pytest.approx(16 / 3)


def test_open_requests_stay_in_the_curve(spark):
    day = "2024-01-{:02d} 10:00"
    rows = [
        dict(created_date=day.format(1), closed_date=day.format(1)),
        dict(created_date=day.format(1), closed_date=day.format(6)),
        dict(created_date=day.format(1), closed_date=day.format(20)),  # after the report: open, seen for 9 days
        dict(created_date=day.format(7), status="Open"),  # seen for 3 days
        dict(created_date=day.format(2), closed_date=None),  # closed without a date: left out
        dict(created_date=day.format(10), status="Open"),  # not there yet
    ]
    got = O.time_to_close_curve(_requests(spark, rows), dt.datetime(2024, 1, 10)).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.closed) for r in got] == [(0, 4, 1), (5, 2, 1)]
    assert [r.share_open for r in got] == [0.75, 0.375]


@pytest.mark.parametrize(
    "created,repeated",
    [
        ("2024-01-05 12:00", 0),  # at the moment of closing
        ("2024-01-05 12:01", 1),
        ("2024-01-20 00:00", 1),
        ("2024-02-04 12:00", 1),  # exactly 30 days later
        ("2024-02-04 12:01", 0),
    ],
)
def test_repeat_counts_within_thirty_days_of_the_closure(spark, created, repeated):
    place = dict(latitude=40.7, longitude=-73.9)
    rows = [
        dict(place, created_date="2024-01-01 09:00", closed_date="2024-01-05 12:00", resolution_description="Fixed"),
        dict(place, created_date=created, status="Open"),
        dict(place, created_date="2024-01-06 09:00", complaint_type="PLUMBING", status="Open"),
        dict(latitude=40.71, longitude=-73.9, created_date="2024-01-06 09:00", status="Open"),
    ]
    (row,) = O.closures_followed_by_repeat(_requests(spark, rows)).collect()
    assert (row.resolution_description, row.closures, row.repeated, row.repeated_share) == ("Fixed", 1, repeated, repeated)


def test_restated_figures_list_only_changed_groups(spark):
    old = [
        dict(created_date="2020-01-01 09:00", closed_date="2020-01-03 09:00"),
        dict(created_date="2020-02-01 09:00", month=2, status="Open"),
    ]
    new = [old[0], dict(old[1], status="Closed", closed_date="2020-02-02 09:00"), dict(created_date="2020-03-01 09:00", month=3, status="Open")]
    before, after = _requests(spark, old), _requests(spark, new)
    rows = O.restated_figures(before, after).orderBy("month").collect()
    assert [tuple(r)[3:] for r in rows] == [(2, 1, 1, 0, 1, None, 1.0), (3, 0, 1, 0, 0, None, None)]
    assert O.restated_figures(after, after).count() == 0
