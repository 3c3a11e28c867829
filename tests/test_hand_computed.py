"""Reports over six made-up requests, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.operators import dashboard as D
from civicflow.operators import marts as M
from civicflow.operators import profiles as P
from civicflow.operators.staging import enrich_requests
from civicflow.sources.tables import new_work_folder
from tests.compare import rows_of, spark_rows
from tests.rows import raw_frame

BRONX = dict(borough="BRONX", police_precinct="40", community_board="01 BRONX", council_district="8", location_type="BUILDING")
QUEENS = dict(borough="QUEENS", police_precinct="Precinct 108", community_board="02 QUEENS", council_district="26", location_type="BUILDING")
REQUESTS = [
    # Heat complaints: closed after 2 days, still open, closed after 50 days, closed at once.
    dict(BRONX, created_date="2023-01-10 08:00", closed_date="2023-01-12 09:00", due_date="2023-01-11 00:00", incident_zip="10451", month=1),
    dict(BRONX, created_date="2023-01-20 13:00", status="Open", due_date="2023-02-01 00:00", incident_zip="10451", month=1),
    dict(BRONX, created_date="2023-02-05 19:00", closed_date="2023-03-27 09:00", incident_zip="10452", month=2),
    dict(QUEENS, created_date="2024-01-03 23:00", closed_date="2024-01-03 23:30", incident_zip="11101", year=2024, month=1),
    dict(QUEENS, created_date="2023-01-15 10:00", closed_date="2023-01-19 10:00", due_date="2023-02-01 00:00", incident_zip="11101", month=1, complaint_type="PLUMBING"),
    # Closed before it was created.
    dict(QUEENS, created_date="2023-06-01 02:00", closed_date="2023-05-31 02:00", month=6, complaint_type="Noise", agency="NYPD"),
]
HEAT, PIPES = "HEAT_HOTWATER", "PLUMBING_WATERLEAK"
SEASON = "heat season"


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [{"unique_key": str(i), "year": 2023, **r} for i, r in enumerate(REQUESTS)]
    path = f"{new_work_folder(spark, 'test-requests')}/enriched"
    enrich_requests(raw_frame(spark, rows)).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def same(df, rows) -> None:
    assert spark_rows(df, 3) == rows_of([dict(zip(df.columns, r)) for r in rows], df.columns, 3)


HEAT_REPORTS = [
    (D.heat_trend, [("BRONX", dt.date(2023, 1, 1), SEASON, 2), ("BRONX", dt.date(2023, 2, 1), SEASON, 1), ("QUEENS", dt.date(2024, 1, 1), SEASON, 1)]),
    (D.monthly_heat_totals, [(2024, 1, 1), (2023, 2, 1), (2023, 1, 2)]),
    (
        D.heat_year_over_year,
        [("BRONX", 2023, 3, None, None), ("QUEENS", 2024, 1, None, None), ("ALL", 2023, 3, None, None), ("ALL", 2024, 1, 3, -66.6667)],
    ),
    (D.heat_season_totals, [("BRONX", 2022, "2022-23", 3, 2, 2), ("QUEENS", 2023, "2023-24", 1, 1, 1)]),
    (D.heat_peak_month, [("BRONX", 2023, 1, 2, 3, 0.6667), ("QUEENS", 2024, 1, 1, 1, 1.0)]),
    (D.borough_heat_share, [("BRONX", 2023, 3, 3, 1.0, 1), ("QUEENS", 2024, 1, 1, 1.0, 1)]),
]
RESPONSE_REPORTS = [
    (
        D.category_trend,
        [(HEAT, 2023, 1, dt.date(2023, 1, 1), 2), (HEAT, 2023, 2, dt.date(2023, 2, 1), 1), (HEAT, 2024, 1, dt.date(2024, 1, 1), 1), (PIPES, 2023, 1, dt.date(2023, 1, 1), 1)],
    ),
    (D.resolution_by_borough, [("BRONX", HEAT, 26.0, 2, 3), ("QUEENS", HEAT, 0.0, 1, 1), ("QUEENS", PIPES, 4.0, 1, 1)]),
]
REQUEST_REPORTS = [
    (P.agency_performance, [("HPD", 2023, 4, 3, 2, 18.6667, 75.0), ("HPD", 2024, 1, 1, 1, 0.0, 100.0), ("NYPD", 2023, 1, 1, 0, None, 100.0)]),
    (P.resolution_days_histogram, [(HEAT, "0", 1, 0.3333), (HEAT, "2-3", 1, 0.3333), (HEAT, "31-90", 1, 0.3333), (PIPES, "4-7", 1, 1.0)]),
    (
        P.time_of_day_profile,
        [
            (HEAT, "morning", 1, 1, 0.25), (HEAT, "afternoon", 1, 0, 0.25), (HEAT, "evening", 1, 1, 0.25), (HEAT, "night", 1, 1, 0.25),
            (PIPES, "morning", 1, 1, 1.0), ("OTHER", "night", 1, 1, 1.0),
        ],
    ),
    (
        P.day_of_week_profile,
        [
            ("BRONX", "Tuesday", 2, 1, 2.0), ("BRONX", "Friday", 5, 1, None), ("BRONX", "Sunday", 7, 1, 50.0),
            ("QUEENS", "Wednesday", 3, 1, 0.0), ("QUEENS", "Sunday", 7, 1, 4.0), ("QUEENS", "Thursday", 4, 1, None),
        ],
    ),
    (P.borough_disparity, [(HEAT, 2023, "BRONX", 2, 26.0, 26.0, 0.0), (HEAT, 2024, "QUEENS", 1, 0.0, 0.0, 0.0), (PIPES, 2023, "QUEENS", 1, 4.0, 4.0, 0.0)]),
    (P.closed_date_anomalies, [("BRONX", HEAT, 3, 0, 0, 0), ("QUEENS", HEAT, 1, 0, 0, 0), ("QUEENS", PIPES, 1, 0, 0, 0), ("QUEENS", "OTHER", 1, 1, 0, 0)]),
    (
        P.complaint_type_catalog,
        [("HEAT/HOT WATER", 4, True, HEAT, 3, 202301, 202401), ("PLUMBING", 1, True, PIPES, 1, 202301, 202301), ("Noise", 1, False, "OTHER", 1, 202306, 202306)],
    ),
    (P.precinct_summary, [(40, 2023, 3, 2, 1, 26.0), (108, 2024, 1, 1, 1, 0.0), (108, 2023, 2, 2, 1, 4.0)]),
    (P.community_board_summary, [("01 BRONX", "BRONX", 3, 2, 26.0, 1.0), ("02 QUEENS", "QUEENS", 2, 2, 2.0, 0.5)]),
    (P.council_district_summary, [(8, 2023, 3, 3, 2, 66.6667), (26, 2024, 1, 1, 1, 100.0), (26, 2023, 1, 0, 1, 100.0)]),
    (P.location_type_summary, [("BUILDING", 5, 4, 14.0)]),
    (P.descriptor_breakdown, [("HEAT/HOT WATER", None, 2023, 3, 2, 1, 26.0), ("HEAT/HOT WATER", None, 2024, 1, 1, 1, 0.0), ("PLUMBING", None, 2023, 1, 1, 1, 4.0)]),
    (P.exact_resolution_by_borough, [("BRONX", HEAT, 3, 2, 2, 26.0), ("QUEENS", HEAT, 1, 1, 1, 0.0), ("QUEENS", PIPES, 1, 1, 1, 4.0)]),
    (P.top_zips_per_borough, [("BRONX", 1, "10451", 2, 1), ("BRONX", 2, "10452", 1, 1), ("QUEENS", 1, "11101", 2, 2)]),
    (P.resolution_percentiles_approx, [("BRONX", HEAT, 2, 2, 50), ("QUEENS", HEAT, 1, 0, 0), ("QUEENS", PIPES, 1, 4, 4)]),
]
name = lambda value: getattr(value, "__name__", "")


@pytest.mark.parametrize("report,rows", HEAT_REPORTS, ids=name)
def test_heat_mart_reports(enriched, report, rows):
    same(report(M.heat_mart(enriched)), rows)


@pytest.mark.parametrize("report,rows", RESPONSE_REPORTS, ids=name)
def test_response_mart_reports(enriched, report, rows):
    same(report(M.response_time_mart(enriched)), rows)


@pytest.mark.parametrize("report,rows", REQUEST_REPORTS, ids=name)
def test_request_reports(enriched, report, rows):
    same(report(enriched), rows)


def test_trailing_months_are_complete_ones(enriched):
    got = D.trailing_months(M.response_time_mart(enriched), dt.date(2024, 1, 15))
    same(got.select("borough", "year", "month"), [("BRONX", 2023, 1), ("BRONX", 2023, 2), ("QUEENS", 2023, 1)])


def test_reports_as_of_a_time(enriched):
    same(P.overdue_requests(enriched, dt.datetime(2024, 1, 1)), [("HPD", 2023, 3, 2, 66.6667)])
    same(P.open_request_aging(enriched, dt.datetime(2023, 3, 1)), [("HPD", "31-90", 1, dt.datetime(2023, 1, 20, 13))])
    oldest = dt.datetime(2023, 1, 20, 13)
    backlog = P.open_backlog_by_month(enriched, as_of=dt.date(2023, 4, 1))
    same(backlog, [("BRONX", 2023, 1, 1, 2, oldest), ("BRONX", 2023, 2, 2, 1, oldest), ("BRONX", 2023, 3, 1, 0, oldest)])


def test_complaints_per_capita(spark, enriched):
    zips = spark.createDataFrame(
        [("10451", "BRONX", 1000, 2.0), ("99999", "QUEENS", 0, 1.0)], "incident_zip string, borough string, population bigint, land_area_km2 double"
    )
    same(P.complaints_per_capita_by_zip(enriched, zips), [("10451", "BRONX", 1000, 2, 2, 2.0, 1.0), ("99999", "QUEENS", 0, 0, 0, None, 0.0)])
