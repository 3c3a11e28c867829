"""Hand-computed expectations for durations, flags, metrics and cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.functions import columns as C
from civicflow.operators import marts as M
from civicflow.operators.staging import enrich, stage_requests
from tests.rows import raw_frame

# Ten made-up heat complaints in one borough and month (key, created, closed, status).
METRIC_ROWS = [
    ("e1", "2020-01-01 23:59", "2020-01-02 00:01", "Closed"),
    ("e2", "2020-01-01 06:00", "2020-01-01 06:00", "CLOSED"),
    ("e3", "2020-01-01 00:00", "2020-01-31 23:59", "Closed"),
    ("e4", "2020-01-01 23:59", "2020-02-01 00:00", "Closed"),
    ("e5", "2020-01-05 12:00", "2020-01-05 11:00", "Closed"),
    ("e6", "2020-01-05 18:00", None, "Closed"),
    ("e7", "2020-01-06 11:59", "2020-01-08 09:00", "Open"),
    ("e8", "2020-01-06 17:59", "2020-01-09 09:00", "Pending"),
    ("e9", "2020-01-06 21:59", "2020-01-10 09:00", "Assigned"),
    ("e10", "2020-01-06 22:00", "2020-01-11 09:00", None),
]
EXPECTED_FLAGS = {
    "e1": (1, True, True),
    "e2": (0, True, True),
    "e3": (30, True, True),
    "e4": (31, True, False),
    "e5": (None, True, False),
    "e6": (None, True, False),
    "e7": (2, False, True),
    "e8": (3, False, True),
    "e9": (4, False, True),
    "e10": (5, False, True),
}


def _metric_raw(spark):
    return raw_frame(
        spark,
        [dict(unique_key=k, created_date=c, closed_date=x, status=s) for k, c, x, s in METRIC_ROWS],
    )


def test_durations_and_flags(spark):
    rows = enrich(stage_requests(_metric_raw(spark))).collect()
    got = {r.unique_key: (r.resolution_days, r.is_resolved, r.resolved_within_30_days) for r in rows}
    assert got == EXPECTED_FLAGS


def test_group_metrics(spark):
    e = enrich(stage_requests(_metric_raw(spark)))
    heat = M.heat_mart(e).collect()
    assert len(heat) == 1
    h = heat[0]
    assert (h.total_complaints, h.resolved_complaints, h.open_complaints) == (10, 6, 4)
    assert h.pct_resolved == 60.0
    assert h.avg_resolution_days == 15.5
    assert h.resolved_within_30_days == 7
    assert h.pct_resolved_within_30_days == 116.67
    assert h.season == "heat season"
    response = M.response_time_mart(e).collect()[0]
    assert response.median_resolution_days == 1.0


def test_rounding_uses_exact_ratio(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (0, 5), (5, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(C.rounded_ratio("a", "b", 100, 2)).collect()]
    assert got == [0.58, 33.33, 66.67, 0.0, None]


def test_group_without_resolved_rows(spark):
    raw = raw_frame(
        spark,
        [
            dict(unique_key="o1", created_date="2020-01-02 10:00", status="Open"),
            dict(unique_key="o2", created_date="2020-01-03 10:00", status="Pending"),
        ],
    )
    r = M.response_time_mart(enrich(stage_requests(raw))).collect()[0]
    assert r.pct_resolved == 0.0
    assert r.avg_resolution_days is None and r.median_resolution_days is None
    assert r.pct_resolved_within_30_days is None


def test_latest_version_wins_and_bad_newest_drops_key(spark):
    raw = raw_frame(
        spark,
        [
            dict(unique_key="a", created_date="2020-01-10 00:00", month=1, descriptor="old"),
            dict(unique_key="a", created_date="2020-02-10 00:00", month=2, descriptor="new"),
            dict(unique_key="b", created_date=None, descriptor="null date"),
            dict(unique_key="b", created_date="2020-01-05 00:00", descriptor="valid"),
            dict(unique_key="c", created_date="2020-01-05 00:00", borough="BRONX"),
            dict(unique_key="c", created_date="2020-02-05 00:00", borough="Unspecified"),
            dict(unique_key=None, created_date="2020-01-05 00:00"),
            dict(unique_key="d", created_date=None),
        ],
    )
    rows = {r.unique_key: r for r in stage_requests(raw).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].descriptor == "new" and rows["a"].month == 2
    assert rows["b"].descriptor == "valid"


def test_same_time_variants_pick_the_same_winner_in_any_order(spark):
    variants = [
        dict(unique_key="t", created_date="2020-01-05 00:00", closed_date="2020-01-06 00:00", descriptor="x"),
        dict(unique_key="t", created_date="2020-01-05 00:00", closed_date="2020-01-07 00:00", descriptor="a"),
        dict(unique_key="t", created_date="2020-01-05 00:00", closed_date="2020-01-07 00:00", descriptor="b"),
    ]
    winners = set()
    for order in (variants, variants[::-1], variants[1:] + variants[:1]):
        winners.add(stage_requests(raw_frame(spark, order).repartition(3)).first().descriptor)
    assert winners == {"b"}


def test_cleaning_rules(spark):
    df = spark.createDataFrame(
        [(" bronx ",), ("\tbronx",), ("bronx ",), ("Staten Island",), (None,)], "b string"
    )
    assert [r[0] for r in df.select(C.clean_borough("b")).collect()] == [
        "BRONX",
        "BRONX",
        "BRONX",
        "STATEN ISLAND",
        None,
    ]
    texts = ["Precinct 44", "07", "12-34", "-5", "Unspecified", "9" * 20, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.first_integer("t")).collect()] == [44, 7, 12, 5, None, None, None]


def test_category_and_housing_membership_are_case_sensitive(spark):
    df = spark.createDataFrame([("Elevator",), ("ELEVATOR",), ("Noise",), (None,)], "t string")
    assert [r[0] for r in df.select(C.complaint_category("t")).collect()] == ["ELEVATOR", "OTHER", "OTHER", "OTHER"]


def test_time_of_day_weekday_and_season(spark):
    hours = [5, 6, 11, 12, 17, 18, 21, 22]
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, h),) for h in hours], "t timestamp_ntz")
    bands = [r[0] for r in df.select(C.time_of_day("t")).collect()]
    assert bands == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]
    assert df.select(C.day_of_week("t"), C.weekday_index("t")).first() == ("Wednesday", 3)
    months = spark.createDataFrame([(5,), (10,), (6,), (9,)], "m int")
    assert [r[0] for r in months.select(C.season("m")).collect()] == [
        "heat season",
        "heat season",
        "non-heat season",
        "non-heat season",
    ]


def test_bounding_box(spark):
    points = [(40.4, -74.3), (40.95, -73.65), (40.399, -74.0), (0.0, 0.0), (None, -74.0), (float("nan"), -74.0)]
    df = spark.createDataFrame(points, "lat double, lon double")
    assert [r[0] for r in df.select(C.in_bounding_box("lat", "lon")).collect()] == [True, True, False, False, False, False]


def test_status_lowered_but_not_trimmed(spark):
    raw = raw_frame(spark, [dict(unique_key="s", created_date="2020-01-01 10:00", status="Closed ")])
    row = enrich(stage_requests(raw)).first()
    assert row.status == "closed " and row.is_resolved is False


def test_wire_parsing(spark):
    df = spark.createDataFrame(
        [("2020-02-30T01:02:03.000", "40.7"), ("", "abc"), ("2020-02-03T01:02:03.000", "NaN"), (None, None)],
        "t string, n string",
    )
    rows = df.select(C.parse_wire_timestamp("t"), C.parse_wire_number("n")).collect()
    assert rows[0][0] is None and rows[0][1] == 40.7
    assert rows[1] == (None, None)
    assert rows[2][0] == dt.datetime(2020, 2, 3, 1, 2, 3) and rows[2][1] is None
    assert rows[3] == (None, None)


def test_month_edges_of_a_load(spark):
    df = spark.createDataFrame([("2020-01-31T23:59:59.999",), ("2020-02-01T00:00:00.000",)], "t string")
    parsed = df.select(C.parse_wire_timestamp("t").alias("t"))
    start, end = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    january = parsed.where((F.col("t") >= F.lit(start).cast("timestamp_ntz")) & (F.col("t") < F.lit(end).cast("timestamp_ntz")))
    assert january.count() == 1
