"""Picking latest versions on narrow rows gives what comparing whole rows gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.operators import marts as M
from civicflow.operators import staging as S
from civicflow.schema import RAW_COLUMNS
from civicflow.sources.tables import read_table
from tests.compare import spark_rows
from tests.rows import raw_frame


def test_narrow_pick_equals_wide_pick(spark, folder):
    raw = read_table(spark, folder, "raw_requests")
    # Invented versions that differ only in columns that settle ties.
    odd = raw.where(F.crc32(F.col("unique_key").cast("binary")) % 5 == 0)
    odd = odd.withColumn("resolution_description", F.lit("zz")).withColumn("status", F.lit("Open"))
    swapped = odd.withColumns({"descriptor": F.lit(None).cast("string"), "descriptor_2": F.col("descriptor"), "police_precinct": F.lit("1")})
    versions = raw.unionByName(odd).unionByName(swapped)
    columns = tuple(c for c in RAW_COLUMNS if c != "resolution_description")
    wide = S.latest_per_key(versions).where("unique_key is not null").select(*columns)
    assert spark_rows(S.latest_columns(versions, columns).select(*columns)) == spark_rows(wide)


@pytest.mark.parametrize("most", [S.MOST_BROADCAST_KEYS, 0])
def test_ties_are_settled_column_by_column(spark, monkeypatch, most):
    monkeypatch.setattr(S, "MOST_BROADCAST_KEYS", most)  # 0: too many tied keys to broadcast
    same = {"created_date": "2020-01-05T10:00", "closed_date": None}
    rows = [
        {"unique_key": "1", **same, "descriptor": "b", "status": "Open"},
        {"unique_key": "1", **same, "descriptor": "a", "status": "Closed"},
        {"unique_key": "2", **same, "status": "Open"},
        {"unique_key": "2", **same, "status": "Open"},
        {"unique_key": "3", **same, "descriptor": "x", "status": "Open"},
        {"unique_key": "3", **same, "descriptor_2": "x", "status": "Closed"},
        {"unique_key": None, **same},
    ]
    found = S.latest_columns(raw_frame(spark, rows), ("status",))
    assert {(r.unique_key, r.status) for r in found.collect()} == {("1", "Open"), ("2", "Open"), ("3", "Open")}
    assert found.count() == 3


def test_the_marts_shuffle_no_long_text(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(S, "written", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    jobs.heat_mart_frame(spark, folder)
    (plan,) = plans
    exchange = plan.index("Exchange hashpartitioning(unique_key")
    assert "resolution_description" not in plan[: plan.index("Project", exchange)].split("Exchange")[0]
    assert "resolution_description" in plan[exchange:]  # only the hash at the scan reads it


def test_marts_from_narrow_rows_equal_those_from_whole_rows(spark, folder):
    raw = read_table(spark, folder, "raw_requests")
    whole = S.enrich_requests(raw)
    narrow = S.enrich_columns(raw, M.GEO_SOURCE)
    for build in (M.heat_mart, M.response_time_mart, M.geo_mart):
        assert spark_rows(build(narrow)) == spark_rows(build(whole))
