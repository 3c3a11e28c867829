"""Properties that must hold whatever the data: zones, input order, odd rows."""

from __future__ import annotations

import os

import pytest

from civicflow import jobs
from civicflow.operators import marts as M
from civicflow.operators import staging as S
from civicflow.operators.audits import SUPERSEDED_KEY_LOSS_SQL
from civicflow.operators.staging import enrich, stage_requests
from civicflow.sources.tables import read_table
from tests.compare import assert_same, spark_rows
from tests.conftest import TABLES, data_root


def test_results_do_not_depend_on_the_session_time_zone(spark, folder):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(jobs.response_time_mart(spark, folder))
        utc_backlog = spark_rows(jobs.open_backlog_by_month(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark_rows(jobs.response_time_mart(spark, folder)) == utc
        assert spark_rows(jobs.open_backlog_by_month(spark, folder)) == utc_backlog
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_input_order(spark, folder):
    raw = read_table(spark, folder, "raw_requests")
    shuffled = raw.repartition(13).sortWithinPartitions("borough", "status")
    e1, e2 = enrich(stage_requests(raw)), enrich(stage_requests(shuffled))
    assert spark_rows(M.heat_mart(e1)) == spark_rows(M.heat_mart(e2))
    assert spark_rows(stage_requests(raw)) == spark_rows(stage_requests(shuffled))


def test_heat_mart_is_the_heat_slice_and_counts_add_up(spark, folder):
    e = jobs.enriched(spark, folder)
    heat = M.heat_mart(e)
    response = M.response_time_mart(e).where("complaint_category = 'HEAT_HOTWATER'").drop(
        "complaint_category", "median_resolution_days"
    )
    assert spark_rows(heat.drop("season")) == spark_rows(response)
    assert heat.where("resolved_complaints + open_complaints <> total_complaints").count() == 0


ODD = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb

    if not os.path.isdir(ODD):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ODD}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize(
    "name,sql",
    [
        ("stage_requests", S.STAGED_REQUESTS_SQL),
        ("response_time_mart", M.RESPONSE_TIME_MART_SQL),
        ("geo_mart", M.GEO_MART_SQL),
        ("superseded_key_loss", SUPERSEDED_KEY_LOSS_SQL),
    ],
)
def test_odd_rows_match_cross_check_sql(spark, odd_duck, name, sql):
    assert_same(getattr(jobs, name)(spark, ODD), odd_duck, sql)
