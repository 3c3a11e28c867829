"""Staged, enriched and mart models against their cross-check SQL."""

from __future__ import annotations

import pytest

from civicflow import jobs
from civicflow.operators import marts as M
from civicflow.operators import staging as S
from tests.compare import assert_same

CASES = [
    ("stage_requests", jobs.stage_requests, S.STAGED_REQUESTS_SQL),
    ("enrich_requests", jobs.enrich_requests, S.ENRICHED_REQUESTS_SQL),
    ("heat_mart", jobs.heat_mart, M.HEAT_MART_SQL),
    ("response_time_mart", jobs.response_time_mart, M.RESPONSE_TIME_MART_SQL),
    ("geo_mart", jobs.geo_mart, M.GEO_MART_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_cross_check_sql(spark, folder, duck, name, job, sql):
    assert_same(job(spark, folder), duck, sql)
