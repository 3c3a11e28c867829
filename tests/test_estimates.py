"""Approximate, iterative and learned queries against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.operators import geo as G
from civicflow.operators import profiles as P
from civicflow.operators.forecast import forecast, monthly_history
from civicflow.operators.prediction import labelled_requests, split_at
from civicflow.operators.staging import housing_only, timed_resolutions


def _rank_ok(values: list, got: int, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    slack = (n // 100)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_percentiles_within_rank_tolerance(spark, folder):
    e = jobs.enriched(spark, folder)
    rows = timed_resolutions(housing_only(e)).select("borough", "complaint_category", "resolution_days").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.borough, r.complaint_category)].append(r.resolution_days)
    result = P.resolution_percentiles_approx(e).collect()
    assert len(result) == len(groups)
    for r in result:
        values = groups[(r.borough, r.complaint_category)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_mart_median_within_rank_tolerance(spark, folder):
    e = jobs.enriched(spark, folder)
    exact = {
        (r.borough, r.complaint_category, r.year, r.month): r.median_days
        for r in P.exact_median_resolution(e).collect()
    }
    from civicflow.operators.marts import response_time_mart

    for r in response_time_mart(e).collect():
        assert r.median_resolution_days == exact[(r.borough, r.complaint_category, r.year, r.month)]


def test_distinct_locations_within_five_percent(spark, folder):
    geo = jobs.geo_mart_frame(spark, folder)
    exact = {
        (r.borough, r.year): r.n
        for r in geo.groupBy("borough", "year").agg(F.countDistinct("latitude", "longitude").alias("n")).collect()
    }
    for r in G.distinct_locations_approx(geo).collect():
        assert abs(r.approx_locations - exact[(r.borough, r.year)]) <= 0.05 * exact[(r.borough, r.year)]


def test_heavy_hitters_guarantees(spark, folder):
    geo = jobs.geo_mart_frame(spark, folder)
    counts = Counter((r.latitude, r.longitude) for r in geo.select("latitude", "longitude").collect())
    n = sum(counts.values())
    got = {(r.latitude, r.longitude): r.est_complaints for r in G.heavy_hitter_locations_approx(geo).collect()}
    for loc, c in counts.items():
        if c >= 0.01 * n:
            assert loc in got
    for loc, est in got.items():
        assert counts[loc] >= 0.005 * n
        assert abs(est - counts[loc]) <= 0.005 * n


def _components(cells: dict) -> dict:
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (a, b) in cells:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                other = (a + da, b + db)
                if other in cells:
                    ra, rb = find((a, b)), find(other)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    return {c: find(c) for c in cells}


def test_hotspot_regions_match_union_find(spark, folder):
    grid = G.density_grid(jobs.geo_mart_frame(spark, folder), 100)
    cells = {(r.cell_lat, r.cell_lon): r.complaints for r in grid.collect()}
    mean = sum(cells.values()) / len(cells)
    dense = {c: n for c, n in cells.items() if n >= 3 * mean}
    roots = _components(dense)
    sizes, totals = Counter(roots.values()), Counter()
    for c, root in roots.items():
        totals[root] += dense[c]
    got = {(r.cell_lat, r.cell_lon): r for r in G.hotspot_regions(grid).collect()}
    assert set(got) == set(dense)
    for c, r in got.items():
        assert (r.region_lat, r.region_lon) == roots[c]
        assert r.region_cells == sizes[roots[c]] and r.region_complaints == totals[roots[c]]


def test_hotspot_regions_chain(spark):
    # A diagonal chain and a separate pair: two regions.
    rows = [(i, i, 50) for i in range(12)] + [(100, 100, 40), (101, 100, 40)] + [(x, 500, 1) for x in range(60)]
    cells = spark.createDataFrame(rows, "cell_lat bigint, cell_lon bigint, complaints bigint")
    got = {(r.cell_lat, r.cell_lon): (r.region_lat, r.region_lon, r.region_cells) for r in G.hotspot_regions(cells).collect()}
    assert got[(11, 11)] == (0, 0, 12) and got[(101, 100)] == (100, 100, 2)


def test_scoring_reads_stored_requests(spark, folder):
    plan = jobs.predict_within_30_days(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "labelled-requests" in plan and "Exchange" not in plan


def test_prediction_quality(spark, folder):
    import datetime as dt

    pred = jobs.predict_within_30_days(spark, folder)
    train, recent = split_at(labelled_requests(jobs.enriched(spark, folder)), dt.date(2025, 1, 1))
    rate = train.agg(F.avg("label")).first()[0]
    scored = pred.join(recent.select("unique_key", "label"), "unique_key").collect()
    assert len(scored) == recent.count() == pred.count()
    ys = [r.label for r in scored]
    ps = [min(max(r.probability, 1e-12), 1 - 1e-12) for r in scored]
    assert all(0 <= r.probability <= 1 for r in scored)
    order = sorted(range(len(ps)), key=lambda i: ps[i])
    ranks = [0.0] * len(ps)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and ps[order[j + 1]] == ps[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(ys)
    auc = (sum(r for r, y in zip(ranks, ys) if y == 1) - pos * (pos + 1) / 2) / (pos * (len(ys) - pos))
    loss = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in zip(ys, ps)) / len(ys)
    base = -sum(y * math.log(rate) + (1 - y) * math.log(1 - rate) for y in ys) / len(ys)
    assert auc >= 0.70 and loss <= base


def test_forecast_not_worse_than_seasonal_naive(spark, folder):
    heat = jobs.heat_mart_frame(spark, folder)
    first, origin = 2020 * 12, 2025 * 12 + 1
    fc = forecast(heat, first, origin, 12).collect()
    assert len(fc) == 60 and all(r.forecast >= 0 for r in fc)
    actual = {(r.borough, r.idx): r.y for r in monthly_history(heat, first, origin + 12).collect()}
    mae = sum(abs(r.forecast - actual[(r.borough, r.year * 12 + r.month - 1)]) for r in fc) / 60
    naive = sum(abs(actual[(r.borough, r.year * 12 + r.month - 13)] - actual[(r.borough, r.year * 12 + r.month - 1)]) for r in fc) / 60
    assert mae <= naive + 1e-9


@pytest.mark.parametrize("k", [1, 20])
def test_top_hotspots_is_a_prefix_of_the_full_ranking(spark, folder, k):
    geo = jobs.geo_mart_frame(spark, folder)
    counts = Counter((r.latitude, r.longitude) for r in geo.collect())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:k]
    got = [((r.latitude, r.longitude), r.complaints) for r in G.top_hotspots(geo, k).orderBy("rank").collect()]
    assert got == ranked
