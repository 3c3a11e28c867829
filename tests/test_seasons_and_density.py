"""Seasons, zoom levels and tested hotspots against plain Python and planted cases."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from civicflow.operators import density as DN
from civicflow.operators import seasons as SE

GEO = "latitude double, longitude double, is_resolved boolean"
RESPONSE = "borough string, complaint_category string, year bigint, month bigint, total_complaints bigint"


def test_a_year_under_way_is_no_drop(spark):
    # By hand: January and February of 2021 add up to 30 + 12; 2023 has no February yet.
    rows = [("BRONX", 2021, 1, 30), ("BRONX", 2021, 2, 10), ("QUEENS", 2021, 2, 2), ("BRONX", 2021, 3, 99)]
    rows += [("BRONX", 2022, 1, 20), ("BRONX", 2022, 2, 30), ("BRONX", 2023, 1, 5)]
    heat = spark.createDataFrame(rows, "borough string, year bigint, month bigint, total_complaints bigint")
    found = {(r.borough, r.year): tuple(r)[2:] for r in SE.heat_same_months(heat, (2, 1, 1)).collect()}
    assert found == {
        ("BRONX", 2021): (40, True, None, None, None),
        ("QUEENS", 2021): (2, True, None, None, None),
        ("ALL", 2021): (42, True, None, None, None),
        ("BRONX", 2022): (50, True, 40, 10, 25.0),
        ("ALL", 2022): (50, True, 42, 8, pytest.approx(800 / 42)),
        ("BRONX", 2023): (5, False, None, None, None),
        ("ALL", 2023): (5, False, None, None, None),
    }


def test_planted_seasons_are_found_and_flat_series_have_none(spark):
    pick = random.Random(4)
    rows = []
    for i in range(74):
        year, month = 2020 + i // 12, i % 12 + 1
        winter = 100 if month in (12, 1, 2) else 10
        rows += [("BRONX", "repeats", year, month, winter), ("BRONX", "grows", year, month, winter + 3 * i), ("BRONX", "flat", year, month, 50)]
        rows.append(("BRONX", "noise", year, month, pick.randint(1, 100)))
    found = SE.seasonal_decomposition(spark.createDataFrame(rows, RESPONSE), as_of=dt.date(2026, 3, 2)).collect()
    assert len(found) == 74 * 4 * 2
    strength = {(r.borough, r.complaint_category): r.strength for r in found}
    for borough in ("BRONX", "ALL"):
        assert strength[borough, "repeats"] == pytest.approx(1) and strength[borough, "grows"] == pytest.approx(1)
        assert strength[borough, "flat"] == 0 and strength[borough, "noise"] < 0.5
    for r in found:
        assert (r.trend is None) == (r.year * 12 + r.month - 24241 not in range(6, 68))
        if r.trend is not None:
            assert r.trend + r.seasonal + r.remainder == pytest.approx(r.complaints)


def made_up_places(seed: int) -> list[tuple]:
    """Scattered buildings, a crowded area of many, and one building with very many complaints."""
    pick = random.Random(seed)
    rows = [(40.5 + pick.randrange(4000) / 1e4, -74.2 + pick.randrange(5000) / 1e4, True) for _ in range(1500)]
    rows += [(40.7 + pick.randrange(300) / 1e4, -73.9 - pick.randrange(300) / 1e4, False) for _ in range(400)]
    return rows + [(40.55, -74.15, True)] * 2000


def test_zoom_levels_equal_direct_counts(spark):
    rows = made_up_places(1)
    found = {(r.zoom, r.cell_lat, r.cell_lon): (r.complaints, r.resolved, r.split) for r in DN.map_zoom_levels(spark.createDataFrame(rows, GEO)).collect()}
    want, open_cells = {}, {None: rows}
    for zoom in range(13):
        cells = defaultdict(list)
        for lat, lon, resolved in (row for own in open_cells.values() for row in own):
            cells[zoom, math.floor(lat * 2**zoom), math.floor(lon * 2**zoom)].append((lat, lon, resolved))
        open_cells = {cell: own for cell, own in cells.items() if len(own) > 100 and zoom < 12}
        want |= {cell: (len(own), sum(r for *_, r in own), cell in open_cells) for cell, own in cells.items()}
    assert found == want
    assert sum(n for n, _, split in found.values() if not split) == len(rows)


def test_hotspots_match_plain_python_and_are_no_single_building(spark):
    rows = made_up_places(2)
    found = {(r.cell_lat, r.cell_lon): r for r in DN.significant_hotspots(spark.createDataFrame(rows, GEO)).collect()}
    cell = lambda lat, lon: (math.floor(lat * 100), math.floor(lon * 100))
    places = Counter(cell(*place) for place in {row[:2] for row in rows})
    n, mean = len(places), sum(places.values()) / len(places)
    spread = math.sqrt(sum((p - mean) ** 2 for p in places.values()) / n)
    z = {}
    for a, b in places:
        near = [places[a + i, b + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, b + j) in places]
        z[a, b] = (sum(near) - len(near) * mean) / (spread * math.sqrt((n * len(near) - len(near) ** 2) / (n - 1)))
    chance = {c: math.erfc(v / math.sqrt(2)) / 2 for c, v in z.items()}
    ranked = sorted(chance, key=chance.get)
    last = max((k for k, c in enumerate(ranked, 1) if chance[c] <= 0.05 * k / n), default=0)
    assert {c: r.z for c, r in found.items()} == pytest.approx(z)
    assert {c for c, r in found.items() if r.hotspot} == set(ranked[:last])
    assert found[4071, -7392].hotspot and not found[cell(40.55, -74.15)].hotspot


def test_chances_match_the_error_function(spark):
    values = [-9.0, -7.9, -3.3, -1.0, 0.0, 0.5, 1.96, 4.2, 6.5, 7.99, 12.0]
    rows = spark.createDataFrame([(v,) for v in values], "z double")
    found = rows.select("z", DN.chance_of_at_least(rows["z"]).alias("p")).collect()
    assert {r.z: r.p for r in found} == pytest.approx({v: math.erfc(v / math.sqrt(2)) / 2 for v in values}, abs=1e-13)


def test_equal_cells_and_a_single_cell_have_no_hotspot(spark):
    for rows in ([(40.5, -74.1, True)], [(40.5, -74.1, True), (40.6, -74.1, True)], []):
        found = DN.significant_hotspots(spark.createDataFrame(rows, GEO)).collect()
        assert len(found) == len(rows) and all(r.z is None and not r.hotspot for r in found)
