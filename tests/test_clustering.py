"""The stored order of the geo mart: a curve over the map."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from civicflow.config import DEFAULT_CONFIG as CITY
from civicflow.functions.columns import map_curve
from civicflow.operators import marts as M
from civicflow.sources.warehouse import clustered


def test_the_curve_takes_bits_of_both_coordinates_in_turn(spark):
    draw = random.Random(2)
    points = [(draw.uniform(40.3, 41.0), draw.uniform(-74.4, -73.6)) for _ in range(300)] + [(40.4, -74.3), (40.95, -73.65), (None, -74.0)]

    def place(lat, lon):
        step = lambda v, a, b: 0 if v is None else min(max(int((v - a) * (65_536 / (b - a)) // 1), 0), 65_535)
        north, east = step(lat, CITY.min_latitude, CITY.max_latitude), step(lon, CITY.min_longitude, CITY.max_longitude)
        return int("".join(n + e for n, e in zip(f"{north:016b}", f"{east:016b}")), 2)

    found = spark.createDataFrame(points, "latitude double, longitude double").select("*", map_curve("latitude", "longitude").alias("place")).collect()
    assert [r.place for r in found] == [place(r.latitude, r.longitude) for r in found]


def row_groups_in(folder, south, north, west, east):
    """Row groups whose statistics allow for a point in the box, and all of them."""
    hit = total = 0
    for path in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for group in range(meta.num_row_groups):
            columns = [meta.row_group(group).column(i) for i in range(meta.num_columns)]
            bounds = {c.path_in_schema: c.statistics for c in columns}
            lat, lon = bounds["latitude"], bounds["longitude"]
            total += 1
            hit += lat.max >= south and lat.min <= north and lon.max >= west and lon.min <= east
    return hit, total


def test_a_map_section_reads_fewer_row_groups(spark, tmp_path):
    draw = random.Random(4)
    boroughs = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS")
    rows = []
    for i in range(20_000):
        lat, lon = draw.uniform(40.5, 40.9), draw.uniform(-74.2, -73.7)
        rows.append((str(i), 2024, boroughs[2 * (lat > 40.7) + (lon > -73.95)], f"TYPE {i % 4}", lat, lon))
    table = spark.createDataFrame(rows, "unique_key string, year int, borough string, complaint_type string, latitude double, longitude double").repartition(8)
    found = {}
    for name, keys in (("curve", M.MART_CLUSTERING["geo_mart"]), ("names", ("borough", "complaint_type"))):
        path = str(tmp_path / name)
        ordered = clustered(table.repartition(8), "year", keys, M.MART_SPLIT_KEYS["geo_mart"])
        assert ordered.columns == table.columns
        ordered.write.option("parquet.block.size", 16_384).option("parquet.page.size.row.check.min", 50).option("parquet.block.size.row.check.min", 50).parquet(path)
        found[name] = row_groups_in(path, 40.60, 40.65, -74.1, -74.05)
    assert found["curve"][1] >= 8 and found["curve"][0] * 2 <= found["names"][0]
