"""Map reports over the geo mart: grid, hotspots, repeats and sketches.

A single building may hold a large share of all requests, so no report here
windows over raw requests of one location: each first aggregates to
(location, type, day) or (cell) granularity, whose size is bounded by the
calendar and the map, not by the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.operators.marts import GEO_MART_SQL
from civicflow.sources.tables import ensure_checkpoint_dir

LOCATION = ("latitude", "longitude")


def density_grid(geo: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Tile 4: complaint counts per regular latitude/longitude cell."""
    n = cells_per_degree
    cells = geo.groupBy(
        F.floor(F.col("latitude") * n).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") * n).cast("bigint").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("complaints"), F.count_if(F.col("is_resolved")).alias("resolved"))
    return cells.select(
        "cell_lat",
        "cell_lon",
        (F.col("cell_lat") / F.lit(float(n))).alias("cell_south"),
        (F.col("cell_lon") / F.lit(float(n))).alias("cell_west"),
        "complaints",
        "resolved",
    )


def top_hotspots(geo: DataFrame, k: int = 20, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``k`` exact locations with the most housing complaints.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``k``), and the rank is numbered over those ``k`` rows only.
    """
    per_location = geo.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.size(F.collect_set("complaint_type")).cast("bigint").alias("distinct_types"),
        F.count_if(F.col("complaint_type") == config.heat_type).alias("heat_complaints"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
        F.mode("borough", True).alias("borough"),
    )
    order = [F.desc("complaints"), F.asc("latitude"), F.asc("longitude")]
    top = per_location.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *LOCATION,
        "complaints",
        "distinct_types",
        "heat_complaints",
        "first_date",
        "last_date",
        "borough",
    )


def same_day_repeat_reports(geo: DataFrame) -> DataFrame:
    """Groups of two or more same-day, same-type reports at one location."""
    groups = geo.groupBy(*LOCATION, "complaint_type", "created_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("is_resolved")).alias("resolved"),
        F.mode("borough", True).alias("borough"),
    )
    return groups.where(F.col("reports") >= 2)


def repeat_location_complaints(geo: DataFrame, within_days: int = 30) -> DataFrame:
    """Locations where complaints repeat a same-type complaint within 30 days.

    In (created time, key) order, a request repeats when its predecessor at
    the same location and type was created at most ``within_days`` calendar
    days earlier.  That holds exactly when another request of the group lies
    earlier on the same day, or any lies in the ``within_days`` days before.
    So requests reduce to per-day counts first and only those (bounded by the
    calendar) are windowed; the full timestamps are never needed.
    """
    day = F.datediff(F.col("created_date"), F.lit("1970-01-01").cast("date"))
    per_day = geo.groupBy(*LOCATION, "complaint_type", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*LOCATION, "complaint_type").orderBy("day").rangeBetween(-within_days, -1)
    earlier = F.coalesce(F.sum("n").over(before), F.lit(0))
    flagged = per_day.withColumn("repeats", F.col("n") - 1 + F.when(earlier > 0, 1).otherwise(0))
    per_type = flagged.groupBy(*LOCATION, "complaint_type").agg(
        F.sum("n").alias("complaints"), F.sum("repeats").alias("repeats")
    )
    per_location = per_type.groupBy(*LOCATION).agg(
        F.sum("complaints").cast("bigint").alias("complaints"),
        F.sum("repeats").cast("bigint").alias("repeats"),
        F.count_if(F.col("repeats") > 0).alias("types_with_repeats"),
    )
    return per_location.where(F.col("repeats") > 0)


def new_locations_by_month(geo: DataFrame) -> DataFrame:
    """Locations seen each month, split into first appearances and returning ones."""
    month = F.col("year") * 12 + F.col("month")
    seen = geo.select(*LOCATION, "year", "month").distinct()
    first = seen.withColumn("_first", F.min(month).over(Window.partitionBy(*LOCATION)))
    counts = first.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("locations"), F.count_if(month == F.col("_first")).alias("new_locations")
    )
    return counts.withColumn("returning_locations", F.col("locations") - F.col("new_locations"))


def distinct_locations_approx(geo: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per borough and year."""
    return geo.groupBy("borough", "year").agg(
        F.approx_count_distinct(F.struct(*LOCATION), relative_sd).cast("bigint").alias("approx_locations"),
        F.count(F.lit(1)).alias("complaints"),
    )


def heavy_hitter_locations_approx(
    geo: DataFrame,
    support: float = 0.01,
    sketch_error: float = 0.001,
    sketch_depth: int = 7,
) -> DataFrame:
    """Locations holding at least ``support`` of all complaints, from sketches.

    A frequent-items pass (Karp et al.) proposes at most ``2 / support``
    candidates.  A count-min sketch of ``sketch_depth`` hash rows by
    ``e / sketch_error`` buckets, built as one grouped count, estimates each
    candidate's count from above with additive error ``sketch_error * N`` (with
    probability ``1 - exp(-depth)``).  Candidates whose estimate reaches
    ``support * N`` are kept, so every location at or above the support is
    reported and none below ``support - sketch_error`` is.  Both sketches have
    a size fixed by their parameters, never by the data.
    """
    width = int(math.ceil(math.e / sketch_error))
    keyed = geo.select(F.concat_ws(",", F.col("latitude").cast("string"), F.col("longitude").cast("string")).alias("loc"))

    def buckets(df: DataFrame) -> DataFrame:
        cells = F.array(
            *[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), "loc"), F.lit(width)).alias("bucket")) for i in range(sketch_depth)]
        )
        return df.select("*", F.inline(cells))

    sketch = buckets(keyed).groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count"))
    total = keyed.count()
    candidates = keyed.stat.freqItems(["loc"], support / 2).select(F.explode("loc_freqItems").alias("loc"))
    estimates = (
        buckets(candidates)
        .join(sketch, ["row", "bucket"])
        .groupBy("loc")
        .agg(F.min("count").alias("est_complaints"))
    )
    parts = F.split("loc", ",")
    return estimates.where(F.col("est_complaints") >= F.lit(total * support)).select(
        parts[0].cast("double").alias("latitude"),
        parts[1].cast("double").alias("longitude"),
        F.col("est_complaints").cast("bigint").alias("est_complaints"),
        (F.col("est_complaints") / F.lit(float(max(total, 1)))).alias("share"),
    )


NEIGHBOUR_OFFSETS = tuple((dl, dn) for dl in (-1, 0, 1) for dn in (-1, 0, 1))


def hotspot_regions(cells: DataFrame, factor: float = 3.0) -> DataFrame:
    """Connected regions of dense cells (8-neighbourhood) by label propagation.

    A cell is dense when its count is at least ``factor`` times the mean over
    non-empty cells.  Every dense cell starts labelled by itself; each round
    a cell takes the smallest label among its neighbours and then the label
    of that label (pointer jumping), until no label changes.  Labels are
    checkpointed every round so the lineage stays one round deep.  The dense
    cells are bounded by the map area times the grid resolution.
    """
    mean = cells.agg(F.avg("complaints")).first()[0]
    schema = "cell_lat bigint, cell_lon bigint, complaints bigint, region_lat bigint, region_lon bigint, region_cells bigint, region_complaints bigint"
    spark = cells.sparkSession
    if mean is None:
        return spark.createDataFrame([], schema)
    ensure_checkpoint_dir(spark)
    dense = cells.where(F.col("complaints") >= F.lit(factor * mean)).select("cell_lat", "cell_lon", "complaints").checkpoint()
    keys = dense.select("cell_lat", "cell_lon")
    labels = dense.select("cell_lat", "cell_lon", F.struct("cell_lat", "cell_lon").alias("label"))
    while True:
        proposals = labels.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            (F.col("cell_lat") + dl).alias("cell_lat"),
                            (F.col("cell_lon") + dn).alias("cell_lon"),
                            F.col("label").alias("label"),
                        )
                        for dl, dn in NEIGHBOUR_OFFSETS
                    ]
                )
            )
        )
        nearest = proposals.join(keys, ["cell_lat", "cell_lon"]).groupBy("cell_lat", "cell_lon").agg(F.min("label").alias("label"))
        hop = nearest.select(
            F.col("cell_lat").alias("h_lat"), F.col("cell_lon").alias("h_lon"), F.col("label").alias("h_label")
        )
        jumped = nearest.join(
            hop, (F.col("label.cell_lat") == F.col("h_lat")) & (F.col("label.cell_lon") == F.col("h_lon")), "left"
        ).select("cell_lat", "cell_lon", F.least("label", F.coalesce("h_label", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), ["cell_lat", "cell_lon"])
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    region = Window.partitionBy("label")
    joined = dense.join(labels, ["cell_lat", "cell_lon"])
    return joined.select(
        "cell_lat",
        "cell_lon",
        "complaints",
        F.col("label.cell_lat").alias("region_lat"),
        F.col("label.cell_lon").alias("region_lon"),
        F.count(F.lit(1)).over(region).alias("region_cells"),
        F.sum("complaints").over(region).cast("bigint").alias("region_complaints"),
    )


# --- cross-check SQL (DuckDB dialect) -------------------------------------------
# Each statement reads the geo mart from a CTE named geo.


def _over_geo(body: str) -> str:
    """Prefix ``body`` with the geo mart as CTE ``geo``; ``body`` may add CTEs."""
    return f"WITH geo AS (\n{GEO_MART_SQL}\n)\n{body}"


DENSITY_GRID_SQL = _over_geo(
    """SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
  CAST(floor(latitude * 100) AS DOUBLE) / 100 AS cell_south, CAST(floor(longitude * 100) AS DOUBLE) / 100 AS cell_west,
  count(*) AS complaints, count(*) FILTER (WHERE is_resolved) AS resolved
FROM geo GROUP BY 1, 2, 3, 4"""
)

_MODE_BOROUGH = """
modes AS (
  SELECT {keys}, borough FROM (
    SELECT {keys}, borough, row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, borough) AS r
    FROM geo GROUP BY {keys}, borough)
  WHERE r = 1
)"""

TOP_HOTSPOTS_SQL = _over_geo(
    "," + _MODE_BOROUGH.format(keys="latitude, longitude") + """,
per_location AS (
  SELECT latitude, longitude, count(*) AS complaints, count(DISTINCT complaint_type) AS distinct_types,
    count(*) FILTER (WHERE complaint_type = 'HEAT/HOT WATER') AS heat_complaints,
    min(created_date) AS first_date, max(created_date) AS last_date
  FROM geo GROUP BY latitude, longitude
)
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, latitude, longitude) AS INT) AS rank, p.latitude, p.longitude,
  complaints, distinct_types, heat_complaints, first_date, last_date, m.borough
FROM per_location p JOIN modes m USING (latitude, longitude)
ORDER BY complaints DESC, latitude, longitude LIMIT 20"""
)

SAME_DAY_REPEAT_REPORTS_SQL = _over_geo(
    "," + _MODE_BOROUGH.format(keys="latitude, longitude, complaint_type, created_date") + """
SELECT g.latitude, g.longitude, g.complaint_type, g.created_date, count(*) AS reports,
  count(*) FILTER (WHERE is_resolved) AS resolved, min(m.borough) AS borough
FROM geo g JOIN modes m USING (latitude, longitude, complaint_type, created_date)
GROUP BY g.latitude, g.longitude, g.complaint_type, g.created_date HAVING count(*) >= 2"""
)

# Brute force over full timestamps: each request against its predecessor.
REPEAT_LOCATION_COMPLAINTS_SQL = """WITH geo AS (
""" + GEO_MART_SQL.replace("CAST(created_date AS DATE) AS created_date", "created_date") + """
),
ordered AS (
  SELECT latitude, longitude, complaint_type,
    date_diff('day', CAST(lag(created_date) OVER w AS DATE), CAST(created_date AS DATE)) AS gap
  FROM geo WINDOW w AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_date, unique_key)
),
per_type AS (
  SELECT latitude, longitude, complaint_type, count(*) AS complaints, count(*) FILTER (WHERE gap <= 30) AS repeats
  FROM ordered GROUP BY latitude, longitude, complaint_type
)
SELECT latitude, longitude, CAST(sum(complaints) AS BIGINT) AS complaints, CAST(sum(repeats) AS BIGINT) AS repeats,
  count(*) FILTER (WHERE repeats > 0) AS types_with_repeats
FROM per_type GROUP BY latitude, longitude HAVING sum(repeats) > 0"""

NEW_LOCATIONS_BY_MONTH_SQL = _over_geo(
    """, seen AS (SELECT DISTINCT latitude, longitude, year, month FROM geo),
first_seen AS (SELECT latitude, longitude, min(year * 12 + month) AS f FROM seen GROUP BY latitude, longitude)
SELECT year, month, count(*) AS locations, count(*) FILTER (WHERE year * 12 + month = f) AS new_locations,
  count(*) - count(*) FILTER (WHERE year * 12 + month = f) AS returning_locations
FROM seen JOIN first_seen USING (latitude, longitude) GROUP BY year, month"""
)

# Connected components by reachability closure over the dense cells.
HOTSPOT_REGIONS_SQL = "WITH RECURSIVE " + f"""geo AS (
{GEO_MART_SQL}
),
cells AS (
  SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
    count(*) AS complaints
  FROM geo GROUP BY 1, 2
),
dense AS (SELECT * FROM cells WHERE complaints >= 3 * (SELECT avg(complaints) FROM cells)),
edges AS (
  SELECT a.cell_lat AS a_lat, a.cell_lon AS a_lon, b.cell_lat AS b_lat, b.cell_lon AS b_lon
  FROM dense a JOIN dense b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
reach(cell_lat, cell_lon, r_lat, r_lon) AS (
  SELECT cell_lat, cell_lon, cell_lat, cell_lon FROM dense
  UNION
  SELECT r.cell_lat, r.cell_lon, e.b_lat, e.b_lon FROM reach r JOIN edges e ON e.a_lat = r.r_lat AND e.a_lon = r.r_lon
),
labels AS (SELECT cell_lat, cell_lon, min((r_lat, r_lon)) AS region FROM reach GROUP BY cell_lat, cell_lon)
SELECT d.cell_lat, d.cell_lon, d.complaints, l.region[1] AS region_lat, l.region[2] AS region_lon,
  count(*) OVER (PARTITION BY l.region) AS region_cells,
  CAST(sum(d.complaints) OVER (PARTITION BY l.region) AS BIGINT) AS region_complaints
FROM dense d JOIN labels l USING (cell_lat, cell_lon)"""
