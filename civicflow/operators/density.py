"""Where complaints concentrate: zoom levels for a map, and hotspots that chance doesn't explain.

Requests reduce to map cells first, so what follows is bounded by the map and not by the
number of complaints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.geo import LOCATION
from civicflow.operators.marts import GEO_MART_SQL

CELLS_PER_DEGREE = 100
FALSE_FINDINGS = 0.05
CERTAIN = 8.0  # standard deviations beyond which a chance is taken as 0 or 1
SERIES_TERMS = 160


def map_zoom_levels(geo: DataFrame, split_above: int = 100, max_zoom: int = 12) -> DataFrame:
    """A tree of map cells: one with more than ``split_above`` complaints is split into four.

    A cell of zoom ``z`` is ``1 / 2**z`` degrees wide.  Complaints are counted once, in
    the smallest cells, and those counts are added up through all zoom levels together.
    A cell never has more complaints than the one above it, so it is listed exactly if
    the one above has enough to be split.
    """
    cell = lambda c: F.floor(F.col(c) * 2**max_zoom).cast("bigint")
    smallest = geo.groupBy(cell("latitude").alias("_lat"), cell("longitude").alias("_lon")).agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if("is_resolved").alias("resolved")
    )
    levels = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), F.lit(max_zoom) - F.col("zoom"))).cast("bigint")
    cells = levels.groupBy("zoom", up("_lat").alias("cell_lat"), up("_lon").alias("cell_lon")).agg(
        F.sum("complaints").alias("complaints"), F.sum("resolved").alias("resolved")
    )
    four = Window.partitionBy("zoom", F.floor(F.col("cell_lat") / 2), F.floor(F.col("cell_lon") / 2))
    listed = cells.withColumn("_above", F.sum("complaints").over(four)).where((F.col("zoom") == 0) | (F.col("_above") > split_above))
    split = (F.col("complaints") > split_above) & (F.col("zoom") < max_zoom)
    return listed.select("zoom", "cell_lat", "cell_lon", "complaints", "resolved", split.alias("split"))


def chance_of_at_least(z: Column) -> Column:
    """The chance that a standard normal value is at least ``z``, to about 1e-15.

    The area between 0 and ``z`` is the density at ``z`` times the sum of
    ``z**(2k+1) / (1 * 3 * ... * (2k+1))``.
    """
    start = F.struct(z.alias("term"), z.alias("sum"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * z * z / (2 * k + 1)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(SERIES_TERMS)), start, add, lambda state: state["sum"])
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.when(z > CERTAIN, 0.0).when(z < -CERTAIN, 1.0).otherwise(0.5 - density * total)


def significant_hotspots(geo: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE, false_findings: float = FALSE_FINDINGS) -> DataFrame:
    """Map cells around which more places have complaints than chance explains.

    ``places`` counts distinct locations, so one busy building makes no hotspot.
    ``nearby`` adds up the places of a cell and its neighbours, and ``z`` compares that
    with the same number of cells drawn at random (the Getis-Ord statistic).  Many cells
    are tested at once, so the limit for ``hotspot`` is set such that about
    ``false_findings`` of the hotspots are false (Benjamini-Hochberg).
    """
    cell = lambda c: F.floor(F.col(c) * cells_per_degree).cast("bigint")
    places = geo.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("complaints"))
    cells = places.groupBy(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon")).agg(
        F.sum("complaints").alias("complaints"), F.count(F.lit(1)).alias("places")
    )
    whole = cells.agg(F.count(F.lit(1)).alias("_cells"), F.avg("places").alias("_mean"), F.stddev_pop("places").alias("_spread"))
    step = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    reached = cells.withColumn("_step", step).groupBy(
        (F.col("cell_lat") + F.col("_step.a")).alias("cell_lat"), (F.col("cell_lon") + F.col("_step.b")).alias("cell_lon")
    ).agg(F.sum("places").alias("nearby"), F.count(F.lit(1)).alias("_near"))
    joined = cells.join(reached, ["cell_lat", "cell_lon"]).join(F.broadcast(whole), F.lit(True))
    n, w = F.col("_cells"), F.col("_near")
    divisor = F.col("_spread") * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    tested = joined.withColumn("z", F.try_divide(F.col("nearby") - w * F.col("_mean"), divisor)).withColumn("_p", chance_of_at_least(F.col("z")))
    ranked = tested.withColumns({"_rank": F.row_number().over(Window.orderBy(F.asc_nulls_last("_p"))), "_tests": F.count("z").over(Window.partitionBy())})
    passes = F.col("_p") <= false_findings * F.col("_rank") / F.col("_tests")
    last = F.max(F.when(passes, F.col("_rank"))).over(Window.partitionBy())
    hotspot = F.coalesce(F.col("z").isNotNull() & (F.col("_rank") <= last), F.lit(False))
    return ranked.select("cell_lat", "cell_lon", "complaints", "places", "nearby", "z", hotspot.alias("hotspot"))


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

MAP_ZOOM_LEVELS_SQL = f"""
WITH RECURSIVE geo AS ({GEO_MART_SQL}),
counted AS (
  SELECT z.zoom, CAST(floor(latitude * 2 ** z.zoom) AS BIGINT) AS cell_lat, CAST(floor(longitude * 2 ** z.zoom) AS BIGINT) AS cell_lon,
    count(*) AS complaints, count(*) FILTER (WHERE is_resolved) AS resolved
  FROM geo CROSS JOIN (SELECT CAST(unnest(range(0, 13)) AS INT) AS zoom) z GROUP BY ALL
),
listed AS (
  SELECT * FROM counted WHERE zoom = 0
  UNION ALL
  SELECT c.* FROM listed l JOIN counted c
    ON c.zoom = l.zoom + 1 AND c.cell_lat // 2 - CASE WHEN c.cell_lat < 0 AND c.cell_lat % 2 <> 0 THEN 1 ELSE 0 END = l.cell_lat
    AND c.cell_lon // 2 - CASE WHEN c.cell_lon < 0 AND c.cell_lon % 2 <> 0 THEN 1 ELSE 0 END = l.cell_lon
  WHERE l.complaints > 100
)
SELECT *, complaints > 100 AND zoom < 12 AS split FROM listed"""
