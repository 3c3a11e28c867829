"""How long requests really take, and whether closing them helps.

Reports over enriched requests that look behind the marts' averages: the mix of
complaints behind a borough's mean, the requests that are still open, and the
complaints that come back after a closure.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.marts import response_time_mart
from civicflow.operators.staging import HOUSING_TYPES_SQL, WITH_ENRICHED, housing_only, timed_resolutions

REPORT_TIME = _dt.datetime(2026, 3, 1)
PLACE = ("latitude", "longitude", "complaint_type")
MART_KEYS = ("borough", "complaint_category", "year", "month")


def borough_gap_explained(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split each borough's distance from the city's mean resolution time in two.

    ``expected_avg`` is what the borough would average if each kind of complaint
    (type and descriptor) took as long there as citywide.  Its distance from
    ``city_avg`` comes from the borough's mix of complaints, and the rest of the
    distance from slower or faster handling.  Requests are added up per borough and
    kind first, so the windows see at most one row per borough of a kind.
    """
    kind = ("complaint_type", "descriptor")
    sums = (
        timed_resolutions(housing_only(enriched, config))
        .groupBy("complaint_category", "borough", *kind)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("resolution_days").alias("days"))
    )
    citywide = Window.partitionBy("complaint_category", *kind)
    kind_mean = F.sum("days").over(citywide) / F.sum("n").over(citywide)
    per_borough = (
        sums.withColumn("expected", F.col("n") * kind_mean)
        .groupBy("complaint_category", "borough")
        .agg(F.sum("n").alias("requests"), F.sum("days").alias("days"), F.sum("expected").alias("expected"))
    )
    category = Window.partitionBy("complaint_category")
    return per_borough.select(
        "complaint_category",
        "borough",
        "requests",
        (F.col("days") / F.col("requests")).alias("borough_avg"),
        (F.col("expected") / F.col("requests")).alias("expected_avg"),
        (F.sum("days").over(category) / F.sum("requests").over(category)).alias("city_avg"),
    )


def time_to_close_curve(
    enriched: DataFrame, as_of: _dt.datetime = REPORT_TIME, config: PipelineConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Share of housing complaints still open after each number of days (Kaplan-Meier).

    A request that was not closed before ``as_of`` counts as open for as long as it
    was observed, so the newest and the slowest requests aren't left out.  Closed
    requests without a valid duration are left out.  The windows run over one row
    per day of a pair, never over requests.
    """
    cut = C.lit_timestamp(as_of)
    closes = F.col("is_resolved") & (F.col("closed_date") < cut)
    observed = F.datediff(F.to_date(cut), F.to_date("created_date")).cast("bigint")
    per_day = (
        housing_only(enriched, config)
        .where((F.col("created_date") < cut) & ~(F.col("is_resolved") & F.col("resolution_days").isNull()))
        .withColumn("closes", F.coalesce(closes, F.lit(False)))
        .groupBy("borough", "complaint_category", F.when(F.col("closes"), F.col("resolution_days")).otherwise(observed).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("closes").alias("closed"))
    )
    pair = Window.partitionBy("borough", "complaint_category").orderBy("day")
    later = pair.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = per_day.withColumn("at_risk", F.sum("n").over(later)).where(F.col("closed") > 0)
    share_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)
    return steps.select("borough", "complaint_category", "day", "at_risk", "closed", share_open.alias("share_open"))


def closures_followed_by_repeat(
    enriched: DataFrame,
    as_of: _dt.datetime = REPORT_TIME,
    within_days: int = 30,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """How often a closed complaint comes back, per category and closing text.

    A closure is repeated if a complaint of its type at exactly its location is
    created after it, at most ``within_days`` times 24 hours later.  Only closures
    at least that old at ``as_of`` count.  Complaints reduce to the first and last
    of each day at a place: a closure needs the last one of its own day, any one on
    the days between, and the first one on the final day.  So a building with very
    many complaints is spread over its days.
    """
    mapped = housing_only(enriched, config).where(C.in_bounding_box("latitude", "longitude", config))
    day_of = lambda c: F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))
    closures = (
        timed_resolutions(mapped)
        .where(F.col("closed_date") <= C.lit_timestamp(as_of - _dt.timedelta(days=within_days)))
        .select(*PLACE, day_of("closed_date").alias("day"), "closed_date", "complaint_category", "resolution_description")
    )
    created = mapped.groupBy(*PLACE, day_of("created_date").alias("day")).agg(
        F.min("created_date").alias("first"), F.max("created_date").alias("last")
    )
    none = F.lit(None).cast("timestamp_ntz")
    days = created.unionByName(closures.select(*PLACE, "day", none.alias("first"), none.alias("last")).distinct())
    place = Window.partitionBy(*PLACE).orderBy("day")
    facts = days.select(
        *PLACE,
        "day",
        F.max("last").over(place.rangeBetween(0, 0)).alias("last_today"),
        F.count("first").over(place.rangeBetween(1, within_days - 1)).alias("between"),
        F.min("first").over(place.rangeBetween(within_days, within_days)).alias("first_final"),
    ).distinct()
    final = F.col("closed_date") + F.make_dt_interval(F.lit(within_days))
    repeated = (F.col("last_today") > F.col("closed_date")) | (F.col("between") > 0) | (F.col("first_final") <= final)
    return (
        closures.join(facts, [*PLACE, "day"])
        .groupBy("complaint_category", "resolution_description")
        .agg(F.count(F.lit(1)).alias("closures"), F.count_if(repeated).alias("repeated"))
        .withColumn("repeated_share", F.col("repeated") / F.col("closures"))
    )


def restated_figures(before: DataFrame, after: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly response-time figures that differ between two states of the enriched requests.

    A group that one side lacks counts there as no complaints and no average.
    """
    figures = {"total": "total_complaints", "resolved": "resolved_complaints", "avg_days": "avg_resolution_days"}

    def side(enriched: DataFrame, label: str) -> DataFrame:
        mart = response_time_mart(enriched, config)
        return mart.select(*MART_KEYS, *[F.col(c).alias(f"{name}_{label}") for name, c in figures.items()])

    both = side(before, "before").join(side(after, "after"), list(MART_KEYS), "full")
    both = both.fillna(0, [f"{n}_{s}" for n in ("total", "resolved") for s in ("before", "after")])
    same = F.lit(True)
    for name in figures:
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    return both.where(~same).select(*MART_KEYS, *[f"{n}_{s}" for n in figures for s in ("before", "after")])


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

BOROUGH_GAP_EXPLAINED_SQL = f"""{WITH_ENRICHED},
timed AS (
  SELECT * FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL} AND is_resolved AND resolution_days IS NOT NULL
),
kinds AS (SELECT complaint_type, descriptor, avg(resolution_days) AS kind_avg FROM timed GROUP BY ALL),
city AS (SELECT complaint_category, avg(resolution_days) AS city_avg FROM timed GROUP BY ALL)
SELECT t.complaint_category, t.borough, count(*) AS requests, avg(t.resolution_days) AS borough_avg,
  avg(k.kind_avg) AS expected_avg, any_value(c.city_avg) AS city_avg
FROM timed t
  JOIN kinds k ON k.complaint_type = t.complaint_type AND k.descriptor IS NOT DISTINCT FROM t.descriptor
  JOIN city c ON c.complaint_category = t.complaint_category
GROUP BY t.complaint_category, t.borough"""

TIME_TO_CLOSE_CURVE_SQL = f"""{WITH_ENRICHED},
spans AS (
  SELECT borough, complaint_category, COALESCE(is_resolved AND closed_date < TIMESTAMP '2026-03-01', false) AS closes,
    CASE WHEN closes THEN resolution_days ELSE date_diff('day', created_date::DATE, DATE '2026-03-01') END AS day
  FROM enriched
  WHERE complaint_type IN {HOUSING_TYPES_SQL} AND created_date < TIMESTAMP '2026-03-01'
    AND NOT (is_resolved AND resolution_days IS NULL)
),
steps AS (
  SELECT d.borough, d.complaint_category, d.day, d.closed,
    (SELECT count(*) FROM spans s
     WHERE s.borough = d.borough AND s.complaint_category = d.complaint_category AND s.day >= d.day) AS at_risk
  FROM (SELECT borough, complaint_category, day, count(*) AS closed FROM spans WHERE closes GROUP BY ALL) d
)
SELECT borough, complaint_category, CAST(day AS BIGINT) AS day, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY borough, complaint_category ORDER BY day) AS share_open
FROM steps"""

CLOSURES_FOLLOWED_BY_REPEAT_SQL = f"""{WITH_ENRICHED},
mapped AS (
  SELECT * FROM enriched WHERE complaint_type IN {HOUSING_TYPES_SQL}
    AND latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.65
),
closures AS (
  SELECT *, EXISTS (
    SELECT 1 FROM mapped r
    WHERE r.latitude = m.latitude AND r.longitude = m.longitude AND r.complaint_type = m.complaint_type
      AND r.created_date > m.closed_date AND r.created_date <= m.closed_date + INTERVAL 720 HOUR) AS again
  FROM mapped m
  WHERE is_resolved AND resolution_days IS NOT NULL AND closed_date <= TIMESTAMP '2026-01-30'
)
SELECT complaint_category, resolution_description, count(*) AS closures,
  count(*) FILTER (WHERE again) AS repeated, count(*) FILTER (WHERE again) / count(*) AS repeated_share
FROM closures GROUP BY ALL"""
