"""Dashboard tables read from the marts (tiles 1-4 and the trend reports).

Inputs are the stored marts, which are small (one row per borough, category
and month), so the windows here run over already aggregated rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, HEAT_SEASON, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.geo import density_grid
from civicflow.operators.marts import HEAT_MART_SQL, RESPONSE_TIME_MART_SQL


def category_trend(response_mart: DataFrame) -> DataFrame:
    """Tile 1: monthly housing volume per complaint category."""
    return (
        response_mart.groupBy("complaint_category", "year", "month")
        .agg(F.sum("total_complaints").cast("bigint").alias("total_complaints"))
        .select("complaint_category", "year", "month", C.month_start("year", "month").alias("month_start"), "total_complaints")
    )


def heat_trend(heat_mart: DataFrame) -> DataFrame:
    """Tile 2: monthly heat complaints per borough; missing months stay absent."""
    return heat_mart.select("borough", C.month_start("year", "month").alias("month_start"), "season", "total_complaints")


def resolution_by_borough(response_mart: DataFrame) -> DataFrame:
    """Tile 3: unweighted mean of the mart's monthly averages per borough and category."""
    return response_mart.groupBy("borough", "complaint_category").agg(
        F.avg("avg_resolution_days").alias("mean_of_monthly_avg_days"),
        F.count("avg_resolution_days").alias("months"),
        F.sum("total_complaints").cast("bigint").alias("total_complaints"),
    )


def monthly_heat_totals(heat_mart: DataFrame) -> DataFrame:
    """City-wide heat totals per month, newest first (the order is part of the result)."""
    return (
        heat_mart.groupBy("year", "month")
        .agg(F.sum("total_complaints").cast("bigint").alias("tot_complaints_per_year"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def heat_year_over_year(heat_mart: DataFrame) -> DataFrame:
    """Yearly heat totals per borough and for ALL, with change against year - 1."""
    per_borough = heat_mart.groupBy("borough", "year").agg(F.sum("total_complaints").cast("bigint").alias("total"))
    city = heat_mart.groupBy("year").agg(F.sum("total_complaints").cast("bigint").alias("total")).select(
        F.lit("ALL").alias("borough"), "year", "total"
    )
    yearly = per_borough.unionByName(city)
    prior = Window.partitionBy("borough").orderBy("year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("previous_total", F.sum("total").over(prior).cast("bigint"))
    change = F.when(
        F.col("previous_total") != 0,
        (F.col("total") - F.col("previous_total")) / F.col("previous_total") * 100,
    )
    return with_prev.select("borough", "year", "total", "previous_total", change.alias("change_pct"))


def trailing_months(mart: DataFrame, as_of: _dt.date, n: int = 12) -> DataFrame:
    """Rows of the ``n`` complete months before ``as_of``; prunes year partitions."""
    a = as_of.year * 12 + as_of.month
    first_year, last_year = (a - n - 1) // 12, (a - 2) // 12
    idx = C.month_index("year", "month")
    return mart.where(F.col("year").between(first_year, last_year) & idx.between(a - n, a - 1))


def heat_season_totals(heat_mart: DataFrame) -> DataFrame:
    """Totals per borough and heating season (October to May spans two years)."""
    start = F.when(F.col("month") >= 10, F.col("year")).otherwise(F.col("year") - 1)
    grouped = (
        heat_mart.where(F.col("season") == HEAT_SEASON)
        .withColumn("season_start_year", start.cast("bigint"))
        .groupBy("borough", "season_start_year")
        .agg(
            F.sum("total_complaints").cast("bigint").alias("total"),
            F.sum("resolved_complaints").cast("bigint").alias("resolved"),
            F.count(F.lit(1)).alias("months"),
        )
    )
    label = F.format_string("%d-%02d", F.col("season_start_year"), (F.col("season_start_year") + 1) % 100)
    return grouped.select("borough", "season_start_year", label.alias("label"), "total", "resolved", "months")


def heat_peak_month(heat_mart: DataFrame) -> DataFrame:
    """Per borough and year: the month with the most heat complaints (ties: earliest)."""
    peak = F.max(F.struct(F.col("total_complaints"), (-F.col("month")).alias("neg_month")))
    grouped = heat_mart.groupBy("borough", "year").agg(
        peak.alias("_peak"), F.sum("total_complaints").cast("bigint").alias("year_total")
    )
    return grouped.select(
        "borough",
        "year",
        (-F.col("_peak.neg_month")).cast("bigint").alias("peak_month"),
        F.col("_peak.total_complaints").cast("bigint").alias("peak_total"),
        "year_total",
        (F.col("_peak.total_complaints") / F.col("year_total")).alias("peak_share"),
    )


def borough_heat_share(heat_mart: DataFrame) -> DataFrame:
    """Each borough's share of the city's heat complaints per year, with rank."""
    yearly = heat_mart.groupBy("borough", "year").agg(F.sum("total_complaints").cast("bigint").alias("total"))
    in_year = Window.partitionBy("year")
    ranked = Window.partitionBy("year").orderBy(F.desc("total"), F.asc("borough"))
    return yearly.select(
        "borough",
        "year",
        "total",
        F.sum("total").over(in_year).cast("bigint").alias("city_total"),
        (F.col("total") / F.sum("total").over(in_year)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def anomalous_heat_months(heat_mart: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Borough-months far from the borough's usual level for that calendar month."""
    same_month = Window.partitionBy("borough", "month")
    mean = F.avg("total_complaints").over(same_month)
    std = F.stddev_pop("total_complaints").over(same_month)
    base = heat_mart.select("borough", "year", "month", "total_complaints", mean.alias("mean"), std.alias("stddev"))
    z = F.when(F.col("stddev") != 0, (F.col("total_complaints") - F.col("mean")) / F.col("stddev"))
    return base.withColumn("z", z).withColumn("anomalous", F.coalesce(F.abs("z") > threshold, F.lit(False)))


def month_span(config: PipelineConfig = DEFAULT_CONFIG, as_of: _dt.date | None = None) -> tuple[int, int]:
    """First and last month index (year*12+month) of the completed history."""
    as_of = as_of or config.as_of
    first = config.history_start.year * 12 + config.history_start.month
    last = as_of.year * 12 + as_of.month - 1
    return first, last


def seasonality_index(housing: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average monthly volume per category in the heat season versus the rest.

    A category's month without rows counts as 0, so each average is the
    season's row count divided by the number of such months in the span; no
    zero-filled grid is needed.
    """
    first, last = month_span(config)
    months = [(i - 1) % 12 + 1 for i in range(first, last + 1)]
    heat_months = sum(1 for m in months if m in config.heat_season_months)
    other_months = len(months) - heat_months
    idx = C.month_index("year", "month")
    in_heat = F.col("month").isin(*config.heat_season_months)
    grouped = (
        housing.where(idx.between(first, last))
        .groupBy("complaint_category")
        .agg(F.count_if(in_heat).alias("_heat"), F.count_if(~in_heat).alias("_other"))
    )
    heat_avg = (F.col("_heat") / F.lit(float(heat_months))) if heat_months else F.lit(None).cast("double")
    other_avg = (F.col("_other") / F.lit(float(other_months))) if other_months else F.lit(None).cast("double")
    return grouped.select(
        "complaint_category",
        heat_avg.alias("heat_season_avg"),
        other_avg.alias("other_avg"),
    ).withColumn("ratio", F.when(F.col("other_avg") != 0, F.col("heat_season_avg") / F.col("other_avg")))


TILE_COLUMNS = (
    ("borough", "string"), ("complaint_category", "string"), ("year", "bigint"), ("month", "bigint"),
    ("cell_lat", "bigint"), ("cell_lon", "bigint"), ("value", "double"),
)
TREND_MONTHS, RESOLUTION_MONTHS = 36, 12


def tiles(heat_mart: DataFrame, response_mart: DataFrame, geo_mart: DataFrame, as_of: _dt.date) -> tuple[DataFrame, ...]:
    """The dashboard's four tiles, each for its window of complete months before ``as_of``.

    Volumes per category and heat complaints per borough, by month; mean resolution days
    per borough and category; and complaints per map cell.
    """
    recent = lambda mart, n: trailing_months(mart, as_of, n)
    value = lambda c: c.cast("double").alias("value")
    return (
        category_trend(recent(response_mart, TREND_MONTHS)).select(
            "complaint_category", F.col("year").cast("bigint").alias("year"), "month", value(F.col("total_complaints"))
        ),
        recent(heat_mart, TREND_MONTHS).select("borough", F.col("year").cast("bigint").alias("year"), "month", value(F.col("total_complaints"))),
        resolution_by_borough(recent(response_mart, RESOLUTION_MONTHS)).select("borough", "complaint_category", value(F.col("mean_of_monthly_avg_days"))),
        density_grid(recent(geo_mart, TREND_MONTHS)).select("cell_lat", "cell_lon", value(F.col("complaints"))),
    )


# --- cross-check SQL (DuckDB dialect) -------------------------------------------
# Each statement reads the mart it summarises from a CTE named heat or response.



def _over_mart(mart_sql: str, name: str, body: str) -> str:
    """Wrap a mart statement as CTE ``name`` in front of ``body``."""
    return f"WITH {name} AS (\n{mart_sql}\n)\n{body}"


CATEGORY_TREND_SQL = _over_mart(
    RESPONSE_TIME_MART_SQL,
    "response",
    """SELECT complaint_category, year, month, make_date(CAST(year AS INT), CAST(month AS INT), 1) AS month_start,
  CAST(sum(total_complaints) AS BIGINT) AS total_complaints
FROM response GROUP BY complaint_category, year, month""",
)
HEAT_TREND_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    "SELECT borough, make_date(CAST(year AS INT), CAST(month AS INT), 1) AS month_start, season, total_complaints FROM heat",
)
RESOLUTION_BY_BOROUGH_SQL = _over_mart(
    RESPONSE_TIME_MART_SQL,
    "response",
    """SELECT borough, complaint_category, avg(avg_resolution_days) AS mean_of_monthly_avg_days,
  count(avg_resolution_days) AS months, CAST(sum(total_complaints) AS BIGINT) AS total_complaints
FROM response GROUP BY borough, complaint_category""",
)
MONTHLY_HEAT_TOTALS_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """SELECT year, month, CAST(sum(total_complaints) AS BIGINT) AS tot_complaints_per_year
FROM heat GROUP BY year, month ORDER BY year DESC, month DESC""",
)
HEAT_YEAR_OVER_YEAR_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """, yearly AS (
  SELECT borough, year, CAST(sum(total_complaints) AS BIGINT) AS total FROM heat GROUP BY borough, year
  UNION ALL
  SELECT 'ALL', year, CAST(sum(total_complaints) AS BIGINT) FROM heat GROUP BY year
)
SELECT y.borough, y.year, y.total, p.total AS previous_total,
  CASE WHEN p.total <> 0 THEN (y.total - p.total) / p.total * 100 END AS change_pct
FROM yearly y LEFT JOIN yearly p ON p.borough = y.borough AND p.year = y.year - 1""",
).replace(")\n, yearly", "), yearly")
TRAILING_MONTHS_SQL = _over_mart(
    RESPONSE_TIME_MART_SQL,
    "response",
    "SELECT * FROM response WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 12 AND 2026 * 12 + 3 - 1",
)
HEAT_SEASON_TOTALS_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """SELECT borough, season_start_year,
  CAST(season_start_year AS VARCHAR) || '-' || lpad(CAST((season_start_year + 1) % 100 AS VARCHAR), 2, '0') AS label,
  CAST(sum(total_complaints) AS BIGINT) AS total, CAST(sum(resolved_complaints) AS BIGINT) AS resolved,
  count(*) AS months
FROM (SELECT *, CASE WHEN month >= 10 THEN year ELSE year - 1 END AS season_start_year
      FROM heat WHERE season = 'heat season')
GROUP BY borough, season_start_year""",
)
HEAT_PEAK_MONTH_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """SELECT borough, year,
  arg_max(month, total_complaints * 100 - month) AS peak_month,
  max(total_complaints) AS peak_total,
  CAST(sum(total_complaints) AS BIGINT) AS year_total,
  max(total_complaints) / sum(total_complaints) AS peak_share
FROM heat GROUP BY borough, year""",
)
BOROUGH_HEAT_SHARE_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """SELECT borough, year, total, CAST(sum(total) OVER (PARTITION BY year) AS BIGINT) AS city_total,
  total / sum(total) OVER (PARTITION BY year) AS share,
  CAST(row_number() OVER (PARTITION BY year ORDER BY total DESC, borough) AS INT) AS rank
FROM (SELECT borough, year, CAST(sum(total_complaints) AS BIGINT) AS total FROM heat GROUP BY borough, year)""",
)
ANOMALOUS_HEAT_MONTHS_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """SELECT borough, year, month, total_complaints, mean, stddev,
  CASE WHEN stddev <> 0 THEN (total_complaints - mean) / stddev END AS z,
  COALESCE(abs(CASE WHEN stddev <> 0 THEN (total_complaints - mean) / stddev END) > 2, false) AS anomalous
FROM (SELECT *, avg(total_complaints) OVER (PARTITION BY borough, month) AS mean,
        stddev_pop(total_complaints) OVER (PARTITION BY borough, month) AS stddev FROM heat)""",
)


def resolution_by_borough_recent(response_mart: DataFrame, as_of: _dt.date, n: int = 12) -> DataFrame:
    """Tile 3 over the ``n`` complete months before ``as_of`` only."""
    return resolution_by_borough(trailing_months(response_mart, as_of, n))


def heat_trend_recent(heat_mart: DataFrame, as_of: _dt.date, n: int = 36) -> DataFrame:
    """Tile 2 over the ``n`` complete months before ``as_of`` only."""
    return heat_trend(trailing_months(heat_mart, as_of, n))


RESOLUTION_BY_BOROUGH_LAST_12_MONTHS_SQL = _over_mart(
    RESPONSE_TIME_MART_SQL,
    "response",
    """SELECT borough, complaint_category, avg(avg_resolution_days) AS mean_of_monthly_avg_days,
  count(avg_resolution_days) AS months, CAST(sum(total_complaints) AS BIGINT) AS total_complaints
FROM response WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 12 AND 2026 * 12 + 3 - 1
GROUP BY borough, complaint_category""",
)
HEAT_TREND_LAST_36_MONTHS_SQL = _over_mart(
    HEAT_MART_SQL,
    "heat",
    """SELECT borough, make_date(CAST(year AS INT), CAST(month AS INT), 1) AS month_start, season, total_complaints
FROM heat WHERE year * 12 + month BETWEEN 2026 * 12 + 3 - 36 AND 2026 * 12 + 3 - 1""",
)
