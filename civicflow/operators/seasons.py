"""Seasons in monthly complaint volumes: same months of successive years, and decomposition.

Everything here reads the monthly marts, which have a row per borough, category and month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.dashboard import month_span
from civicflow.operators.marts import HEAT_MART_SQL, RESPONSE_TIME_MART_SQL

ALL = "ALL"
JANUARY_AND_FEBRUARY = (1, 2)
# Values closer than this are taken as equal where a variance decides.
NO_DIFFERENCE = 1e-9


def heat_same_months(heat_mart: DataFrame, months: tuple = JANUARY_AND_FEBRUARY) -> DataFrame:
    """Heat complaints in the same calendar months of successive years, per borough and for ALL.

    A year is complete if any borough has complaints in each of the months.  Changes are
    only given between complete years, so a year under way doesn't look like a drop.
    """
    months = sorted(set(months))
    chosen = heat_mart.where(F.col("month").isin(months))
    total = F.sum("total_complaints").cast("bigint").alias("total")
    totals = chosen.groupBy("borough", "year").agg(total).unionByName(chosen.groupBy("year").agg(total).withColumn("borough", F.lit(ALL)))
    years = chosen.groupBy("year").agg((F.count_distinct("month") == len(months)).alias("complete"))
    earlier_years = years.select((F.col("year") + 1).alias("year"), F.col("complete").alias("_before"))
    earlier = totals.select("borough", (F.col("year") + 1).alias("year"), F.col("total").alias("_previous"))
    joined = totals.join(years, "year").join(earlier_years, "year", "left").join(earlier, ["borough", "year"], "left")
    previous = F.when(F.col("complete") & F.col("_before"), F.coalesce("_previous", F.lit(0)))
    compared = joined.withColumn("previous_total", previous).withColumn("change", F.col("total") - F.col("previous_total"))
    change = F.when(F.col("previous_total") != 0, F.col("change") / F.col("previous_total") * 100)
    return compared.select("borough", "year", "total", "complete", "previous_total", "change", change.alias("change_pct"))


def monthly_series(response_mart: DataFrame, config: PipelineConfig = DEFAULT_CONFIG, as_of: _dt.date | None = None) -> DataFrame:
    """Complaints of every complete month per category, for each borough and for ALL; months without any are 0."""
    first, last = month_span(config, as_of)
    index = C.month_index("year", "month")
    rows = response_mart.where(index.between(first, last)).select(
        F.explode(F.array("borough", F.lit(ALL))).alias("borough"), "complaint_category", index.alias("_month"), "total_complaints"
    )
    series = ["borough", "complaint_category"]
    known = rows.groupBy(*series, "_month").agg(F.sum("total_complaints").cast("bigint").alias("complaints"))
    grid = known.select(*series).distinct().withColumn("_month", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))))
    filled = grid.join(known.withColumn("_month", F.col("_month").cast("bigint")), [*series, "_month"], "left")
    return filled.select(*series, "_month", F.coalesce("complaints", F.lit(0)).alias("complaints"))


def seasonal_decomposition(response_mart: DataFrame, config: PipelineConfig = DEFAULT_CONFIG, as_of: _dt.date | None = None) -> DataFrame:
    """Split monthly volumes into trend, season and remainder, and measure how strong the season is.

    The trend is the mean of a year around each month, its ends counting half.  A
    calendar month's season is its mean distance from the trend.  ``strength`` is the
    share of what the trend leaves that the season explains: near 1 for a category that
    repeats each year, 0 for one that doesn't.
    """
    series = Window.partitionBy("borough", "complaint_category")
    around = series.orderBy("_month")
    ends = F.lag("complaints", 6).over(around) + F.lead("complaints", 6).over(around)
    trend = (ends / 2 + F.sum("complaints").over(around.rowsBetween(-5, 5))) / 12
    apart = monthly_series(response_mart, config, as_of).withColumn("trend", trend).withColumns(
        {"_apart": F.col("complaints") - F.col("trend"), "month": (F.col("_month") - 1) % 12 + 1}
    )
    by_month = Window.partitionBy("borough", "complaint_category", "month")
    means = apart.withColumns({"_mean": F.avg("_apart").over(by_month), "_first": F.row_number().over(by_month.orderBy("_month")) == 1})
    centre = F.avg(F.when(F.col("_first"), F.col("_mean"))).over(series)
    split = means.withColumn("seasonal", F.col("_mean") - centre).withColumn("remainder", F.col("_apart") - F.col("seasonal"))
    left = F.var_pop("remainder").over(series)
    whole = F.var_pop("_apart").over(series)
    strength = F.when(whole > NO_DIFFERENCE**2, F.greatest(F.lit(0.0), 1 - left / whole)).otherwise(0.0)
    year = ((F.col("_month") - 1) / 12).cast("bigint").alias("year")
    return split.select(
        "borough", "complaint_category", year, F.col("month").cast("bigint").alias("month"), "complaints", "trend", "seasonal", "remainder", strength.alias("strength")
    )


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

HEAT_SAME_MONTHS_SQL = f"""
WITH heat AS ({HEAT_MART_SQL}),
chosen AS (SELECT * FROM heat WHERE month IN (1, 2)),
years AS (SELECT year, count(DISTINCT month) = 2 AS complete FROM chosen GROUP BY year),
totals AS (
  SELECT borough, year, CAST(sum(total_complaints) AS BIGINT) AS total FROM chosen GROUP BY borough, year
  UNION ALL SELECT 'ALL', year, CAST(sum(total_complaints) AS BIGINT) FROM chosen GROUP BY year
),
compared AS (
  SELECT t.borough, t.year, t.total, y.complete, CASE WHEN y.complete AND b.complete THEN COALESCE(p.total, 0) END AS previous_total
  FROM totals t JOIN years y USING (year) LEFT JOIN years b ON b.year = t.year - 1
    LEFT JOIN totals p ON p.borough = t.borough AND p.year = t.year - 1
)
SELECT *, total - previous_total AS change,
  CASE WHEN previous_total <> 0 THEN (total - previous_total) / previous_total * 100 END AS change_pct
FROM compared"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH response AS ({RESPONSE_TIME_MART_SQL}),
known AS (
  SELECT borough, complaint_category, year * 12 + month AS i, total_complaints AS n FROM response
  UNION ALL SELECT 'ALL', complaint_category, year * 12 + month, total_complaints FROM response
),
sums AS (
  SELECT borough, complaint_category, i, CAST(sum(n) AS BIGINT) AS n FROM known
  WHERE i BETWEEN 2020 * 12 + 1 AND 2026 * 12 + 2 GROUP BY ALL
),
months AS (
  SELECT s.borough, s.complaint_category, m.i, COALESCE(sums.n, 0) AS complaints
  FROM (SELECT DISTINCT borough, complaint_category FROM sums) s
    CROSS JOIN (SELECT unnest(range(2020 * 12 + 1, 2026 * 12 + 3)) AS i) m
    LEFT JOIN sums ON sums.borough = s.borough AND sums.complaint_category = s.complaint_category AND sums.i = m.i
),
trends AS (
  SELECT m.*, (i - 1) % 12 + 1 AS month,
    (SELECT CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(o.i - m.i) = 6 THEN o.complaints / 2 ELSE o.complaints END) / 12 END
     FROM months o WHERE o.borough = m.borough AND o.complaint_category = m.complaint_category AND abs(o.i - m.i) <= 6) AS trend
  FROM months m
),
means AS (SELECT borough, complaint_category, month, avg(complaints - trend) AS mean FROM trends GROUP BY ALL),
seasons AS (SELECT *, mean - avg(mean) OVER (PARTITION BY borough, complaint_category) AS seasonal FROM means),
split AS (SELECT t.*, s.seasonal, complaints - trend - seasonal AS remainder FROM trends t JOIN seasons s USING (borough, complaint_category, month)),
strengths AS (
  SELECT borough, complaint_category,
    CASE WHEN var_pop(seasonal + remainder) > 1e-18 THEN greatest(0, 1 - var_pop(remainder) / var_pop(seasonal + remainder)) ELSE 0 END AS strength
  FROM split WHERE trend IS NOT NULL GROUP BY ALL
)
SELECT borough, complaint_category, CAST((i - 1) // 12 AS BIGINT) AS year, month, complaints, trend, seasonal, remainder, strength
FROM split JOIN strengths USING (borough, complaint_category)"""
