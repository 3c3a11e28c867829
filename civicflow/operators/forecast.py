"""Monthly heat complaint forecast per borough.

Three seasonal candidates are scored by backtesting on the year before the
forecast origin, and the one with the lowest mean absolute error produces
the forecast:

* ``seasonal_naive``: the same month one year earlier;
* ``seasonal_growth``: that value scaled by the growth of the last twelve
  months over the twelve before;
* ``two_season_growth``: the mean of the same month one and two years
  earlier, each scaled to the current level.

The monthly history (boroughs x months) is tiny, so every step is a join or
aggregation over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import BOROUGHS

METHODS = ("seasonal_naive", "seasonal_growth", "two_season_growth")


def monthly_history(heat_mart: DataFrame, first_idx: int, last_idx: int, boroughs: tuple = BOROUGHS) -> DataFrame:
    """Totals per borough and month index, months without rows as 0.

    The grid is every configured borough times every month, so a borough or
    month without complaints is present with 0.
    """
    totals = heat_mart.groupBy("borough", (F.col("year") * 12 + F.col("month") - 1).alias("idx")).agg(
        F.sum("total_complaints").cast("double").alias("y")
    )
    grid = heat_mart.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(b) for b in boroughs])).alias("borough"),
    ).select("borough", F.explode(F.sequence(F.lit(first_idx), F.lit(last_idx))).alias("idx"))
    return grid.join(totals, ["borough", "idx"], "left").select("borough", "idx", F.coalesce("y", F.lit(0.0)).alias("y"))


def _candidates(history: DataFrame, origin: int, horizon: int) -> DataFrame:
    """Forecasts of every method for ``origin+1 .. origin+horizon`` from data up to ``origin``."""
    past = history.where(F.col("idx") <= origin)
    level = past.groupBy("borough").agg(
        F.sum(F.when(F.col("idx") > origin - 12, F.col("y"))).alias("_recent"),
        F.sum(F.when((F.col("idx") > origin - 24) & (F.col("idx") <= origin - 12), F.col("y"))).alias("_prior"),
        F.sum(F.when((F.col("idx") > origin - 36) & (F.col("idx") <= origin - 24), F.col("y"))).alias("_older"),
    )
    growth = F.when(F.col("_prior") > 0, F.col("_recent") / F.col("_prior")).otherwise(F.lit(1.0))
    growth2 = F.when(F.col("_older") > 0, F.col("_recent") / F.col("_older")).otherwise(growth)
    targets = level.select(
        "borough", growth.alias("g"), growth2.alias("g2"), F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon))).alias("idx")
    )
    lag1 = past.select("borough", (F.col("idx") + 12).alias("idx"), F.col("y").alias("y1"))
    lag2 = past.select("borough", (F.col("idx") + 24).alias("idx"), F.col("y").alias("y2"))
    joined = targets.join(lag1, ["borough", "idx"], "left").join(lag2, ["borough", "idx"], "left")
    y1 = F.coalesce("y1", F.lit(0.0))
    y2 = F.coalesce("y2", F.col("y1"), F.lit(0.0))
    methods = F.array(
        F.struct(F.lit("seasonal_naive").alias("method"), y1.alias("forecast")),
        F.struct(F.lit("seasonal_growth").alias("method"), (y1 * F.col("g")).alias("forecast")),
        F.struct(F.lit("two_season_growth").alias("method"), ((y1 * F.col("g") + y2 * F.col("g2")) / 2).alias("forecast")),
    )
    return joined.select("borough", "idx", F.inline(methods))


def forecast(heat_mart: DataFrame, first_idx: int, origin: int, horizon: int = 12) -> DataFrame:
    """Forecast ``horizon`` months after ``origin`` with the backtest-selected method."""
    history = monthly_history(heat_mart, first_idx, origin)
    backtest = _candidates(history, origin - horizon, horizon).join(history.withColumnRenamed("y", "actual"), ["borough", "idx"])
    errors = backtest.groupBy("method").agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"))
    best = errors.orderBy("mae", "method").limit(1).select("method")
    chosen = _candidates(history, origin, horizon).join(best, "method", "left_semi")
    return chosen.select(
        "borough",
        F.floor(F.col("idx") / 12).cast("bigint").alias("year"),
        (F.col("idx") % 12 + 1).cast("bigint").alias("month"),
        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"),
    )
