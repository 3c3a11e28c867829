"""Declarative data checks: not_null, unique and accepted_values.

Every model's checks run as one aggregation pass (plus one keyed count per
unique check) and come back as rows, so reports never pull data to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import ACCEPTED_STATUSES, BOROUGHS, HEAT_SEASON, NON_HEAT_SEASON
from civicflow.operators.marts import GEO_MART_SQL, HEAT_MART_SQL, RESPONSE_TIME_MART_SQL
from civicflow.operators.staging import STAGED_REQUESTS_SQL

REPORT_COLUMNS = ("model", "column_name", "check_name", "failures", "passed")


@dataclass(frozen=True)
class ModelChecks:
    model: str
    not_null: tuple = ()
    unique: tuple = ()
    accepted_values: tuple = ()  # (column, values) pairs

    @property
    def count(self) -> int:
        return len(self.not_null) + len(self.unique) + len(self.accepted_values)


STAGED_CHECKS = ModelChecks(
    "staged",
    not_null=("unique_key", "created_date", "complaint_type", "status", "borough", "agency"),
    unique=("unique_key",),
    accepted_values=(("status", ACCEPTED_STATUSES), ("borough", BOROUGHS)),
)
HEAT_CHECKS = ModelChecks(
    "heat",
    not_null=("borough", "year", "month", "season", "total_complaints"),
    accepted_values=(("borough", BOROUGHS), ("season", (HEAT_SEASON, NON_HEAT_SEASON))),
)
RESPONSE_CHECKS = ModelChecks(
    "response",
    not_null=("borough", "complaint_category", "year", "total_complaints"),
    accepted_values=(("borough", BOROUGHS),),
)
GEO_CHECKS = ModelChecks(
    "geo",
    not_null=("unique_key", "latitude", "longitude", "borough", "complaint_type"),
    unique=("unique_key",),
)
ALL_CHECKS = (STAGED_CHECKS, HEAT_CHECKS, RESPONSE_CHECKS, GEO_CHECKS)


def _duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL value of ``column`` occurs more than once."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("failures"))


def run_checks(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """Evaluate one model's checks; one row per check."""
    specs, aggs = [], []
    for c in checks.not_null:
        specs.append((c, "not_null", f"_c{len(aggs)}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_c{len(aggs)}"))
    for c, values in checks.accepted_values:
        specs.append((c, "accepted_values", f"_c{len(aggs)}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"_c{len(aggs)}"))
    parts = []
    if aggs:
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("check_name"), F.col(a).cast("bigint").alias("failures"))
                for c, name, a in specs
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    for c in checks.unique:
        parts.append(
            _duplicate_rows(df, c).select(
                F.lit(c).alias("column_name"), F.lit("unique").alias("check_name"), "failures"
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        F.lit(checks.model).alias("model"),
        "column_name",
        "check_name",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def failed_checks(checks: ModelChecks) -> F.Column:
    """The checks that a single row fails, as ``column check``; repeats of a key are no matter of one row."""
    failed = [F.when(F.col(c).isNull(), F.lit(f"{c} not_null")) for c in checks.not_null]
    failed += [F.when(~F.col(c).isin(*values), F.lit(f"{c} accepted_values")) for c, values in checks.accepted_values]
    return F.array_compact(F.array(*failed))


def changed_report(report: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """A report after some rows came and others went; each of the three has the same checks."""
    signed = report.unionByName(added).unionByName(removed.withColumn("failures", -F.col("failures")))
    summed = signed.groupBy("model", "column_name", "check_name").agg(F.sum("failures").alias("failures"))
    return summed.withColumn("passed", F.col("failures") == 0)


def quality_report(staged: DataFrame, heat: DataFrame, response: DataFrame, geo: DataFrame) -> DataFrame:
    """All 27 checks of the staged model and the three marts."""
    models = (staged, heat, response, geo)
    return reduce(DataFrame.unionByName, [run_checks(m, c) for m, c in zip(models, ALL_CHECKS)])


def total_failures(report: DataFrame) -> int:
    """Sum of failures of a (small) check report; a single scalar to the driver."""
    value = report.agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0]
    return int(value)


SHARED_MART_METRICS = (
    "total_complaints", "resolved_complaints", "open_complaints", "pct_resolved",
    "avg_resolution_days", "resolved_within_30_days", "pct_resolved_within_30_days",
)


def mart_consistency_check(heat: DataFrame, response: DataFrame, heat_category: str = "HEAT_HOTWATER") -> DataFrame:
    """Heat mart against the heat slice of the response-time mart, per month.

    Both sides are one row per (borough, year, month), so the full outer join
    is between two small aggregated tables.
    """
    keys = ["borough", "year", "month"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        sums = (F.col("resolved_complaints") + F.col("open_complaints")) == F.col("total_complaints")
        return df.select(
            *keys,
            F.lit(True).alias(f"in_{tag}"),
            F.coalesce(sums, F.lit(False)).alias(f"sums_{tag}"),
            F.struct(*SHARED_MART_METRICS).alias(f"m_{tag}"),
        )

    slice_ = response.where(F.col("complaint_category") == heat_category).drop("complaint_category")
    joined = side(heat, "heat").join(side(slice_, "response"), keys, "full_outer")
    in_heat = F.coalesce("in_heat", F.lit(False))
    in_response = F.coalesce("in_response", F.lit(False))
    matches = in_heat & in_response & F.col("m_heat").eqNullSafe(F.col("m_response"))
    sums_ok = F.coalesce(F.col("sums_heat"), F.lit(True)) & F.coalesce(F.col("sums_response"), F.lit(True))
    return joined.select(
        *keys,
        in_heat.alias("in_heat"),
        in_response.alias("in_response"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
        sums_ok.alias("sums_ok"),
    )


# --- cross-check SQL (DuckDB dialect) -------------------------------------------

def sql_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _check_sql(table: str, checks: ModelChecks) -> list[str]:
    parts = []
    for c in checks.not_null:
        parts.append(
            f"SELECT '{checks.model}' AS model, '{c}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {table}"
        )
    for c, values in checks.accepted_values:
        parts.append(
            f"SELECT '{checks.model}', '{c}', 'accepted_values', "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {sql_list(values)}) FROM {table}"
        )
    for c in checks.unique:
        parts.append(
            f"SELECT '{checks.model}', '{c}', 'unique', COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)), 0)"
        )
    return parts


QUALITY_REPORT_SQL = (
    f"WITH staged_model AS (\n{STAGED_REQUESTS_SQL}\n),\nheat AS (\n{HEAT_MART_SQL}\n),\n"
    f"response AS (\n{RESPONSE_TIME_MART_SQL}\n),\ngeo AS (\n{GEO_MART_SQL}\n),\nchecks AS (\n"
    + "\nUNION ALL\n".join(
        _check_sql("staged_model", STAGED_CHECKS)
        + _check_sql("heat", HEAT_CHECKS)
        + _check_sql("response", RESPONSE_CHECKS)
        + _check_sql("geo", GEO_CHECKS)
    )
    + "\n)\nSELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"
)

MART_CONSISTENCY_CHECK_SQL = f"""
WITH heat AS (
{HEAT_MART_SQL}
),
response AS (
{RESPONSE_TIME_MART_SQL}
),
h AS (SELECT * FROM heat),
r AS (SELECT * FROM response WHERE complaint_category = 'HEAT_HOTWATER')
SELECT COALESCE(h.borough, r.borough) AS borough, COALESCE(h.year, r.year) AS year, COALESCE(h.month, r.month) AS month,
  h.borough IS NOT NULL AS in_heat, r.borough IS NOT NULL AS in_response,
  COALESCE(h.borough IS NOT NULL AND r.borough IS NOT NULL
    AND h.total_complaints IS NOT DISTINCT FROM r.total_complaints
    AND h.resolved_complaints IS NOT DISTINCT FROM r.resolved_complaints
    AND h.open_complaints IS NOT DISTINCT FROM r.open_complaints
    AND h.pct_resolved IS NOT DISTINCT FROM r.pct_resolved
    AND h.avg_resolution_days IS NOT DISTINCT FROM r.avg_resolution_days
    AND h.resolved_within_30_days IS NOT DISTINCT FROM r.resolved_within_30_days
    AND h.pct_resolved_within_30_days IS NOT DISTINCT FROM r.pct_resolved_within_30_days, false) AS matches,
  COALESCE(h.resolved_complaints + h.open_complaints = h.total_complaints, true)
    AND COALESCE(r.resolved_complaints + r.open_complaints = r.total_complaints, true) AS sums_ok
FROM h FULL OUTER JOIN r ON h.borough = r.borough AND h.year = r.year AND h.month = r.month"""
