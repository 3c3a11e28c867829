"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``{name}.parquet``.  Jobs that store
tables (marts, lake months, stream outputs) write below a fresh folder in the
shared location named by ``spark.checkpoint.dir`` and return what they read
back, so the result reflects what was actually stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT_CONFIG
from civicflow.operators import audits as A
from civicflow.operators import changefeed as CF
from civicflow.operators import dashboard as D
from civicflow.operators import density as DN
from civicflow.operators import geo as G
from civicflow.operators import marts as M
from civicflow.operators import outcomes as O
from civicflow.operators import profiles as P
from civicflow.operators import quality as Q
from civicflow.operators import seasons as SE
from civicflow.operators.forecast import forecast
from civicflow.operators.prediction import PREDICTION_SOURCE
from civicflow.operators.prediction import predict_within_30_days as predict
from civicflow.operators.staging import enrich
from civicflow.operators.staging import enrich_columns
from civicflow.operators.staging import enrich_requests as _enrich_requests
from civicflow.operators.staging import housing_only, page_of
from civicflow.operators.staging import stage_requests as _stage
from civicflow.plans import refresh as R
from civicflow.plans.merge import write_merged_version
from civicflow.schema import RAW_COLUMNS
from civicflow.sources import lake as L
from civicflow.sources import loadlog as LL
from civicflow.sources import pages as PG
from civicflow.sources.tables import new_work_folder, read_table
from civicflow.sources.warehouse import read_partitioned_table, replace_partitioned_table


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw requests with their declared schema."""
    return read_table(spark, folder, "raw_requests")


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Staged and enriched requests, computed from the raw table."""
    return _enrich_requests(raw(spark, folder))


def _stored_mart(spark: SparkSession, name: str, df: DataFrame, columns: tuple) -> DataFrame:
    path = f"{new_work_folder(spark, name)}/{name}"
    replace_partitioned_table(df, path, "year", M.MART_CLUSTERING[name], M.MART_SPLIT_KEYS.get(name, ()))
    return read_partitioned_table(spark, path, df.schema).select(*columns)


# --- models -----------------------------------------------------------------


def stage_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid version of every request, cleaned."""
    return _stage(raw(spark, folder))


def enrich_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Staged requests with category, duration, flags, band and weekday."""
    return enriched(spark, folder)


def heat_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Heat mart, stored partitioned by year and read back."""
    return _stored_mart(spark, "heat_mart", heat_mart_frame(spark, folder), M.HEAT_MART_COLUMNS)


def response_time_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Response-time mart, stored partitioned by year and read back."""
    return _stored_mart(spark, "response_time_mart", response_time_mart_frame(spark, folder), M.RESPONSE_MART_COLUMNS)


def geo_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Geo mart, stored partitioned by year and read back."""
    return _stored_mart(spark, "geo_mart", geo_mart_frame(spark, folder), M.GEO_MART_COLUMNS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 checks over the staged model and the three marts."""
    e = enriched(spark, folder)
    return Q.quality_report(e.select(*RAW_COLUMNS), M.heat_mart(e), M.response_time_mart(e), M.geo_mart(e))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Gated rebuild of all marts into a fresh warehouse folder."""
    return R.refresh_marts(spark, raw(spark, folder), new_work_folder(spark, "warehouse")).summary


# --- dashboard and mart reports ---------------------------------------------


def heat_mart_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The heat mart as a plan (not stored)."""
    return M.heat_mart(enrich_columns(raw(spark, folder), M.MONTHLY_SOURCE))


def response_time_mart_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The response-time mart as a plan (not stored)."""
    return M.response_time_mart(enrich_columns(raw(spark, folder), M.MONTHLY_SOURCE))


def geo_mart_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The geo mart as a plan (not stored)."""
    return M.geo_mart(enrich_columns(raw(spark, folder), M.GEO_SOURCE))


def category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Tile 1: monthly housing volume per category, to see which categories are seasonal."""
    return D.category_trend(response_time_mart_frame(spark, folder))


def heat_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Tile 2: monthly heat complaints per borough; months without complaints stay absent."""
    return D.heat_trend(heat_mart_frame(spark, folder))


def resolution_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Tile 3: mean of the mart's monthly average resolution days per borough and category."""
    return D.resolution_by_borough(response_time_mart_frame(spark, folder))


def monthly_heat_totals(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide heat totals per month, newest first."""
    return D.monthly_heat_totals(heat_mart_frame(spark, folder))


def heat_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly heat totals per borough and for ALL, with change against the year before."""
    return D.heat_year_over_year(heat_mart_frame(spark, folder))


def trailing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Response-time mart rows of the 12 complete months before the as-of date."""
    return D.trailing_months(response_time_mart_frame(spark, folder), DEFAULT_CONFIG.as_of, 12)


def heat_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Heat totals per borough and heating season (October to May)."""
    return D.heat_season_totals(heat_mart_frame(spark, folder))


def heat_peak_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month with the most heat complaints per borough and year."""
    return D.heat_peak_month(heat_mart_frame(spark, folder))


def borough_heat_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each borough's share and rank of the city's heat complaints per year."""
    return D.borough_heat_share(heat_mart_frame(spark, folder))


def anomalous_heat_months(spark: SparkSession, folder: str) -> DataFrame:
    """Borough-months far (|z| > 2) from that borough's usual level for the calendar month."""
    return D.anomalous_heat_months(heat_mart_frame(spark, folder))


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly volume per housing category in the heat season against the rest."""
    return D.seasonality_index(housing_only(enriched(spark, folder)))


# --- request profiles ---------------------------------------------------------


def agency_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly volume and resolution metrics per agency."""
    return P.agency_performance(enriched(spark, folder))


def resolution_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of resolution days per housing category in fixed buckets."""
    return P.resolution_days_histogram(enriched(spark, folder))


def time_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and resolution per category and time-of-day band."""
    return P.time_of_day_profile(enriched(spark, folder))


def day_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and mean resolution days per borough and weekday of filing."""
    return P.day_of_week_profile(enriched(spark, folder))


def borough_disparity(spark: SparkSession, folder: str) -> DataFrame:
    """Borough mean resolution days against the city mean per category and year."""
    return P.borough_disparity(enriched(spark, folder))


def open_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Requests still open at each month end per borough."""
    return P.open_backlog_by_month(stage_requests(spark, folder))


def overdue_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests with a target date that miss it, per agency and year."""
    return P.overdue_requests(stage_requests(spark, folder), DEFAULT_CONFIG.as_of)


def closed_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Close dates that contradict creation time or status, per borough and category."""
    return P.closed_date_anomalies(enriched(spark, folder))


def complaint_type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored complaint type with counts, housing membership and category."""
    return P.complaint_type_catalog(enriched(spark, folder))


def location_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Housing volume and resolution per kind of place."""
    return P.location_type_summary(enriched(spark, folder))


def descriptor_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Housing volume and resolution per type, descriptor and year."""
    return P.descriptor_breakdown(enriched(spark, folder))


def precinct_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and resolution per parsed police precinct and year."""
    return P.precinct_summary(enriched(spark, folder))


def community_board_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Housing volume, resolution and heat share per community board."""
    return P.community_board_summary(enriched(spark, folder))


def council_district_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Housing volume, heat count and resolution per parsed council district and year."""
    return P.council_district_summary(enriched(spark, folder))


def exact_resolution_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Request-weighted mean resolution days per borough and housing category."""
    return P.exact_resolution_by_borough(enriched(spark, folder))


def open_request_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Age buckets of requests open on 2026-03-01, per agency."""
    return P.open_request_aging(enriched(spark, folder), _dt.datetime(2026, 3, 1))


def complaints_per_capita_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Housing complaints per thousand residents and per km2 for every known ZIP."""
    return P.complaints_per_capita_by_zip(enriched(spark, folder), read_table(spark, folder, "zip_areas"))


def top_zips_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """The five ZIP codes with the most housing complaints in each borough."""
    return P.top_zips_per_borough(enriched(spark, folder), 5)


def resolution_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p90 of resolution days per borough and housing category."""
    return P.resolution_percentiles_approx(enriched(spark, folder))


def exact_median_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of resolution days per response-mart group."""
    return P.exact_median_resolution(enriched(spark, folder))


def invalid_coordinates_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Housing requests left off the map, by borough and first failing reason."""
    return P.invalid_coordinates_audit(enriched(spark, folder))


def request_page_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Rows 1001-1500 of the staged requests in (created_date, unique_key) order."""
    return page_of(stage_requests(spark, folder), 1000, 500)


# --- raw audits ---------------------------------------------------------------


def lake_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys and NULL keys per lake month."""
    return A.lake_partition_counts(raw(spark, folder))


def duplicate_versions_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once: copies, months and same-time variants."""
    return A.duplicate_versions_audit(raw(spark, folder))


def superseded_key_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Keys staging drops although an older stored version was valid."""
    return A.superseded_key_loss(raw(spark, folder))


def borough_normalization_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw borough spelling, its cleaned form, acceptance and row count."""
    return A.borough_normalization_audit(raw(spark, folder))


def status_normalization_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw status among kept rows, its lowered form, acceptance and resolution."""
    return A.status_normalization_audit(raw(spark, folder))


def late_partition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose creation month differs from their month folder."""
    return A.late_partition_rows(raw(spark, folder))


def district_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How raw district and precinct texts parse to numbers."""
    return A.district_parse_audit(raw(spark, folder))


def request_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each key's distinct stored versions."""
    return A.request_version_history(raw(spark, folder))


def raw_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Request fields that are NULL in every row of a lake month."""
    return L.missing_fields_by_month(raw(spark, folder))


# --- map reports --------------------------------------------------------------


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Tile 4: housing complaints per 0.01-degree map cell."""
    return G.density_grid(geo_mart_frame(spark, folder), 100)


def top_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 exact locations with the most housing complaints."""
    return G.top_hotspots(geo_mart_frame(spark, folder), 20)


def same_day_repeat_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more same-day, same-type reports at one location."""
    return G.same_day_repeat_reports(geo_mart_frame(spark, folder))


def repeat_location_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Locations where complaints repeat a same-type complaint within 30 days."""
    return G.repeat_location_complaints(geo_mart_frame(spark, folder))


def new_locations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped locations seen each month: first appearances and returning ones."""
    return G.new_locations_by_month(geo_mart_frame(spark, folder))


def distinct_locations_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct mapped locations per borough and year."""
    return G.distinct_locations_approx(geo_mart_frame(spark, folder))


def heavy_hitter_locations_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with at least 1% of mapped complaints, from sketches."""
    return G.heavy_hitter_locations_approx(geo_mart_frame(spark, folder))


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Connected regions of dense map cells."""
    return G.hotspot_regions(G.density_grid(geo_mart_frame(spark, folder), 100))


# --- change feed --------------------------------------------------------------


def _updates(spark, folder):
    return read_table(spark, folder, "status_updates")


def status_update_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Change-feed keys with no stored request."""
    return CF.status_update_orphans(_updates(spark, folder), raw(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive status transitions in the change feed."""
    return CF.status_transition_counts(_updates(spark, folder))


def update_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late change-feed updates arrive, in fixed buckets."""
    return CF.update_arrival_lag(_updates(spark, folder))


# --- ingestion ----------------------------------------------------------------



def _pages(spark, folder):
    return read_table(spark, folder, "request_pages")


def _runs(spark, folder):
    return read_table(spark, folder, "load_runs")


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request rows of every good fetched page."""
    return PG.parse_pages(_pages(spark, folder))


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages that cannot be loaded, with the reason."""
    return PG.quarantine_bad_pages(_pages(spark, folder))


def page_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: pages, objects, contiguity, last page and log match."""
    return LL.page_completeness_check(_pages(spark, folder), _runs(spark, folder))


def month_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Slices, runs and outcomes per month of the fetch log."""
    return LL.month_load_status(_runs(spark, folder))


def reload_month_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Requests added, removed or changed between a slice's last two good fetches."""
    return LL.reload_month_diff(_pages(spark, folder), _runs(spark, folder))


def resume_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the backfill range that still need loading, with the reason."""
    return LL.resume_backfill(spark, _runs(spark, folder), raw(spark, folder), DEFAULT_CONFIG.as_of)


# --- change-feed merge, prediction and forecast --------------------------------


def merge_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged requests with the status feed applied, written as a new table version."""
    root = f"{new_work_folder(spark, 'requests')}/requests"
    return write_merged_version(spark, stage_requests(spark, folder), _updates(spark, folder), root, 1)


def predict_within_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that recent resolved housing requests were resolved within 30 days."""
    return predict(enrich_columns(raw(spark, folder), PREDICTION_SOURCE), f"{new_work_folder(spark, 'models')}/within_30_days")


def forecast_heat_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 2025-03 to 2026-02 from heat history up to 2025-02."""
    first = DEFAULT_CONFIG.history_start.year * 12 + DEFAULT_CONFIG.history_start.month - 1
    origin = 2025 * 12 + 2 - 1
    return forecast(heat_mart_frame(spark, folder), first, origin, 12)


def mart_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Heat mart against the heat slice of the response-time mart."""
    e = enriched(spark, folder)
    return Q.mart_consistency_check(M.heat_mart(e), M.response_time_mart(e))


def resolution_by_borough_last_12_months(spark: SparkSession, folder: str) -> DataFrame:
    """Tile 3 restricted to the last 12 complete months, as the dashboard plans it."""
    return D.resolution_by_borough_recent(response_time_mart_frame(spark, folder), DEFAULT_CONFIG.as_of, 12)


def heat_trend_last_36_months(spark: SparkSession, folder: str) -> DataFrame:
    """Tile 2 restricted to the last 36 complete months, as the dashboard plans it."""
    return D.heat_trend_recent(heat_mart_frame(spark, folder), DEFAULT_CONFIG.as_of, 36)


def response_time_mart_current(spark: SparkSession, folder: str) -> DataFrame:
    """Response-time mart over staged requests with the status feed applied.

    Stored months only change when they are reloaded; applying the change
    feed first makes resolution metrics reflect closures reported since.
    """
    merged = CF.merge_status_updates(stage_requests(spark, folder), _updates(spark, folder))
    return M.response_time_mart(enrich(merged))


# --- outcomes ----------------------------------------------------------------


def borough_gap_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Why some boroughs wait longer: their mix of complaints, or slower handling."""
    return O.borough_gap_explained(enriched(spark, folder))


def time_to_close_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of complaints still open after each number of days, per borough and category."""
    return O.time_to_close_curve(enriched(spark, folder))


def closures_followed_by_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Closing texts by how often the complaint comes back within 30 days."""
    return O.closures_followed_by_repeat(enriched(spark, folder))


# --- seasons, zoom levels and tested hotspots ------------------------------------


def heat_same_months(spark: SparkSession, folder: str) -> DataFrame:
    """Heat complaints of January and February in successive years, so a year under way is no drop."""
    return SE.heat_same_months(heat_mart_frame(spark, folder))


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, season and remainder of monthly volumes, with the strength of the season."""
    return SE.seasonal_decomposition(response_time_mart_frame(spark, folder))


def map_zoom_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells that get smaller where complaints are dense, with exact counts at each zoom."""
    return DN.map_zoom_levels(geo_mart_frame(spark, folder))


def significant_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells around which more buildings have complaints than chance explains."""
    return DN.significant_hotspots(geo_mart_frame(spark, folder))


# --- reports from stored marts ---------------------------------------------------


def resolution_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median resolution days for any borough, category and year, from stored counts."""
    counts = M.complaint_counts(enrich_columns(raw(spark, folder), M.MONTHLY_SOURCE))
    return M.resolution_rollup(_stored_mart(spark, R.COUNTS, counts, (*M.COUNT_KEYS, "requests")))


def refresh_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Marts built without the requests that fail a check, and how many each group misses."""
    warehouse = new_work_folder(spark, "warehouse")
    R.refresh_marts(spark, raw(spark, folder), warehouse, failures=R.SET_ASIDE)
    return R.response_times_with_set_aside(spark, warehouse)


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard tiles, published from the stored marts."""
    warehouse = new_work_folder(spark, "warehouse")
    R.refresh_marts(spark, raw(spark, folder), warehouse, failures=R.BUILD_ANYWAY)
    return R.publish_dashboard(spark, warehouse, DEFAULT_CONFIG.as_of)


def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer by its name in SQL, with its size and latest month."""
    warehouse = new_work_folder(spark, "warehouse")
    lake = raw(spark, folder)
    R.refresh_marts(spark, lake, warehouse, failures=R.BUILD_ANYWAY)
    R.expose_layers(spark, f"{folder}/raw_requests.parquet", warehouse)
    return R.model_catalog(spark)
