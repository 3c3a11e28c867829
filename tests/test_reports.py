"""Report, audit, map and change-feed queries against their cross-check SQL."""

from __future__ import annotations

import pytest

from civicflow import jobs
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
from civicflow.plans import refresh as R
from civicflow.sources import loadlog as LL
from civicflow.sources import pages as PG
from tests.compare import assert_same, duck_rows

CASES = [
    ("category_trend", D.CATEGORY_TREND_SQL),
    ("heat_trend", D.HEAT_TREND_SQL),
    ("resolution_by_borough", D.RESOLUTION_BY_BOROUGH_SQL),
    ("resolution_by_borough_last_12_months", D.RESOLUTION_BY_BOROUGH_LAST_12_MONTHS_SQL),
    ("heat_trend_last_36_months", D.HEAT_TREND_LAST_36_MONTHS_SQL),
    ("monthly_heat_totals", D.MONTHLY_HEAT_TOTALS_SQL),
    ("heat_year_over_year", D.HEAT_YEAR_OVER_YEAR_SQL),
    ("trailing_months", D.TRAILING_MONTHS_SQL),
    ("heat_season_totals", D.HEAT_SEASON_TOTALS_SQL),
    ("heat_peak_month", D.HEAT_PEAK_MONTH_SQL),
    ("borough_heat_share", D.BOROUGH_HEAT_SHARE_SQL),
    ("anomalous_heat_months", D.ANOMALOUS_HEAT_MONTHS_SQL),
    ("seasonality_index", P.SEASONALITY_INDEX_SQL),
    ("agency_performance", P.AGENCY_PERFORMANCE_SQL),
    ("resolution_days_histogram", P.RESOLUTION_DAYS_HISTOGRAM_SQL),
    ("time_of_day_profile", P.TIME_OF_DAY_PROFILE_SQL),
    ("day_of_week_profile", P.DAY_OF_WEEK_PROFILE_SQL),
    ("borough_disparity", P.BOROUGH_DISPARITY_SQL),
    ("open_backlog_by_month", P.OPEN_BACKLOG_BY_MONTH_SQL),
    ("overdue_requests", P.OVERDUE_REQUESTS_SQL),
    ("closed_date_anomalies", P.CLOSED_DATE_ANOMALIES_SQL),
    ("complaint_type_catalog", P.COMPLAINT_TYPE_CATALOG_SQL),
    ("location_type_summary", P.LOCATION_TYPE_SUMMARY_SQL),
    ("descriptor_breakdown", P.DESCRIPTOR_BREAKDOWN_SQL),
    ("precinct_summary", P.PRECINCT_SUMMARY_SQL),
    ("community_board_summary", P.COMMUNITY_BOARD_SUMMARY_SQL),
    ("council_district_summary", P.COUNCIL_DISTRICT_SUMMARY_SQL),
    ("exact_resolution_by_borough", P.EXACT_RESOLUTION_BY_BOROUGH_SQL),
    ("open_request_aging", P.OPEN_REQUEST_AGING_SQL),
    ("complaints_per_capita_by_zip", P.COMPLAINTS_PER_CAPITA_BY_ZIP_SQL),
    ("top_zips_per_borough", P.TOP_ZIPS_PER_BOROUGH_SQL),
    ("exact_median_resolution", P.EXACT_MEDIAN_RESOLUTION_SQL),
    ("invalid_coordinates_audit", P.INVALID_COORDINATES_AUDIT_SQL),
    ("request_page_slice", A.REQUEST_PAGE_SLICE_SQL),
    ("lake_partition_counts", A.LAKE_PARTITION_COUNTS_SQL),
    ("duplicate_versions_audit", A.DUPLICATE_VERSIONS_AUDIT_SQL),
    ("superseded_key_loss", A.SUPERSEDED_KEY_LOSS_SQL),
    ("borough_normalization_audit", A.BOROUGH_NORMALIZATION_AUDIT_SQL),
    ("status_normalization_audit", A.STATUS_NORMALIZATION_AUDIT_SQL),
    ("late_partition_rows", A.LATE_PARTITION_ROWS_SQL),
    ("district_parse_audit", A.DISTRICT_PARSE_AUDIT_SQL),
    ("request_version_history", A.REQUEST_VERSION_HISTORY_SQL),
    ("raw_schema_drift", A.RAW_SCHEMA_DRIFT_SQL),
    ("density_grid", G.DENSITY_GRID_SQL),
    ("top_hotspots", G.TOP_HOTSPOTS_SQL),
    ("same_day_repeat_reports", G.SAME_DAY_REPEAT_REPORTS_SQL),
    ("repeat_location_complaints", G.REPEAT_LOCATION_COMPLAINTS_SQL),
    ("new_locations_by_month", G.NEW_LOCATIONS_BY_MONTH_SQL),
    ("hotspot_regions", G.HOTSPOT_REGIONS_SQL),
    ("heat_same_months", SE.HEAT_SAME_MONTHS_SQL),
    ("seasonal_decomposition", SE.SEASONAL_DECOMPOSITION_SQL),
    ("map_zoom_levels", DN.MAP_ZOOM_LEVELS_SQL),
    ("resolution_rollup", M.RESOLUTION_ROLLUP_SQL),
    ("refresh_with_quarantine", R.REFRESH_WITH_QUARANTINE_SQL),
    ("publish_dashboard", R.PUBLISH_DASHBOARD_SQL),
    ("model_catalog", R.MODEL_CATALOG_SQL),
    ("status_update_orphans", CF.STATUS_UPDATE_ORPHANS_SQL),
    ("status_transition_counts", CF.STATUS_TRANSITION_COUNTS_SQL),
    ("update_arrival_lag", CF.UPDATE_ARRIVAL_LAG_SQL),
    ("merge_status_updates", CF.MERGE_STATUS_UPDATES_SQL),
    ("quality_report", Q.QUALITY_REPORT_SQL),
    ("parse_pages", PG.PARSE_PAGES_SQL),
    ("quarantine_bad_pages", PG.QUARANTINE_BAD_PAGES_SQL),
    ("month_load_status", LL.MONTH_LOAD_STATUS_SQL),
    ("resume_backfill", LL.RESUME_BACKFILL_SQL),
    ("page_completeness_check", LL.PAGE_COMPLETENESS_CHECK_SQL),
    ("reload_month_diff", LL.RELOAD_MONTH_DIFF_SQL),
    ("refresh_marts", R.REFRESH_MARTS_SQL),
    ("mart_consistency_check", Q.MART_CONSISTENCY_CHECK_SQL),
    ("response_time_mart_current", CF.RESPONSE_TIME_MART_CURRENT_SQL),
    ("borough_gap_explained", O.BOROUGH_GAP_EXPLAINED_SQL),
    ("time_to_close_curve", O.TIME_TO_CLOSE_CURVE_SQL),
    ("closures_followed_by_repeat", O.CLOSURES_FOLLOWED_BY_REPEAT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_cross_check_sql(spark, folder, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), duck, sql)


def test_monthly_heat_totals_newest_first(spark, folder):
    rows = jobs.monthly_heat_totals(spark, folder).collect()
    keys = [(r.year, r.month) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_request_page_slice_pages_do_not_overlap(spark, folder):
    from civicflow.operators.staging import page_of

    staged = jobs.stage_requests(spark, folder)
    first = page_of(staged, 0, 700).collect()
    second = page_of(staged, 700, 700).collect()
    assert [r.position for r in first + second] == list(range(1, 1401))
    assert not {r.unique_key for r in first} & {r.unique_key for r in second}


def test_duck_rows_helper_handles_empty(duck):
    assert not duck_rows(duck, "SELECT 1 AS a WHERE false", ["a"])
