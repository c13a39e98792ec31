"""Every query with an expected-result statement returns exactly the statement's rows."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from fareway.plans import builds, raw, runs, silver

CASES = {
    "cast_identifiers": (silver.cast_identifiers, silver.CAST_IDENTIFIERS_SQL),
    "cast_timestamps": (silver.cast_timestamps, silver.CAST_TIMESTAMPS_SQL),
    "cast_measures": (silver.cast_measures, silver.CAST_MEASURES_SQL),
    "cast_store_flag": (silver.cast_store_flag, silver.CAST_STORE_FLAG_SQL),
    "default_nulls": (silver.default_nulls, silver.DEFAULT_NULLS_SQL),
    "clamp_negative_tip": (silver.clamp_negative_tip, silver.CLAMP_NEGATIVE_TIP_SQL),
    "flag_passenger_known": (silver.flag_passenger_known, silver.FLAG_PASSENGER_KNOWN_SQL),
    "flag_valid_trip": (silver.flag_valid_trip, silver.FLAG_VALID_TRIP_SQL),
    "flag_outlier": (silver.flag_outlier, silver.FLAG_OUTLIER_SQL),
    "trip_duration": (silver.trip_duration, silver.TRIP_DURATION_SQL),
    "silver_trips": (silver.silver_trips, silver.SILVER_TRIPS_SQL),
    "gold_filter": (silver.gold_filter, silver.GOLD_FILTER_SQL),
    "quality_breakdown": (silver.quality_breakdown, silver.QUALITY_BREAKDOWN_SQL),
    "quality_summary": (silver.quality_summary, silver.QUALITY_SUMMARY_SQL),
    "check_min_tip": (silver.check_min_tip, silver.CHECK_MIN_TIP_SQL),
    "check_null_airport_fee": (silver.check_null_airport_fee, silver.CHECK_NULL_AIRPORT_FEE_SQL),
    "valid_duration_stats": (silver.valid_duration_stats, silver.VALID_DURATION_STATS_SQL),
    "silver_quality_report": (silver.silver_quality_report, silver.SILVER_QUALITY_REPORT_SQL),
    "monthly_quality_trend": (silver.monthly_quality_trend, silver.MONTHLY_QUALITY_TREND_SQL),
    "zone_pair_trips": (silver.zone_pair_trips, silver.ZONE_PAIR_TRIPS_SQL),
    "flag_file_year_mismatch": (raw.flag_file_year_mismatch, raw.FLAG_FILE_YEAR_MISMATCH_SQL),
    "file_year_mismatch_by_month": (raw.file_year_mismatch_by_month, raw.FILE_YEAR_MISMATCH_BY_MONTH_SQL),
    "repeated_trips_by_month": (raw.repeated_trips_by_month, raw.REPEATED_TRIPS_BY_MONTH_SQL),
    "profile_shift_report": (raw.profile_shift_report, raw.PROFILE_SHIFT_REPORT_SQL),
    "zone_demand_profile": (silver.zone_demand_profile, silver.ZONE_DEMAND_PROFILE_SQL),
    "failure_causes_report": (runs.failure_causes_report, runs.FAILURE_CAUSES_REPORT_SQL),
    "fact_trips_build": (builds.fact_trips_build, builds.FACT_TRIPS_BUILD_SQL),
    "run_log_state": (runs.run_log_state, runs.RUN_LOG_STATE_SQL),
    "parse_load_requests": (runs.parse_load_requests, runs.PARSE_LOAD_REQUESTS_SQL),
    "months_loaded": (runs.months_loaded, runs.MONTHS_LOADED_SQL),
    "months_pending": (runs.months_pending, runs.MONTHS_PENDING_SQL),
    "month_load_status": (runs.month_load_status, runs.MONTH_LOAD_STATUS_SQL),
    "run_duration_stats": (runs.run_duration_stats, runs.RUN_DURATION_STATS_SQL),
    "bronze_log_reconciliation": (runs.bronze_log_reconciliation, runs.BRONZE_LOG_RECONCILIATION_SQL),
    "tumbling_load_windows": (runs.tumbling_load_windows, runs.TUMBLING_LOAD_WINDOWS_SQL),
    "catchup_windows": (runs.catchup_windows, runs.CATCHUP_WINDOWS_SQL),
    "stale_runs_report": (runs.stale_runs_report, runs.STALE_RUNS_REPORT_SQL),
}

ORDERED = {
    "ordered_breakdown": (silver.ordered_breakdown, silver.ORDERED_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, tables):
    fn, sql = CASES[name]
    src = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    assert_same_rows(fn(spark, src), sql, src)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_matches_expected_sql(spark, name, sf01):
    fn, sql = ORDERED[name]
    assert_same_rows(fn(spark, sf01), sql, sf01, ordered=True)
