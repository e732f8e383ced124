"""Each query against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from eventlake.plans import (
    calendar,
    catalog,
    fetching,
    integrity,
    magnitude,
    networks,
    places,
    quality,
    reports,
    sequences,
    tables,
    versions,
    warehouse,
)
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "biggest_event": (magnitude.run_biggest_event, magnitude.BIGGEST_EVENT_SQL),
    "biggest_events_with_ties": (
        magnitude.run_biggest_events_with_ties,
        magnitude.BIGGEST_EVENTS_WITH_TIES_SQL,
    ),
    "top_k_events_by_magnitude": (
        magnitude.run_top_k_events_by_magnitude,
        magnitude.TOP_K_EVENTS_BY_MAGNITUDE_SQL,
    ),
    "magnitude_bin_labels": (magnitude.run_magnitude_bin_labels, magnitude.MAGNITUDE_BIN_LABELS_SQL),
    "hourly_counts_by_bin": (magnitude.run_hourly_counts_by_bin, magnitude.HOURLY_COUNTS_BY_BIN_SQL),
    "rank_hours_within_bin": (
        magnitude.run_rank_hours_within_bin,
        magnitude.RANK_HOURS_WITHIN_BIN_SQL,
    ),
    "bin_hour_matrix": (magnitude.run_bin_hour_matrix, magnitude.BIN_HOUR_MATRIX_SQL),
    "depth_by_magnitude_bin": (
        magnitude.run_depth_by_magnitude_bin,
        magnitude.DEPTH_BY_MAGNITUDE_BIN_SQL,
    ),
    "events_in_window": (calendar.run_events_in_window, calendar.EVENTS_IN_WINDOW_SQL),
    "event_locations_by_year": (calendar.run_event_locations_by_year, calendar.EVENT_LOCATIONS_BY_YEAR_SQL),
    "monthly_count_by_mag_type": (calendar.run_monthly_count_by_mag_type, calendar.MONTHLY_COUNT_BY_MAG_TYPE_SQL),
    "most_common_mag_type_per_month": (calendar.run_most_common_mag_type_per_month, calendar.MOST_COMMON_MAG_TYPE_PER_MONTH_SQL),
    "busiest_month": (calendar.run_busiest_month, calendar.BUSIEST_MONTH_SQL),
    "events_per_network_month": (calendar.run_events_per_network_month, calendar.EVENTS_PER_NETWORK_MONTH_SQL),
    "top_significance_per_month": (calendar.run_top_significance_per_month, calendar.TOP_SIGNIFICANCE_PER_MONTH_SQL),
    "event_type_by_hour": (calendar.run_event_type_by_hour, calendar.EVENT_TYPE_BY_HOUR_SQL),
    "event_detail_extract": (catalog.run_event_detail_extract, catalog.EVENT_DETAIL_EXTRACT_SQL),
    "review_status_by_network": (catalog.run_review_status_by_network, catalog.REVIEW_STATUS_BY_NETWORK_SQL),
    "alert_tsunami_summary": (catalog.run_alert_tsunami_summary, catalog.ALERT_TSUNAMI_SUMMARY_SQL),
    "felt_report_leaders": (catalog.run_felt_report_leaders, catalog.FELT_REPORT_LEADERS_SQL),
    "aftershock_sequences": (sequences.run_aftershock_sequences, sequences.AFTERSHOCK_SEQUENCES_SQL),
    "assess_event_warehouse": (warehouse.run_assess_event_warehouse, warehouse.ASSESS_EVENT_WAREHOUSE_SQL),
    "report_event_warehouse": (reports.run_report_event_warehouse, reports.REPORT_EVENT_WAREHOUSE_SQL),
    "locate_events_by_city": (places.run_locate_events_by_city, places.LOCATE_EVENTS_BY_CITY_SQL),
    "plan_feed_requests": (fetching.run_plan_feed_requests, fetching.PLAN_FEED_REQUESTS_SQL),
    "depth_by_region": (catalog.run_depth_by_region, catalog.DEPTH_BY_REGION_SQL),
    "region_event_counts": (catalog.run_region_event_counts, catalog.REGION_EVENT_COUNTS_SQL),
    "regional_burst_days": (catalog.run_regional_burst_days, catalog.REGIONAL_BURST_DAYS_SQL),
    "grid_cell_event_counts": (catalog.run_grid_cell_event_counts, catalog.GRID_CELL_EVENT_COUNTS_SQL),
    "network_contribution_share": (networks.run_network_contribution_share, networks.NETWORK_CONTRIBUTION_SHARE_SQL),
    "network_pair_overlap": (networks.run_network_pair_overlap, networks.NETWORK_PAIR_OVERLAP_SQL),
    "type_cooccurrence": (networks.run_type_cooccurrence, networks.TYPE_COOCCURRENCE_SQL),
    "late_arriving_rows": (quality.run_late_arriving_rows, quality.LATE_ARRIVING_ROWS_SQL),
    "document_load_summary": (quality.run_document_load_summary, quality.DOCUMENT_LOAD_SUMMARY_SQL),
    "duplicate_feature_rows": (quality.run_duplicate_feature_rows, quality.DUPLICATE_FEATURE_ROWS_SQL),
    "revised_event_changes": (quality.run_revised_event_changes, quality.REVISED_EVENT_CHANGES_SQL),
    "list_token_anomalies": (quality.run_list_token_anomalies, quality.LIST_TOKEN_ANOMALIES_SQL),
    "text_variant_report": (quality.run_text_variant_report, quality.TEXT_VARIANT_REPORT_SQL),
    "quarantine_malformed_features": (quality.run_quarantine_malformed_features, quality.QUARANTINE_MALFORMED_FEATURES_SQL),
    "unmatched_related_ids": (quality.run_unmatched_related_ids, quality.UNMATCHED_RELATED_IDS_SQL),
    "new_dimension_members": (quality.run_new_dimension_members, quality.NEW_DIMENSION_MEMBERS_SQL),
    "fetch_retry_summary": (fetching.run_fetch_retry_summary, fetching.FETCH_RETRY_SUMMARY_SQL),
    "plan_month_windows": (fetching.run_plan_month_windows, fetching.PLAN_MONTH_WINDOWS_SQL),
    "check_unique_keys": (integrity.run_check_unique_keys, integrity.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (integrity.run_check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "resume_pending_windows": (fetching.run_resume_pending_windows, fetching.RESUME_PENDING_WINDOWS_SQL),
    "latest_event_versions": (versions.run_latest_event_versions, versions.LATEST_EVENT_VERSIONS_SQL),
    "load_event_warehouse": (warehouse.run_load_event_warehouse, warehouse.LOAD_EVENT_WAREHOUSE_SQL),
    "build_properties_table": (tables.run_build_properties_table, tables.BUILD_PROPERTIES_TABLE_SQL),
    "build_geometry_table": (tables.run_build_geometry_table, tables.BUILD_GEOMETRY_TABLE_SQL),
    "build_related_events": (tables.run_build_related_events, tables.BUILD_RELATED_EVENTS_SQL),
    "build_sources_dimension": (tables.run_build_sources_dimension, tables.BUILD_SOURCES_DIMENSION_SQL),
    "build_types_dimension": (tables.run_build_types_dimension, tables.BUILD_TYPES_DIMENSION_SQL),
    "build_type_bridge": (tables.run_build_type_bridge, tables.BUILD_TYPE_BRIDGE_SQL),
    "build_source_bridge": (tables.run_build_source_bridge, tables.BUILD_SOURCE_BRIDGE_SQL),
    "build_source_owner_bridge": (
        tables.run_build_source_owner_bridge,
        tables.BUILD_SOURCE_OWNER_BRIDGE_SQL,
    ),
}

ORDERED = {"peak_hour_by_magnitude": (magnitude.run_peak_hour_by_magnitude, magnitude.PEAK_HOUR_BY_MAGNITUDE_SQL)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    run, sql = CASES[name]
    d = data_dir(scale)
    assert_same(run(spark, d), d, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_matches_reference_sql(spark, name, scale):
    run, sql = ORDERED[name]
    d = data_dir(scale)
    assert_same(run(spark, d), d, sql, ordered=True)
