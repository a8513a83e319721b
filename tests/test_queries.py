"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from fleetlens.queries import (
    deliveries,
    demand,
    directories,
    erp,
    events,
    feeds,
    loads,
    payroll,
    people,
    roster,
    statements,
    streams,
    supply,
    tracks,
)
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    demand.hourly_deliveries: demand.HOURLY_DELIVERIES_SQL,
    demand.hourly_deliveries_backfill: demand.HOURLY_DELIVERIES_BACKFILL_SQL,
    demand.fleet_lifespans: demand.FLEET_LIFESPANS_SQL,
    demand.restaurant_weekly: demand.RESTAURANT_WEEKLY_SQL,
    demand.restaurant_weekly_iso: demand.RESTAURANT_WEEKLY_ISO_SQL,
    demand.restaurant_weekly_trend: demand.RESTAURANT_WEEKLY_TREND_SQL,
    demand.reporting_periods: demand.REPORTING_PERIODS_SQL,
    loads.delivery_load: loads.DELIVERY_LOAD_SQL,
    loads.delivery_legacy_view: loads.DELIVERY_LEGACY_VIEW_SQL,
    loads.shift_load: loads.SHIFT_LOAD_SQL,
    loads.nightly_warehouse_run: loads.NIGHTLY_CONTROL_TOTALS_SQL,
    loads.delivery_change_history: loads.DELIVERY_CHANGE_HISTORY_SQL,
    loads.report_file_validation: loads.REPORT_FILE_VALIDATION_SQL,
    loads.report_problems: loads.REPORT_PROBLEMS_SQL,
    loads.report_slice_coverage: loads.REPORT_SLICE_COVERAGE_SQL,
    supply.hourly_active_drivers: supply.HOURLY_ACTIVE_DRIVERS_SQL,
    supply.hourly_planned_drivers: supply.HOURLY_PLANNED_DRIVERS_SQL,
    supply.hourly_planned_drivers_exact: supply.HOURLY_PLANNED_DRIVERS_EXACT_SQL,
    supply.hourly_active_drivers_exact: supply.HOURLY_ACTIVE_DRIVERS_EXACT_SQL,
    supply.supply_demand_hourly: supply.SUPPLY_DEMAND_HOURLY_SQL,
    supply.shift_adherence: supply.SHIFT_ADHERENCE_SQL,
    supply.shift_productivity: supply.SHIFT_PRODUCTIVITY_SQL,
    supply.driver_work_spans: supply.DRIVER_WORK_SPANS_SQL,
    payroll.driver_payroll_by_city: payroll.DRIVER_PAYROLL_BY_CITY_SQL,
    payroll.driver_payroll: payroll.DRIVER_PAYROLL_SQL,
    payroll.driver_monthly_ranking: payroll.DRIVER_MONTHLY_RANKING_SQL,
    feeds.controller_event_load: feeds.CONTROLLER_EVENT_LOAD_SQL,
    feeds.driver_event_load: feeds.DRIVER_EVENT_LOAD_SQL,
    feeds.tracking_point_export: feeds.TRACKING_POINT_EXPORT_SQL,
    feeds.feed_page_summary: feeds.FEED_PAGE_SUMMARY_SQL,
    feeds.feed_resume_points: feeds.FEED_RESUME_POINTS_SQL,
    feeds.event_batches_union: feeds.EVENT_BATCHES_UNION_SQL,
    feeds.feed_cursor_chains: feeds.FEED_CURSOR_CHAINS_SQL,
    feeds.approx_heavy_senders: feeds.HEAVY_SENDERS_SQL,
    events.fleet_control_events: events.FLEET_CONTROL_EVENTS_SQL,
    events.event_lifecycle: events.EVENT_LIFECYCLE_SQL,
    events.assignment_pairs: events.ASSIGNMENT_PAIRS_SQL,
    events.assignment_pairs_only: events.ASSIGNMENT_PAIRS_ONLY_SQL,
    events.controller_reaction: events.CONTROLLER_REACTION_SQL,
    erp.erp_partner_load: erp.ERP_PARTNER_LOAD_SQL,
    erp.erp_invoice_snapshots: erp.ERP_INVOICE_SNAPSHOTS_SQL,
    erp.erp_mirror_all_models: erp.ERP_MIRROR_ALL_MODELS_SQL,
    people.erp_drivers: people.ERP_DRIVERS_SQL,
    people.backend_drivers: people.BACKEND_DRIVERS_SQL,
    people.roster_drivers: people.ROSTER_DRIVERS_SQL,
    people.orphan_drivers: people.ORPHAN_DRIVERS_SQL,
    people.driver_sync_backend: people.DRIVER_SYNC_BACKEND_SQL,
    people.driver_sync_roster: people.DRIVER_SYNC_ROSTER_SQL,
    people.reconcile_three_way: people.RECONCILE_THREE_WAY_SQL,
    people.drivers_missing_in_erp: people.DRIVERS_MISSING_IN_ERP_SQL,
    people.staged_driver_extract: people.DRIVERS_WITH_FLEETS_SQL,
    people.active_driver_exports: people.ACTIVE_DRIVER_EXPORTS_SQL,
    people.sync_field_conflicts: people.SYNC_FIELD_CONFLICTS_SQL,
    people.driver_identity_clusters: people.DRIVER_IDENTITY_CLUSTERS_SQL,
    roster.roster_dense_rows: roster.ROSTER_DENSE_ROWS_SQL,
    roster.roster_groups_long: roster.ROSTER_GROUPS_LONG_SQL,
    roster.roster_group_members: roster.ROSTER_GROUP_MEMBERS_SQL,
    directories.fleet_directory: directories.FLEET_DIRECTORY_SQL,
    directories.fleet_members: directories.FLEET_MEMBERS_SQL,
    directories.driver_directory: directories.DRIVER_DIRECTORY_SQL,
    directories.restaurant_directory: directories.RESTAURANT_DIRECTORY_SQL,
    statements.delivery_statements: statements.DELIVERY_STATEMENTS_SQL,
    statements.pickup_statements: statements.PICKUP_STATEMENTS_SQL,
    statements.invoice_totals: statements.INVOICE_TOTALS_SQL,
    statements.stored_query_run: statements.UK_TIMELINE_SQL,
    deliveries.newest_deliveries: deliveries.NEWEST_DELIVERIES_SQL,
    deliveries.distinct_restaurants: deliveries.DISTINCT_RESTAURANTS_SQL,
    deliveries.delivery_endpoints: deliveries.DELIVERY_ENDPOINTS_SQL,
    deliveries.peak_open_deliveries: deliveries.PEAK_OPEN_DELIVERIES_SQL,
    deliveries.delivery_stage_times: deliveries.DELIVERY_STAGE_TIMES_SQL,
    deliveries.service_level_totals: deliveries.SERVICE_LEVEL_TOTALS_SQL,
    deliveries.value_counts: deliveries.VALUE_COUNTS_SQL,
    deliveries.missing_profile: deliveries.MISSING_PROFILE_SQL,
    tracks.sensor_stats: tracks.SENSOR_STATS_SQL,
    tracks.sensor_histograms: tracks.SENSOR_HISTOGRAMS_SQL,
    tracks.track_summary: tracks.TRACK_SUMMARY_SQL,
    tracks.track_path: tracks.TRACK_PATH_SQL,
    tracks.track_path_hourly: tracks.TRACK_PATH_HOURLY_SQL,
    tracks.driver_day_map: tracks.DRIVER_DAY_MAP_SQL,
    tracks.route_gps_distance: tracks.ROUTE_GPS_DISTANCE_SQL,
    tracks.position_at_acceptance: tracks.POSITION_AT_ACCEPTANCE_SQL,
    tracks.restaurant_geofence_counts: tracks.RESTAURANT_GEOFENCE_COUNTS_SQL,
    tracks.track_significance: tracks.TRACK_SIGNIFICANCE_SQL,
    people.driver_sync_run: people.DRIVER_SYNC_PROFILE_SQL,
    statements.sql_blueprint_reports: statements.FLEET_DRIVER_REPORTS_SQL,
    loads.closed_month_adjustments: loads.CLOSED_MONTH_ADJUSTMENTS_SQL,
    loads.stale_rollups: loads.STALE_ROLLUPS_SQL,
    streams.tracking_point_load: streams.TRACKING_POINT_LOAD_SQL,
    streams.stream_hourly_deliveries: streams.REPORTED_HOURLY_DELIVERIES_SQL,
    streams.stream_event_split: streams.EVENT_SPLIT_SQL,
    streams.stream_event_counts: streams.EVENT_COUNTS_SQL,
    streams.stream_assignment_matches: streams.ASSIGNMENT_MATCHES_SQL,
    streams.stream_last_position: streams.LAST_POSITION_SQL,
    streams.stream_tracking_sessions: streams.TRACKING_SESSIONS_SQL,
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    expected = run_sql(data_dir, QUERIES_WITH_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, str(data_dir)), expected)
