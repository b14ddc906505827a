"""Registry of all jobs that run on a data directory, with reference SQL for results that SQL can express."""

from kerbline.analytics import (
    areas,
    dashboard,
    estimates,
    incidents,
    maps,
    response_times,
    trends,
)
from kerbline.models import (
    agency_routing,
    borough_imputation,
    closing_time,
    demand_centers,
    seasonal,
    zip_effects,
    zip_segments,
)
from kerbline.operators import cleaning
from kerbline.plans import (
    api_load,
    backfill,
    csv_load,
    curation,
    feed_load,
    history,
    publish,
    request_table,
    staged_load,
)
from kerbline.quality import api_audits, csv_profile, repair, staged, stored
from kerbline.sources import api_pages, csv_files
from kerbline.streaming import ingest, live_counts, monitors

JOBS_WITH_REFERENCE_SQL = {
    backfill.run_csv_quarter_backfill: "plans/table_after_backfill",
    trends.run_hourly_demand_profile: "analytics/hourly_demand_profile",
    areas.run_borough_scorecard: "analytics/borough_scorecard",
    areas.run_monthly_borough_ranking: "analytics/monthly_borough_ranking",
    areas.run_complaint_family_share: "analytics/complaint_family_share",
    areas.run_zip_overrepresentation: "analytics/zip_overrepresentation",
    areas.run_per_capita_volume: "analytics/per_capita_volume",
    areas.run_zip_rate_map: "analytics/zip_rate_map",
    dashboard.run_summary_kpis: "analytics/summary_kpis",
    dashboard.run_monthly_volume: "analytics/monthly_volume",
    dashboard.run_top_complaint_types: "analytics/top_complaint_types",
    dashboard.run_heat_share: "analytics/heat_share",
    dashboard.run_overrepresented_types: "analytics/overrepresented_types",
    dashboard.run_borough_options: "analytics/borough_options",
    dashboard.run_selected_borough_volume: "analytics/selected_borough_volume",
    dashboard.run_selected_borough_top_types: "analytics/selected_borough_top_types",
    incidents.run_nearby_duplicate_reports: "analytics/nearby_duplicate_reports",
    incidents.run_repeat_location_episodes: "analytics/repeat_location_episodes",
    incidents.run_incident_clusters: "analytics/incident_clusters",
    maps.run_map_grid_density: "analytics/map_grid_density",
    maps.run_locate_zip_area: "analytics/zip_area_of_request",
    maps.run_hotspot_regions: "analytics/hotspot_regions",
    response_times.run_median_response_hours: "analytics/median_response_hours",
    response_times.run_median_response_days: "analytics/median_response_days",
    response_times.run_volume_cube: "analytics/volume_cube",
    response_times.run_response_exclusion_audit: "analytics/response_exclusion_audit",
    response_times.run_response_percentiles: "analytics/response_percentiles",
    response_times.run_borough_response_gap: "analytics/borough_response_gap",
    response_times.run_open_backlog_daily: "analytics/open_backlog_daily",
    response_times.run_closure_curve: "analytics/closure_curve",
    trends.run_load_gap_days: "analytics/load_gap_days",
    trends.run_year_over_year_volume: "analytics/year_over_year_volume",
    trends.run_trend_decomposition: "analytics/trend_decomposition",
    trends.run_daily_volume_spikes: "analytics/daily_volume_spikes",
    cleaning.run_clean_staged_rows: "operators/clean_staged_rows",
    api_load.run_api_load_range: "plans/table_after_api_load",
    api_load.run_api_load_resume: "plans/page_ledger",
    api_load.run_api_download_csv: "plans/exported_records",
    csv_load.run_csv_load_table: "plans/table_after_csv_load",
    csv_load.run_csv_load_resume: "plans/file_ledger",
    feed_load.run_insert_new_requests: "plans/inserted_sightings",
    feed_load.run_daily_incremental_load: "plans/day_ledger",
    feed_load.run_upsert_latest_requests: "plans/merged_table",
    history.run_request_status_history: "plans/status_history",
    history.run_status_transitions: "plans/status_transitions",
    publish.run_dashboard_refresh: "plans/dashboard_measures",
    publish.run_api_to_dashboard: "plans/dashboard_of_quarter",
    publish.run_monthly_volume_refresh: "plans/moved_monthly_volume",
    request_table.run_table_mirror: "plans/faithful_mirror_report",
    request_table.run_request_lookup: "plans/request_lookup",
    staged_load.run_table_reset_reload: "plans/table_rebuilt_from_staging",
    staged_load.run_bulk_load_quarantine: "plans/skipped_staged_rows",
    api_audits.run_source_table_reconcile: "quality/source_disagreements",
    api_audits.run_api_paging_audit: "quality/paging_audit",
    api_audits.run_api_field_drift: "quality/field_drift",
    csv_profile.run_csv_profile_report: "quality/csv_profile",
    csv_profile.run_csv_row_slice: "quality/csv_row_slice",
    staged.run_profile_staged_columns: "quality/staged_column_profile",
    staged.run_shifted_rows: "quality/shifted_rows",
    staged.run_staged_row_slice: "quality/staged_row_slice",
    staged.run_cleaning_loss_report: "quality/cleaning_loss_report",
    staged.run_duplicate_key_conflicts: "quality/duplicate_key_conflicts",
    stored.run_stored_table_audit: "quality/stored_table_audit",
    stored.run_spelling_variants: "quality/spelling_variants",
    api_pages.run_read_api_pages: "sources/page_records",
    csv_files.run_read_csv_files: "sources/csv_records",
    csv_files.run_csv_header_check: "sources/csv_header_check",
    ingest.run_stream_api_ingest: "streaming/first_page_records",
    ingest.run_stream_upsert_latest: "plans/latest_sightings",
    live_counts.run_stream_monthly_volume: "streaming/live_monthly_volume",
    live_counts.run_stream_top_types: "streaming/live_top_types",
    live_counts.run_stream_heat_share_windows: "streaming/live_heat_windows",
    monitors.run_stream_csv_profile: "streaming/daily_csv_profile",
    monitors.run_stream_late_arrivals: "streaming/feed_delays",
    monitors.run_stream_closure_tracking: "streaming/closure_outcomes",
}

JOBS_WITHOUT_REFERENCE_SQL = [
    estimates.run_approx_response_quantiles,
    estimates.run_approx_distinct_locations,
    estimates.run_approx_frequent_locations,
    agency_routing.run_predict_agency,
    borough_imputation.run_impute_borough,
    closing_time.run_predict_response_hours,
    closing_time.run_predict_slow_closure,
    demand_centers.run_demand_centers,
    seasonal.run_robust_seasonal_trend,
    seasonal.run_forecast_daily_volume,
    zip_effects.run_adjusted_response_effects,
    zip_segments.run_zip_complaint_segments,
    repair.run_repair_shifted_rows,
    curation.run_curated_request_table,
    staged.run_profile_sample_estimates,
]
