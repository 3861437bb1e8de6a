"""Queries paired with their plain-SQL statements, for checking one against the other.

Each statement reads the tables registered as views under their own names
(``collisions``, ``incidents``, ``probes``, ``site_stats``) and is written for
DuckDB.  Streaming jobs are paired with the batch statement their final table
must equal.
"""

from __future__ import annotations

from crashlens.plans import alerts, analysis, analytics, feed, history, jobs, loads, reports, sites, streams, tracks

CHECKED = {
    "late_report_estimate": (history.late_report_estimate, history.LATE_REPORT_ESTIMATE_SQL),
    "casualty_patterns": (history.casualty_patterns, history.CASUALTY_PATTERNS_SQL),
    "site_crash_rates": (tracks.site_crash_rates, tracks.SITE_CRASH_RATES_SQL),
    "hard_braking_sites": (tracks.hard_braking_sites, tracks.HARD_BRAKING_SITES_SQL),
    "nightly_extract_load": (loads.nightly_extract_load, loads.NIGHTLY_EXTRACT_LOAD_SQL),
    "site_report_release": (loads.site_report_release, loads.SITE_REPORT_RELEASE_SQL),
    "borough_severity": (reports.borough_severity, reports.BOROUGH_SEVERITY_SQL),
    "borough_vulnerable_share": (reports.borough_vulnerable_share, reports.BOROUGH_VULNERABLE_SHARE_SQL),
    "factor_severity": (reports.factor_severity, reports.FACTOR_SEVERITY_SQL),
    "vulnerable_factor_severity": (reports.vulnerable_factor_severity, reports.VULNERABLE_FACTOR_SEVERITY_SQL),
    "hour_severity": (reports.hour_severity, reports.HOUR_SEVERITY_SQL),
    "hour_factor_severity": (reports.hour_factor_severity, reports.HOUR_FACTOR_SEVERITY_SQL),
    "glare_by_hour": (reports.glare_by_hour, reports.GLARE_BY_HOUR_SQL),
    "alcohol_by_hour": (reports.alcohol_by_hour, reports.ALCOHOL_BY_HOUR_SQL),
    "borough_hour_severity": (reports.borough_hour_severity, reports.BOROUGH_HOUR_SEVERITY_SQL),
    "factor_share_by_borough": (reports.factor_share_by_borough, reports.FACTOR_SHARE_BY_BOROUGH_SQL),
    "report_consistency_check": (reports.report_consistency_check, reports.REPORT_CONSISTENCY_CHECK_SQL),
    "vulnerable_incidents": (reports.vulnerable_incidents, reports.VULNERABLE_INCIDENTS_SQL),
    "incident_row_count": (reports.incident_row_count, reports.INCIDENT_ROW_COUNT_SQL),
    "incident_numeric_profile": (reports.incident_numeric_profile, reports.INCIDENT_NUMERIC_PROFILE_SQL),
    "incident_string_profile": (reports.incident_string_profile, reports.INCIDENT_STRING_PROFILE_SQL),
    "factor_hour_series": (reports.factor_hour_series, reports.FACTOR_HOUR_SERIES_SQL),
    "factor_hour_casualty_series": (reports.factor_hour_casualty_series, reports.FACTOR_HOUR_CASUALTY_SERIES_SQL),
    "site_severity": (sites.site_severity, sites.SITE_SEVERITY_SQL),
    "busiest_sites": (sites.busiest_sites, sites.BUSIEST_SITES_SQL),
    "dangerous_sites": (sites.dangerous_sites, sites.DANGEROUS_SITES_SQL),
    "top_busiest_sites": (sites.top_busiest_sites, sites.TOP_BUSIEST_SITES_SQL),
    "top_dangerous_sites": (sites.top_dangerous_sites, sites.TOP_DANGEROUS_SITES_SQL),
    "leading_sites": (sites.leading_sites, sites.LEADING_SITES_SQL),
    "leading_site_by_factor": (sites.leading_site_by_factor, sites.LEADING_SITE_BY_FACTOR_SQL),
    "leading_site_by_hour": (sites.leading_site_by_hour, sites.LEADING_SITE_BY_HOUR_SQL),
    "incidents_at_site": (sites.incidents_at_site, sites.INCIDENTS_AT_SITE_SQL),
    "site_factor_breakdown": (sites.site_factor_breakdown, sites.SITE_FACTOR_BREAKDOWN_SQL),
    "site_hour_breakdown": (sites.site_hour_breakdown, sites.SITE_HOUR_BREAKDOWN_SQL),
    "split_site_candidates": (sites.split_site_candidates, sites.SPLIT_SITE_CANDIDATES_SQL),
    "vulnerable_site_hotspots": (sites.vulnerable_site_hotspots, sites.VULNERABLE_SITE_HOTSPOTS_SQL),
    "borough_top_sites": (sites.borough_top_sites, sites.BOROUGH_TOP_SITES_SQL),
    "dangerous_site_hourly_series": (sites.dangerous_site_hourly_series, sites.DANGEROUS_SITE_HOURLY_SERIES_SQL),
    "patrol_site_selection": (sites.patrol_site_selection, sites.PATROL_SITE_SELECTION_SQL),
    "factor_adjusted_risk": (reports.factor_adjusted_risk, reports.FACTOR_ADJUSTED_RISK_SQL),
    "site_labels": (sites.site_labels, sites.SITE_LABELS_SQL),
    "raw_to_borough_severity": (feed.raw_to_borough_severity, feed.RAW_TO_BOROUGH_SEVERITY_SQL),
    "rejected_collisions": (feed.rejected_collisions, feed.REJECTED_COLLISIONS_SQL),
    "factor_normalization": (feed.factor_normalization, feed.FACTOR_NORMALIZATION_SQL),
    "time_text_hours": (feed.time_text_hours, feed.TIME_TEXT_HOURS_SQL),
    "street_key_variants": (feed.street_key_variants, feed.STREET_KEY_VARIANTS_SQL),
    "raw_column_null_profile": (feed.raw_column_null_profile, feed.RAW_COLUMN_NULL_PROFILE_SQL),
    "collision_duplicate_report": (feed.collision_duplicate_report, feed.COLLISION_DUPLICATE_REPORT_SQL),
    "collision_revision_history": (feed.collision_revision_history, feed.COLLISION_REVISION_HISTORY_SQL),
    "collision_upsert_merge": (feed.collision_upsert_merge, feed.COLLISION_UPSERT_MERGE_SQL),
    "late_collision_arrivals": (feed.late_collision_arrivals, feed.LATE_COLLISION_ARRIVALS_SQL),
    "sites_within_range": (alerts.sites_within_range, alerts.SITES_WITHIN_RANGE_SQL),
    "nearest_site": (alerts.nearest_site, alerts.NEAREST_SITE_SQL),
    "proximity_levels": (alerts.proximity_levels, alerts.PROXIMITY_LEVELS_SQL),
    "nearby_danger_alerts": (alerts.nearby_danger_alerts, alerts.NEARBY_DANGER_ALERTS_SQL),
    "alert_level_counts": (alerts.alert_level_counts, alerts.ALERT_LEVEL_COUNTS_SQL),
    "device_danger_exposure": (alerts.device_danger_exposure, alerts.DEVICE_DANGER_EXPOSURE_SQL),
    "device_danger_windows": (alerts.device_danger_windows, alerts.DEVICE_DANGER_WINDOWS_SQL),
    "probe_position_links": (alerts.probe_position_links, alerts.PROBE_POSITION_LINKS_SQL),
    "site_report_from_raw": (alerts.site_report_from_raw, alerts.SITE_REPORT_FROM_RAW_SQL),
    "raw_to_site_alerts": (alerts.raw_to_site_alerts, alerts.RAW_TO_SITE_ALERTS_SQL),
    "secondary_collisions": (history.secondary_collisions, history.SECONDARY_COLLISIONS_SQL),
    "collision_location_repair": (history.collision_location_repair, history.COLLISION_LOCATION_REPAIR_SQL),
    "casualty_hotspot_grid": (history.casualty_hotspot_grid, history.CASUALTY_HOTSPOT_GRID_SQL),
    "borough_day_anomalies": (history.borough_day_anomalies, history.BOROUGH_DAY_ANOMALIES_SQL),
    "emerging_sites": (history.emerging_sites, history.EMERGING_SITES_SQL),
    "approach_alerts": (tracks.approach_alerts, tracks.APPROACH_ALERTS_SQL),
    "trip_danger_report": (tracks.trip_danger_report, tracks.TRIP_DANGER_REPORT_SQL),
    "collision_analysis_run": (analysis.collision_analysis_run, analysis.COLLISION_ANALYSIS_RUN_SQL),
    "collision_etl": (jobs.collision_etl, feed.CLEANED_ROWS_SQL),
    "borough_month_trend": (feed.borough_month_trend, feed.BOROUGH_MONTH_TREND_SQL),
    "site_alert_counts": (alerts.site_alert_counts, alerts.SITE_ALERT_COUNTS_SQL),
    "device_site_exposure": (alerts.device_site_exposure, alerts.DEVICE_SITE_EXPOSURE_SQL),
    "street_network_components": (analytics.street_network_components, analytics.STREET_NETWORK_COMPONENTS_SQL),
    "heavy_hitter_sites": (analytics.heavy_hitter_sites, analytics.HEAVY_HITTER_SITES_SQL),
    "hotspot_zones": (analytics.hotspot_zones, analytics.HOTSPOT_ZONES_SQL),
    "incident_reports": (jobs.incident_reports, jobs.INCIDENT_REPORTS_SQL),
    "site_report_upsert": (analytics.site_report_upsert, analytics.SITE_REPORT_UPSERT_SQL),
    "streaming_collision_ingest": (streams.streaming_collision_ingest, feed.CLEANED_ROWS_SQL),
    "streaming_collision_dedupe": (streams.streaming_collision_dedupe, streams.STREAMING_COLLISION_DEDUPE_SQL),
    "streaming_daily_borough_counts": (
        streams.streaming_daily_borough_counts,
        streams.STREAMING_DAILY_BOROUGH_COUNTS_SQL,
    ),
    "streaming_current_site_report": (
        streams.streaming_current_site_report,
        streams.STREAMING_CURRENT_SITE_REPORT_SQL,
    ),
    "streaming_site_counts": (streams.streaming_site_counts, sites.SITE_SEVERITY_SQL),
    "streaming_borough_severity": (streams.streaming_borough_severity, reports.BOROUGH_SEVERITY_SQL),
    "streaming_proximity_alerts": (streams.streaming_proximity_alerts, alerts.NEARBY_DANGER_ALERTS_SQL),
    "streaming_device_danger_windows": (
        streams.streaming_device_danger_windows,
        alerts.DEVICE_DANGER_WINDOWS_SQL,
    ),
}
