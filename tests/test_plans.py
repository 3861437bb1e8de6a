"""Plan properties of every query: no Python in the row path, no cartesian products."""

import pytest

from crashlens.plans import alerts, analytics, feed, reports, sites
from tests.conftest import data_dir

QUERIES = {
    name: getattr(module, name)
    for module, names in [
        (reports, ["borough_severity", "hour_factor_severity", "factor_share_by_borough", "report_consistency_check",
                   "incident_numeric_profile", "factor_hour_series"]),
        (sites, ["site_severity", "leading_site_by_factor", "borough_top_sites", "split_site_candidates",
                 "dangerous_site_hourly_series", "site_map_geojson", "site_features", "incidents_at_site"]),
        (feed, ["raw_to_borough_severity", "street_key_variants", "collision_revision_history",
                "late_collision_arrivals", "raw_column_null_profile", "borough_month_trend"]),
        (alerts, ["sites_within_range", "nearby_danger_alerts", "alert_payloads", "alert_level_counts",
                  "device_danger_exposure", "probe_position_links", "site_alert_counts"]),
        (analytics, ["approx_sites_by_borough", "approx_site_incident_quantiles", "heavy_hitter_sites"]),
    ]
    for name in names
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_or_cartesian_product(spark, name):
    df = QUERIES[name](spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_report_scan_reads_only_needed_columns(spark):
    plan = reports.borough_severity(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<borough:string,total:int>" in plan


def test_factor_filter_reaches_the_scan(spark):
    plan = reports.glare_by_hour(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(factor), EqualTo(factor,glare)]" in plan
