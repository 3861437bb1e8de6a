"""Proximity alerts on hand-built probes and sites, and the grid join against brute force."""

import json
import random

import pytest

from crashlens.operators import proximity
from crashlens.sources.tables import read_table
from tests.conftest import data_dir, spark_rows
from tests.rows import probes, site, site_report

# A made-up busy crossing.
SITE_X = site("MILL STREET", "HARBOR AVENUE", 250, 40.7, -73.9, casualties=50)


def alerts_for(spark, positions, sites_rows, **kw):
    return proximity.proximity_alerts(probes(spark, positions), site_report(spark, sites_rows), **kw)


def test_exact_danger_vector(spark):
    row = alerts_for(spark, [(40.7003, -73.9004)], [SITE_X]).first()
    assert row.level == "DANGER"
    assert row.sq_distance == pytest.approx(0.0003**2 + 0.0004**2, rel=1e-6)


def test_nearer_quiet_site_masks_busy_one(spark):
    position = (40.7005, -73.9)
    assert alerts_for(spark, [position], [SITE_X]).first().level == "DANGER"
    quiet = site("QUIET ST", "SMALL AVE", 3, position[0], position[1])
    row = alerts_for(spark, [position], [SITE_X, quiet]).first()
    assert (row.level, row.street0) == ("SAFE", "QUIET ST")


@pytest.mark.parametrize("count, level", [(50, "SAFE"), (51, "WARN"), (100, "WARN"), (101, "DANGER")])
def test_levels_at_boundaries(spark, count, level):
    row = alerts_for(spark, [(40.7, -73.9)], [site("A", "B", count, 40.7, -73.9)]).first()
    assert row.level == level


def test_warn_payload_has_severity(spark):
    alerts = alerts_for(spark, [(40.7, -73.9), (1.0, 1.0)], [site("A", None, 60, 40.7, -73.9, casualties=6)])
    rows = {r.probe_id: r for r in proximity.alert_payloads(alerts).collect()}
    payload = json.loads(rows[1].payload)
    assert payload["severity"] == "WARN" and payload["name"] == "A,"
    assert payload["at"] == "https://www.google.com/maps/search/?api=1&query=40.7000000,-73.9000000"
    assert payload["number_incident"] == 60 and payload["distance"] == 0.0
    assert rows[2].payload is None and rows[2].message == "SAFE: keep eye on the road"


def test_limit_is_strict(spark):
    row = alerts_for(spark, [(1.0, 1.0)], [site("A", "B", 200, 1.5, 1.0)], max_sq_distance=0.25).first()
    assert row.street0 is None and row.level == "SAFE"


def test_coincident_sites_tie_to_smaller_key(spark):
    rows = [site("B", "A", 200, 40.7, -73.9), site("A", "Z", 20, 40.7, -73.9), site("A", None, 300, 40.7, -73.9)]
    row = alerts_for(spark, [(40.7, -73.9)], rows).first()
    assert (row.street0, row.street1) == ("A", None)


def test_no_sites_gives_one_safe_row_each(spark):
    alerts = alerts_for(spark, [(40.7, -73.9), (None, None), (float("nan"), -73.9)], [])
    rows = alerts.collect()
    assert len(rows) == 3 and {r.level for r in rows} == {"SAFE"}
    assert all(r.street0 is None for r in rows)


def test_level_counts_always_three_rows(spark):
    alerts = alerts_for(spark, [(40.7, -73.9)], [])
    got = {r.level: (r.probes, r.with_site) for r in proximity.alert_level_counts(alerts).collect()}
    assert got == {"DANGER": (0, 0), "WARN": (0, 0), "SAFE": (1, 0)}


def brute_force(probe_rows, site_rows, limit):
    pairs = set()
    for pid, _, _, plat, plon in probe_rows:
        for s0, s1, _, _, slat, slon, _ in site_rows:
            if plat is None or plon is None:
                continue
            d = (plat - slat) * (plat - slat) + (plon - slon) * (plon - slon)
            if d < limit:
                pairs.add((pid, s0, s1))
    return pairs


def test_grid_join_equals_brute_force_across_cell_edges(spark):
    rng = random.Random(11)
    limit = 5e-7
    width = (limit ** 0.5) * 1.0625
    sites_rows = []
    for i in range(40):
        lat, lon = 40.7 + rng.uniform(-0.01, 0.01), -73.9 + rng.uniform(-0.01, 0.01)
        sites_rows.append(site(f"S{i}", "X", 10, lat, lon))
    positions = []
    for s0, s1, _, _, slat, slon, _ in sites_rows:
        for _ in range(10):
            positions.append((slat + rng.uniform(-1.2e-3, 1.2e-3), slon + rng.uniform(-1.2e-3, 1.2e-3)))
    # Positions exactly on cell edges and corners near a site.
    base_lat, base_lon = sites_rows[0][4], sites_rows[0][5]
    edge_lat = (int(base_lat / width)) * width
    positions += [(edge_lat, base_lon), (edge_lat, (int(base_lon / width)) * width)]
    probe_df = probes(spark, positions)
    pairs = proximity.sites_within(probe_df, site_report(spark, sites_rows), limit)
    got = [(r.probe_id, r.street0, r.street1) for r in pairs.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force([tuple(r) for r in probe_df.collect()], sites_rows, limit)


def test_each_probe_gets_exactly_one_alert_on_tables(spark):
    tables = data_dir("sf0.01")
    probe_df = read_table(spark, tables, "probes")
    alerts = proximity.proximity_alerts(probe_df, read_table(spark, tables, "site_stats"))
    assert alerts.count() == probe_df.count()
    assert alerts.select("probe_id").distinct().count() == probe_df.count()


def test_join_plans_have_no_nested_loop_or_python(spark):
    tables = data_dir("sf0.01")
    probe_df = read_table(spark, tables, "probes")
    sites_df = read_table(spark, tables, "site_stats")
    for df in (proximity.sites_within(probe_df, sites_df), proximity.nearest_site(probe_df, sites_df)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "EvalPython" not in plan


def test_links_round_half_up(spark):
    # 40.00390625 is exact in binary, so both halves round toward +infinity.
    df = spark.createDataFrame(
        [(1, 40.00390625, -40.00390625), (2, None, 1.0), (3, 40.7123456, -73.9654321)],
        "probe_id long, latitude double, longitude double",
    )
    rows = {r.probe_id: r.link for r in proximity.probe_position_links(df).collect()}
    assert rows[1] == "https://www.google.com/maps/search/?api=1&query=40.0039063,-40.0039062"
    assert rows[2] is None
    assert rows[3].endswith("query=40.7123456,-73.9654321")


def test_split_cells_give_the_same_nearest_sites(spark):
    # Made-up sites packed into a few cells, split into chunks of at most 3.
    rng = random.Random(21)
    sites_rows = [site(f"S{i:02d}", "X" if i % 3 else None, rng.choice([10, 60, 120]),
                       40.7 + rng.uniform(-5e-4, 5e-4), -73.9 + rng.uniform(-5e-4, 5e-4)) for i in range(40)]
    positions = [(40.7 + rng.uniform(-1.5e-3, 1.5e-3), -73.9 + rng.uniform(-1.5e-3, 1.5e-3)) for _ in range(300)]
    positions += [(None, None), (float("nan"), -73.9)]
    report = site_report(spark, sites_rows)
    probe_df = probes(spark, positions)
    chunked = proximity.site_candidates(report, max_candidates=3)
    assert chunked.agg({"_chunks": "max"}).first()[0] > 1
    split_df = proximity.proximity_alerts(probe_df, None, candidates=chunked)
    whole_df = proximity.proximity_alerts(probe_df, report, candidates=proximity.site_candidates(report, max_candidates=10**6))
    assert spark_rows(split_df) == spark_rows(whole_df)
    split = split_df.collect()
    # And both equal a brute-force nearest site.
    brute = {}
    for pid, _, _, plat, plon in [tuple(r) for r in probe_df.collect()]:
        best = None
        for s0, s1, _, inc, slat, slon, _ in sites_rows:
            if plat is None or plon is None or plat != plat:
                continue
            d = (plat - slat) * (plat - slat) + (plon - slon) * (plon - slon)
            if d < 5e-7 and (best is None or (d, s0, s1 or "") < best[:3]):
                best = (d, s0, s1 or "")
        brute[pid] = None if best is None else best[1]
    assert {r.probe_id: r.street0 for r in split} == brute


def test_splitting_cells_never_changes_the_nearest_site(spark):
    rng = random.Random(8)
    for trial in range(3):
        sites_rows = [site(f"S{i}", "X", 150, 40.7 + rng.uniform(-4e-4, 4e-4), -73.9 + rng.uniform(-4e-4, 4e-4)) for i in range(7)]
        positions = [(40.7 + rng.uniform(-1e-3, 1e-3), -73.9 + rng.uniform(-1e-3, 1e-3)) for _ in range(60)]
        probe_df = probes(spark, positions)
        probe_df = probe_df.unionByName(probe_df.limit(10))  # repeated ids
        report = site_report(spark, sites_rows)
        results = [
            spark_rows(proximity.nearest_site(probe_df, None, candidates=proximity.site_candidates(report, max_candidates=most)))
            for most in (1, 3, 4096)
        ]
        assert results[0] == results[1] == results[2]
        assert len(results[0]) == 70
