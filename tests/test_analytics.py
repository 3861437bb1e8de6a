"""Graphs, zones, clustering, estimates and the risk model against plain-Python versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.operators import clustering, graph, networks, risk, sketches, sites
from crashlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.rows import incident, incidents, site, site_report


def union_find_labels(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain, which label propagation would need many rounds for.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(edges, "x string, y string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    linked = {n for e in edges for n in e if e[0] != e[1]}
    expected = union_find_labels([e for e in edges if e[0] != e[1]], sorted(linked))
    assert got == {n: expected[n] for n in linked}


def test_street_components_on_tables(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    rows = networks.street_network_components(df).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.component, set()).add(r.street)
    assert all(r.component_size == len(sizes[r.component]) for r in rows)
    assert all(r.component == min(sizes[r.component]) for r in rows)


def test_pagerank_matches_power_iteration(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    links = networks.street_links(df).collect()
    weights = {}
    for r in links:
        key = (max(r.x, r.y), min(r.x, r.y))
        weights[key] = weights.get(key, 0) + r.rows
    nodes = sorted({n for k in weights for n in k})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in weights.items():
        w[index[a], index[b]] += c
        w[index[b], index[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    score = np.full(n, 1.0 / n)
    for _ in range(100):
        new = 0.15 / n + 0.85 * (score @ p)
        change = np.abs(new - score).sum()
        score = new
        if change < 1e-10:
            break
    got = {r.street: r.score for r in networks.street_risk_rank(df).collect()}
    assert len(got) == n
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for name, i in index.items():
        assert got[name] == pytest.approx(score[i], abs=1e-9)


def test_hotspot_zones_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        lat, lon = 40.7 + rng.uniform(-0.01, 0.01), -73.9 + rng.uniform(-0.01, 0.01)
        rows.append(site(f"S{i:02d}", "" if i % 7 == 0 else "X", rng.choice([100, 101, 150, 300]), lat, lon))
    # Several made-up busy sites at exactly one shared position.
    rows += [site(f"C{i}", "X", 200, 40.705, -73.905) for i in range(6)]
    got = {(r.street0, r.street1): (r.zone_street0, r.zone_street1, r.zone_sites, r.zone_incidents)
           for r in networks.hotspot_zones(site_report(spark, rows)).collect()}
    members = [(r[0], r[1], r[3], r[4], r[5]) for r in rows if r[3] > 100]
    links = []
    for i, a in enumerate(members):
        for b in members[i + 1:]:
            if (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 < 2e-6:
                links.append(((a[0], a[1]), (b[0], b[1])))
    keys = [(m[0], m[1]) for m in members]
    labels = union_find_labels(links, keys)
    incidents_of = {(m[0], m[1]): m[2] for m in members}
    expected = {}
    for k in keys:
        zone = [m for m in keys if labels[m] == labels[k]]
        expected[k] = (labels[k][0], labels[k][1], len(zone), sum(incidents_of[m] for m in zone))
    assert got == expected


def test_kmeans_matches_numpy_lloyd(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    seeds = sites.top_sites(sites.by_site(df), sites.by_incidents(), 20).collect()
    centres = np.array([[r.latitude, r.longitude] for r in seeds])
    pts = np.array([[r.latitude, r.longitude, r.total] for r in df.select("latitude", "longitude", "total").collect()])
    previous = None
    for _ in range(100):
        d = ((pts[:, None, 0] - centres[None, :, 0]) ** 2) + ((pts[:, None, 1] - centres[None, :, 1]) ** 2)
        assign = d.argmin(axis=1)
        for k in range(len(centres)):
            mask = assign == k
            if mask.any():
                centres[k] = pts[mask, :2].mean(axis=0)
        if previous is not None and (assign == previous).all():
            break
        previous = assign
    got = sorted(clustering.kmeans_positions(df).collect(), key=lambda r: r.cluster_id)
    assert [r.cluster_id for r in got] == list(range(1, len(centres) + 1))
    for r, k in zip(got, range(len(centres))):
        assert r.incidents == int((assign == k).sum())
        assert r.casualties == int(pts[assign == k, 2].sum())
        assert r.latitude == pytest.approx(centres[k][0], abs=1e-9)
        assert r.longitude == pytest.approx(centres[k][1], abs=1e-9)


def test_estimates_within_tolerance(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    keyed = sites.keyed(df)
    exact = {r.borough: r.n for r in keyed.groupBy("borough").agg(F.countDistinct("street0", "street1").alias("n")).collect()}
    for r in sketches.approx_sites_by_borough(df).collect():
        assert r.sites_estimate == pytest.approx(exact[r.borough], rel=0.05)
    counts = sorted(r.n for r in keyed.groupBy("street0", "street1").agg(F.count("*").alias("n")).collect())
    n = len(counts)
    for r in sketches.approx_site_incident_quantiles(df).collect():
        rank = math.ceil(r.quantile * n)
        allowed = set(counts[max(0, rank - 1 - int(0.01 * n)): min(n, rank + int(0.01 * n))])
        assert r.incidents_estimate in allowed
    total = df.count()
    heavy = {(r.street0, r.street1): r.share_estimate for r in sketches.heavy_hitter_sites(df).collect()}
    for r in keyed.groupBy("street0", "street1").agg(F.count("*").alias("n")).collect():
        share = r.n / total
        if share >= 0.01:
            assert heavy[(r.street0, r.street1)] == pytest.approx(share, abs=1e-3)
        if share < 0.009:
            assert (r.street0, r.street1) not in heavy


def test_risk_model_beats_chance_on_held_out_rows(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    fitted = risk.train_risk_model(df)
    # About 1,800 held-out rows give an AUC standard error near 0.015, so 0.53
    # is a clear margin over guessing; the tables carry little signal beyond
    # the site, and sf0.1 reaches about 0.60.
    assert fitted.held_out_auc is not None and fitted.held_out_auc > 0.53
    scored = risk.score_incidents(fitted.model, df)
    assert scored.count() == df.count()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_hot_site_in_site_breakdown(spark):
    rows = [incident(street0="HOT", factor="glare")] * 300 + [incident(street0="COLD", factor="rain")]
    got = {(r.street0, r.factor): r.incidents for r in sites.site_factor_breakdown(incidents(spark, rows)).collect()}
    assert got == {("HOT", "glare"): 300, ("COLD", "rain"): 1}


def test_estimates_within_tolerance_at_larger_scale(spark):
    df = read_table(spark, data_dir("sf0.1"), "incidents")
    keyed = sites.keyed(df)
    exact = {r.borough: r.n for r in keyed.groupBy("borough").agg(F.countDistinct("street0", "street1").alias("n")).collect()}
    for r in sketches.approx_sites_by_borough(df).collect():
        assert r.sites_estimate == pytest.approx(exact[r.borough], rel=0.05)
