"""JSON-producing queries on the tables, parsed back and checked against the
flat queries they are built from."""

import json

import pytest

from crashlens.plans import alerts, sites
from tests.conftest import data_dir


def _site_rows(df):
    return [(r.street0, r.street1, r.casualties, r.incidents, r.latitude, r.longitude, r.casualties_per_incident)
            for r in df.collect()]


@pytest.mark.parametrize(
    "collection, ranking",
    [(sites.site_map_geojson, sites.top_busiest_sites), (sites.dangerous_site_map_geojson, sites.top_dangerous_sites)],
)
def test_collections_follow_their_ranking(spark, collection, ranking):
    tables = data_dir("sf0.1")
    doc = json.loads(collection(spark, tables).first().geojson)
    ranked = _site_rows(ranking(spark, tables))
    assert doc["type"] == "FeatureCollection"
    assert len(doc["features"]) == len(ranked) <= 50
    for feature, (s0, s1, cas, inc, lat, lon, ratio) in zip(doc["features"], ranked):
        props = feature["properties"]
        assert props["title"] == f"{s0} & {s1}"
        assert (props["total casualty"], props["total incidents"]) == (cas, inc)
        assert props["casualty per incident"] == pytest.approx(ratio)
        assert feature["geometry"]["coordinates"] == pytest.approx([lon, lat])


def test_site_features_agree_with_labels(spark):
    tables = data_dir("sf0.01")
    labels = {(r.street0, r.street1): r for r in sites.site_labels(spark, tables).collect()}
    features = sites.site_features(spark, tables).collect()
    assert len(features) == len(labels)
    for row in features:
        props = json.loads(row.feature)["properties"]
        label = labels[(row.street0, row.street1)]
        assert (props["marker-color"], props["marker-size"], props["title"], props["google map url"]) == (
            label.marker_color, label.marker_size, label.title, label.place_link)


def test_payloads_agree_with_alerts(spark):
    tables = data_dir("sf0.01")
    flat = {r.probe_id: r for r in alerts.nearby_danger_alerts(spark, tables).collect()}
    nearest = {r.probe_id: r for r in alerts.nearest_site(spark, tables).collect()}
    rows = alerts.alert_payloads(spark, tables).collect()
    assert len(rows) == len(flat)
    levels = set()
    for row in rows:
        alert = flat[row.probe_id]
        assert (row.level, row.message) == (alert.level, alert.message)
        levels.add(row.level)
        if row.level == "SAFE":
            assert row.payload is None
            continue
        payload = json.loads(row.payload)
        assert payload["name"] == f"{alert.street0},{alert.street1 or ''}"
        assert payload["distance"] == pytest.approx(alert.sq_distance, rel=1e-12)
        assert payload["number_incident"] == alert.incidents and payload["severity"] == row.level
        site = nearest[row.probe_id]
        lat, lon = payload["at"].split("query=")[1].split(",")
        assert float(lat) == pytest.approx(site.site_latitude, abs=6e-8)
        assert float(lon) == pytest.approx(site.site_longitude, abs=6e-8)
    assert levels == {"DANGER", "WARN", "SAFE"}
