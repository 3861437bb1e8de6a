"""Report, site and export behaviour on hand-built incidents and on the tables."""

import json

from pyspark.sql import functions as F

from crashlens.operators import exports, profiling, reports, sites
from crashlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.rows import incident, incidents, site, site_report


def test_vulnerable_by_factor_example(spark):
    df = incidents(spark, [incident(factor="glare", pedestrians=p, total=p) for p in (0, 1, 2)])
    rows = reports.vulnerable_by_factor(df).collect()
    assert [(r.factor, r.casualties, r.incidents, r.casualties_per_incident) for r in rows] == [("glare", 3, 2, 1.5)]


def test_borough_without_casualties_has_null_share_sorted_last(spark):
    df = incidents(
        spark,
        [incident(borough="BRONX", total=0), incident(borough="QUEENS", total=2, pedestrians=1, motorists=1)],
    )
    rows = reports.vulnerable_share_by_borough(df).collect()
    assert [(r.borough, r.vulnerable_share) for r in rows] == [("QUEENS", 0.5), ("BRONX", None)]


def test_string_profile_lengths(spark):
    df = incidents(spark, [incident(borough="BRONX", street1=None), incident(borough="STATEN ISLAND")])
    got = {r.column_name: (r.min_length, r.max_length) for r in profiling.string_profile(df).collect()}
    assert got["borough"] == (5, 13)
    assert got["street1"] == (0, len("ELM STREET"))


def test_numeric_profile_of_empty_table_is_null(spark):
    df = incidents(spark, [])
    rows = profiling.numeric_profile(df).collect()
    assert len(rows) == 7 and all(r.min_value is None and r.max_value is None for r in rows)
    assert {r.column_name: r.data_type for r in rows}["latitude"] == "double"


def test_site_key_ignores_borough_and_reads_null_as_empty(spark):
    df = incidents(
        spark,
        [
            incident(borough="BRONX", street0="A", street1="B"),
            incident(borough="QUEENS", street0="A", street1="B"),
            incident(street0="1 PIER RD", street1=None),
            incident(street0="1 PIER RD", street1=""),
            incident(street0="B", street1="A"),
        ],
    )
    got = {(r.street0, r.street1): r.incidents for r in sites.by_site(df).collect()}
    assert got == {("A", "B"): 2, ("1 PIER RD", ""): 2, ("B", "A"): 1}


def test_dangerous_threshold_is_strict(spark):
    rows = [incident(street0="S100")] * 100 + [incident(street0="S101")] * 101
    ranked = sites.dangerous_sites(sites.by_site(incidents(spark, rows)))
    assert [r.street0 for r in ranked.collect()] == ["S101"]


def test_top_sites_returns_at_most_n(spark):
    rows = [incident(street0=f"S{i}") for i in range(5)]
    top = sites.top_sites(sites.by_site(incidents(spark, rows)), sites.by_incidents(), 3)
    assert top.count() == 3
    collection = exports.feature_collection(sites.by_site(incidents(spark, rows)), sites.by_incidents(), 3)
    assert len(json.loads(collection.first().geojson)["features"]) == 3


def test_drill_downs_follow_their_own_site(spark):
    busy = [incident(street0="BUSY", factor="glare", hour=1)] * 150
    severe = [incident(street0="SEVERE", total=3, factor="rain", hour=2)] * 110
    df = incidents(spark, busy + severe)
    leaders = sites.leading_sites(sites.by_site(df))
    by_factor = {(r.ranking, r.street0, r.factor, r.incidents) for r in sites.site_by_factor(df, leaders).collect()}
    assert by_factor == {("busiest", "BUSY", "glare", 150), ("dangerous", "SEVERE", "rain", 110)}
    by_hour = {(r.ranking, r.hour) for r in sites.site_by_hour(df, leaders).collect()}
    assert by_hour == {("busiest", 1), ("dangerous", 2)}


def test_incidents_at_site_with_apostrophe(spark):
    df = incidents(spark, [incident(street0="O'DELL PLACE", street1="ELM ST")] * 2 + [incident()])
    assert sites.incidents_at_site(df, "O'DELL PLACE", "ELM ST").count() == 2
    assert sites.incidents_at_site(df, "ELM ST", "O'DELL PLACE").count() == 0


def test_hourly_series_has_24_slots(spark):
    df = incidents(spark, [incident(factor="glare", hour=5, total=2)])
    counts = exports.factor_hour_series(df).first().series
    casualties = exports.factor_hour_series(df, "casualties").first().series
    assert len(counts) == 24 and counts[5] == 1 and sum(counts) == 1
    assert casualties[5] == 2 and sum(casualties) == 2
    from_report = exports.hourly_series(reports.by_hour_and_factor(df)).first().series
    assert from_report == counts


def test_labels_thresholds(spark):
    report = site_report(
        spark,
        [
            site("A", "B", 399, 40.7, -73.9, ratio=0.099),
            site("C", "D", 400, 40.7, -73.9, ratio=0.1),
            site("E", "F", 599, 40.7, -73.9, ratio=0.199),
            site("G", None, 600, 40.7, -73.9, ratio=0.2),
        ],
    )
    got = {r.street0: (r.marker_color, r.marker_size, r.title) for r in exports.site_labels(exports.keyed_sites(report)).collect()}
    assert got == {
        "A": ("#66ff00", "small", "A & B"),
        "C": ("#ffea00", "medium", "C & D"),
        "E": ("#ffea00", "medium", "E & F"),
        "G": ("#FF1C1C", "large", "G & "),
    }


def test_feature_json_round_trip(spark):
    report = site_report(spark, [site("A", "B", 10, 40.5, -73.5, casualties=3)])
    feature = json.loads(exports.site_features(report).first().feature)
    assert feature["type"] == "Feature"
    assert feature["geometry"] == {"type": "Point", "coordinates": [-73.5, 40.5]}
    props = feature["properties"]
    assert props["total casualty"] == 3 and props["total incidents"] == 10
    assert props["google map url"] == "https://www.google.com/maps/place/A & B, New York, NY"
    assert props["marker-symbol"] == "car" and props["marker-color"] == "#FF1C1C"


def test_empty_collection(spark):
    df = incidents(spark, [incident()])
    collection = exports.feature_collection(sites.dangerous_sites(sites.by_site(df)), sites.by_severity(), 50)
    assert json.loads(collection.first().geojson) == {"type": "FeatureCollection", "features": []}


def test_report_invariants_on_tables(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    hf = reports.by_hour_and_factor(df)
    by_factor = {r.factor: (r.casualties, r.incidents) for r in reports.by_factor(df).collect()}
    rolled = {
        r.factor: (r.c, r.n)
        for r in hf.groupBy("factor").agg(F.sum("casualties").alias("c"), F.sum("incidents").alias("n")).collect()
    }
    assert by_factor == rolled
    by_hour = {r.hour: (r.casualties, r.incidents) for r in reports.by_hour(df).collect()}
    rolled_hours = {
        r.hour: (r.c, r.n)
        for r in hf.groupBy("hour").agg(F.sum("casualties").alias("c"), F.sum("incidents").alias("n")).collect()
    }
    assert by_hour == rolled_hours
    assert all(r.casualties_per_incident >= 1 for r in reports.vulnerable_by_factor(df).collect())
    assert all(r.consistent for r in reports.report_consistency(sites.keyed(df), ["street0", "street1"]).collect())


def test_sort_orders(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    rows = reports.by_hour_and_factor(df).collect()
    keys = [(r.hour, -r.casualties, r.factor) for r in rows]
    assert keys == sorted(keys)
    ranked = sites.busiest_sites(sites.by_site(df)).collect()
    keys = [(-r.incidents, r.street0, r.street1) for r in ranked]
    assert keys == sorted(keys)


def test_repartitioning_changes_nothing(spark):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    a = sorted(map(tuple, sites.by_site(df).select("street0", "street1", "incidents", "casualties").collect()))
    b = sorted(map(tuple, sites.by_site(df.repartition(13)).select("street0", "street1", "incidents", "casualties").collect()))
    assert a == b


def test_one_pass_profile_equals_separate_profiles(spark):
    df = read_table(spark, data_dir("odd"), "incidents")
    counts, numbers, lengths = profiling.table_profile(df)
    assert counts.collect() == profiling.row_count(df).collect()
    assert sorted(numbers.collect()) == sorted(profiling.numeric_profile(df).collect())
    assert sorted(lengths.collect()) == sorted(profiling.string_profile(df).collect())


def test_shared_report_build_equals_single_reports(spark):
    from crashlens.plans import jobs

    df = sites.keyed(read_table(spark, data_dir("odd"), "incidents"))
    built = jobs.build_reports(jobs._grouped_once(df))
    singles = {
        "by_borough": reports.by_borough(df),
        "vulnerable_share_by_borough": reports.vulnerable_share_by_borough(df),
        "by_factor": reports.by_factor(df),
        "vulnerable_by_factor": reports.vulnerable_by_factor(df),
        "by_hour": reports.by_hour(df),
        "by_hour_and_factor": reports.by_hour_and_factor(df),
        "glare_by_hour": reports.glare_by_hour(df),
        "alcohol_by_hour": reports.alcohol_by_hour(df),
        "by_site": sites.by_site(df),
    }
    for name, single in singles.items():
        assert built[name].columns == single.columns, name
        assert sorted(map(tuple, built[name].collect())) == sorted(map(tuple, single.collect())), name
