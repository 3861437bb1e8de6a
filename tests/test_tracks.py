"""Moving vehicles: sites ahead and behind, and trips across gaps and midnight, on hand-written rows."""

import datetime as dt

from crashlens import schemas
from crashlens.operators import proximity, trips
from tests.rows import site, site_report

NAN = float("nan")


def tracks(spark, rows):
    """Readings from (vehicle, time, latitude, longitude, heading, speed), numbered from 1."""
    return spark.createDataFrame([(i + 1, *row) for i, row in enumerate(rows)], schemas.TRACKS)


def test_only_sites_ahead_raise_alerts(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    at = lambda heading, speed=30.0, latitude=40.7: (1, noon, latitude, -73.9, heading, speed)
    # One busy site 50 metres north, a quiet one 20 metres south, another 17 metres east.
    report = site_report(spark, [
        site("NORTH", "A", 500, 40.70045, -73.9), site("SOUTH", "A", 60, 40.69982, -73.9), site("EAST", None, 10, 40.7, -73.8998),
    ])
    rows = [at(0.0), at(180.0), at(88.0), at(359.0), at(315.0), at(0.0, 0.0), at(None), at(NAN), at(0.0, None), at(0.0, NAN), at(0.0, latitude=None)]
    got = {r.point_id: (r.level, r.street0, r.street1) for r in proximity.approach_alerts(tracks(spark, rows), report).collect()}
    north, none = ("DANGER", "NORTH", "A"), ("SAFE", None, None)
    assert got == {1: north, 2: ("WARN", "SOUTH", "A"), 3: ("SAFE", "EAST", None), 4: north, 5: north} | {i: none for i in range(6, 12)}


def test_trips_end_at_long_gaps_and_not_at_midnight(spark):
    start = dt.datetime(2024, 5, 1, 23, 55)
    at = lambda minutes, latitude, vehicle=1: (vehicle, start + dt.timedelta(minutes=minutes), latitude, -73.9, None, None)
    rows = [
        at(20, 40.73), at(0, 40.70), at(10, 40.71), at(15, NAN),  # out of order, ten minutes apart, over midnight
        at(30.1, 40.74), at(30.1, 40.74),  # more than ten minutes later, sent twice
        at(5000, 40.70), at(5, 40.70, vehicle=2),
    ]
    report = site_report(spark, [
        site("A", "B", 101, 40.70, -73.9), site("A", None, 300, 40.7301, -73.9), site("C", "B", 100, 40.71, -73.9), site("D", "B", 200, 41.0, -73.9),
    ])
    got = trips.trips(tracks(spark, rows), report).orderBy("vehicle_id", "started_at").collect()
    minutes = lambda time: (time - start).total_seconds() / 60
    assert [(r.vehicle_id, minutes(r.started_at), minutes(r.ended_at), r.danger_sites, r.danger_incidents) for r in got] == [
        (1, 0, 20, 2, 401), (1, 30.1, 30.1, 0, 0), (1, 5000, 5000, 1, 101), (2, 5, 5, 1, 101),
    ]
    # 0.03 degrees along a meridian.
    assert [round(r.distance_km, 3) for r in got] == [3.336, 0, 0, 0]


def test_hard_brakings_are_found_across_hours_and_sites(spark):
    hour = dt.datetime(2024, 5, 1, 12)
    at = lambda seconds, speed, vehicle=1, latitude=40.7: (vehicle, hour + dt.timedelta(seconds=seconds), latitude, -73.9, None, speed)
    rows = [
        at(-4, 60.0), at(-4, 0.0), at(1, 20.0),  # 8 km/h a second over the full hour; the repeated reading doesn't count
        at(2, NAN), at(3, 5.9), at(4, None),  # 7.05 km/h a second
        at(100, 90.0, latitude=40.71), at(110, 10.0),  # ten seconds later, from another site
        at(200, 90.0), at(210.5, 0.0),  # too long after
        at(0, 50.0, 2), at(0.5, 40.0, 2), at(1, 10.0, 2, 40.8), at(1.5, 9.0, 2, None),
    ]
    report = site_report(spark, [site("A", None, 7, 40.7, -73.9), site("A", "B", 9, 40.71, -73.9), site("C", "D", 9, 41.0, -73.9)])
    got = [tuple(r) for r in trips.hard_braking_sites(tracks(spark, rows), report).collect()]
    assert got == [("A", None, 8, 3, 2, 7), ("A", "B", 1, 0, 0, 9)]


def test_crash_rates_compare_sites_by_passing_trips(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    at = lambda minutes, latitude, vehicle=1: (vehicle, noon + dt.timedelta(minutes=minutes), latitude, -73.9, None, None)
    # Three trips pass the first site, one of them twice, and one trip the second.
    rows = [at(0, 40.70), at(5, 40.71), at(10, 40.70), at(10, 40.70), at(60, 40.70), at(0, 40.70, 2), at(1, None, 2)]
    report = site_report(spark, [site("A", None, 10, 40.70, -73.9), site("B", "C", 30, 40.71, -73.9), site("D", "C", 500, 41.0, -73.9)])
    got = [tuple(r) for r in trips.site_crash_rates(tracks(spark, rows), report).collect()]
    assert got == [("B", "C", 1, 30, 10.0, 20.0, 3.0), ("A", None, 3, 10, 30.0, -20.0, 10 / 30), ("D", "C", 0, 500, None, None, None)]
    nowhere = trips.site_crash_rates(tracks(spark, rows[-1:]), report).collect()
    assert [(r.passes, r.expected) for r in nowhere] == [(0, None)] * 3
