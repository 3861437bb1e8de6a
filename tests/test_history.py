"""Collisions in time and place on hand-written rows: followers, repairs, clusters, unusual days and growing sites."""

import datetime as dt
import random

import pytest

from crashlens.operators import grid, history, repair
from tests.rows import incident, incidents, records


def test_followers_name_the_latest_collision_before_them(spark):
    day, next_day = "03/19/2022", "03/20/2022"
    rows = records(
        spark,
        {"crash_date": day, "time_text": "23:10"},
        {"crash_date": day, "time_text": " 23:40 ", "latitude": 40.7012},
        {"crash_date": next_day, "time_text": "0:40:59"},  # an hour after the second, over midnight
        {"crash_date": next_day, "time_text": "0:40"},  # at the same time: neither followed the other
        {"crash_date": next_day, "time_text": "1:41"},  # 61 minutes later
        {"crash_date": next_day, "time_text": "1:00", "latitude": 40.71},  # elsewhere
        {"crash_date": next_day, "time_text": "1"},  # no minutes
    )
    got = {r.collision_id: (r.primary_id, r.minutes_after, r.crash_at) for r in history.secondary_collisions(rows).collect()}
    past_midnight = dt.datetime(2022, 3, 20, 0, 40)
    assert got == {2: (1, 30, dt.datetime(2022, 3, 19, 23, 40)), 3: (2, 60, past_midnight), 4: (2, 60, past_midnight)}


def test_followers_are_those_of_all_pairs(spark):
    draw = random.Random(5)
    rows = [
        {
            "collision_id": draw.choice([None, i, i, i, i // 2]),  # some ids are delivered twice
            "crash_date": draw.choice(["03/19/2022", "03/20/2022"]),
            "time_text": draw.choice(["23:", "22:", "0:"]) + f"{draw.randrange(60):02}",
            "latitude": draw.choice([-0.0021, 0.0014, 0.0021]) + draw.randrange(-9, 9) / 10000,
            "longitude": draw.choice([-0.0021, 0.0014, 0.0021]) + draw.randrange(-9, 9) / 10000,
            "ingested_at": dt.datetime(2022, 3, 21, 0, 0, i % 60, i),
        }
        for i in range(400)
    ]
    current = {r["collision_id"]: r for r in sorted(rows, key=lambda r: r["ingested_at"])}.values()
    current = [r | {"at": dt.datetime.strptime(f"{r['crash_date']} {r['time_text']}", "%m/%d/%Y %H:%M")} for r in current if r["latitude"] and r["longitude"]]
    expected = {}
    for b in current:
        before = [
            (round((b["at"] - a["at"]).total_seconds() / 60), distance, -1 if a["collision_id"] is None else a["collision_id"])
            for a in current
            if dt.timedelta(0) < b["at"] - a["at"] <= dt.timedelta(hours=1)
            and (distance := (b["latitude"] - a["latitude"]) ** 2 + (b["longitude"] - a["longitude"]) ** 2) < 5e-7
        ]
        if before:
            expected[b["collision_id"]] = (b["at"], *min(before))
    got = history.secondary_collisions(records(spark, *rows)).collect()
    assert len(got) == len(expected) > 100
    assert {r.collision_id: (r.crash_at, r.minutes_after, pytest.approx(r.sq_distance), -1 if r.primary_id is None else r.primary_id) for r in got} == expected


def test_current_incidents_shuffle_no_unused_last_columns(spark):
    tied = [{"collision_id": 7, "factor_text": factor, "vehicle_type_1": vehicle} for factor, vehicle in (("Glare", "VAN"), ("Fatigue", "TAXI"), (None, None))]
    current = history.current_incidents(records(spark, *tied, {"collision_id": None, "vehicle_type_1": None}))
    assert sorted(r.factor for r in current.where("collision_id = 7 OR collision_id IS NULL").collect()) == ["glare", "glare"]
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert "max(" in plan and "vehicle_type_1" not in plan[: plan.index("LogicalRDD")]


def test_collisions_are_sent_to_few_cells(spark):
    spread = spark.range(10_000).selectExpr("id AS collision_id", "id % 100 / 7001 AS latitude", "id / 700001 AS longitude", "CAST(id * 7 AS INT) AS minute")
    later, earlier = history._meeting_places(spread, 60, 5e-7)
    assert later.count() + earlier.count() < 5.5 * spread.count()


def test_only_places_without_doubt_are_filled_in(spark):
    at = lambda cross, **change: {"cross_street": cross, **change}
    rows = records(
        spark,
        at("A", latitude=40.1), at("A", latitude=40.3, borough="Queens"),  # one place with a mean position
        at("B"), at("B", borough="BRONX", latitude=41.0),  # two places of one name
        at("A", borough=None), at("A", borough=" ", latitude=None), at("A", borough="Queens", longitude=0.0),
        at("B", borough=None), at("B", borough="", latitude=None), at("B", borough="bronx", latitude=float("nan")),
        at("A", borough=None, latitude=40.2, motorist_killed=None), at("A", borough=None, time_text=""), at("C", borough=None),
        at(None, borough=None), at("A", borough="BRONX", latitude=None),
    )
    got = {r.collision_id: (r.borough, round(r.latitude, 6), r.longitude) for r in repair.repaired_incidents(rows).collect()}
    # The fifth has a valid position that is far from the place's mean.
    assert got == {6: ("QUEENS", 40.2, -73.999), 7: ("Queens", 40.2, -73.999), 8: ("QUEENS", 40.701, -73.999), 10: ("bronx", 41.0, -73.999)}


def test_clusters_of_casualties(spark):
    at = lambda y, x, total: incident(latitude=y / 500 + 0.001, longitude=x / 500 + 0.001, total=total)
    rows = [at(0, 0, 3), at(0, 0, 1), at(0, 1, 2), at(-5, -5, 0)]
    got = [(r.cell_y, r.cell_x, r.incidents, r.casualties, r.gi_score) for r in grid.casualty_hotspots(incidents(spark, rows)).collect()]
    # Three cells with 4, 2 and 0 casualties: mean 2, deviation sqrt(8/3).
    high = (6 - 2 * 2) / ((8 / 3) ** 0.5 * ((3 * 2 - 4) / 2) ** 0.5)
    assert [row[:4] for row in got] == [(0, 0, 2, 4), (0, 1, 1, 2), (-5, -5, 1, 0)]
    assert [row[4] for row in got] == pytest.approx([high, high, -high])
    alone = grid.casualty_hotspots(incidents(spark, rows[:2])).collect()
    assert [r.gi_score for r in alone] == [None]
    assert grid.casualty_hotspots(incidents(spark, [])).isEmpty()


def on(day, **change):
    return {"crash_date": day.strftime("%m/%d/%Y"), "ingested_at": dt.datetime(2030, 1, 1), **change}


def test_days_are_compared_with_the_same_weekday(spark):
    first = dt.date(2022, 1, 3)
    days = [first + dt.timedelta(days=7 * week) for week in range(8) for _ in range(1 + week % 2)]
    last = first + dt.timedelta(days=57)
    rows = [on(day) for day in days] + [on(first + dt.timedelta(days=56))] * 4 + [on(last, borough="Bronx")]
    rows.append(on(last, ingested_at=dt.datetime(2022, 1, 1)))  # arrived before it happened
    got = [tuple(r) for r in history.borough_day_anomalies(records(spark, *rows)).collect()]
    monday = first + dt.timedelta(days=56)
    assert got == [
        (monday, "BRONX", 0, 0.0, None), (monday, "QUEENS", 4, 1.5, pytest.approx(2.5 / 1.5**0.5)),
        (last, "BRONX", 1, 0.0, None), (last, "QUEENS", 0, 0.0, None),
    ]
    assert history.borough_day_anomalies(records(spark, *rows).limit(0)).isEmpty()


def test_sites_that_grow_more_than_the_city(spark):
    last = dt.date(2023, 6, 30)
    ago = lambda days, cross: on(last - dt.timedelta(days=days), cross_street=cross)
    rows = [ago(0, "A"), ago(364, "A"), ago(10, "A"), ago(365, "A"), ago(729, "B"), ago(400, "B"), ago(364, "B"), ago(730, "C")]
    got = {r.street1: (r.recent, r.before, r.score) for r in history.emerging_sites(records(spark, *rows)).collect()}
    share = 4 / 7
    score = lambda recent, n: pytest.approx((recent - n * share) / (n * share * (1 - share)) ** 0.5)
    assert got == {"A": (3, 1, score(3, 4)), "B": (1, 2, score(1, 3))}
    assert history.emerging_sites(records(spark, *rows).limit(0)).isEmpty()


def test_late_reports_are_expected_as_in_earlier_months(spark):
    def reported(month, *delays):
        first = {"crash_date": f"{month:02}/15/2022"}
        return [first | {"ingested_at": dt.datetime(2022, month + delay, 20)} for delay in delays]

    rows = reported(1, 0, 0, 1, 2) + reported(2, 0, 0, 1, 1) + reported(3, 0, 0, 0) + reported(5, 0)
    rows += [{"crash_date": "2022-03-01"}, {"crash_date": "03/20/2022", "ingested_at": dt.datetime(2022, 3, 19)}]
    table = records(spark, *rows)
    table = table.unionByName(records(spark, {"crash_date": "01/15/2022", "ingested_at": dt.datetime(2022, 6, 1)}))  # a later version
    got = {r.crash_month.month: (r.reported, r.estimate, r.arrived) for r in history.late_report_estimate(table, dt.date(2022, 3, 31)).collect()}
    # Known by the end of March: counts grew from 4 to 7 in the first month after, and from 3 to 4 in the second.
    assert got == {1: (4, 4.0, 4), 2: (4, pytest.approx(4 * 4 / 3), 4), 3: (3, pytest.approx(3 * 7 / 4 * 4 / 3), 3)}
    assert {r.crash_month.month for r in history.late_report_estimate(table).collect()} == {1, 2, 3, 5}
    assert history.late_report_estimate(table.limit(0)).isEmpty()


def test_patterns_beat_each_of_their_parts(spark):
    # Of glare and of Mondays, half the incidents hurt someone, but of glare on Mondays all do.
    monday, tuesday = "03/21/2022", "03/22/2022"
    kinds = [(monday, "Glare", 40, 40), (monday, "Fatigue", 40, 0), (tuesday, "Glare", 40, 0), (tuesday, "Fatigue", 29, 29)]
    rows = [
        {"crash_date": day, "factor_text": factor, "vehicle_type_1": " sedan ", "motorist_injured": int(i < hurt), "pedestrians_injured": 0, "motorist_killed": 0}
        for day, factor, n, hurt in kinds for i in range(n)
    ]
    got = history.casualty_patterns(records(spark, *rows, *[{"crash_date": "?"}] * 50)).collect()
    assert [(r.hour, r.weekday, r.borough, r.factor, r.vehicle, r.incidents, r.hurt, r.share, r.part_share) for r in got] == [
        (None, 1, None, "glare", None, 40, 40, 1.0, 0.5)
    ]
    assert got[0].score == pytest.approx(20 / 10**0.5)
