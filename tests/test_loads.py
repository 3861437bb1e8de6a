"""Loads of new extracts and releases of the site report, on hand-written rows; runs may stop anywhere."""

import datetime as dt

import pytest

from crashlens.operators import feed, risk
from crashlens.plans import loads
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table
from crashlens.streaming import current_report
from tests.conftest import data_dir, spark_rows
from tests.rows import incident, incidents, records, site, site_report


def extract(name, day, **change):
    return {"source_file": name, "ingested_at": dt.datetime(2022, 3, day), **change}


# Made-up extracts.  Rows of an id are versions of one collision.
EXTRACTS = [
    extract("a", 20, collision_id=1), extract("a", 20, collision_id=1), extract("a", 20, collision_id=2, borough=None),
    extract("b", 21, collision_id=1, borough=" "), extract("b", 21, collision_id=2), extract("b", 21, collision_id=3),
    extract("c", 19, collision_id=1), extract("c", 22, collision_id=3, time_text="?"), extract("c", 22, collision_id=3, time_text="?"),
]
# Name, rows, copies, new, revised, rejected, valid.  What "c" has of the first collision was overtaken before it came.
LOG = [("a", 3, 1, 2, 0, 1, 1), ("b", 3, 0, 1, 2, 1, 2), ("c", 3, 1, 0, 1, 2, 1)]


def test_log_is_the_same_however_many_extracts_a_run_takes_in(spark, scratch_dir):
    rows = records(spark, *EXTRACTS)
    for runs in (["abc"], ["a", "ab", "abc"], ["ab", "c", "abc"]):
        out = f"{scratch_dir}/{'-'.join(runs)}"
        for names in runs:
            loads.load_extracts(rows.where(rows["source_file"].isin(*names)), out)
        assert sorted(map(tuple, loads.read_load_log(spark, out).collect())) == LOG
        assert sorted((r.source_file, r.collision_id, r.reason) for r in loads.read_quarantine(spark, out).collect()) == [
            ("a", 2, "no_borough"), ("b", 1, "no_borough"), ("c", 3, "bad_time"), ("c", 3, "bad_time"),
        ]
        report = current_report.read_current_report(spark, f"{out}/report").collect()
        assert [(r.street0, r.incidents) for r in report] == [("OAK AVENUE", 1)]


def test_a_load_that_stopped_is_made_up_for(spark, scratch_dir):
    rows = records(spark, *EXTRACTS)
    loads.load_extracts(rows.where("source_file = 'a'"), scratch_dir)
    # The next load stops once it has merged its records.
    snapshots.upsert_partitioned(spark, f"{scratch_dir}/records", rows.where("source_file = 'b'"), feed.merge_latest, feed.key_range())
    for _ in range(2):
        loads.load_extracts(rows, scratch_dir)
        assert sorted(map(tuple, loads.read_load_log(spark, scratch_dir).collect())) == LOG
        assert loads.read_quarantine(spark, scratch_dir).count() == 4


def test_loaded_tables_agree_with_each_other(spark, scratch_dir):
    table = read_table(spark, data_dir("odd"), "collisions")
    loads.load_extracts(table, scratch_dir)
    log = loads.read_load_log(spark, scratch_dir)
    assert log.agg({"new_collisions": "sum"}).first()[0] == table.select("collision_id").distinct().count()
    report = current_report.read_current_report(spark, f"{scratch_dir}/report")
    assert log.orderBy("source_file").tail(1)[0].valid_collisions == report.agg({"incidents": "sum"}).first()[0]


def test_records_stay_in_place_while_new_extracts_are_found(spark, scratch_dir):
    waiting = loads._waiting(records(spark, *EXTRACTS), loads._log(spark, scratch_dir))
    assert "hashpartitioning" not in waiting._jdf.queryExecution().executedPlan().toString()


def test_nothing_to_load_leaves_nothing(spark, scratch_dir):
    loads.load_extracts(records(spark, {}).limit(0), scratch_dir)
    assert loads.read_load_log(spark, scratch_dir).isEmpty()
    assert loads.read_quarantine(spark, scratch_dir).columns[-1] == "reason"


def test_releases_name_changed_levels_and_can_be_taken_back(spark, scratch_dir):
    at = lambda name, other, n: site(name, other, n, 40.7, -73.9)
    old = site_report(spark, [at("A", None, 60), at("A", "", 50), at("B", "C", 51), at("D", "C", 100), at("E", "C", 7)])
    new = site_report(spark, [at("A", "", 100), at("B", "C", 100), at("D", "C", 101), at("F", "C", 51), at("G", "C", 50)])
    assert loads.released_report(spark, scratch_dir) is None
    assert {r.street0 for r in loads.release_report(old, scratch_dir).collect()} == {"A", "B", "D"}
    with pytest.raises(ValueError):
        loads.restore_report(spark, scratch_dir)
    assert sorted(map(tuple, loads.release_report(new, scratch_dir).collect())) == [
        ("A", "", 110, 100, "DANGER", "WARN"), ("D", "C", 100, 101, "WARN", "DANGER"), ("F", "C", 0, 51, "SAFE", "WARN"),
    ]
    assert loads.release_report(new, scratch_dir).isEmpty()
    loads.restore_report(spark, scratch_dir, version=1)
    assert spark_rows(loads.released_report(spark, scratch_dir)) == spark_rows(old)
    loads.restore_report(spark, scratch_dir)
    assert spark_rows(loads.released_report(spark, scratch_dir)) == spark_rows(new)


def test_sites_are_ranked_by_modelled_risk(spark):
    # At one site two of three incidents hurt someone, at the other one of ten.
    rows = [incident(street1=None if i % 2 else "", total=int(i % 3 > 0), latitude=40 + i / 1e4) for i in range(150)]
    rows += [incident(street0="ELM STREET", street1="ASH LANE", total=int(i % 10 == 0), latitude=41 + i / 1e4) for i in range(150)]
    table = incidents(spark, rows)
    ranked = risk.site_risk(risk.score_incidents(risk.train_risk_model(table).model, table)).collect()
    assert [(r.street0, r.street1, r.incidents, round(r.observed_share, 3)) for r in ranked] == [
        ("OAK AVENUE", "", 150, 0.667), ("ELM STREET", "ASH LANE", 150, 0.1),
    ]
    assert sum(r.predicted_risk for r in ranked) / 2 == pytest.approx(0.383, abs=0.05)
