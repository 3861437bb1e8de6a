"""Collisions counted once while copies and revisions of their records arrive, and each run may stop anywhere."""

import datetime as dt
import os

from crashlens.operators import feed
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table
from crashlens.streaming import current_report
from tests.conftest import data_dir, duckdb_rows, spark_rows
from tests.rows import records
from tests.test_streaming import arrive, split_into_files
from crashlens.plans.streams import STREAMING_CURRENT_SITE_REPORT_SQL

T0 = dt.datetime(2022, 3, 19, 20, 0, 0)


def day(n):
    return T0 + dt.timedelta(days=n)


def counts(spark, folder):
    rows = current_report.read_current_report(spark, f"{folder}/report").collect()
    return {(r.street0, r.street1): (r.incidents, r.casualties, round(r.latitude, 6)) for r in rows}


def test_revisions_take_back_what_earlier_versions_added(spark, scratch_dir):
    # Made-up deliveries: the n-th row of each has the id n.
    deliveries = [
        records(spark, {"ingested_at": day(0)}, {"ingested_at": day(0), "motorist_injured": 0}),
        # The first collision again as it was, and the second with other figures and another place.
        records(spark, {"ingested_at": day(0)}, {"ingested_at": day(2), "on_street": "ASH LANE", "latitude": 41.0}),
        # A version of the second that was overtaken by the last one.
        records(spark, {"ingested_at": day(0)}, {"ingested_at": day(1), "on_street": "BIRCH LANE"}),
        # The current record of the first is no longer valid.
        records(spark, {"ingested_at": day(3), "borough": None}),
    ]
    oak, ash = ("OAK AVENUE", "ELM STREET"), ("OAK AVENUE", "ASH LANE")
    expected = [
        {oak: (2, 6, 40.701)},
        {oak: (1, 4, 40.701), ash: (1, 4, 41.0)},
        {oak: (1, 4, 40.701), ash: (1, 4, 41.0)},
        {ash: (1, 4, 41.0)},
    ]
    for i, (delivery, report) in enumerate(zip(deliveries, expected)):
        arrive(delivery, f"{scratch_dir}/feed", i)
        for _ in range(2):  # the second run finds nothing new
            current_report.current_site_report(
                spark, f"{scratch_dir}/feed", f"{scratch_dir}/records", f"{scratch_dir}/report", f"{scratch_dir}/checkpoint"
            )
        assert counts(spark, scratch_dir) == report
    # Even when the stream's progress is lost, every record still counts once.
    current_report.current_site_report(
        spark, f"{scratch_dir}/feed", f"{scratch_dir}/records", f"{scratch_dir}/report", f"{scratch_dir}/other"
    )
    assert counts(spark, scratch_dir) == expected[-1]


def test_a_run_that_stopped_before_the_report_is_made_up_for(spark, scratch_dir):
    table, report = f"{scratch_dir}/records", f"{scratch_dir}/report"
    for n in range(2):
        batch = records(spark, {"ingested_at": day(n), "motorist_injured": 10 * n})
        snapshots.upsert_partitioned(spark, table, batch, feed.merge_latest, feed.key_range())
    for _ in range(2):
        current_report.refresh_report(spark, table, report)
        assert counts(spark, scratch_dir) == {("OAK AVENUE", "ELM STREET"): (1, 12, 40.701)}


def test_report_does_not_depend_on_batches(spark, scratch_dir):
    table = read_table(spark, data_dir("odd"), "collisions")
    for i, chunk in enumerate(reversed(split_into_files(table, scratch_dir, 3, "collision_id"))):
        arrive(chunk, os.path.join(scratch_dir, "feed"), i)
    current_report.current_site_report(
        spark, f"{scratch_dir}/feed", f"{scratch_dir}/records", f"{scratch_dir}/report", f"{scratch_dir}/checkpoint", files_per_batch=1
    )
    got = current_report.read_current_report(spark, f"{scratch_dir}/report")
    assert spark_rows(got) == duckdb_rows(data_dir("odd"), STREAMING_CURRENT_SITE_REPORT_SQL)
