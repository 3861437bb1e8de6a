"""Streaming jobs stopped and restarted between arriving files equal the batch result."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crashlens.operators import cleaning, feed, proximity, sites
from crashlens.plans import streams
from crashlens.sources.tables import read_table
from crashlens.streaming import alerts, feed as feed_jobs, incidents as incident_jobs
from tests.conftest import data_dir, spark_rows
from tests.rows import records


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` parquet files, one sub-batch at a time, in ``order``."""
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)]).alias("q")).first().q
    lower = None
    chunks = []
    for upper in list(bounds) + [None]:
        chunk = df
        if lower is not None:
            chunk = chunk.where(F.col(order) >= lower)
        if upper is not None:
            chunk = chunk.where(F.col(order) < upper)
        chunks.append(chunk)
        lower = upper
    return chunks


def arrive(chunk, folder, i):
    """Deliver one feed file: write it aside, then move it into the feed folder whole."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{os.path.basename(folder)}-{i:03d}")
    chunk.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for name in sorted(os.listdir(staging)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staging, name), os.path.join(folder, f"arrival-{i:03d}-{name}"))


def test_ingest_and_dedupe_survive_restarts(spark, scratch_dir):
    table = read_table(spark, data_dir("odd"), "collisions")
    feed_dir = os.path.join(scratch_dir, "feed")
    chunks = split_into_files(table, feed_dir, 4, "ingested_at")
    for i, chunk in enumerate(chunks):
        arrive(chunk, feed_dir, i)
        # Each arrival is followed by a separate run from the same checkpoints.
        feed_jobs.ingest_collisions(spark, feed_dir, f"{scratch_dir}/incidents", f"{scratch_dir}/quarantine",
                                    f"{scratch_dir}/ck_ingest", file_glob="*.parquet")
        feed_jobs.dedupe_collisions(spark, feed_dir, f"{scratch_dir}/first", f"{scratch_dir}/ck_dedupe")
    # A run with nothing new changes nothing.
    feed_jobs.ingest_collisions(spark, feed_dir, f"{scratch_dir}/incidents", f"{scratch_dir}/quarantine",
                                f"{scratch_dir}/ck_ingest")
    got = spark.read.parquet(f"{scratch_dir}/incidents")
    assert spark_rows(got) == spark_rows(cleaning.clean_collisions(table))
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert rejected.count() + got.count() == table.count()
    assert spark_rows(feed_jobs.read_deduped(spark, f"{scratch_dir}/first")) == spark_rows(feed.first_arrivals(table))


def test_first_arrivals_of_one_batch_are_read_without_a_shuffle(spark, scratch_dir):
    at = lambda day, **change: {"ingested_at": dt.datetime(2022, 3, day), **change}
    batches = [
        records(spark, at(5, collision_id=1), at(4, collision_id=1, borough=None), at(4, collision_id=1), at(6, collision_id=None), at(7, collision_id=None)),
        records(spark, at(3, collision_id=1, borough="BRONX"), at(8, collision_id=2), at(9, collision_id=None)),
    ]
    for i, batch in enumerate(batches):
        arrive(batch, f"{scratch_dir}/feed", i)
        feed_jobs.dedupe_collisions(spark, f"{scratch_dir}/feed", f"{scratch_dir}/first", f"{scratch_dir}/checkpoint")
        got = feed_jobs.read_deduped(spark, f"{scratch_dir}/first")
        arrived = batches[0] if i == 0 else batches[0].unionByName(batches[1])
        assert spark_rows(got) == spark_rows(feed.first_arrivals(arrived))
        assert ("Exchange" in got._jdf.queryExecution().executedPlan().toString()) == (i > 0)


def test_tables_of_many_files_are_streamed_whole(spark, scratch_dir):
    names = {"collisions": 3, "incidents": 2, "probes": 3, "site_stats": 1}
    for name, files in names.items():
        read_table(spark, data_dir("odd"), name).repartition(files).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (
        streams.streaming_collision_ingest, streams.streaming_collision_dedupe, streams.streaming_daily_borough_counts,
        streams.streaming_site_counts, streams.streaming_current_site_report, streams.streaming_borough_severity,
        streams.streaming_proximity_alerts, streams.streaming_device_danger_windows,
    ):
        got = spark_rows(query(spark, scratch_dir))
        assert got and got == spark_rows(query(spark, data_dir("odd"))), query.__name__


def test_an_empty_feed_gives_an_empty_incident_table(spark, scratch_dir):
    read_table(spark, data_dir("odd"), "collisions").limit(0).write.parquet(f"{scratch_dir}/collisions.parquet")
    assert streams.streaming_collision_ingest(spark, scratch_dir).isEmpty()


def test_running_counts_survive_restarts(spark, scratch_dir):
    tables = data_dir("odd")
    collisions = read_table(spark, tables, "collisions")
    incident_rows = read_table(spark, tables, "incidents")
    feed_dir, incident_dir = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "incidents_in")
    for i, chunk in enumerate(split_into_files(collisions, feed_dir, 3, "ingested_at")):
        arrive(chunk, feed_dir, i)
        feed_jobs.daily_borough_counts(spark, feed_dir, f"{scratch_dir}/daily", f"{scratch_dir}/ck_daily")
    for i, chunk in enumerate(split_into_files(incident_rows, incident_dir, 3, "latitude")):
        arrive(chunk, incident_dir, i)
        incident_jobs.site_counts(spark, incident_dir, f"{scratch_dir}/sites", f"{scratch_dir}/ck_sites")
        incident_jobs.borough_severity(spark, incident_dir, f"{scratch_dir}/boroughs", f"{scratch_dir}/ck_boroughs")

    clean = cleaning.clean_collisions(collisions, keep=("crash_date",)).withColumn(
        "crash_day", feed.crash_day(F.col("crash_date"))
    ).where(F.col("crash_day").isNotNull())
    expected_daily = clean.groupBy("crash_day", "borough").agg(
        F.sum("total").cast("long").alias("casualties"), F.count("*").alias("incidents")
    )
    got_daily = feed_jobs.read_daily_counts(spark, f"{scratch_dir}/daily").select(*expected_daily.columns)
    assert spark_rows(got_daily) == spark_rows(expected_daily)
    got_sites = incident_jobs.read_site_counts(spark, f"{scratch_dir}/sites")
    assert spark_rows(got_sites) == spark_rows(sites.by_site(incident_rows))
    got_boroughs = incident_jobs.read_borough_severity(spark, f"{scratch_dir}/boroughs")
    from crashlens.operators import reports

    assert spark_rows(got_boroughs) == spark_rows(reports.by_borough(incident_rows))


def test_stream_alerts_once_per_probe_across_restarts(spark, scratch_dir):
    tables = data_dir("sf0.01")
    probes = read_table(spark, tables, "probes")
    report = read_table(spark, tables, "site_stats")
    probe_dir = os.path.join(scratch_dir, "probes")
    for i, chunk in enumerate(split_into_files(probes, probe_dir, 3, "probe_id")):
        arrive(chunk, probe_dir, i)
        alerts.proximity_alerts(spark, probe_dir, report, f"{scratch_dir}/alerts", f"{scratch_dir}/ck_alerts")
        alerts.device_danger_windows(spark, probe_dir, report, f"{scratch_dir}/windows", f"{scratch_dir}/ck_windows")
    got = alerts.read_alerts(spark, f"{scratch_dir}/alerts")
    expected = proximity.proximity_alerts(probes.select("probe_id", "latitude", "longitude"), report).select(
        *alerts.ALERT_COLUMNS
    )
    assert spark_rows(got) == spark_rows(expected)
    batch_windows = proximity.danger_windows(proximity.proximity_alerts(probes, report))
    assert spark_rows(alerts.read_danger_windows(spark, f"{scratch_dir}/windows")) == spark_rows(batch_windows)


def test_continuous_run_returns_stoppable_queries(spark, scratch_dir):
    table = read_table(spark, data_dir("sf0.001"), "collisions")
    feed_dir = os.path.join(scratch_dir, "feed")
    arrive(table, feed_dir, 0)
    queries = feed_jobs.ingest_collisions(spark, feed_dir, f"{scratch_dir}/incidents", f"{scratch_dir}/quarantine",
                                          f"{scratch_dir}/ck", until_caught_up=False)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    got = spark.read.parquet(f"{scratch_dir}/incidents")
    assert spark_rows(got) == spark_rows(cleaning.clean_collisions(table))


def test_future_dates_and_backfills_lose_no_rows(spark, scratch_dir):
    days = ["05/01/2022", "03/19/2202", "05/01/2022", "01/02/2019"]
    table = read_table(spark, data_dir("sf0.001"), "collisions")
    row = table.join(cleaning.clean_collisions(table, keep=("collision_id",)), "collision_id", "left_semi").limit(1)
    row = spark.createDataFrame(row.collect(), row.schema).select(*table.columns)
    incoming = f"{scratch_dir}/incoming"
    for i, day in enumerate(days):
        arrive(row.withColumn("crash_date", F.lit(day)), incoming, i)
        feed_jobs.daily_borough_counts(spark, incoming, f"{scratch_dir}/daily", f"{scratch_dir}/ck")
    got = {str(r.crash_day): r.incidents for r in feed_jobs.read_daily_counts(spark, f"{scratch_dir}/daily").collect()}
    assert got == {"2022-05-01": 2, "2202-03-19": 1, "2019-01-02": 1}
    # Another checkpoint numbers its batches anew, so it may not write to the same table.
    with pytest.raises(StreamingQueryException, match="another checkpoint folder"):
        feed_jobs.daily_borough_counts(spark, incoming, f"{scratch_dir}/daily", f"{scratch_dir}/other")
