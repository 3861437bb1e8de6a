"""Feed audits and the latest-revision merge."""

import datetime as dt

from pyspark.sql import functions as F

from crashlens.operators import feed
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table
from tests.conftest import data_dir, spark_rows
from tests.rows import records

T0 = dt.datetime(2022, 3, 19, 20, 0, 0)


def test_duplicates_need_every_column_equal(spark):
    nan = float("nan")
    df = records(
        spark,
        {"collision_id": 5, "latitude": nan},
        {"collision_id": 5, "latitude": nan},
        {"collision_id": 6},
        {"collision_id": 6, "factor_text": "Rain"},
    )
    # records() renumbers ids, so set them again after building.
    df = df.withColumn("collision_id", F.when(F.col("latitude").isNull() | F.isnan("latitude"), 5).otherwise(6))
    rows = [(r.collision_id, r.copies) for r in feed.duplicate_deliveries(df).collect()]
    assert rows == [(5, 2)]


def test_revision_history(spark):
    df = records(
        spark,
        {"ingested_at": T0},
        {"ingested_at": T0},
        {"ingested_at": T0 + dt.timedelta(days=3), "motorist_injured": None},
    ).withColumn("collision_id", F.lit(9).cast("long"))
    row = feed.revision_history(df).first()
    assert (row.deliveries, row.versions, row.counts_changed) == (3, 2, True)
    assert row.first_ingested_at == T0 and row.last_ingested_at == T0 + dt.timedelta(days=3)


def test_latest_revision_wins_and_ties_go_to_greater_file(spark):
    df = records(
        spark,
        {"ingested_at": T0, "source_file": "a.csv", "borough": "OLD"},
        {"ingested_at": T0 + dt.timedelta(days=1), "source_file": "a.csv", "borough": "NEW"},
        {"ingested_at": T0 + dt.timedelta(days=1), "source_file": "b.csv", "borough": "NEWER"},
    ).withColumn("collision_id", F.lit(3).cast("long"))
    assert [r.borough for r in feed.latest_revisions(df).collect()] == ["NEWER"]
    assert [r.borough for r in feed.first_arrivals(df).collect()] == ["OLD"]


def test_merge_is_idempotent_and_batch_independent(spark, scratch_dir):
    table = read_table(spark, data_dir("sf0.01"), "collisions")
    whole = spark_rows(feed.latest_revisions(table))
    cut = table.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = table.where(F.col("ingested_at") < cut), table.where(F.col("ingested_at") >= cut)
    target = f"{scratch_dir}/current"
    snapshots.upsert(spark, target, early, feed.merge_latest)
    snapshots.upsert(spark, target, late, feed.merge_latest)
    assert spark_rows(snapshots.read_current(spark, target)) == whole
    snapshots.upsert(spark, target, late, feed.merge_latest)
    assert spark_rows(snapshots.read_current(spark, target)) == whole
    assert snapshots.committed_versions(spark, target) == [1, 2, 3]


def test_late_arrivals(spark):
    df = records(
        spark,
        {"crash_date": "03/17/2022", "ingested_at": T0},
        {"crash_date": "03/18/2022", "ingested_at": T0},
        {"crash_date": "13/45/2022", "ingested_at": T0},
    )
    rows = [(r.collision_id, r.days_late) for r in feed.late_arrivals(df).collect()]
    assert rows == [(1, 2)]


def test_partitioned_upsert_rewrites_only_touched_ranges(spark, scratch_dir):
    table = read_table(spark, data_dir("sf0.01"), "collisions")
    whole = spark_rows(feed.latest_revisions(table))
    ids = sorted(r[0] for r in table.select("collision_id").distinct().collect())
    width = max(1, (ids[-1] - ids[0]) // 8)
    part = feed.key_range(width)
    cut = table.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = table.where(F.col("ingested_at") < cut), table.where(F.col("ingested_at") >= cut)
    target = f"{scratch_dir}/ranged"
    snapshots.upsert_partitioned(spark, target, early, feed.merge_latest, part)
    snapshots.upsert_partitioned(spark, target, late, feed.merge_latest, part)
    assert spark_rows(snapshots.read_partitioned(spark, target, table.schema)) == whole
    # A batch confined to the last range writes only that range in the new version.
    last = table.where(part == F.lit(ids[-1] // width))
    version = snapshots.upsert_partitioned(spark, target, last, feed.merge_latest, part)
    written = snapshots._part_folders(spark, f"{target}/v={version:08d}")
    assert list(written) == [str(ids[-1] // width)]
    assert spark_rows(snapshots.read_partitioned(spark, target, table.schema)) == whole


def test_dead_attempt_is_skipped_not_overwritten(spark, scratch_dir):
    import os

    table = read_table(spark, data_dir("sf0.001"), "collisions")
    target = f"{scratch_dir}/current"
    snapshots.upsert(spark, target, table, feed.merge_latest)
    # A version folder without a commit marker, as a job that died would leave.
    os.makedirs(f"{target}/v=00000002")
    open(f"{target}/v=00000002/part-partial.parquet", "w").close()
    version = snapshots.upsert(spark, target, table, feed.merge_latest)
    assert version == 3
    assert os.path.exists(f"{target}/v=00000002/part-partial.parquet")
    assert spark_rows(snapshots.read_current(spark, target)) == spark_rows(feed.latest_revisions(table))
