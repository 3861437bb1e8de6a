"""Streaming jobs over the raw collision feed: ingest, dedupe, daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.operators import cleaning, feed
from crashlens.sources import changelog
from crashlens.streaming.runner import feed_stream, run, start

DAILY_COUNTS = T.StructType(
    [
        T.StructField("crash_day", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("casualties", T.LongType()),
        T.StructField("incidents", T.LongType()),
    ]
)


def ingest_collisions(
    spark: SparkSession,
    feed_folder: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Clean arriving feed files and append valid rows to the incident table,
    rejected raw rows (with their reason) to the quarantine.

    Both outputs are parquet file sinks: a file becomes visible only when its
    batch commits to the sink log, so after any number of restarts each input
    row lands exactly once.
    """
    records = feed_stream(spark, feed_folder, schemas.COLLISIONS, file_glob, files_per_batch)
    valid = start(
        cleaning.clean_collisions(records).writeStream.format("parquet").option("path", table_dir),
        f"{checkpoint_dir}/incidents",
        until_caught_up,
    )
    rejected = start(
        cleaning.quarantine_rows(records).writeStream.format("parquet").option("path", quarantine_dir),
        f"{checkpoint_dir}/quarantine",
        until_caught_up,
    )
    if until_caught_up:
        run(valid, rejected)
    return [valid, rejected]


def dedupe_collisions(
    spark: SparkSession,
    feed_folder: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep each record's first arrival (least ingested_at, then source_file).

    A streaming aggregation keeps, per record key, the least row seen so far in
    its state store, which survives restarts with the checkpoint; each batch
    writes only the keys whose first arrival changed.
    """
    records = feed_stream(spark, feed_folder, schemas.COLLISIONS, file_glob, files_per_batch)
    first = feed.first_arrivals(records)
    query = start(
        first.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(table_dir, checkpoint_dir)),
        checkpoint_dir,
        until_caught_up,
    )
    if until_caught_up:
        run(query)
    return query


def read_deduped(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current first arrival per record key."""
    return changelog.read_reduced(spark, table_dir, schemas.COLLISIONS, feed.first_arrivals)


def daily_borough_counts(
    spark: SparkSession,
    feed_folder: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Running casualties and incidents per crash day and borough, late rows included.

    Rows are cleaned as in the batch job.  There is one row of state per day and
    borough and no watermark, so a record counts however late it arrives, and a
    mistyped future date can't shut others out.
    """
    records = feed_stream(spark, feed_folder, schemas.COLLISIONS, file_glob, files_per_batch)
    clean = cleaning.clean_collisions(records, keep=("crash_date",))
    dated = clean.withColumn("crash_day", feed.crash_day(F.col("crash_date"))).where(F.col("crash_day").isNotNull())
    counts = dated.groupBy("crash_day", "borough").agg(
        F.sum("total").cast("long").alias("casualties"), F.count(F.lit(1)).alias("incidents")
    )
    query = start(
        counts.select(*DAILY_COUNTS.fieldNames()).writeStream.outputMode("update").foreachBatch(
            changelog.batch_writer(table_dir, checkpoint_dir)
        ),
        checkpoint_dir,
        until_caught_up,
    )
    if until_caught_up:
        run(query)
    return query


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current counts per crash day and borough."""
    return changelog.read_latest(spark, table_dir, ["crash_day", "borough"], DAILY_COUNTS)
