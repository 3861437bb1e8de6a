"""Streaming proximity alerts against a fixed site report."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.operators import proximity
from crashlens.sources import changelog
from crashlens.streaming.runner import feed_stream, run, start

ALERT_COLUMNS = [
    "probe_id",
    "level",
    "message",
    "street0",
    "street1",
    "sq_distance",
    "incidents",
    "casualties_per_incident",
]
DANGER_WINDOWS = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("danger", T.LongType()),
        T.StructField("warn", T.LongType()),
    ]
)


ALERTS = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("street0", T.StringType()),
        T.StructField("street1", T.StringType()),
        T.StructField("sq_distance", T.DoubleType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("casualties_per_incident", T.DoubleType()),
    ]
)


def proximity_alerts(
    spark: SparkSession,
    probe_folder: str,
    site_report: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Alert each arriving probe against the site report and append the alerts.

    Each micro-batch of probes runs the batch alert operator against the
    per-cell site candidates, built once per run and kept in memory; probes are
    matched on their own, so the job keeps no state and out-of-order probes
    are alerted like any other.  Each batch is written once under its batch
    id, so after restarts every probe's alert appears exactly once.
    """
    probes = feed_stream(spark, probe_folder, schemas.PROBES, file_glob, files_per_batch)
    candidates = proximity.site_candidates(site_report).persist(StorageLevel.MEMORY_AND_DISK)
    write = changelog.batch_writer(output_dir, checkpoint_dir)

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = proximity.proximity_alerts(
            batch.select("probe_id", "latitude", "longitude"), None, candidates=candidates
        )
        write(alerts.select(*ALERT_COLUMNS), batch_id)

    query = start(probes.writeStream.foreachBatch(alert_batch), checkpoint_dir, until_caught_up)
    if until_caught_up:
        run(query)
        candidates.unpersist()
    return query


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The alerts written so far, one committed attempt per batch."""
    return changelog.read_batches(spark, output_dir, ALERTS)


def device_danger_windows(
    spark: SparkSession,
    probe_folder: str,
    site_report: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Hourly DANGER and WARN counts per device from the probe stream.

    Each micro-batch alerts its probes and writes its own counts per device and
    clock hour; the table is the sum of those partial counts, so a probe that
    arrives days out of order still adds to its hour, and the job holds no
    state that grows with time.
    """
    probes = feed_stream(spark, probe_folder, schemas.PROBES, file_glob, files_per_batch)
    candidates = proximity.site_candidates(site_report).persist(StorageLevel.MEMORY_AND_DISK)
    write = changelog.batch_writer(table_dir, checkpoint_dir)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = proximity.proximity_alerts(
            batch.select("probe_id", "device_id", "observed_at", "latitude", "longitude"), None, candidates=candidates
        )
        write(proximity.danger_windows(alerts).select(*DANGER_WINDOWS.fieldNames()), batch_id)

    query = start(probes.writeStream.foreachBatch(count_batch), checkpoint_dir, until_caught_up)
    if until_caught_up:
        run(query)
        candidates.unpersist()
    return query


def read_danger_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current hourly counts per device: the batches' partial counts added up."""
    partial = changelog.read_batches(spark, table_dir, DANGER_WINDOWS)
    return partial.groupBy("device_id", "window_start").agg(
        F.sum("danger").cast("long").alias("danger"), F.sum("warn").cast("long").alias("warn")
    )
