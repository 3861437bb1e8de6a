"""Streaming jobs over arriving cleaned incidents: running site and borough reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.functions import measures
from crashlens.operators import sites
from crashlens.sources import changelog
from crashlens.streaming.runner import feed_stream, run, start

SITE_SUMS = T.StructType(
    [
        T.StructField("street0", T.StringType()),
        T.StructField("street1", T.StringType()),
        T.StructField("casualties", T.LongType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("sum_latitude", T.DoubleType()),
        T.StructField("sum_longitude", T.DoubleType()),
    ]
)
BOROUGH_SUMS = T.StructType(
    [
        T.StructField("borough", T.StringType()),
        T.StructField("casualties", T.LongType()),
        T.StructField("incidents", T.LongType()),
    ]
)


def site_counts(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep per-site sums current as incidents arrive.

    The state holds one row per site (bounded by the street network), kept
    across restarts in the checkpoint; each batch writes the sites it changed.
    """
    incidents = feed_stream(spark, folder, schemas.INCIDENTS, file_glob, files_per_batch)
    sums = sites.keyed(incidents).groupBy("street0", "street1").agg(
        F.sum("total").cast("long").alias("casualties"),
        F.count(F.lit(1)).alias("incidents"),
        F.sum("latitude").alias("sum_latitude"),
        F.sum("longitude").alias("sum_longitude"),
    )
    query = start(
        sums.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(table_dir, checkpoint_dir)),
        checkpoint_dir,
        until_caught_up,
    )
    if until_caught_up:
        run(query)
    return query


def read_site_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current site report: means and ratio from the latest sums."""
    return with_means(changelog.read_latest(spark, table_dir, ["street0", "street1"], SITE_SUMS))


def with_means(sums: DataFrame) -> DataFrame:
    """A site report from sums per site."""
    return sums.select(
        "street0",
        "street1",
        "casualties",
        "incidents",
        (F.col("sum_latitude") / F.col("incidents")).alias("latitude"),
        (F.col("sum_longitude") / F.col("incidents")).alias("longitude"),
        measures.casualty_ratio(F.col("casualties"), F.col("incidents")).alias("casualties_per_incident"),
    )


def borough_severity(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep per-borough casualties and incidents current as incidents arrive."""
    incidents = feed_stream(spark, folder, schemas.INCIDENTS, file_glob, files_per_batch)
    sums = incidents.groupBy("borough").agg(
        F.sum("total").cast("long").alias("casualties"), F.count(F.lit(1)).alias("incidents")
    )
    query = start(
        sums.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(table_dir, checkpoint_dir)),
        checkpoint_dir,
        until_caught_up,
    )
    if until_caught_up:
        run(query)
    return query


def read_borough_severity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current borough report from the latest sums."""
    latest = changelog.read_latest(spark, table_dir, ["borough"], BOROUGH_SUMS)
    return latest.withColumn(
        "casualties_per_incident", measures.casualty_ratio(F.col("casualties"), F.col("incidents"))
    )
