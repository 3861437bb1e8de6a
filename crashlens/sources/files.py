"""CSV and text files at the edges of the jobs.

Between jobs, tables are parquet.  CSV is kept where people exchange files: the
raw export that feeds cleaning, the cleaned table (optionally), and the report
files.  All reads bind columns by name, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas


def read_raw(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read raw collision records from a CSV file or folder, or from parquet.

    CSV fields are read as text and cast by header name, so a time such as
    ``9:35`` is never guessed to be a timestamp and extra columns are ignored.
    Headers may be our column names or the city's export headers.  Values that
    do not parse become null rather than failing the job.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return project_raw(raw)


def project_raw(raw: DataFrame) -> DataFrame:
    """Select the feed's 23 columns by name, cast to their declared types."""
    by_name = {c: c for c in raw.columns}
    for header, ours in schemas.EXPORT_HEADERS.items():
        if header in raw.columns and ours not in by_name:
            by_name[ours] = header
    out = []
    for field in schemas.COLLISIONS.fields:
        source = by_name.get(field.name)
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        column = F.col(f"`{source}`")
        if raw.schema[source].dataType != field.dataType:
            column = column.try_cast(field.dataType)
        out.append(column.alias(field.name))
    return raw.select(*out)


def write_incidents(incidents: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Save the cleaned table; CSV gets a header and keeps empty text as ``''``."""
    writer = incidents.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("header", True).csv(path)


def read_incidents(spark: SparkSession, path: str, fmt: str = "csv", with_id: bool = False) -> DataFrame:
    """Load a cleaned table written by :func:`write_incidents`.

    Columns are bound by header name (extra columns such as the record key are
    ignored unless ``with_id``).  CSV readers turn empty fields into null, so
    ``street1`` is coalesced back to ``''`` and an off-street site keeps one key
    across a round trip.
    """
    schema = schemas.CLEANED if with_id else schemas.INCIDENTS
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    columns = []
    for field in schema.fields:
        column = F.col(field.name)
        if raw.schema[field.name].dataType != field.dataType:
            column = column.try_cast(field.dataType)
        columns.append(column.alias(field.name))
    return raw.select(*columns).withColumn("street1", F.coalesce(F.col("street1"), F.lit("")))


def write_report(
    report: DataFrame,
    path: str,
    order: Sequence[Column],
    single_file: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Save a report as CSV with a header, rows in ``order``.

    Reports are small (one row per group), so by default they go to one file,
    sorted within that single partition.  With ``single_file=False`` the rows
    are range-partitioned by ``order`` and the part files follow one another.
    """
    if single_file:
        ordered = report.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = report.orderBy(*order)
    ordered.write.mode(mode).option("header", True).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Load a report saved by :func:`write_report`, columns typed by their names."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select([F.col(c).cast(schemas.REPORT_TYPES.get(c, "string")).alias(c) for c in raw.columns])


def read_site_report(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Load a saved site report, as CSV with a header or parquet, ``street1`` back to ``''``."""
    if file_format == "csv":
        report = spark.read.option("header", True).option("enforceSchema", False).schema(schemas.SITES).csv(path)
    else:
        report = spark.read.parquet(path).select(*schemas.SITES.fieldNames())
    return report.withColumn("street1", F.coalesce(F.col("street1"), F.lit("")))


def write_geojson(documents: DataFrame, path: str, column: str = "geojson", mode: str = "errorifexists") -> None:
    """Write one JSON document per row as text, e.g. a FeatureCollection.

    A single collection is one row and lands in one file; a table of features
    writes one feature per line in parallel.
    """
    documents.select(F.col(column).alias("value")).write.mode(mode).text(path)
