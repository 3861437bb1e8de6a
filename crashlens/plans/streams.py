"""The streaming jobs run over a folder of tables, as functions of (spark, tables_dir).

Each streams one table of ``tables_dir`` through its job until caught up,
with fresh output and checkpoint folders, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens import schemas
from crashlens.session import new_work_dir
from crashlens.sources.tables import read_table, table_files
from crashlens.streaming import alerts, current_report, feed, incidents


def streaming_collision_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the collisions table through cleaning; returns the appended incident table."""
    work = new_work_dir(spark, "stream_ingest")
    folder, files = table_files(spark, tables_dir, "collisions")
    feed.ingest_collisions(
        spark, folder, f"{work}/incidents", f"{work}/quarantine", f"{work}/checkpoint", files
    )
    return spark.read.schema(schemas.CLEANED).parquet(f"{work}/incidents")


def streaming_collision_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the collisions table through first-arrival dedupe; returns the deduped table."""
    work = new_work_dir(spark, "stream_dedupe")
    folder, files = table_files(spark, tables_dir, "collisions")
    feed.dedupe_collisions(spark, folder, f"{work}/first", f"{work}/checkpoint", files)
    return feed.read_deduped(spark, f"{work}/first")


def streaming_daily_borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the collisions table into daily borough counts; returns the final counts."""
    work = new_work_dir(spark, "stream_daily")
    folder, files = table_files(spark, tables_dir, "collisions")
    feed.daily_borough_counts(spark, folder, f"{work}/counts", f"{work}/checkpoint", files)
    return feed.read_daily_counts(spark, f"{work}/counts")


def streaming_site_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the incidents table into running site counts; returns the site report."""
    work = new_work_dir(spark, "stream_sites")
    folder, files = table_files(spark, tables_dir, "incidents")
    incidents.site_counts(spark, folder, f"{work}/sites", f"{work}/checkpoint", files)
    return incidents.read_site_counts(spark, f"{work}/sites")


def streaming_current_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the collisions table into a site report that counts each collision once; returns the report."""
    work = new_work_dir(spark, "stream_current_sites")
    folder, files = table_files(spark, tables_dir, "collisions")
    current_report.current_site_report(
        spark, folder, f"{work}/records", f"{work}/report", f"{work}/checkpoint", files
    )
    return current_report.read_current_report(spark, f"{work}/report")


def streaming_borough_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the incidents table into running borough counts; returns the report."""
    work = new_work_dir(spark, "stream_boroughs")
    folder, files = table_files(spark, tables_dir, "incidents")
    incidents.borough_severity(spark, folder, f"{work}/boroughs", f"{work}/checkpoint", files)
    return incidents.read_borough_severity(spark, f"{work}/boroughs")


def streaming_proximity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the probes table through the alert job; returns the alerts written."""
    work = new_work_dir(spark, "stream_alerts")
    folder, files = table_files(spark, tables_dir, "probes")
    site_report = read_table(spark, tables_dir, "site_stats")
    alerts.proximity_alerts(spark, folder, site_report, f"{work}/alerts", f"{work}/checkpoint", files)
    return alerts.read_alerts(spark, f"{work}/alerts")


def streaming_device_danger_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the probes table into hourly device alert counts; returns the counts."""
    work = new_work_dir(spark, "stream_windows")
    folder, files = table_files(spark, tables_dir, "probes")
    site_report = read_table(spark, tables_dir, "site_stats")
    alerts.device_danger_windows(
        spark, folder, site_report, f"{work}/windows", f"{work}/checkpoint", files
    )
    return alerts.read_danger_windows(spark, f"{work}/windows")


# Plain-SQL statements: a streaming job's final table equals the batch result.
def _daily_counts_sql() -> str:
    from crashlens.plans.feed import CLEANING_SQL

    return (
        CLEANING_SQL
        + """
SELECT CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) AS crash_day, b AS borough,
       CAST(sum(tot) AS BIGINT) AS casualties, count(*) AS incidents
FROM r WHERE reason IS NULL AND try_strptime(crash_date, '%m/%d/%Y') IS NOT NULL
GROUP BY ALL
"""
    )


def _current_site_report_sql() -> str:
    from crashlens.plans.feed import CURRENT_CLEANING_SQL

    return (
        CURRENT_CLEANING_SQL
        + """
SELECT st0 AS street0, st1 AS street1, CAST(sum(tot) AS BIGINT) AS casualties, count(*) AS incidents,
       avg(latitude) AS latitude, avg(longitude) AS longitude,
       CAST(sum(tot) AS DOUBLE) / count(*) AS casualties_per_incident
FROM r WHERE reason IS NULL GROUP BY ALL
"""
    )


STREAMING_CURRENT_SITE_REPORT_SQL = _current_site_report_sql()
STREAMING_DAILY_BOROUGH_COUNTS_SQL = _daily_counts_sql()

# First arrival per key: least ingested_at, then source_file, then the other
# columns, least first, the way a ``min`` of a struct orders rows.
STREAMING_COLLISION_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY collision_id
    ORDER BY ingested_at, source_file NULLS FIRST, crash_date NULLS FIRST, time_text NULLS FIRST,
             borough NULLS FIRST, zip_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
             on_street NULLS FIRST, cross_street NULLS FIRST, off_street NULLS FIRST,
             persons_injured NULLS FIRST, persons_killed NULLS FIRST, pedestrians_injured NULLS FIRST,
             pedestrians_killed NULLS FIRST, cyclist_injured NULLS FIRST, cyclist_killed NULLS FIRST,
             motorist_injured NULLS FIRST, motorist_killed NULLS FIRST, factor_text NULLS FIRST,
             factor_text_2 NULLS FIRST, vehicle_type_1 NULLS FIRST) AS rn
  FROM collisions) WHERE rn = 1
"""
