"""The whole analysis from one raw feed: incident table, reports, chart, map and alerts.

Each step reads what the step before saved, so any of them can start alone, from
the folders of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import exports, proximity, sites
from crashlens.plans import jobs
from crashlens.plans.feed import CLEANED_ROWS_SQL
from crashlens.session import new_work_dir
from crashlens.sources import files
from crashlens.sources.tables import table_path

_COLLECTION = "features array<struct<properties: struct<`total incidents`: bigint>>>"


def write_chart(spark: SparkSession, reports_dir: str, output_path: str) -> DataFrame:
    """Hourly series per factor as JSON, one line each, from the saved report by hour and factor."""
    report = files.read_report(spark, f"{reports_dir}/by_hour_and_factor")
    exports.hourly_series(report).write.mode("errorifexists").json(output_path)
    written = spark.read.schema("factor string, series array<bigint>").json(output_path)
    return written.select(F.aggregate("series", F.lit(0).cast("long"), lambda total, n: total + n).alias("incidents"))


def write_map(spark: SparkSession, reports_dir: str, output_path: str, top: int = 50) -> DataFrame:
    """The busiest sites as one GeoJSON document, from their saved ranking."""
    report = files.read_site_report(spark, f"{reports_dir}/busiest_sites")
    files.write_geojson(exports.feature_collection(report, sites.by_incidents(), top), output_path)
    document = spark.read.text(output_path, wholetext=True).select(F.from_json("value", _COLLECTION).alias("map"))
    return document.select(F.explode("map.features").alias("site")).select(F.col("site.properties")["total incidents"].alias("incidents"))


def write_alerts(spark: SparkSession, reports_dir: str, probes_path: str, output_path: str) -> DataFrame:
    """An alert for each probe, from the saved report by site."""
    probes = spark.read.parquet(probes_path).select("probe_id", "latitude", "longitude")
    alerts = proximity.proximity_alerts(probes, files.read_site_report(spark, f"{reports_dir}/by_site"))
    alerts.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).where("level <> 'SAFE'").select("incidents")


def run_analysis(
    spark: SparkSession,
    raw_path: str | None,
    probes_path: str,
    output_dir: str,
    raw_format: str = "csv",
    incidents_path: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Clean the raw feed, write the eleven reports, then chart, map and alerts from them.

    Results go to the folders ``incidents``, ``reports``, ``chart``, ``map`` and ``alerts``
    in ``output_dir``.  With ``incidents_path`` or ``reports_dir``, saved by an earlier
    run, the steps up to there are left out.  Returns a row for each output of the steps
    that ran: the rows written and the incidents they stand for.  For alerts, only
    probes that aren't safe count; the vulnerable shares state no incidents.
    """
    counted: dict[str, DataFrame] = {}
    if not (incidents_path or reports_dir):
        jobs.run_collision_etl(spark, raw_path, f"{output_dir}/incidents", raw_format)
        incidents_path = f"{output_dir}/incidents"
        counted["incident_table"] = files.read_incidents(spark, incidents_path).select(F.lit(1).alias("incidents"))
    if not reports_dir:
        reports_dir = f"{output_dir}/reports"
        jobs.write_incident_reports(files.read_incidents(spark, incidents_path), reports_dir)
        counted |= {name: files.read_report(spark, f"{reports_dir}/{name}") for name in jobs.REPORT_ORDERS}
    counted["chart"] = write_chart(spark, reports_dir, f"{output_dir}/chart")
    counted["map"] = write_map(spark, reports_dir, f"{output_dir}/map")
    counted["alerts"] = write_alerts(spark, reports_dir, probes_path, f"{output_dir}/alerts")

    def summary(name: str) -> DataFrame:
        rows = counted[name]
        total = F.coalesce(F.sum("incidents"), F.lit(0)) if "incidents" in rows.columns else F.lit(None)
        return rows.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("incidents")).select(F.lit(name).alias("output"), "*")

    first, *others = map(summary, counted)
    for part in others:
        first = first.unionByName(part)
    return first


def collision_analysis_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole analysis over the ``collisions`` and ``probes`` tables."""
    out = output_dir or new_work_dir(spark, "analysis")
    return run_analysis(spark, table_path(tables_dir, "collisions"), table_path(tables_dir, "probes"), out, raw_format="parquet")


COLLISION_ANALYSIS_RUN_SQL = f"""
WITH i AS ({CLEANED_ROWS_SQL}),
s AS (SELECT street0, street1, count(*) AS n, avg(latitude) AS y, avg(longitude) AS x FROM i GROUP BY ALL),
near AS (
  SELECT arg_min(s.n, ((p.latitude - s.y) * (p.latitude - s.y) + (p.longitude - s.x) * (p.longitude - s.x), street0, street1)) AS n
  FROM probes p JOIN s ON (p.latitude - s.y) * (p.latitude - s.y) + (p.longitude - s.x) * (p.longitude - s.x) < 5e-7
  WHERE NOT isnan(p.latitude) AND NOT isnan(p.longitude) GROUP BY probe_id),
o AS (
  SELECT 'incident_table' AS output, count(*) AS rows, count(*) AS n FROM i
  UNION ALL SELECT 'by_borough', count(DISTINCT borough), count(*) FROM i
  UNION ALL SELECT 'vulnerable_share_by_borough', count(DISTINCT borough), NULL FROM i
  UNION ALL SELECT 'by_factor', count(DISTINCT factor), count(*) FROM i
  UNION ALL SELECT 'vulnerable_by_factor', count(DISTINCT factor), count(*) FROM i WHERE pedestrians > 0 OR cyclists > 0
  UNION ALL SELECT 'by_hour', count(DISTINCT hour), count(*) FROM i
  UNION ALL SELECT 'by_hour_and_factor', count(DISTINCT (hour, factor)), count(*) FROM i
  UNION ALL SELECT 'glare_by_hour', count(DISTINCT hour), count(*) FROM i WHERE factor = 'glare'
  UNION ALL SELECT 'alcohol_by_hour', count(DISTINCT hour), count(*) FROM i WHERE factor = 'alcohol involvement'
  UNION ALL SELECT 'by_site', count(*), sum(n) FROM s
  UNION ALL SELECT 'busiest_sites', count(*), sum(n) FROM s
  UNION ALL SELECT 'dangerous_sites', count(*), sum(n) FROM s WHERE n > 100
  UNION ALL SELECT 'chart', count(DISTINCT factor), count(*) FROM i
  UNION ALL SELECT 'map', count(*), sum(n) FROM (SELECT n FROM s ORDER BY n DESC LIMIT 50)
  UNION ALL SELECT 'alerts', count(*), sum(n) FROM near WHERE n > 50)
SELECT output, rows AS row_count, CAST(CASE WHEN output = 'vulnerable_share_by_borough' THEN NULL ELSE coalesce(n, 0) END AS BIGINT) AS incidents
FROM o
"""
