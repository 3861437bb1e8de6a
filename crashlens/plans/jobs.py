"""The batch jobs: clean the raw feed, and build the eleven standard reports.

Both take input and output paths, so they run the same from the command line
(``python -m crashlens``), from a scheduler, or from a notebook.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import measures
from crashlens.operators import cleaning, profiling, reports, sites
from crashlens.session import materialize, new_work_dir
from crashlens.sources import files
from crashlens.sources.tables import read_table, table_path


@dataclass
class CleaningResult:
    incidents: DataFrame
    row_count: DataFrame
    numeric_profile: DataFrame
    string_profile: DataFrame


def run_collision_etl(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    raw_format: str = "parquet",
    output_format: str = "csv",
    profile_path: str | None = None,
) -> CleaningResult:
    """Clean raw records at ``raw_path`` and write the incident table to ``output_path``.

    Cleaning is a single narrow stage, so every input split is cleaned and
    written by its own task with no shuffle.  The three profiles are observed
    during that same write (Spark collects the aggregates as the rows go out),
    so profiling costs no second pass; they are saved under ``profile_path``
    when given.
    """
    records = files.read_raw(spark, raw_path, raw_format)
    cleaned = cleaning.clean_collisions(records)
    observation = Observation("incident_profile")
    observed = cleaned.observe(observation, *profiling.profile_aggregates(cleaned))
    files.write_incidents(observed, output_path, output_format)
    written = files.read_incidents(spark, output_path, output_format, with_id=True)
    row_count, numbers, lengths = profiling.profile_tables(spark, written.schema, observation.get)
    result = CleaningResult(incidents=written, row_count=row_count, numeric_profile=numbers, string_profile=lengths)
    if profile_path:
        result.row_count.write.mode("errorifexists").json(f"{profile_path}/row_count")
        result.numeric_profile.write.mode("errorifexists").json(f"{profile_path}/numeric")
        result.string_profile.write.mode("errorifexists").json(f"{profile_path}/strings")
    return result


def collision_etl(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the ``collisions`` table into a CSV incident table plus profiles;
    returns the cleaned rows as written."""
    out = output_dir or new_work_dir(spark, "collision_etl")
    result = run_collision_etl(
        spark,
        table_path(tables_dir, "collisions"),
        f"{out}/incidents",
        raw_format="parquet",
        output_format="csv",
        profile_path=f"{out}/profile",
    )
    return result.incidents


# Per standard report: its casualty column and its sort order.
REPORT_ORDERS: dict[str, tuple[str, Callable[[], list[Column]]]] = {
    "by_borough": ("casualties", reports.by_borough_order),
    "vulnerable_share_by_borough": ("vulnerable_casualties", reports.vulnerable_share_order),
    "by_factor": ("casualties", reports.by_factor_order),
    "vulnerable_by_factor": ("casualties", reports.by_factor_order),
    "by_hour": ("casualties", reports.by_hour_order),
    "by_hour_and_factor": ("casualties", reports.by_hour_and_factor_order),
    "glare_by_hour": ("casualties", reports.by_hour_order),
    "alcohol_by_hour": ("casualties", reports.by_hour_order),
    "by_site": ("casualties", sites.by_severity),
    "busiest_sites": ("casualties", sites.by_incidents),
    "dangerous_sites": ("casualties", sites.by_severity),
}


def _ratio(df: DataFrame, numerator: str, denominator: str, name: str) -> DataFrame:
    return df.withColumn(name, measures.casualty_ratio(F.col(numerator), F.col(denominator)))


def _grouped_once(incidents: DataFrame) -> DataFrame:
    """Sums per borough, per hour and factor, and per site, in one pass over the incidents.

    ``level`` says which of the three a row belongs to."""
    keys = [["borough"], ["hour", "factor"], sites.SITE_KEY]
    vulnerable = measures.vulnerable_casualties(F.col("pedestrians"), F.col("cyclists"))
    hurt = (F.col("pedestrians") > 0) | (F.col("cyclists") > 0)
    level = F.when(F.grouping("borough") == 0, "borough").when(F.grouping("hour") == 0, "hour").otherwise("site")
    return incidents.groupingSets(keys, *[name for key in keys for name in key]).agg(
        level.alias("level"),
        F.sum("total").cast("long").alias("casualties"),
        F.count(F.lit(1)).alias("incidents"),
        F.sum(vulnerable).cast("long").alias("vulnerable_casualties"),
        F.sum(F.when(hurt, vulnerable).otherwise(F.lit(0))).cast("long").alias("hurt_casualties"),
        F.count_if(hurt).alias("hurt_incidents"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )


def build_reports(grouped: DataFrame) -> dict[str, DataFrame]:
    """The eleven reports from the sums of :func:`_grouped_once`.

    The sums per hour and factor are rolled up to the factor and hour reports, and
    sliced for glare and alcohol."""
    rated = _ratio(grouped, "casualties", "incidents", "casualties_per_incident")
    boroughs, cells = grouped.where("level = 'borough'"), grouped.where("level = 'hour'")
    figures = ["casualties", "incidents", "casualties_per_incident"]
    by_site = rated.where("level = 'site'").select(*sites.SITE_KEY, "casualties", "incidents", "latitude", "longitude", figures[-1])
    hour_and_factor = rated.where("level = 'hour'").select("hour", "factor", *figures)

    def roll_up(key: str, casualties: str = "casualties", incidents: str = "incidents") -> DataFrame:
        agg = cells.groupBy(key).agg(
            F.sum(casualties).cast("long").alias("casualties"), F.sum(incidents).cast("long").alias("incidents")
        )
        return _ratio(agg, "casualties", "incidents", "casualties_per_incident")

    shares = boroughs.select("borough", "vulnerable_casualties", "casualties")
    return {
        "by_borough": rated.where("level = 'borough'").select("borough", *figures),
        "vulnerable_share_by_borough": _ratio(shares, "vulnerable_casualties", "casualties", "vulnerable_share"),
        "by_factor": roll_up("factor"),
        "vulnerable_by_factor": roll_up("factor", "hurt_casualties", "hurt_incidents").where("incidents > 0"),
        "by_hour": roll_up("hour"),
        "by_hour_and_factor": hour_and_factor,
        "glare_by_hour": reports.factor_by_hour(hour_and_factor, "glare"),
        "alcohol_by_hour": reports.factor_by_hour(hour_and_factor, "alcohol involvement"),
        "by_site": by_site,
        "busiest_sites": by_site,
        "dangerous_sites": by_site.where(F.col("incidents") > sites.DANGER_INCIDENTS),
    }


def write_incident_reports(incidents: DataFrame, output_dir: str, parallel_writes: int = 4) -> None:
    """Write the eleven reports as CSV folders under ``output_dir``.

    The incident table is read once.  Its sums are written to the checkpoint folder,
    and the reports are made from them in parallel; those with a row per site become
    several files in order, the others one file.
    """
    built = build_reports(materialize(_grouped_once(sites.keyed(incidents)), "report_sums"))

    def write(name: str) -> None:
        order = REPORT_ORDERS[name][1]
        files.write_report(built[name], f"{output_dir}/{name}", order(), single_file="site" not in name)

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        for done in [pool.submit(write, name) for name in REPORT_ORDERS]:
            done.result()


def run_incident_reports(spark: SparkSession, incidents: DataFrame, output_dir: str) -> DataFrame:
    """Write the eleven reports; returns one row per report with the rows and
    casualties written, read back from the files."""
    write_incident_reports(incidents, output_dir)
    summaries = []
    for name, (casualty_column, _) in REPORT_ORDERS.items():
        written = files.read_report(spark, f"{output_dir}/{name}")
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("row_count"), F.sum(casualty_column).alias("casualties")).select(
                F.lit(name).alias("report"), "row_count", "casualties"
            )
        )
    summary = summaries[0]
    for part in summaries[1:]:
        summary = summary.unionByName(part)
    return summary


def incident_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the eleven standard reports from the ``incidents`` table."""
    out = output_dir or new_work_dir(spark, "incident_reports")
    return run_incident_reports(spark, read_table(spark, tables_dir, "incidents"), out)


# The rows written per report and their casualty totals, stated over the
# incident table directly.
INCIDENT_REPORTS_SQL = """
WITH i AS (SELECT *, coalesce(street1, '') AS s1 FROM incidents),
s AS (SELECT street0, s1, count(*) AS n, sum(total) AS c FROM i GROUP BY street0, s1)
SELECT 'by_borough' AS report, (SELECT count(DISTINCT borough) FROM i) AS row_count,
       CAST((SELECT sum(total) FROM i) AS BIGINT) AS casualties
UNION ALL SELECT 'vulnerable_share_by_borough', (SELECT count(DISTINCT borough) FROM i),
       CAST((SELECT sum(pedestrians + cyclists) FROM i) AS BIGINT)
UNION ALL SELECT 'by_factor', (SELECT count(DISTINCT factor) FROM i), CAST((SELECT sum(total) FROM i) AS BIGINT)
UNION ALL SELECT 'vulnerable_by_factor', (SELECT count(DISTINCT factor) FROM i WHERE pedestrians > 0 OR cyclists > 0),
       CAST((SELECT sum(pedestrians + cyclists) FROM i WHERE pedestrians > 0 OR cyclists > 0) AS BIGINT)
UNION ALL SELECT 'by_hour', (SELECT count(DISTINCT hour) FROM i), CAST((SELECT sum(total) FROM i) AS BIGINT)
UNION ALL SELECT 'by_hour_and_factor', (SELECT count(*) FROM (SELECT DISTINCT hour, factor FROM i)),
       CAST((SELECT sum(total) FROM i) AS BIGINT)
UNION ALL SELECT 'glare_by_hour', (SELECT count(DISTINCT hour) FROM i WHERE factor = 'glare'),
       CAST((SELECT sum(total) FROM i WHERE factor = 'glare') AS BIGINT)
UNION ALL SELECT 'alcohol_by_hour', (SELECT count(DISTINCT hour) FROM i WHERE factor = 'alcohol involvement'),
       CAST((SELECT sum(total) FROM i WHERE factor = 'alcohol involvement') AS BIGINT)
UNION ALL SELECT 'by_site', (SELECT count(*) FROM s), CAST((SELECT sum(c) FROM s) AS BIGINT)
UNION ALL SELECT 'busiest_sites', (SELECT count(*) FROM s), CAST((SELECT sum(c) FROM s) AS BIGINT)
UNION ALL SELECT 'dangerous_sites', (SELECT count(*) FROM s WHERE n > 100),
       CAST((SELECT sum(c) FROM s WHERE n > 100) AS BIGINT)
"""
