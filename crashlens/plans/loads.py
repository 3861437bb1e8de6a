"""Standing jobs: nightly loads of new extracts, and releases of the site report that alerts use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.operators import cleaning, feed, proximity, sites
from crashlens.plans.feed import CLEANING_SQL, COLLISION_UPSERT_MERGE_SQL, CURRENT_CLEANING_SQL
from crashlens.session import new_work_dir
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table
from crashlens.streaming import current_report

LOG_COLUMNS = ["source_file", "row_count", "copies", "new_collisions", "revised_collisions", "rejected", "valid_collisions"]
_LOG = (
    "source_file string, row_count long, copies long, new_collisions long, revised_collisions long, "
    "rejected long, valid_collisions long, version int"
)


def _log(spark: SparkSession, out: str) -> DataFrame:
    log = snapshots.read_current(spark, f"{out}/log")
    return log if log is not None else spark.createDataFrame([], _LOG)


def _waiting(records: DataFrame, log: DataFrame) -> DataFrame:
    """The records of extracts that aren't in the log.  It has one row per extract, so it is sent to the records."""
    return records.join(F.broadcast(log.select("source_file")), "source_file", "left_anti").select(*schemas.COLLISION_COLUMNS)


def load_extracts(records: DataFrame, out: str) -> None:
    """Take the extracts among ``records`` that weren't loaded before into the tables under ``out``.

    An extract is all rows of one ``source_file``; its name counts as loaded for good.
    ``records`` keeps one current row per collision, ``quarantine`` the rejected rows,
    ``report`` the site report, and ``log`` what each extract changed, as if they came
    one at a time in the order of their names.  The log is written last: a load that
    stopped anywhere is made up for by the next one.  One load at a time may run.
    """
    spark = records.sparkSession
    log = _log(spark, out)
    waiting = _waiting(records, log)
    if waiting.isEmpty():
        return
    last = log.agg(F.max("version").alias("version"), F.max_by("valid_collisions", F.struct("version", "source_file")).alias("valid")).first()
    table = f"{out}/records"
    version = snapshots.upsert_partitioned(spark, table, waiting, feed.merge_latest, feed.key_range())
    cleaning.quarantine_rows(waiting).write.parquet(f"{out}/quarantine/load={version}")
    current_report.refresh_report(spark, table, f"{out}/report")
    before, _ = snapshots.rewritten_parts(spark, table, version, schemas.COLLISIONS, since=last.version or 0)
    # One row per extract, so this window is small.
    valid = F.lit(last.valid or 0) + F.sum("valid_change").over(Window.orderBy("source_file"))
    changes = feed.extract_changes(before, waiting).withColumns({"valid_collisions": valid, "version": F.lit(version)})
    snapshots.upsert(spark, f"{out}/log", changes.select(*LOG_COLUMNS, "version"), lambda log, new: log.unionByName(new).coalesce(1))


def read_load_log(spark: SparkSession, out: str) -> DataFrame:
    """What each loaded extract changed; see :func:`load_extracts`."""
    return _log(spark, out).select(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected rows of all loaded extracts, with their reason."""
    loads = [r.version for r in _log(spark, out).select("version").distinct().collect()]
    schema = schemas.COLLISIONS.simpleString()[len("struct<"):-1].replace(":", " ") + ", reason string"
    return spark.read.schema(schema).parquet(*[f"{out}/quarantine/load={v}" for v in loads]) if loads else spark.createDataFrame([], schema)


def nightly_extract_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all extracts of the collision feed; returns the log of what each changed."""
    out = new_work_dir(spark, "nightly_load")
    load_extracts(read_table(spark, tables_dir, "collisions"), out)
    return read_load_log(spark, out)


_NEWEST_FIRST = COLLISION_UPSERT_MERGE_SQL[COLLISION_UPSERT_MERGE_SQL.index("PARTITION BY"):COLLISION_UPSERT_MERGE_SQL.index(") AS rn")]

NIGHTLY_EXTRACT_LOAD_SQL = f"""{CLEANING_SQL},
v AS (SELECT collision_id, source_file, (reason IS NULL)::INT AS valid, row_number() OVER ({_NEWEST_FIRST}) AS age FROM r),
b AS (SELECT collision_id, source_file, min(age) AS best, count(*) AS n, count(*) FILTER (WHERE valid = 0) AS bad FROM v GROUP BY ALL),
s AS (
  SELECT *, min(best) OVER (PARTITION BY collision_id ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM b),
t AS (
  SELECT s.source_file, sum(n) AS n, sum(bad) AS bad, count(*) FILTER (WHERE before IS NULL) AS fresh,
         count(*) FILTER (WHERE best < before) AS revised, sum(a.valid - coalesce(o.valid, 0)) AS change
  FROM s JOIN v a ON a.collision_id = s.collision_id AND a.age = least(s.best, s.before)
    LEFT JOIN v o ON o.collision_id = s.collision_id AND o.age = s.before
  GROUP BY ALL),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM collisions) GROUP BY ALL)
SELECT source_file, CAST(t.n AS BIGINT) AS row_count, CAST(t.n - d.n AS BIGINT) AS copies, fresh AS new_collisions,
       revised AS revised_collisions, CAST(bad AS BIGINT) AS rejected,
       CAST(sum(change) OVER (ORDER BY source_file) AS BIGINT) AS valid_collisions
FROM t JOIN d USING (source_file)
"""


def release_report(report: DataFrame, out: str) -> DataFrame:
    """Make ``report`` the site report that :func:`released_report` reads; returns the sites whose alert level changes.

    Readers get the old report or the new one, never a mix: each release is a version of
    its own, which counts once it is complete.  Earlier versions are kept.
    """
    spark = report.sparkSession
    before = snapshots.committed_versions(spark, out)
    version = snapshots.upsert(spark, out, report.select(*schemas.SITE_COLUMNS), lambda _, new: new)
    new = snapshots.read_version(spark, out, version)
    return proximity.level_changes(snapshots.read_version(spark, out, before[-1]) if before else new.limit(0), new)


def released_report(spark: SparkSession, out: str) -> DataFrame | None:
    """The site report released last, or None before the first."""
    return snapshots.read_current(spark, out)


def restore_report(spark: SparkSession, out: str, version: int | None = None) -> DataFrame:
    """Release an earlier version again, the one before the last by default; returns what that changes."""
    versions = snapshots.committed_versions(spark, out)
    if version is None and len(versions) < 2:
        raise ValueError("no earlier site report to restore")
    return release_report(snapshots.read_version(spark, out, versions[-2] if version is None else version), out)


def site_report_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the saved site report with one built from the collision feed; returns the sites whose alert level changes."""
    out = new_work_dir(spark, "site_report")
    release_report(read_table(spark, tables_dir, "site_stats"), out)
    current = cleaning.clean_collisions(feed.latest_revisions(read_table(spark, tables_dir, "collisions")))
    return release_report(sites.by_site(current), out)


SITE_REPORT_RELEASE_SQL = (
    CURRENT_CLEANING_SQL
    + """,
b AS (
  SELECT st0 AS street0, st1 AS street1, 0 AS old, 1 AS new FROM r WHERE reason IS NULL
  UNION ALL SELECT street0, coalesce(street1, ''), incidents, 0 FROM site_stats),
n AS (SELECT street0, street1, CAST(sum(old) AS BIGINT) AS old_incidents, CAST(sum(new) AS BIGINT) AS new_incidents FROM b GROUP BY ALL),
l AS (
  SELECT *, CASE WHEN old_incidents > 100 THEN 'DANGER' WHEN old_incidents > 50 THEN 'WARN' ELSE 'SAFE' END AS old_level,
         CASE WHEN new_incidents > 100 THEN 'DANGER' WHEN new_incidents > 50 THEN 'WARN' ELSE 'SAFE' END AS new_level
  FROM n)
SELECT * FROM l WHERE old_level <> new_level
"""
)
