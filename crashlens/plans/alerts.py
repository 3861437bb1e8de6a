"""Proximity-alert queries over probes and a site report, as functions of
(spark, tables_dir), with brute-force plain-SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import cleaning, proximity, sites
from crashlens.session import new_work_dir
from crashlens.sources import files
from crashlens.sources.tables import read_table


def _probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "probes")


def _site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_stats")


def sites_within_range(spark: SparkSession, tables_dir: str, max_sq_distance: float = 5e-7) -> DataFrame:
    """Every (probe, site) pair closer than the alert radius."""
    pairs = proximity.sites_within(_probes(spark, tables_dir), _site_report(spark, tables_dir), max_sq_distance)
    return pairs.select("probe_id", "street0", "street1", "sq_distance")


_PAIRS_CTE = """
WITH pairs AS (
  SELECT p.probe_id, s.street0, s.street1, s.incidents, s.casualties_per_incident,
         s.latitude AS site_latitude, s.longitude AS site_longitude,
         (p.latitude - s.latitude) * (p.latitude - s.latitude)
           + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS sq_distance
  FROM probes p JOIN site_stats s
    ON (p.latitude - s.latitude) * (p.latitude - s.latitude)
       + (p.longitude - s.longitude) * (p.longitude - s.longitude) < 5e-7
  WHERE NOT isnan(p.latitude) AND NOT isnan(p.longitude)),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id
                                 ORDER BY sq_distance, street0, coalesce(street1, '')) AS rn
    FROM pairs) WHERE rn = 1),
n AS (
  SELECT p.probe_id, p.device_id, p.observed_at, b.street0, b.street1, b.sq_distance, b.incidents,
         b.casualties_per_incident, b.site_latitude, b.site_longitude,
         CASE WHEN b.incidents > 100 THEN 'DANGER' WHEN b.incidents > 50 THEN 'WARN' ELSE 'SAFE' END AS level
  FROM probes p LEFT JOIN best b USING (probe_id))
"""

SITES_WITHIN_RANGE_SQL = _PAIRS_CTE + "SELECT probe_id, street0, street1, sq_distance FROM pairs"


def nearest_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe, the nearest site within the alert radius, or null site columns."""
    nearest = proximity.nearest_site(
        _probes(spark, tables_dir).select("probe_id", "latitude", "longitude"), _site_report(spark, tables_dir)
    )
    return nearest.select(
        "probe_id",
        "street0",
        "street1",
        "sq_distance",
        "incidents",
        "casualties_per_incident",
        "site_latitude",
        "site_longitude",
    )


NEAREST_SITE_SQL = (
    _PAIRS_CTE
    + """SELECT probe_id, street0, street1, sq_distance, incidents, casualties_per_incident,
         site_latitude, site_longitude FROM n"""
)


def _alerts(spark: SparkSession, tables_dir: str, probe_columns: tuple[str, ...] = ()) -> DataFrame:
    probes = _probes(spark, tables_dir).select("probe_id", *probe_columns, "latitude", "longitude")
    return proximity.proximity_alerts(probes, _site_report(spark, tables_dir))


def proximity_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe, DANGER, WARN or SAFE by its nearest site's incident count."""
    return _alerts(spark, tables_dir).select("probe_id", "level", "street0", "street1", "sq_distance", "incidents")


PROXIMITY_LEVELS_SQL = _PAIRS_CTE + "SELECT probe_id, level, street0, street1, sq_distance, incidents FROM n"


def nearby_danger_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe, the alert level and message with the nearest site's details."""
    return _alerts(spark, tables_dir).select(
        "probe_id", "level", "message", "street0", "street1", "sq_distance", "incidents", "casualties_per_incident"
    )


_MESSAGE_SQL = """CASE level WHEN 'DANGER' THEN 'DANGER: slow down and be cautious at:'
       WHEN 'WARN' THEN 'WARN: keep alert at' ELSE 'SAFE: keep eye on the road' END"""

NEARBY_DANGER_ALERTS_SQL = (
    _PAIRS_CTE
    + f"""SELECT probe_id, level, {_MESSAGE_SQL} AS message, street0, street1, sq_distance, incidents,
       casualties_per_incident FROM n"""
)


def alert_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe, the alert message and, unless SAFE, its JSON details."""
    return proximity.alert_payloads(_alerts(spark, tables_dir))


def alert_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many probes fall in each alert level (always three rows)."""
    return proximity.alert_level_counts(_alerts(spark, tables_dir))


ALERT_LEVEL_COUNTS_SQL = (
    _PAIRS_CTE
    + """
SELECT l.level, count(n.probe_id) AS probes, count(n.street0) AS with_site
FROM (VALUES ('DANGER'), ('WARN'), ('SAFE')) l(level) LEFT JOIN n ON n.level = l.level
GROUP BY l.level
"""
)


def device_danger_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, its probes, WARN and DANGER counts and first DANGER time."""
    return proximity.device_danger_exposure(_alerts(spark, tables_dir, ("device_id", "observed_at")))


DEVICE_DANGER_EXPOSURE_SQL = (
    _PAIRS_CTE
    + """
SELECT device_id, count(*) AS probes, count(*) FILTER (WHERE level = 'WARN') AS warn,
       count(*) FILTER (WHERE level = 'DANGER') AS danger,
       min(observed_at) FILTER (WHERE level = 'DANGER') AS first_danger_at
FROM n GROUP BY device_id
"""
)


def device_danger_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and clock hour, its DANGER and WARN alerts (batch form of the
    streaming job)."""
    return proximity.danger_windows(_alerts(spark, tables_dir, ("device_id", "observed_at")))


DEVICE_DANGER_WINDOWS_SQL = (
    _PAIRS_CTE
    + """
SELECT device_id, date_trunc('hour', observed_at) AS window_start,
       count(*) FILTER (WHERE level = 'DANGER') AS danger, count(*) FILTER (WHERE level = 'WARN') AS warn
FROM n WHERE level IN ('DANGER', 'WARN') GROUP BY ALL
"""
)


def probe_position_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A map-search link for each probe's position."""
    return proximity.probe_position_links(_probes(spark, tables_dir))


PROBE_POSITION_LINKS_SQL = """
SELECT probe_id,
  CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN NULL
  ELSE 'https://www.google.com/maps/search/?api=1&query='
       || printf('%.7f', floor(latitude * 1e7 + 0.5) / 1e7) || ','
       || printf('%.7f', floor(longitude * 1e7 + 0.5) / 1e7) END AS link
FROM probes
"""


def site_report_from_raw(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Clean the raw feed, build the site report, and write it as CSV with a header.

    Returns the report as read back from the written files.
    """
    incidents = cleaning.clean_collisions(read_table(spark, tables_dir, "collisions"), keep=())
    target = report_dir or new_work_dir(spark, "site_report")
    files.write_report(sites.by_site(incidents), target, sites.by_severity(), single_file=False)
    return files.read_site_report(spark, target).orderBy(*sites.by_severity())


_RAW_SITES_SQL_TAIL = """,
s AS (
  SELECT st0 AS street0, st1 AS street1, CAST(sum(tot) AS BIGINT) AS casualties, count(*) AS incidents,
         avg(latitude) AS latitude, avg(longitude) AS longitude,
         CAST(sum(tot) AS DOUBLE) / count(*) AS casualties_per_incident
  FROM r WHERE reason IS NULL GROUP BY st0, st1)
"""


def _raw_sites_sql() -> str:
    from crashlens.plans.feed import CLEANING_SQL

    return CLEANING_SQL + _RAW_SITES_SQL_TAIL


SITE_REPORT_FROM_RAW_SQL = _raw_sites_sql() + "SELECT * FROM s ORDER BY casualties_per_incident DESC, street0, street1"


def raw_to_site_alerts(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """From the raw feed, write the site report, then alert every probe against it."""
    report = site_report_from_raw(spark, tables_dir, report_dir)
    probes = _probes(spark, tables_dir).select("probe_id", "latitude", "longitude")
    alerts = proximity.proximity_alerts(probes, report)
    return alerts.select(
        "probe_id", "level", "street0", "street1", "sq_distance", "incidents", "casualties_per_incident"
    )


RAW_TO_SITE_ALERTS_SQL = (
    _raw_sites_sql()
    + """,
pairs AS (
  SELECT p.probe_id, s.street0, s.street1, s.incidents, s.casualties_per_incident,
         (p.latitude - s.latitude) * (p.latitude - s.latitude)
           + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS sq_distance
  FROM probes p JOIN s
    ON (p.latitude - s.latitude) * (p.latitude - s.latitude)
       + (p.longitude - s.longitude) * (p.longitude - s.longitude) < 5e-7
  WHERE NOT isnan(p.latitude) AND NOT isnan(p.longitude)),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY sq_distance, street0, street1) AS rn
    FROM pairs) WHERE rn = 1)
SELECT p.probe_id,
       CASE WHEN b.incidents > 100 THEN 'DANGER' WHEN b.incidents > 50 THEN 'WARN' ELSE 'SAFE' END AS level,
       b.street0, b.street1, b.sq_distance, b.incidents, b.casualties_per_incident
FROM probes p LEFT JOIN best b USING (probe_id)
"""
)


def site_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site of the site report that is some probe's nearest site, the
    probes it put at each alert level."""
    return proximity.site_alert_counts(_alerts(spark, tables_dir))


SITE_ALERT_COUNTS_SQL = (
    _PAIRS_CTE
    + """
SELECT street0, coalesce(street1, '') AS street1, count(*) AS probes,
       count(*) FILTER (WHERE level = 'DANGER') AS danger, count(*) FILTER (WHERE level = 'WARN') AS warn,
       count(*) FILTER (WHERE level = 'SAFE') AS safe
FROM n WHERE street0 IS NOT NULL GROUP BY street0, coalesce(street1, '')
"""
)


def device_site_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day, the distinct sites with over 100 incidents its
    positions came within range of, and how many positions were in range."""
    return proximity.device_site_exposure(_probes(spark, tables_dir), _site_report(spark, tables_dir))


DEVICE_SITE_EXPOSURE_SQL = """
WITH pairs AS (
  SELECT p.device_id, CAST(p.observed_at AS DATE) AS day, s.street0, coalesce(s.street1, '') AS street1
  FROM probes p JOIN site_stats s
    ON (p.latitude - s.latitude) * (p.latitude - s.latitude)
       + (p.longitude - s.longitude) * (p.longitude - s.longitude) < 5e-7
  WHERE s.incidents > 100 AND NOT isnan(p.latitude) AND NOT isnan(p.longitude))
SELECT device_id, day, count(DISTINCT (street0, street1)) AS busy_sites, count(*) AS positions_in_range
FROM pairs GROUP BY device_id, day
"""
