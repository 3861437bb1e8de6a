"""Report queries over the incident table, each a function of (spark, tables_dir).

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import exports, odds, profiling, reports, sites
from crashlens.sources.tables import read_table


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def borough_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties, incidents and their ratio per borough (exact text)."""
    return reports.by_borough(_incidents(spark, tables_dir))


BOROUGH_SEVERITY_SQL = """
SELECT borough, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY borough
ORDER BY casualties_per_incident DESC, borough
"""


def borough_vulnerable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each borough's casualties that are pedestrians or cyclists."""
    return reports.vulnerable_share_by_borough(_incidents(spark, tables_dir))


BOROUGH_VULNERABLE_SHARE_SQL = """
SELECT borough, CAST(sum(pedestrians + cyclists) AS BIGINT) AS vulnerable_casualties,
       CAST(sum(total) AS BIGINT) AS casualties,
       CASE WHEN sum(total) = 0 THEN NULL
            ELSE CAST(sum(pedestrians + cyclists) AS DOUBLE) / CAST(sum(total) AS DOUBLE) END AS vulnerable_share
FROM incidents GROUP BY borough
ORDER BY vulnerable_share DESC NULLS LAST, borough
"""


def factor_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties, incidents and their ratio per contributing factor."""
    return reports.by_factor(_incidents(spark, tables_dir))


FACTOR_SEVERITY_SQL = """
SELECT factor, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY factor ORDER BY casualties DESC, factor
"""


def vulnerable_factor_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pedestrian and cyclist casualties by factor over incidents that hurt one of them."""
    return reports.vulnerable_by_factor(_incidents(spark, tables_dir))


VULNERABLE_FACTOR_SEVERITY_SQL = """
SELECT factor, CAST(sum(pedestrians + cyclists) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(pedestrians + cyclists) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents WHERE pedestrians > 0 OR cyclists > 0
GROUP BY factor ORDER BY casualties DESC, factor
"""


def hour_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties, incidents and their ratio per hour of day."""
    return reports.by_hour(_incidents(spark, tables_dir))


HOUR_SEVERITY_SQL = """
SELECT hour, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY hour ORDER BY hour
"""


def hour_factor_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties, incidents and their ratio per hour and factor."""
    return reports.by_hour_and_factor(_incidents(spark, tables_dir))


HOUR_FACTOR_SEVERITY_SQL = """
SELECT hour, factor, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY hour, factor ORDER BY hour, casualties DESC, factor
"""


def glare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly casualties and incidents of collisions caused by glare."""
    return reports.glare_by_hour(_incidents(spark, tables_dir))


GLARE_BY_HOUR_SQL = """
SELECT hour, factor, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents WHERE factor = 'glare' GROUP BY hour, factor ORDER BY hour
"""


def alcohol_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly casualties and incidents of collisions involving alcohol."""
    return reports.alcohol_by_hour(_incidents(spark, tables_dir))


ALCOHOL_BY_HOUR_SQL = """
SELECT hour, factor, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents WHERE factor = 'alcohol involvement' GROUP BY hour, factor ORDER BY hour
"""


def borough_hour_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties, incidents and their ratio per borough and hour."""
    return reports.borough_hour_severity(_incidents(spark, tables_dir))


BOROUGH_HOUR_SEVERITY_SQL = """
SELECT borough, hour, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY borough, hour ORDER BY borough, hour
"""


def factor_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each factor's share of its borough's incidents."""
    return reports.factor_share_by_borough(_incidents(spark, tables_dir))


FACTOR_SHARE_BY_BOROUGH_SQL = """
SELECT borough, factor, count(*) AS incidents,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM incidents GROUP BY borough, factor
"""


def report_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether five grouped reports agree with the table on casualties and incidents."""
    incidents = _incidents(spark, tables_dir)
    return reports.report_consistency(sites.keyed(incidents), ["street0", "street1"])


REPORT_CONSISTENCY_CHECK_SQL = """
WITH t AS (SELECT CAST(sum(total) AS BIGINT) AS c, count(*) AS n FROM incidents),
r AS (
  SELECT 'by_borough' AS report, CAST(sum(total) AS BIGINT) AS casualties, count(*) AS incidents FROM incidents
  UNION ALL SELECT 'by_factor', CAST(sum(total) AS BIGINT), count(*) FROM incidents
  UNION ALL SELECT 'by_hour', CAST(sum(total) AS BIGINT), count(*) FROM incidents
  UNION ALL SELECT 'by_hour_and_factor', CAST(sum(total) AS BIGINT), count(*) FROM incidents
  UNION ALL SELECT 'by_site', CAST(sum(total) AS BIGINT), count(*) FROM incidents)
SELECT report, casualties, incidents,
       coalesce(casualties, 0) = coalesce(t.c, 0) AND incidents = t.n AS consistent
FROM r, t
"""


def vulnerable_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incidents in which a pedestrian or cyclist was hurt, unchanged."""
    return reports.vulnerable_incidents(_incidents(spark, tables_dir))


VULNERABLE_INCIDENTS_SQL = """
SELECT * FROM incidents WHERE pedestrians > 0 OR cyclists > 0
"""


def incident_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows of the incident table."""
    return profiling.row_count(_incidents(spark, tables_dir))


INCIDENT_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM incidents"


def incident_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, least and greatest value of each numeric incident column."""
    return profiling.numeric_profile(_incidents(spark, tables_dir))


INCIDENT_NUMERIC_PROFILE_SQL = """
SELECT 'hour' AS column_name, 'int' AS data_type, CAST(min(hour) AS DOUBLE) AS min_value, CAST(max(hour) AS DOUBLE) AS max_value FROM incidents
UNION ALL SELECT 'latitude', 'double', min(latitude), max(latitude) FROM incidents
UNION ALL SELECT 'longitude', 'double', min(longitude), max(longitude) FROM incidents
UNION ALL SELECT 'total', 'int', min(total), max(total) FROM incidents
UNION ALL SELECT 'pedestrians', 'int', min(pedestrians), max(pedestrians) FROM incidents
UNION ALL SELECT 'cyclists', 'int', min(cyclists), max(cyclists) FROM incidents
UNION ALL SELECT 'motorists', 'int', min(motorists), max(motorists) FROM incidents
"""


def incident_string_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest and longest value of each text incident column."""
    return profiling.string_profile(_incidents(spark, tables_dir))


INCIDENT_STRING_PROFILE_SQL = """
SELECT 'borough' AS column_name, CAST(min(length(coalesce(borough, ''))) AS INTEGER) AS min_length,
       CAST(max(length(coalesce(borough, ''))) AS INTEGER) AS max_length FROM incidents
UNION ALL SELECT 'street0', min(length(coalesce(street0, ''))), max(length(coalesce(street0, ''))) FROM incidents
UNION ALL SELECT 'street1', min(length(coalesce(street1, ''))), max(length(coalesce(street1, ''))) FROM incidents
UNION ALL SELECT 'factor', min(length(coalesce(factor, ''))), max(length(coalesce(factor, ''))) FROM incidents
"""


def factor_hour_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: per factor, incidents in each of the 24 hours."""
    return exports.factor_hour_series(_incidents(spark, tables_dir), "incidents")


FACTOR_HOUR_SERIES_SQL = """
SELECT factor, list(coalesce(n, 0) ORDER BY h) AS series
FROM (SELECT DISTINCT factor FROM incidents) f
CROSS JOIN range(24) r(h)
LEFT JOIN (SELECT factor AS f2, hour, count(*) AS n FROM incidents GROUP BY ALL) c
  ON c.f2 = f.factor AND c.hour = r.h
GROUP BY factor
"""


def factor_hour_casualty_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: per factor, casualties in each of the 24 hours."""
    return exports.factor_hour_series(_incidents(spark, tables_dir), "casualties")


FACTOR_HOUR_CASUALTY_SERIES_SQL = """
SELECT factor, list(coalesce(n, 0) ORDER BY h) AS series
FROM (SELECT DISTINCT factor FROM incidents) f
CROSS JOIN range(24) r(h)
LEFT JOIN (SELECT factor AS f2, hour, CAST(sum(total) AS BIGINT) AS n FROM incidents GROUP BY ALL) c
  ON c.f2 = f.factor AND c.hour = r.h
GROUP BY factor
"""


def factor_adjusted_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each factor's incidents are to hurt someone, compared at equal hour and borough."""
    return odds.factor_odds(_incidents(spark, tables_dir))


FACTOR_ADJUSTED_RISK_SQL = """
WITH i AS (SELECT factor, hour, upper(borough) AS borough, coalesce(total > 0, false) AS hurt FROM incidents),
g AS (SELECT hour, borough, count(*) AS n, count(*) FILTER (WHERE hurt) AS h FROM i GROUP BY ALL),
f AS (SELECT factor, hour, borough, count(*) FILTER (WHERE hurt) AS a, count(*) FILTER (WHERE NOT hurt) AS b FROM i GROUP BY ALL),
t AS (
  SELECT factor, sum(a + b) AS incidents, sum(a) AS hurt, sum(b) AS unhurt,
         sum(a * (n - h - b) / n) AS more, sum(b * (h - a) / n) AS less
  FROM f JOIN g ON f.hour IS NOT DISTINCT FROM g.hour AND f.borough IS NOT DISTINCT FROM g.borough GROUP BY factor),
w AS (SELECT sum(n) AS n, sum(h) AS h FROM g)
SELECT factor, CAST(incidents AS BIGINT) AS incidents, CAST(hurt AS BIGINT) AS hurt,
       CASE WHEN less > 0 THEN more / less END AS adjusted_odds,
       CASE WHEN unhurt * (h - hurt) > 0 THEN hurt * (n - h - unhurt) / (unhurt * (h - hurt)) END AS crude_odds
FROM t, w
"""
