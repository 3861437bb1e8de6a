"""Site queries over the incident table and the site report, as functions of
(spark, tables_dir), with plain-SQL statements where the result is exactly stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import coverage, exports, sites
from crashlens.session import new_work_dir
from crashlens.sources import files
from crashlens.sources.tables import read_table


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def _site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_stats")


_SITES_CTE = """
WITH s AS (
  SELECT street0, coalesce(street1, '') AS street1, CAST(sum(total) AS BIGINT) AS casualties,
         count(*) AS incidents, avg(latitude) AS latitude, avg(longitude) AS longitude,
         CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
  FROM incidents GROUP BY street0, coalesce(street1, ''))
"""


def site_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: casualties, incidents, mean position and casualties per incident."""
    return sites.by_site(_incidents(spark, tables_dir))


SITE_SEVERITY_SQL = _SITES_CTE + "SELECT * FROM s ORDER BY casualties_per_incident DESC, street0, street1"


def busiest_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sites, most incidents first."""
    return sites.busiest_sites(sites.by_site(_incidents(spark, tables_dir)))


BUSIEST_SITES_SQL = _SITES_CTE + "SELECT * FROM s ORDER BY incidents DESC, street0, street1"


def dangerous_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with more than 100 incidents, most casualties per incident first."""
    return sites.dangerous_sites(sites.by_site(_incidents(spark, tables_dir)))


DANGEROUS_SITES_SQL = (
    _SITES_CTE + "SELECT * FROM s WHERE incidents > 100 ORDER BY casualties_per_incident DESC, street0, street1"
)


def top_busiest_sites(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` sites with most incidents."""
    return sites.top_sites(sites.by_site(_incidents(spark, tables_dir)), sites.by_incidents(), n)


TOP_BUSIEST_SITES_SQL = _SITES_CTE + "SELECT * FROM s ORDER BY incidents DESC, street0, street1 LIMIT 50"


def top_dangerous_sites(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most severe sites among those with more than 100 incidents."""
    ranked = sites.dangerous_sites(sites.by_site(_incidents(spark, tables_dir)))
    return sites.top_sites(ranked, sites.by_severity(), n)


TOP_DANGEROUS_SITES_SQL = (
    _SITES_CTE
    + "SELECT * FROM s WHERE incidents > 100 ORDER BY casualties_per_incident DESC, street0, street1 LIMIT 50"
)


def leading_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest and the most dangerous site."""
    return sites.leading_sites(sites.by_site(_incidents(spark, tables_dir)))


_LEADING_CTE = (
    _SITES_CTE
    + """,
l AS (
  (SELECT 'busiest' AS ranking, * FROM s ORDER BY incidents DESC, street0, street1 LIMIT 1)
  UNION ALL
  (SELECT 'dangerous' AS ranking, * FROM s WHERE incidents > 100
   ORDER BY casualties_per_incident DESC, street0, street1 LIMIT 1))
"""
)

LEADING_SITES_SQL = _LEADING_CTE + "SELECT * FROM l"


def leading_site_by_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down: factors at the busiest and at the most dangerous site."""
    incidents = _incidents(spark, tables_dir)
    return sites.site_by_factor(incidents, sites.leading_sites(sites.by_site(incidents)))


LEADING_SITE_BY_FACTOR_SQL = (
    _LEADING_CTE
    + """
SELECT l.ranking, l.street0, l.street1, i.factor, CAST(sum(i.total) AS BIGINT) AS casualties,
       count(*) AS incidents, CAST(sum(i.total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents i JOIN l ON i.street0 = l.street0 AND coalesce(i.street1, '') = l.street1
GROUP BY l.ranking, l.street0, l.street1, i.factor
ORDER BY l.ranking, incidents DESC, i.factor
"""
)


def leading_site_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down: hours at the busiest and at the most dangerous site."""
    incidents = _incidents(spark, tables_dir)
    return sites.site_by_hour(incidents, sites.leading_sites(sites.by_site(incidents)))


LEADING_SITE_BY_HOUR_SQL = (
    _LEADING_CTE
    + """
SELECT l.ranking, l.street0, l.street1, i.hour, CAST(sum(i.total) AS BIGINT) AS casualties,
       count(*) AS incidents, CAST(sum(i.total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents i JOIN l ON i.street0 = l.street0 AND coalesce(i.street1, '') = l.street1
GROUP BY l.ranking, l.street0, l.street1, i.hour
ORDER BY l.ranking, i.hour
"""
)


def incidents_at_site(
    spark: SparkSession, tables_dir: str, street0: str | None = None, street1: str | None = None
) -> DataFrame:
    """All incidents at one site key; by default the busiest site's key."""
    incidents = _incidents(spark, tables_dir)
    if street0 is not None:
        return sites.incidents_at_site(incidents, street0, street1 if street1 is not None else "")
    busiest = sites.top_sites(sites.by_site(incidents), sites.by_incidents(), 1)
    return sites.incidents_at_sites(incidents, busiest)


INCIDENTS_AT_SITE_SQL = (
    _SITES_CTE
    + """,
b AS (SELECT street0, street1 FROM s ORDER BY incidents DESC, street0, street1 LIMIT 1)
SELECT i.* FROM incidents i
WHERE EXISTS (SELECT 1 FROM b WHERE b.street0 = i.street0 AND b.street1 = coalesce(i.street1, ''))
"""
)


def site_factor_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and factor, casualties, incidents and their ratio."""
    return sites.site_factor_breakdown(_incidents(spark, tables_dir))


SITE_FACTOR_BREAKDOWN_SQL = """
SELECT street0, coalesce(street1, '') AS street1, factor, CAST(sum(total) AS BIGINT) AS casualties,
       count(*) AS incidents, CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY street0, coalesce(street1, ''), factor
"""


def site_hour_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and hour of day, casualties, incidents and their ratio."""
    return sites.site_hour_breakdown(_incidents(spark, tables_dir))


SITE_HOUR_BREAKDOWN_SQL = """
SELECT street0, coalesce(street1, '') AS street1, hour, CAST(sum(total) AS BIGINT) AS casualties,
       count(*) AS incidents, CAST(sum(total) AS DOUBLE) / count(*) AS casualties_per_incident
FROM incidents GROUP BY street0, coalesce(street1, ''), hour
"""


def split_site_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings recorded under both name orders, with each order's row count."""
    return sites.split_site_candidates(_incidents(spark, tables_dir))


SPLIT_SITE_CANDIDATES_SQL = """
WITH c AS (SELECT street0, street1, count(*) AS n FROM incidents
           WHERE street1 IS NOT NULL AND street1 <> '' GROUP BY ALL)
SELECT a.street0 AS street_a, a.street1 AS street_b, a.n AS incidents_ab, b.n AS incidents_ba
FROM c a JOIN c b ON a.street0 = b.street1 AND a.street1 = b.street0
WHERE a.street0 > a.street1
"""


def vulnerable_site_hotspots(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` sites with most pedestrian and cyclist casualties."""
    return sites.vulnerable_site_hotspots(_incidents(spark, tables_dir), n)


VULNERABLE_SITE_HOTSPOTS_SQL = """
SELECT street0, coalesce(street1, '') AS street1,
       CAST(sum(pedestrians + cyclists) AS BIGINT) AS vulnerable_casualties, count(*) AS incidents,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM incidents WHERE pedestrians > 0 OR cyclists > 0
GROUP BY street0, coalesce(street1, '')
ORDER BY vulnerable_casualties DESC, incidents DESC, street0, street1 LIMIT 50
"""


def borough_top_sites(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest sites within each borough, ranked."""
    return sites.borough_top_sites(_incidents(spark, tables_dir), n)


BOROUGH_TOP_SITES_SQL = """
WITH g AS (SELECT borough, street0, coalesce(street1, '') AS street1, count(*) AS incidents,
                  CAST(sum(total) AS BIGINT) AS casualties
           FROM incidents GROUP BY borough, street0, coalesce(street1, '')),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY incidents DESC, street0, street1) AS INTEGER) AS rank
      FROM g)
SELECT borough, rank, street0, street1, incidents, casualties FROM r WHERE rank <= 10
"""


def dangerous_site_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site with over 100 incidents, its incidents in each hour of the day."""
    return sites.dangerous_site_hourly_series(_incidents(spark, tables_dir))


DANGEROUS_SITE_HOURLY_SERIES_SQL = """
WITH k AS (SELECT street0, coalesce(street1, '') AS street1, hour FROM incidents),
d AS (SELECT street0, street1 FROM k GROUP BY ALL HAVING count(*) > 100),
c AS (SELECT street0, street1, hour, count(*) AS n FROM k GROUP BY ALL)
SELECT d.street0, d.street1, list(coalesce(c.n, 0) ORDER BY r.h) AS series
FROM d CROSS JOIN range(24) r(h)
LEFT JOIN c ON c.street0 = d.street0 AND c.street1 = d.street1 AND c.hour = r.h
GROUP BY d.street0, d.street1
"""


def _written_collection(spark: SparkSession, collection: DataFrame, path: str | None, name: str) -> DataFrame:
    target = path or new_work_dir(spark, name)
    files.write_geojson(collection, target)
    return spark.read.text(target).select(F.col("value").alias("geojson"))


def site_map_geojson(spark: SparkSession, tables_dir: str, n: int = 50, path: str | None = None) -> DataFrame:
    """The ``n`` busiest sites as one GeoJSON FeatureCollection, written as a
    GeoJSON text file; returns the document as written."""
    collection = exports.feature_collection(sites.by_site(_incidents(spark, tables_dir)), sites.by_incidents(), n)
    return _written_collection(spark, collection, path, "site_map")


def dangerous_site_map_geojson(spark: SparkSession, tables_dir: str, n: int = 50, path: str | None = None) -> DataFrame:
    """The ``n`` most severe sites with over 100 incidents as one FeatureCollection,
    written as a GeoJSON text file; returns the document as written."""
    ranked = sites.dangerous_sites(sites.by_site(_incidents(spark, tables_dir)))
    collection = exports.feature_collection(ranked, sites.by_severity(), n)
    return _written_collection(spark, collection, path, "dangerous_site_map")


def site_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker colour, size, title and place link per row of the site report."""
    return exports.site_labels(exports.keyed_sites(_site_report(spark, tables_dir)))


SITE_LABELS_SQL = """
SELECT street0, coalesce(street1, '') AS street1,
       CASE WHEN casualties_per_incident >= 0.2 THEN '#FF1C1C'
            WHEN casualties_per_incident >= 0.1 THEN '#ffea00' ELSE '#66ff00' END AS marker_color,
       CASE WHEN incidents >= 600 THEN 'large' WHEN incidents >= 400 THEN 'medium' ELSE 'small' END AS marker_size,
       street0 || ' & ' || coalesce(street1, '') AS title,
       'https://www.google.com/maps/place/' || street0 || ' & ' || coalesce(street1, '') || ', New York, NY' AS place_link
FROM site_stats
"""


def site_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GeoJSON feature per row of the site report."""
    return exports.site_features(exports.keyed_sites(_site_report(spark, tables_dir)))


def patrol_site_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 sites where patrols would cover the most casualties, each adding to the ones before."""
    return coverage.patrol_sites(sites.by_site(_incidents(spark, tables_dir)))


PATROL_SITE_SELECTION_SQL = """
WITH RECURSIVE s AS MATERIALIZED (
  SELECT street0, coalesce(street1, '') AS street1, CAST(sum(total) AS BIGINT) AS casualties,
         avg(latitude) AS y, avg(longitude) AS x, row_number() OVER (ORDER BY street0, coalesce(street1, '')) AS id
  FROM incidents GROUP BY street0, coalesce(street1, '')),
p AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b, b.casualties AS c
  FROM s a JOIN s b ON (a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x) < 2e-5),
r AS (
  SELECT 0 AS rank, CAST(0 AS BIGINT) AS id, CAST(0 AS BIGINT) AS new_sites, CAST(0 AS HUGEINT) AS new_casualties, CAST([] AS BIGINT[]) AS covered
  UNION ALL
  SELECT * FROM (
    SELECT rank + 1, a, count(*), sum(c), any_value(covered) || list(b)
    FROM r, p WHERE rank < 20 AND NOT list_contains(covered, b)
    GROUP BY rank, a HAVING sum(c) > 0 ORDER BY sum(c) DESC, a LIMIT 1))
SELECT rank, street0, street1, new_sites, CAST(new_casualties AS BIGINT) AS new_casualties,
       sum(new_casualties) OVER (ORDER BY rank) / (SELECT sum(casualties) FROM s) AS covered_share
FROM r JOIN s USING (id)
"""
