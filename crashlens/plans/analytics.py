"""Network, clustering, estimation, model and upsert queries, as functions of
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import clustering, networks, risk, sketches, sites
from crashlens.session import new_work_dir
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def street_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets grouped into networks connected through crossings with incidents."""
    return networks.street_network_components(_incidents(spark, tables_dir))


STREET_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT street0 AS x, street1 AS y FROM incidents
  WHERE street1 IS NOT NULL AND street1 <> '' AND street1 <> street0),
e AS (SELECT x AS a, y AS b FROM l UNION SELECT y, x FROM l),
reach(s, t) AS (
  SELECT a, a FROM e
  UNION
  SELECT reach.s, e.b FROM reach JOIN e ON reach.t = e.a),
c AS (SELECT s AS street, min(t) AS component FROM reach GROUP BY s)
SELECT street, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""


def street_risk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets ranked by weighted PageRank over the crossing network."""
    return networks.street_risk_rank(_incidents(spark, tables_dir))


def hotspot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy sites (over 100 incidents) merged into zones of nearby sites."""
    return networks.hotspot_zones(read_table(spark, tables_dir, "site_stats"))


def incident_position_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means (k = 20) of incident positions, seeded at the busiest sites."""
    return clustering.kmeans_positions(_incidents(spark, tables_dir), k=20)


def approx_sites_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sites per borough (HyperLogLog++, 1% relative error)."""
    return sketches.approx_sites_by_borough(_incidents(spark, tables_dir))


def approx_site_incident_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of incidents per site."""
    return sketches.approx_site_incident_quantiles(_incidents(spark, tables_dir))


def heavy_hitter_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites holding at least one percent of all incidents, with their share."""
    return sketches.heavy_hitter_sites(_incidents(spark, tables_dir))


HEAVY_HITTER_SITES_SQL = """
SELECT street0, coalesce(street1, '') AS street1, count(*) / (SELECT count(*) FROM incidents) AS share_estimate
FROM incidents GROUP BY street0, coalesce(street1, '')
HAVING count(*) / (SELECT count(*) FROM incidents) >= 0.01
"""


def casualty_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the casualty-risk model on the incidents and score every incident."""
    incidents = _incidents(spark, tables_dir)
    fitted = risk.train_risk_model(incidents)
    return risk.score_incidents(fitted.model, incidents)


def site_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites by the casualty-risk model's mean prediction, next to the observed share of incidents with casualties."""
    return risk.site_risk(casualty_risk_model(spark, tables_dir))


def site_report_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Fold the ``incidents`` table, as a batch of new rows, into the existing
    ``site_stats`` report, kept as a snapshot table; returns the new snapshot.

    A batch is known by its ``batch_id``, such as the name of a delivery, so a rerun
    doesn't count it twice.  Without one its rows' hashes stand in, and a later
    delivery of exactly the same rows is taken for a rerun."""
    table = table_dir or new_work_dir(spark, "site_report")
    report = read_table(spark, tables_dir, "site_stats")
    if not snapshots.committed_versions(spark, table):
        snapshots.upsert(spark, table, report, lambda current, batch: batch)
    batch = _incidents(spark, tables_dir)
    if batch_id is None:
        rows = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
        batch_id = f"{rows[0]}_{rows[1]}"
    snapshots.upsert(spark, table, batch, sites.merge_site_report, batch_id=batch_id)
    return snapshots.read_current(spark, table)


SITE_REPORT_UPSERT_SQL = """
WITH o AS (
  SELECT street0, coalesce(street1, '') AS street1, any_value(casualties) AS cas, any_value(incidents) AS inc,
         any_value(latitude) AS lat, any_value(longitude) AS lon, any_value(casualties_per_incident) AS cpi
  FROM site_stats GROUP BY ALL),
n AS (
  SELECT street0, coalesce(street1, '') AS street1, sum(total) AS cas, count(*) AS inc,
         sum(latitude) AS slat, sum(longitude) AS slon
  FROM incidents GROUP BY ALL)
SELECT coalesce(o.street0, n.street0) AS street0, coalesce(o.street1, n.street1) AS street1,
       CAST(coalesce(o.cas, 0) + coalesce(n.cas, 0) AS BIGINT) AS casualties,
       CAST(coalesce(o.inc, 0) + coalesce(n.inc, 0) AS BIGINT) AS incidents,
       CASE WHEN n.inc IS NULL THEN o.lat ELSE (coalesce(o.lat * o.inc, 0) + n.slat) / (coalesce(o.inc, 0) + n.inc) END AS latitude,
       CASE WHEN n.inc IS NULL THEN o.lon ELSE (coalesce(o.lon * o.inc, 0) + n.slon) / (coalesce(o.inc, 0) + n.inc) END AS longitude,
       CASE WHEN n.inc IS NULL THEN o.cpi
            ELSE CAST(coalesce(o.cas, 0) + n.cas AS DOUBLE) / (coalesce(o.inc, 0) + n.inc) END AS casualties_per_incident
FROM o FULL JOIN n ON o.street0 = n.street0 AND o.street1 = n.street1
"""


# Site keys are compared as street0 || chr(1) || street1, which orders like the
# (street0, street1) pair for names without control characters.
HOTSPOT_ZONES_SQL = """
WITH RECURSIVE k AS (
  SELECT DISTINCT street0, coalesce(street1, '') AS street1, incidents, latitude, longitude,
         street0 || chr(1) || coalesce(street1, '') AS key
  FROM site_stats WHERE incidents > 100),
l AS (
  SELECT a.key AS x, b.key AS y FROM k a JOIN k b
    ON (a.latitude - b.latitude) * (a.latitude - b.latitude)
       + (a.longitude - b.longitude) * (a.longitude - b.longitude) < 2e-6
   AND a.key <> b.key),
reach(s, t) AS (
  SELECT key, key FROM k
  UNION
  SELECT reach.s, l.y FROM reach JOIN l ON reach.t = l.x),
z AS (SELECT s AS key, min(t) AS zone_key FROM reach GROUP BY s)
SELECT k.street0, k.street1, zk.street0 AS zone_street0, zk.street1 AS zone_street1,
       count(*) OVER (PARTITION BY z.zone_key) AS zone_sites,
       CAST(sum(k.incidents) OVER (PARTITION BY z.zone_key) AS BIGINT) AS zone_incidents
FROM k JOIN z ON k.key = z.key JOIN k zk ON zk.key = z.zone_key
"""
