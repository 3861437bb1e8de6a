"""Queries over the tracks of moving vehicles, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import proximity, trips
from crashlens.sources.tables import read_table


def approach_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the alert level of the nearest site that the vehicle is heading for."""
    alerts = proximity.approach_alerts(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "site_stats"))
    return alerts.select("point_id", "vehicle_id", "level", "street0", "street1", "sq_distance", "incidents")


APPROACH_ALERTS_SQL = """
WITH t AS (
  SELECT * FROM tracks
  WHERE speed_kmh > 0 AND NOT isnan(speed_kmh) AND NOT isnan(heading) AND NOT isnan(latitude) AND NOT isnan(longitude)),
ahead AS (
  SELECT t.point_id, s.street0, s.street1, s.incidents,
         (s.latitude - t.latitude) * (s.latitude - t.latitude)
           + (s.longitude - t.longitude) * (s.longitude - t.longitude) AS sq_distance
  FROM t JOIN site_stats s
    ON (s.latitude - t.latitude) * (s.latitude - t.latitude)
       + (s.longitude - t.longitude) * (s.longitude - t.longitude) < 5e-7
  WHERE (s.latitude - t.latitude) * cos(radians(heading))
        + (s.longitude - t.longitude) * cos(radians(t.latitude)) * sin(radians(heading)) > 0),
best AS (
  SELECT * FROM ahead
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_distance, street0, coalesce(street1, '')) = 1)
SELECT point_id, vehicle_id, CASE WHEN incidents > 100 THEN 'DANGER' WHEN incidents > 50 THEN 'WARN' ELSE 'SAFE' END AS level,
       street0, street1, sq_distance, incidents
FROM tracks LEFT JOIN best USING (point_id)
"""


def trip_danger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with its length and the sites with over 100 incidents that it passed."""
    return trips.trips(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "site_stats"))


TRIP_DANGER_REPORT_SQL = """
WITH p AS (
  SELECT *, lag(observed_at) OVER w AS before, lag(latitude) OVER w AS y, lag(longitude) OVER w AS x
  FROM tracks WHERE NOT isnan(latitude) AND NOT isnan(longitude)
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY observed_at, point_id)),
n AS (
  SELECT *, coalesce(observed_at <= before + INTERVAL 10 MINUTES, false) AS same,
         2 * 6371 * asin(sqrt(power(sin(radians(latitude - y) / 2), 2)
           + cos(radians(y)) * cos(radians(latitude)) * power(sin(radians(longitude - x) / 2), 2))) AS km
  FROM p),
q AS (SELECT *, sum((NOT same)::INT) OVER (PARTITION BY vehicle_id ORDER BY observed_at, point_id) AS trip FROM n),
t AS (
  SELECT vehicle_id, trip, min(observed_at) AS started_at, max(observed_at) AS ended_at,
         coalesce(sum(km) FILTER (WHERE same), 0) AS distance_km
  FROM q GROUP BY ALL),
d AS (
  SELECT DISTINCT vehicle_id, trip, s.street0, s.street1, s.incidents
  FROM q JOIN site_stats s
    ON s.incidents > 100 AND (q.latitude - s.latitude) * (q.latitude - s.latitude)
       + (q.longitude - s.longitude) * (q.longitude - s.longitude) < 5e-7)
SELECT vehicle_id, started_at, ended_at, distance_km, count(d.street0) AS danger_sites,
       CAST(coalesce(sum(d.incidents), 0) AS BIGINT) AS danger_incidents
FROM t LEFT JOIN d USING (vehicle_id, trip) GROUP BY vehicle_id, trip, started_at, ended_at, distance_km
"""


def site_crash_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's incidents relative to the trips that pass it."""
    return trips.site_crash_rates(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "site_stats"))


SITE_CRASH_RATES_SQL = """
WITH p AS (
  SELECT *, lag(observed_at) OVER w AS before FROM tracks WHERE NOT isnan(latitude) AND NOT isnan(longitude)
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY observed_at, point_id)),
q AS (
  SELECT *, sum((NOT coalesce(observed_at <= before + INTERVAL 10 MINUTES, false))::INT)
              OVER (PARTITION BY vehicle_id ORDER BY observed_at, point_id) AS trip
  FROM p),
d AS (
  SELECT DISTINCT vehicle_id, trip, s.street0, s.street1
  FROM q JOIN site_stats s
    ON (q.latitude - s.latitude) * (q.latitude - s.latitude) + (q.longitude - s.longitude) * (q.longitude - s.longitude) < 5e-7),
c AS (SELECT street0, street1, count(*) AS n FROM d GROUP BY ALL),
s AS (
  SELECT s.street0, s.street1, coalesce(n, 0) AS passes, incidents
  FROM site_stats s LEFT JOIN c ON s.street0 = c.street0 AND s.street1 IS NOT DISTINCT FROM c.street1),
e AS (
  SELECT *, CASE WHEN passes > 0 THEN passes * (SELECT CAST(sum(incidents) AS DOUBLE) / sum(passes) FROM s WHERE passes > 0) END AS expected
  FROM s)
SELECT *, incidents - expected AS excess, CASE WHEN expected > 0 THEN incidents / expected END AS relative_rate FROM e
"""


def hard_braking_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites by how often vehicles brake hard near them."""
    return trips.hard_braking_sites(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "site_stats"))


HARD_BRAKING_SITES_SQL = """
WITH t AS (
  SELECT * FROM tracks WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(speed_kmh)
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, observed_at ORDER BY point_id) = 1),
b AS (
  SELECT *, lag(speed_kmh) OVER w - speed_kmh AS fell, date_diff('microsecond', lag(observed_at) OVER w, observed_at) / 1e6 AS seconds
  FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY observed_at)),
n AS (
  SELECT b.*, s.street0, s.street1, s.incidents
  FROM b JOIN site_stats s
    ON (b.latitude - s.latitude) * (b.latitude - s.latitude) + (b.longitude - s.longitude) * (b.longitude - s.longitude) < 5e-7
  QUALIFY row_number() OVER (
    PARTITION BY point_id
    ORDER BY (s.latitude - b.latitude) * (s.latitude - b.latitude) + (s.longitude - b.longitude) * (s.longitude - b.longitude),
             street0, coalesce(street1, '')) = 1),
h AS (SELECT *, coalesce(seconds <= 10 AND fell / seconds >= 7.061, false) AS hard FROM n)
SELECT street0, street1, count(*) AS readings, count(*) FILTER (WHERE hard) AS hard_brakings,
       count(DISTINCT vehicle_id) FILTER (WHERE hard) AS vehicles, incidents
FROM h GROUP BY street0, street1, incidents
"""
