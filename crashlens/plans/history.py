"""Queries over collisions in time and place, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import cleaning, grid, history, repair
from crashlens.plans.feed import CLEANING_SQL, CURRENT_CLEANING_SQL
from crashlens.session import new_work_dir
from crashlens.sources import files
from crashlens.sources.tables import read_table


def secondary_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions that followed another one close by within the hour."""
    return history.secondary_collisions(read_table(spark, tables_dir, "collisions"))


SECONDARY_COLLISIONS_SQL = (
    CURRENT_CLEANING_SQL
    + r""",
t AS (
  SELECT collision_id, latitude AS y, longitude AS x,
         try_strptime(crash_date, '%m/%d/%Y') + to_minutes(hr * 60 + CAST(regexp_extract(time_text, ':([0-9]{2})', 1) AS INT)) AS at
  FROM r WHERE reason IS NULL AND try_strptime(crash_date, '%m/%d/%Y') IS NOT NULL
    AND regexp_matches(trim(time_text, E' \t\n\v\f\r'), '^[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?$')),
p AS (
  SELECT b.collision_id, a.collision_id AS primary_id, b.at AS crash_at,
         CAST(date_diff('minute', a.at, b.at) AS INT) AS minutes_after,
         (b.y - a.y) * (b.y - a.y) + (b.x - a.x) * (b.x - a.x) AS sq_distance
  FROM t b JOIN t a ON a.at < b.at AND a.at >= b.at - INTERVAL 60 MINUTES)
SELECT * FROM p WHERE sq_distance < 5e-7
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY minutes_after, sq_distance, primary_id) = 1
"""
)


def borough_day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's day against the same weekday in the eight weeks before."""
    return history.borough_day_anomalies(read_table(spark, tables_dir, "collisions"))


_DATED_SQL = (
    CURRENT_CLEANING_SQL
    + """,
d AS (
  SELECT *, CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) AS day FROM r
  WHERE reason IS NULL AND CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) <= CAST(ingested_at AS DATE))
"""
)

BOROUGH_DAY_ANOMALIES_SQL = (
    _DATED_SQL
    + """,
o AS (SELECT upper(b) AS borough, day, count(*) AS n FROM d GROUP BY ALL),
k AS (
  SELECT borough, CAST(unnest(generate_series((SELECT min(day) FROM o), (SELECT max(day) FROM o), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT borough FROM o)),
f AS (SELECT k.borough, k.day, coalesce(n, 0) AS n FROM k LEFT JOIN o USING (borough, day)),
e AS (
  SELECT f.day, f.borough, f.n, sum(g.n) / 8 AS expected
  FROM f JOIN f g ON g.borough = f.borough AND f.day - g.day IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) = 8)
SELECT day AS crash_day, borough, n AS incidents, expected,
       CASE WHEN expected > 0 THEN (n - expected) / sqrt(expected) END AS score
FROM e
"""
)


def emerging_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites where collisions grew over the last year by more than the city's trend explains."""
    return history.emerging_sites(read_table(spark, tables_dir, "collisions"))


EMERGING_SITES_SQL = (
    _DATED_SQL
    + """,
s AS (
  SELECT st0 AS street0, st1 AS street1, count(*) FILTER (WHERE age < 365) AS recent, count(*) FILTER (WHERE age >= 365) AS before
  FROM (SELECT *, (SELECT max(day) FROM d) - day AS age FROM d) WHERE age < 730 GROUP BY ALL),
p AS (SELECT sum(recent) / sum(recent + before) AS p FROM s)
SELECT street0, street1, recent, before,
       CASE WHEN p > 0 AND p < 1 THEN (recent - (recent + before) * p) / sqrt((recent + before) * p * (1 - p)) END AS score
FROM s, p
"""
)


def casualty_hotspot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells by how strongly casualties cluster around them."""
    return grid.casualty_hotspots(read_table(spark, tables_dir, "incidents"))


CASUALTY_HOTSPOT_GRID_SQL = """
WITH c AS (
  SELECT CAST(floor(latitude * 500) AS BIGINT) AS cell_y, CAST(floor(longitude * 500) AS BIGINT) AS cell_x,
         count(*) AS incidents, CAST(sum(total) AS BIGINT) AS casualties
  FROM incidents GROUP BY ALL),
m AS (SELECT count(*) AS n, avg(casualties) AS m, stddev_pop(casualties) AS d FROM c),
a AS (
  SELECT c.cell_y, c.cell_x, c.incidents, c.casualties, count(*) AS w, sum(o.casualties) AS s
  FROM c JOIN c o ON abs(c.cell_y - o.cell_y) <= 1 AND abs(c.cell_x - o.cell_x) <= 1 GROUP BY ALL)
SELECT cell_y, cell_x, incidents, casualties,
       CASE WHEN w < n AND d > 0 THEN (s - m * w) / (d * sqrt((n * w - w * w) / (n - 1))) END AS gi_score
FROM a, m
"""


def collision_location_repair(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the incident table, add the collisions whose borough or position could be filled in, and return these."""
    table = table_dir or new_work_dir(spark, "repaired_incidents")
    records = read_table(spark, tables_dir, "collisions")
    files.write_incidents(cleaning.clean_collisions(records), table, "parquet")
    repaired = repair.repaired_incidents(records)
    files.write_incidents(repaired, table, "parquet", mode="append")
    return repaired


COLLISION_LOCATION_REPAIR_SQL = (
    CLEANING_SQL
    + """,
n AS (
  SELECT *, b = '' AS lost, coalesce(NOT (isnan(latitude) OR latitude = 0 OR abs(latitude) > 90
           OR isnan(longitude) OR longitude = 0 OR abs(longitude) > 180), false) AS placed
  FROM r WHERE (s_on = '') = (s_cross = '')),
g AS (SELECT st0, st1, upper(b) AS gb, avg(latitude) AS y, avg(longitude) AS x FROM n WHERE reason IS NULL GROUP BY ALL),
q AS (
  SELECT *, row_number() OVER () AS id FROM n
  WHERE hr IS NOT NULL AND tot IS NOT NULL AND st0 <> '' AND (lost OR NOT placed)),
m AS (
  SELECT q.*, gb, y, x, count(*) OVER (PARTITION BY id) AS places
  FROM q JOIN g USING (st0, st1)
  WHERE (lost OR upper(b) = gb)
    AND (NOT placed OR (latitude - y) * (latitude - y) + (longitude - x) * (longitude - x) < 5e-7))
SELECT collision_id, hr AS hour, CASE WHEN lost THEN gb ELSE b END AS borough,
       CASE WHEN placed THEN latitude ELSE y END AS latitude, CASE WHEN placed THEN longitude ELSE x END AS longitude,
       st0 AS street0, st1 AS street1, tot AS total, ped AS pedestrians, cyc AS cyclists, mot AS motorists, fac_n AS factor
FROM m WHERE places = 1
"""
)


def late_report_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many collisions each month will have once late reports are in."""
    return history.late_report_estimate(read_table(spark, tables_dir, "collisions"))


LATE_REPORT_ESTIMATE_SQL = """
WITH d AS (SELECT collision_id, ingested_at, CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) AS day FROM collisions),
f AS (
  SELECT * FROM d WHERE day <= CAST(ingested_at AS DATE)
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY ingested_at, day) = 1),
n AS (SELECT year(day) * 12 + month(day) - 1 AS m, year(ingested_at) * 12 + month(ingested_at) - 1 AS arrived FROM f),
s AS (SELECT max(m) AS a, min(m) AS f FROM n),
k AS (SELECT unnest(generate_series(1, a - f)) AS k FROM s),
g AS (
  SELECT k, count(*) FILTER (WHERE arrived - m <= k) AS after, count(*) FILTER (WHERE arrived - m <= k - 1) AS before
  FROM k, n, s WHERE m + k <= a GROUP BY k),
p AS (SELECT m, a - m AS age, count(*) FILTER (WHERE arrived <= a) AS reported, count(*) AS arrived FROM n, s GROUP BY ALL)
SELECT make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1) AS crash_month, reported,
       reported * coalesce((SELECT product(CASE WHEN before = 0 THEN 1 ELSE after / before END) FROM g WHERE k > age), 1) AS estimate, arrived
FROM p
"""


def casualty_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circumstances that together make a casualty likelier than any part of them does."""
    return history.casualty_patterns(read_table(spark, tables_dir, "collisions"))


CASUALTY_PATTERNS_SQL = (
    CURRENT_CLEANING_SQL
    + """,
i AS (
  SELECT hr AS hour, CAST(isodow(try_strptime(crash_date, '%m/%d/%Y')) AS INT) AS weekday, upper(b) AS borough, fac_n AS factor,
         upper(trim(regexp_replace(coalesce(vehicle_type_1, ''), '[\t\n\v\f\r ]+', ' ', 'g'), ' ')) AS vehicle, tot
  FROM r WHERE reason IS NULL AND try_strptime(crash_date, '%m/%d/%Y') IS NOT NULL),
p AS (
  SELECT hour, weekday, borough, factor, vehicle, count(*) AS incidents, count(*) FILTER (WHERE tot > 0) AS hurt,
         count(*) FILTER (WHERE tot > 0) / count(*) AS share
  FROM i GROUP BY CUBE (hour, weekday, borough, factor, vehicle)),
o AS (SELECT *, unnest(['hour', 'weekday', 'borough', 'factor', 'vehicle']) AS opened FROM p WHERE incidents >= 30),
w AS (
  SELECT o.hour, o.weekday, o.borough, o.factor, o.vehicle, o.incidents, o.hurt, o.share, max(p.share) AS part_share
  FROM o JOIN p
    ON p.hour IS NOT DISTINCT FROM CASE WHEN opened <> 'hour' THEN o.hour END
   AND p.weekday IS NOT DISTINCT FROM CASE WHEN opened <> 'weekday' THEN o.weekday END
   AND p.borough IS NOT DISTINCT FROM CASE WHEN opened <> 'borough' THEN o.borough END
   AND p.factor IS NOT DISTINCT FROM CASE WHEN opened <> 'factor' THEN o.factor END
   AND p.vehicle IS NOT DISTINCT FROM CASE WHEN opened <> 'vehicle' THEN o.vehicle END
  WHERE CASE opened WHEN 'hour' THEN o.hour IS NOT NULL WHEN 'weekday' THEN o.weekday IS NOT NULL WHEN 'borough' THEN o.borough IS NOT NULL
        WHEN 'factor' THEN o.factor IS NOT NULL ELSE o.vehicle IS NOT NULL END
    AND (o.hour IS NOT NULL)::INT + (o.weekday IS NOT NULL)::INT + (o.borough IS NOT NULL)::INT + (o.factor IS NOT NULL)::INT
        + (o.vehicle IS NOT NULL)::INT >= 2
  GROUP BY ALL)
SELECT *, (hurt - incidents * part_share) / sqrt(incidents * part_share * (1 - part_share)) AS score FROM w WHERE share > part_share
"""
)
