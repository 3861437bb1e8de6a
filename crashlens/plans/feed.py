"""Queries over the raw collision feed, as functions of (spark, tables_dir).

``CLEANING_SQL`` restates the cleaning rules in plain SQL; the other statements
build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schemas
from crashlens.operators import cleaning, feed, profiling, reports
from crashlens.session import new_work_dir
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table


def _collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collisions")


# Cleaning and validity rules over the raw feed, as a CTE named ``r`` with the
# cleaned columns (hr, b, st0, st1, tot, ped, cyc, mot, fac_n) and ``reason``.
CLEANING_SQL = """
WITH a AS (
  SELECT *,
    trim(regexp_replace(coalesce(borough, ''), '[\\t\\n\\v\\f\\r ]+', ' ', 'g'), ' ') AS b,
    trim(regexp_replace(coalesce(on_street, ''), '[\\t\\n\\v\\f\\r ]+', ' ', 'g'), ' ') AS s_on,
    trim(regexp_replace(coalesce(cross_street, ''), '[\\t\\n\\v\\f\\r ]+', ' ', 'g'), ' ') AS s_cross,
    trim(regexp_replace(coalesce(off_street, ''), '[\\t\\n\\v\\f\\r ]+', ' ', 'g'), ' ') AS s_off,
    trim(regexp_replace(coalesce(factor_text, ''), '[\\t\\n\\v\\f\\r ]+', ' ', 'g'), ' ') AS fac,
    regexp_extract(split_part(time_text, ':', 1), '^[\\t\\n\\v\\f\\r ]*([0-9]{1,2})[\\t\\n\\v\\f\\r ]*$', 1) AS hd
  FROM collisions),
c AS (
  SELECT *,
    CASE WHEN hd <> '' AND CAST(hd AS INTEGER) <= 23 THEN CAST(hd AS INTEGER) END AS hr,
    CASE WHEN s_on = '' AND s_cross = '' THEN upper(s_off) ELSE upper(greatest(s_on, s_cross)) END AS st0,
    CASE WHEN s_on = '' AND s_cross = '' THEN '' ELSE upper(least(s_on, s_cross)) END AS st1,
    pedestrians_injured + pedestrians_killed AS ped,
    cyclist_injured + cyclist_killed AS cyc,
    motorist_injured + motorist_killed AS mot,
    CASE WHEN length(fac) < 4 THEN 'unspecified' WHEN fac = 'Illnes' THEN 'illness' ELSE lower(fac) END AS fac_n
  FROM a),
r AS (
  SELECT *, ped + cyc + mot AS tot,
    CASE WHEN hr IS NULL THEN 'bad_time'
         WHEN b = '' THEN 'no_borough'
         WHEN pedestrians_injured IS NULL OR pedestrians_killed IS NULL OR cyclist_injured IS NULL
           OR cyclist_killed IS NULL OR motorist_injured IS NULL OR motorist_killed IS NULL THEN 'null_counter'
         WHEN latitude IS NULL OR isnan(latitude) OR latitude = 0 OR latitude < -90 OR latitude > 90
           OR longitude IS NULL OR isnan(longitude) OR longitude = 0 OR longitude < -180 OR longitude > 180
           THEN 'bad_position'
         WHEN st0 = '' THEN 'no_street' END AS reason
  FROM c)
"""

CLEANED_ROWS_SQL = (
    CLEANING_SQL
    + """
SELECT collision_id, hr AS hour, b AS borough, latitude, longitude, st0 AS street0, st1 AS street1,
       tot AS total, ped AS pedestrians, cyc AS cyclists, mot AS motorists, fac_n AS factor
FROM r WHERE reason IS NULL
"""
)


def raw_to_borough_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw feed, then casualties per incident by borough."""
    incidents = cleaning.clean_collisions(_collisions(spark, tables_dir), keep=())
    return reports.by_borough(incidents)


RAW_TO_BOROUGH_SEVERITY_SQL = (
    CLEANING_SQL
    + """
SELECT b AS borough, CAST(sum(tot) AS BIGINT) AS casualties, count(*) AS incidents,
       CAST(sum(tot) AS DOUBLE) / count(*) AS casualties_per_incident
FROM r WHERE reason IS NULL GROUP BY b ORDER BY casualties_per_incident DESC, borough
"""
)


def rejected_collisions(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows cleaning drops with the first rule each fails; the full raw rows are
    written with their reason to a quarantine folder."""
    records = _collisions(spark, tables_dir)
    target = quarantine_dir or new_work_dir(spark, "quarantine")
    cleaning.quarantine_rows(records).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("collision_id", "ingested_at", "reason")


REJECTED_COLLISIONS_SQL = CLEANING_SQL + "SELECT collision_id, ingested_at, reason FROM r WHERE reason IS NOT NULL"


def factor_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw factor text with its normalised factor and row count."""
    return cleaning.factor_normalization(_collisions(spark, tables_dir))


FACTOR_NORMALIZATION_SQL = (
    CLEANING_SQL + "SELECT factor_text, any_value(fac_n) AS factor, count(*) AS rows FROM r GROUP BY factor_text"
)


def time_text_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw time text with the hour it yields (or null) and row count."""
    return cleaning.time_text_hours(_collisions(spark, tables_dir))


TIME_TEXT_HOURS_SQL = CLEANING_SQL + "SELECT time_text, any_value(hr) AS hour, count(*) AS rows FROM r GROUP BY time_text"


def street_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned site key, how many raw street spellings feed it."""
    return cleaning.street_key_variants(_collisions(spark, tables_dir))


STREET_KEY_VARIANTS_SQL = (
    CLEANING_SQL
    + """
SELECT st0 AS street0, st1 AS street1,
       count(DISTINCT (on_street, cross_street, off_street)) AS spellings, count(*) AS rows
FROM r WHERE reason IS NULL GROUP BY st0, st1
"""
)


def raw_column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column, its nulls, blank texts and NaNs over all rows."""
    return profiling.null_profile(_collisions(spark, tables_dir))


def collision_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once as exact copies, with the copy count."""
    return feed.duplicate_deliveries(_collisions(spark, tables_dir))


COLLISION_DUPLICATE_REPORT_SQL = """
SELECT collision_id, ingested_at, copies
FROM (SELECT *, count(*) AS copies FROM collisions GROUP BY ALL) WHERE copies > 1
"""


def collision_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record key, deliveries, versions, first and last arrival and whether counts changed."""
    return feed.revision_history(_collisions(spark, tables_dir))


COLLISION_REVISION_HISTORY_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM collisions GROUP BY ALL)
SELECT collision_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (pedestrians_injured, pedestrians_killed, cyclist_injured, cyclist_killed,
                       motorist_injured, motorist_killed)) > 1 AS counts_changed
FROM d GROUP BY collision_id
"""


def collision_upsert_merge(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, key_range_width: int = 1_000_000
) -> DataFrame:
    """Upsert the feed into a table keyed by ``collision_id``; the latest revision wins.

    The merge keeps the greatest (ingested_at, source_file, ...) row per key,
    which is idempotent, so rerunning a batch after a failure, or merging the
    feed in any number of batches in arrival order, gives the same table.  The
    table is split into ranges of record keys and a batch rewrites only the
    ranges it touches.
    """
    records = _collisions(spark, tables_dir)
    table = table_dir or new_work_dir(spark, "collisions_current")
    snapshots.upsert_partitioned(spark, table, records, feed.merge_latest, feed.key_range(key_range_width))
    return snapshots.read_partitioned(spark, table, records.schema)


# Rows tied on (ingested_at, source_file) are ordered by the remaining columns,
# greatest first, the same way the merge's ``max`` of a struct orders them.
COLLISION_UPSERT_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY collision_id
    ORDER BY ingested_at DESC, source_file DESC NULLS LAST, crash_date DESC NULLS LAST,
             time_text DESC NULLS LAST, borough DESC NULLS LAST, zip_code DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST, on_street DESC NULLS LAST,
             cross_street DESC NULLS LAST, off_street DESC NULLS LAST, persons_injured DESC NULLS LAST,
             persons_killed DESC NULLS LAST, pedestrians_injured DESC NULLS LAST,
             pedestrians_killed DESC NULLS LAST, cyclist_injured DESC NULLS LAST,
             cyclist_killed DESC NULLS LAST, motorist_injured DESC NULLS LAST,
             motorist_killed DESC NULLS LAST, factor_text DESC NULLS LAST, factor_text_2 DESC NULLS LAST,
             vehicle_type_1 DESC NULLS LAST) AS rn
  FROM collisions) WHERE rn = 1
"""


# The cleaning rules over each collision's current record only.
CURRENT_CLEANING_SQL = CLEANING_SQL.replace("FROM collisions)", f"FROM ({COLLISION_UPSERT_MERGE_SQL}) current_records)")


def late_collision_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that reached the feed more than a day after the crash date."""
    return feed.late_arrivals(_collisions(spark, tables_dir))


LATE_COLLISION_ARRIVALS_SQL = """
WITH d AS (SELECT collision_id, CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) AS crash_day, ingested_at
           FROM collisions)
SELECT collision_id, crash_day, ingested_at,
       CAST(date_diff('day', crash_day, CAST(ingested_at AS DATE)) AS INTEGER) AS days_late
FROM d WHERE crash_day IS NOT NULL AND date_diff('day', crash_day, CAST(ingested_at AS DATE)) > 1
"""


def borough_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly casualties and incidents per borough from the cleaned feed, with
    the change from the previous month."""
    cleaned = cleaning.clean_collisions(_collisions(spark, tables_dir), keep=("crash_date",))
    dated = cleaned.withColumn("crash_day", feed.crash_day(F.col("crash_date"))).where(F.col("crash_day").isNotNull())
    return reports.borough_month_trend(dated)


BOROUGH_MONTH_TREND_SQL = (
    CLEANING_SQL
    + """,
m AS (
  SELECT b AS borough, date_trunc('month', CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE)) AS month,
         CAST(sum(tot) AS BIGINT) AS casualties, count(*) AS incidents
  FROM r WHERE reason IS NULL AND try_strptime(crash_date, '%m/%d/%Y') IS NOT NULL GROUP BY ALL)
SELECT borough, CAST(month AS DATE) AS month, casualties, incidents,
       incidents - lag(incidents) OVER (PARTITION BY borough ORDER BY month) AS incident_change
FROM m
"""
)


def _null_profile_arm(field) -> str:
    name = field.name
    text = isinstance(field.dataType, T.StringType)
    floating = isinstance(field.dataType, T.DoubleType)
    blanks = f"count(*) FILTER (WHERE regexp_full_match({name}, '[\\t\\n\\v\\f\\r ]*'))" if text else "0"
    nans = f"count(*) FILTER (WHERE isnan({name}))" if floating else "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
        f"CAST({blanks} AS BIGINT) AS blanks, CAST({nans} AS BIGINT) AS nans FROM collisions"
    )


# One arm per column of the feed, in schema order.
RAW_COLUMN_NULL_PROFILE_SQL = "\nUNION ALL ".join(_null_profile_arm(f) for f in schemas.COLLISIONS.fields)
