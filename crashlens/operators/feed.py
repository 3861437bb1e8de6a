"""Auditing and merging the raw collision feed.

Records are delivered more than once: exact copies, and later revisions with
the same ``collision_id``.  These operators group by the record key (or by the
whole row); keys are near-unique, so the shuffles are evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.operators import cleaning


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null, NaN equals NaN)
    with more than one row: the record key, its arrival time and the copy count."""
    groups = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("collision_id", "ingested_at", "copies")


def revision_history(records: DataFrame) -> DataFrame:
    """Per record key: deliveries, distinct versions, first and last arrival, and
    whether the six casualty counters ever changed.

    Distinct rows are found by grouping on the whole row first, so exact copies
    collapse map-side; the counters changed iff their least and greatest tuples
    differ (null-safe).
    """
    versions = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    counters = F.struct(*[F.col(c) for c in schemas.COUNTER_COLUMNS])
    per_id = versions.groupBy("collision_id").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(counters).alias("_lo"),
        F.max(counters).alias("_hi"),
    )
    return per_id.select(
        "collision_id",
        "deliveries",
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("counts_changed"),
    )


def _ranked_row(records: DataFrame, lead: list[str]) -> F.Column:
    rest = [c for c in records.columns if c not in lead and c != "collision_id"]
    return F.struct(*[F.col(c) for c in lead + rest])


def latest_revisions(records: DataFrame) -> DataFrame:
    """One row per record key: the delivery with the greatest ``ingested_at``,
    then the greatest ``source_file``.

    ``max`` of a struct led by those two fields is an ordinary aggregate, so it
    combines map-side and needs no sort; it is idempotent, commutative and
    associative, so merging batches in any grouping gives the same table.
    """
    lead = ["ingested_at", "source_file"]
    best = records.groupBy("collision_id").agg(F.max(_ranked_row(records, lead)).alias("_row"))
    rest = [F.col(f"_row.{c}").alias(c) for c in records.columns if c != "collision_id"]
    return best.select("collision_id", *rest).select(*records.columns)


def first_arrivals(records: DataFrame) -> DataFrame:
    """One row per record key: the delivery with the least ``ingested_at``, then
    the least ``source_file``."""
    lead = ["ingested_at", "source_file"]
    best = records.groupBy("collision_id").agg(F.min(_ranked_row(records, lead)).alias("_row"))
    rest = [F.col(f"_row.{c}").alias(c) for c in records.columns if c != "collision_id"]
    return best.select("collision_id", *rest).select(*records.columns)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current``: the latest revision of each key wins."""
    return latest_revisions(current.unionByName(batch.select(*current.columns)))


def extract_changes(current: DataFrame, extracts: DataFrame) -> DataFrame:
    """What each extract changes when they are merged into ``current`` one after the other, by ``source_file``.

    ``current`` has one row per record key.  Per extract: its rows and how many of them
    are exact copies, keys seen for the first time, known keys whose current row comes
    from it now, rejected rows, and by how much the number of valid current rows changes.
    """
    columns = extracts.columns
    both = extracts.withColumn("_new", F.lit(True)).unionByName(current.select(*columns, F.lit(False).alias("_new")))
    # Whole rows are shuffled once: partitioned by key, both aggregates and the window find theirs together.
    versions = both.repartition("collision_id").groupBy(*columns, "_new").agg(F.count(F.lit(1)).alias("_n"))
    valid = F.col("reason").isNull()
    rows = cleaning.annotate_records(versions).select(
        "collision_id", "_new", "source_file", "_n", valid.alias("_valid"), _ranked_row(extracts, ["ingested_at", "source_file"]).alias("_row")
    )
    best = rows.groupBy("collision_id", "_new", "source_file").agg(
        F.max(F.struct("_row", F.col("_valid").cast("int").alias("valid"))).alias("best"),
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(~F.col("_valid"), F.col("_n")).otherwise(0)).alias("rejected"),
    )
    earlier = Window.partitionBy("collision_id").orderBy("_new", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    steps = best.withColumn("before", F.max("best").over(earlier)).where("_new")
    known = F.col("before").isNotNull()
    return steps.groupBy("source_file").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.col("row_count") - F.col("versions")).alias("copies"),
        F.count_if(~known).alias("new_collisions"),
        F.count_if(known & (F.col("best") > F.col("before"))).alias("revised_collisions"),
        F.sum("rejected").alias("rejected"),
        F.sum(F.greatest("best", "before")["valid"] - F.coalesce("before.valid", F.lit(0))).alias("valid_change"),
    )


def key_range(width: int = 1_000_000) -> F.Column:
    """Range of record keys a row falls in, for partitioning the merged table:
    new records take new keys and revisions trail by weeks, so a day's feed
    touches only the latest ranges."""
    return F.floor(F.col("collision_id") / F.lit(width)).cast("long")


def crash_day(crash_date: F.Column) -> F.Column:
    """The crash date typed as ``MM/DD/YYYY``; null where it does not parse."""
    return F.try_to_date(crash_date, "MM/dd/yyyy")


def late_arrivals(records: DataFrame, more_than_days: int = 1) -> DataFrame:
    """Deliveries that arrived more than ``more_than_days`` calendar days after the crash."""
    dated = records.select(
        "collision_id",
        crash_day(F.col("crash_date")).alias("crash_day"),
        "ingested_at",
    ).withColumn("days_late", F.datediff(F.to_date(F.col("ingested_at")), F.col("crash_day")))
    return dated.where(F.col("days_late") > more_than_days)
