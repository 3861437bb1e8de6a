"""A site report in which each collision counts once, with its latest figures.

The feed repeats records and corrects them later, so counts can't simply be added
up.  Each batch is merged into a table of current records first.  What that
changed, earlier versions taken back and new ones added, is then applied to the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.operators import cleaning, feed
from crashlens.operators.sites import SITE_KEY
from crashlens.sources import snapshots
from crashlens.streaming.incidents import SITE_SUMS, with_means
from crashlens.streaming.runner import feed_stream, run, start

_SUMS = [name for name in SITE_SUMS.fieldNames() if name not in SITE_KEY]


def site_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to each site's sums when raw records change from ``before`` to ``after``.

    Records that stay as they were cancel out before anything is added up."""
    figures = ["collision_id", *SITE_KEY, "total", "latitude", "longitude"]
    signed = lambda records, sign: cleaning.clean_collisions(records).select(*figures, F.lit(sign).alias("sign"))
    changed = signed(after, 1).unionByName(signed(before, -1)).groupBy(*figures).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    return changed.groupBy(*SITE_KEY).agg(
        F.sum(F.col("total") * F.col("sign")).alias("casualties"),
        F.sum("sign").alias("incidents"),
        F.sum(F.col("latitude") * F.col("sign")).alias("sum_latitude"),
        F.sum(F.col("longitude") * F.col("sign")).alias("sum_longitude"),
    )


def _apply_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    """The report with changed sums, without the sites that no collision is left at."""
    both = report.unionByName(changes).groupBy(*SITE_KEY).agg(*[F.sum(name).alias(name) for name in _SUMS])
    return both.where("incidents <> 0")


def refresh_report(spark: SparkSession, records_dir: str, report_dir: str) -> None:
    """Bring the report up to date with the table of current records.

    Every version of the table changes the report once, however often this is called
    and wherever an earlier run stopped."""
    waiting = []
    for version in reversed(snapshots.committed_versions(spark, records_dir)):
        if snapshots.is_merged(spark, report_dir, str(version)):
            break
        waiting.append(version)
    for version in reversed(waiting):
        before, after = snapshots.rewritten_parts(spark, records_dir, version, schemas.COLLISIONS)
        snapshots.upsert(spark, report_dir, site_changes(before, after), _apply_changes, batch_id=str(version))


def current_site_report(
    spark: SparkSession,
    feed_folder: str,
    records_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep ``report_dir`` right while records arrive in ``feed_folder``.

    ``records_dir`` holds the current record of each collision, split by ranges of
    ids; a batch rewrites the ranges it touches.  A collision whose current record is
    invalid counts nowhere.  The result doesn't depend on the order of arrival, and a
    batch that runs again, even from a new checkpoint folder, changes nothing.  One
    stream at a time may write to these folders.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        snapshots.upsert_partitioned(session, records_dir, batch, feed.merge_latest, feed.key_range())
        refresh_report(session, records_dir, report_dir)

    records = feed_stream(spark, feed_folder, schemas.COLLISIONS, file_glob, files_per_batch)
    query = start(records.writeStream.foreachBatch(merge), checkpoint_dir, until_caught_up)
    if until_caught_up:
        run(query)
    return query


def read_current_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The site report as last written; empty before the first batch."""
    sums = snapshots.read_current(spark, report_dir)
    return with_means(sums if sums is not None else spark.createDataFrame([], SITE_SUMS))
