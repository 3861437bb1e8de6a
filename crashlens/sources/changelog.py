"""A changelog table: the sink for streaming aggregations in update mode.

Each micro-batch appends the rows it updated under ``batch=<id>``; the
current table is the latest row per key across batches.  Writes touch only the
rows a batch changed, and replaying a batch after a failure writes the same
rows again, which the latest-per-key reduction absorbs, so the sink is
exactly-once in effect.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import snapshots


def batch_writer(table_dir: str, checkpoint_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch's updated rows.

    Batch numbers belong to the stream with that checkpoint folder, so a table
    takes batches of one stream only; another one gets an error."""

    def write(updates: DataFrame, batch_id: int) -> None:
        _claim(updates.sparkSession, table_dir, checkpoint_dir)
        batch_dir = f"{table_dir.rstrip('/')}/batch={batch_id}"
        if _committed(updates.sparkSession, batch_dir):
            return
        updates.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")

    return write


def _claim(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> None:
    """Note the stream's id in the table, or compare it with the one noted there."""
    stream = json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]
    owner = snapshots.read_note(spark, f"{table_dir.rstrip('/')}/_stream")
    if owner is None:
        snapshots.write_note(spark, f"{table_dir.rstrip('/')}/_stream", stream)
    elif owner != stream:
        raise RuntimeError(
            f"{table_dir} belongs to a stream with another checkpoint folder; go on with that folder, or write to a new table"
        )


def _committed(spark: SparkSession, batch_dir: str) -> bool:
    fs, root, jvm = snapshots._fs_and_path(spark, batch_dir)
    if not fs.exists(root):
        return False
    for status in fs.listStatus(root):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return True
    return False


def _committed_attempts(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of every committed attempt."""
    fs, root, jvm = snapshots._fs_and_path(spark, table_dir)
    found = []
    if not fs.exists(root):
        return found
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch=") and name[6:].isdigit()):
            continue
        for attempt in fs.listStatus(batch.getPath()):
            if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                found.append(attempt.getPath().toString())
    return sorted(found)


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str], schema) -> DataFrame:
    """The current table: per key, the row from the greatest batch."""
    paths = _committed_attempts(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    log = spark.read.option("basePath", table_dir).parquet(*paths)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col("batch"), *[F.col(c) for c in values])).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def read_reduced(
    spark: SparkSession, table_dir: str, schema, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The log's rows in the table schema, passed through ``reduce``.

    A batch has each key once and its own folder, so a log of one folder is reduced already."""
    if not snapshots.exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(table_dir).select(*schema.fieldNames())
    folders = {file.rpartition("/")[0] for file in rows.inputFiles()}
    return reduce(rows) if len(folders) > 1 else rows


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Every batch's rows once: per batch, one committed attempt (partial
    attempts from failed runs are ignored)."""
    fs, root, jvm = snapshots._fs_and_path(spark, table_dir)
    paths = []
    if fs.exists(root):
        for batch in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
            if not (batch.isDirectory() and batch.getPath().getName().startswith("batch=")):
                continue
            attempts = sorted(
                (a for a in fs.listStatus(batch.getPath()) if a.isDirectory()),
                key=lambda st: st.getPath().getName(),
            )
            for attempt in attempts:
                if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                    paths.append(attempt.getPath().toString())
                    break
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
