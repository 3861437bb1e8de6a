"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables, or that cut long lineages in iterative
algorithms, put their files under the checkpoint folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is on shared storage, so a
lost executor never takes written state with it.  Only when no folder is set
(a laptop or a test run) do we create one, under the local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set, a local session gets a fresh temporary folder; a cluster
    session is refused, since a folder on the driver's disk is not visible to
    the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="crashlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet to a fresh folder under the checkpoint folder and
    read it back: one job, and the returned frame has no lineage behind it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
