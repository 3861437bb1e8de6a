"""A table kept as numbered parquet snapshots, for upserts without a table format.

Each merge reads the current snapshot, merges the batch into it with a
DataFrame function, and writes the result as the next snapshot.  A snapshot
counts only once Spark's ``_SUCCESS`` marker is in it, so a job that dies
mid-write leaves the previous snapshot current and a rerun starts from it,
writing a new version folder; nothing already written is overwritten.
Paths go through Hadoop's FileSystem API, so the same code runs on local disk,
HDFS or object stores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

_PREFIX = "v="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-compatible file system."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_note(spark: SparkSession, path: str) -> str | None:
    """A short text that ``write_note`` left, or None."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    file = fs.open(hpath)
    try:
        return file.readUTF()
    finally:
        file.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Leave a short text beside a table's data, where its readers skip it."""
    fs, hpath, _ = _fs_and_path(spark, path)
    file = fs.create(hpath, True)
    try:
        file.writeUTF(text)
    finally:
        file.close()


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of the snapshots whose write committed, ascending."""
    fs, root, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def _next_version(spark: SparkSession, table_dir: str) -> int:
    """One past every version folder present, committed or not, so a folder left
    by an attempt that died is never written into again."""
    fs, root, _ = _fs_and_path(spark, table_dir)
    highest = 0
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                highest = max(highest, int(name[len(_PREFIX):]))
    return highest + 1


def _version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:08d}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed snapshot, or None before the first one."""
    versions = committed_versions(spark, table_dir)
    return read_version(spark, table_dir, versions[-1]) if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """A committed snapshot by its number."""
    return spark.read.parquet(_version_path(table_dir, version))


def is_merged(spark: SparkSession, table_dir: str, batch_id: str) -> bool:
    """Whether a snapshot with that batch committed."""
    version = read_note(spark, f"{table_dir.rstrip('/')}/_batches/{batch_id}")
    return version is not None and int(version) in committed_versions(spark, table_dir)


def upsert(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: str | None = None,
) -> int:
    """Merge ``batch`` into the current snapshot and commit the next one.

    Reruns are safe if ``merge(current, batch)`` is idempotent, or with a
    ``batch_id``: a batch whose snapshot committed isn't merged again.  With no
    snapshot yet, the batch is merged into an empty table of its own schema.
    Returns the committed version number.
    """
    versions = committed_versions(spark, table_dir)
    note = f"{table_dir.rstrip('/')}/_batches/{batch_id}"
    merged_in = read_note(spark, note) if batch_id else None
    if merged_in and int(merged_in) in versions:
        return int(merged_in)
    if versions:
        current = spark.read.parquet(_version_path(table_dir, versions[-1]))
    else:
        current = spark.createDataFrame([], batch.schema)
    version = _next_version(spark, table_dir)
    if batch_id:
        write_note(spark, note, str(version))
    merge(current, batch).write.mode("errorifexists").parquet(_version_path(table_dir, version))
    return version


_PART = "part"


def _part_folders(spark: SparkSession, version_dir: str) -> dict[str, str]:
    fs, root, _ = _fs_and_path(spark, version_dir)
    found = {}
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{_PART}="):
                found[name[len(_PART) + 1:]] = status.getPath().toString()
    return found


def current_parts(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Per partition value, the folder of its latest committed version."""
    latest: dict[str, str] = {}
    for version in committed_versions(spark, table_dir):
        latest.update(_part_folders(spark, _version_path(table_dir, version)))
    return latest


def rewritten_parts(
    spark: SparkSession, table_dir: str, version: int, schema, since: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The rows of the partitions that a version rewrote, as they were before and as it left them.

    Before means just before, or after version ``since`` (0: no version yet)."""
    since = version - 1 if since is None else since
    after = _part_folders(spark, _version_path(table_dir, version))
    before: dict[str, str] = {}
    for earlier in committed_versions(spark, table_dir):
        if earlier <= since:
            before.update({k: v for k, v in _part_folders(spark, _version_path(table_dir, earlier)).items() if k in after})

    def read(paths: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    return read(sorted(before.values())), read(sorted(after.values()))


def read_partitioned(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The current rows of a range-partitioned snapshot table."""
    parts = current_parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(parts.values()))


def upsert_partitioned(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    partition: Column,
) -> int:
    """Merge ``batch`` into a snapshot table split by ``partition`` (a Column over
    the key, e.g. a key range), rewriting only the partitions the batch touches.

    A new version holds just the rewritten partitions; every other partition is
    read from the version that last wrote it.  With keys that grow over time,
    a day's batch touches a few recent ranges, so the cost of an upsert follows
    the batch, not the table.  The touched partition values are collected to the
    driver; there is one per key range, not per row.
    """
    touched = sorted(str(r[0]) for r in batch.select(partition.alias("_p")).distinct().collect())
    parts = current_parts(spark, table_dir)
    existing = [parts[p] for p in touched if p in parts]
    if existing:
        current = spark.read.schema(batch.schema).parquet(*existing)
    else:
        current = spark.createDataFrame([], batch.schema)
    version = _next_version(spark, table_dir)
    # One more shuffle by partition, so that each gets one file and not one from every task.
    merged = merge(current, batch).withColumn(_PART, partition).repartition(_PART)
    merged.write.mode("errorifexists").partitionBy(_PART).parquet(
        _version_path(table_dir, version)
    )
    return version
