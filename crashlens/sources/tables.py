"""Named tables stored as parquet in one folder: ``<folder>/<name>.parquet``, a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens import schemas
from crashlens.sources import snapshots


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table's parquet file or folder in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds a table's files and a pattern of their names, as streams need them."""
    path = table_path(tables_dir, name)
    return (path, "*") if snapshots.is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, selecting its declared columns by name.

    Parquet carries its own types, so columns are bound by name rather than by
    position; selecting them lets Catalyst prune every column a query does not
    use down to the scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = schemas.TABLES.get(name)
    if declared is None:
        return df
    return df.select(*[f.name for f in declared.fields])
