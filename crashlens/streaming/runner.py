"""Starting streams: sources over feed folders, and runs to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def feed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Start a stream with its checkpoint; with ``until_caught_up`` it processes
    everything that has arrived and then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(*queries: StreamingQuery) -> None:
    """Wait for caught-up runs to finish; a failed query raises its error."""
    for query in queries:
        query.awaitTermination()
