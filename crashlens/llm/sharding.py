"""Random order for tables of any size, in two passes.

The first pass deals records into buckets by a seeded hash; a bucket fits into
a task's memory.  The second pass puts each bucket in random order (the SQL
function ``shuffle`` is a Fisher-Yates shuffle) and writes it.  Read one after
the other, the buckets are the whole table in random order, which is then cut
into shards of equal length.

Everything is built-in expressions.  Nothing depends on how rows are dealt over
files or in which order they arrive, so a task that runs again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.session import materialize
from crashlens.sources.tables import read_table

BUCKET_BYTES = 64 << 20
_CHUNK = 1000
# Beginnings of buckets take 12 bytes each; up to so many are sent to every task, so that records stay where they are.
_SENT_BUCKETS = 1_000_000


def _bytes(docs: DataFrame) -> Column:
    """About how much memory a row takes."""
    long = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in docs.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return sum(long, F.lit(16 * len(docs.columns))).cast("long")


def _spread_copies(rows: DataFrame, heavy: DataFrame) -> DataFrame:
    """Number the rows that equal too many others, so that a hash can deal them out.

    They are counted instead of moved, and written out again in chunks."""
    chunks = (
        rows.join(heavy, "hash", "left_semi")
        .groupBy("hash", "record")
        .agg(F.count(F.lit(1)).alias("times"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("times") - 1) / _CHUNK))))
        .repartition("hash", "chunk")
    )
    last = F.least("times", (F.col("chunk") + 1) * _CHUNK) - 1
    copies = chunks.select("hash", F.explode(F.sequence(F.col("chunk") * _CHUNK, last)).alias("copy"), "record")
    return rows.join(heavy, "hash", "left_anti").select("hash", F.lit(0).cast("long").alias("copy"), "record").unionByName(copies)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of ``docs`` in random order, dealt over ``shards`` shards of equal length.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0,
    without gaps); columns of these names are replaced.  Shards differ by one row
    at most, so with fewer rows than shards some are empty.  The same rows, seed
    and bucket size give the same order.  ``bucket_bytes`` should be about a tenth of
    the memory that a task has.  Nulls and repeated rows are kept as they are; an
    empty table gives an empty result.  To have a folder for each shard, write the
    result with ``partitionBy("shard")``: nothing is shuffled again.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.xxhash64(*columns).alias("hash"), _bytes(docs).alias("bytes"), F.struct(*columns).alias("record"))
    equal = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("times"), F.sum("bytes").alias("bytes"))
    copied = F.when(F.col("times") > 1, F.col("bytes"))
    total, size, heaviest = equal.agg(F.sum("times"), F.sum("bytes"), F.max(copied)).first()
    buckets = -(-(size or 1) // bucket_bytes)
    if (heaviest or 0) > bucket_bytes // 4:
        rows = _spread_copies(rows, equal.where(copied > bucket_bytes // 4).select("hash"))
    else:
        rows = rows.withColumn("copy", F.lit(0).cast("long"))

    bucket = F.pmod(F.xxhash64(F.lit(seed), "hash", "copy"), F.lit(buckets)).cast("int").alias("bucket")
    gathered = (
        rows.select(bucket, F.struct("hash", "copy", "record").alias("row"))
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    mixed = gathered.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    mixed = materialize(mixed.select("bucket", "place", "row.record"), "shuffled_buckets")

    # One row per bucket: where it begins in the whole order.
    lengths = mixed.groupBy("bucket").agg(F.count(F.lit(1)).alias("length"))
    begins = lengths.select("bucket", (F.sum("length").over(Window.orderBy("bucket")) - F.col("length")).alias("begin"))
    if buckets <= _SENT_BUCKETS:
        begins = F.broadcast(begins)
    at = F.col("begin") + F.col("place")
    placed = mixed.join(begins, "bucket").withColumn("shard", F.expr(f"(begin + place) * {shards} div {total or 1}").cast("int"))
    first = F.expr(f"(shard * {total or 1}L + {shards - 1}) div {shards}")
    return placed.select(*[F.col("record")[c].alias(c) for c in columns], "shard", (at - first).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when all are shuffled into 24 shards of equal length."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(read_table(spark, tables_dir, "documents"), 24).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
