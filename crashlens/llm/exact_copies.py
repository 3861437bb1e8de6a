"""Exact copies of documents, found by naming blocks of text with integers.

Each text is cut into blocks of a fixed size.  The distinct blocks are sorted
and numbered, so equal blocks, and only those, share a number.  Neighbouring
numbers are then paired and the distinct pairs numbered in turn, until one
number is left for each document.  Documents of as many blocks with the same
last number have equal texts: unlike a hash of the text, it can't collide.

Everything is built-in expressions.  Blocks of text are shuffled once, after
equal ones were merged on the reading side; later steps move numbers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import materialize
from crashlens.sources.tables import read_table

BLOCK_CHARS = 4096


def squeezed(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty.

    The pattern leaves single spaces alone, which are most of the matches a
    plainer one would replace by themselves."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")


def _blocks(text: Column, size: int) -> Column:
    """The text cut into pieces of ``size`` characters, the last one shorter; one empty piece for an empty text."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.char_length(text) > size, pieces).otherwise(F.array(text))


def _digest(block: Column, seed: int) -> Column:
    """128 bits that stand for a block on the way to its number."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(~seed)).alias("b"))


def _numbered(distinct: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Number distinct rows in sorted order within each partition; the partition's
    place is part of the number, so numbers are unique.  They are written out
    at once, so every later read sees the same ones."""
    names = distinct.sortWithinPartitions(*order).select(*keep, F.monotonically_increasing_id().alias("name"))
    return materialize(names, "block_names")


def _name_blocks(texts: DataFrame, size: int, seed: int) -> DataFrame:
    """``digest, name`` for each distinct block of text."""
    blocks = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
    distinct = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("times"))
    return _numbered(distinct.withColumn("digest", _digest(F.col("block"), seed)), ["block"], ["digest"])


def copy_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the group of equal texts it is in.

    Texts are compared with white space squeezed and null as empty.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    The row with the smallest ``doc_id`` is kept (a null id comes last); of rows
    that repeat both id and text, one is kept.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = docs.select("doc_id", squeezed(F.col("text")).alias("text"))
    for seed in range(8):
        names = _name_blocks(texts, block_chars, seed)
        # Should two different blocks ever share a digest, other digests are taken.
        if names.groupBy("digest").count().where("count > 1").isEmpty():
            break
    else:
        raise RuntimeError("different blocks of text share a digest under every seed")

    rows = materialize(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2(F.col("text"), 256).alias("text_sha256"),
            F.transform(_blocks(F.col("text"), block_chars), lambda b: _digest(b, seed)).alias("digests"),
        ),
        "copy_rows",
    )
    level = (
        rows.select("row", F.size("digests").alias("blocks"), F.posexplode("digests").alias("place", "digest"))
        .join(names, "digest")
        .select("row", "blocks", "place", "name")
    )
    longest = rows.agg(F.max(F.size("digests"))).first()[0] or 1
    ready = []
    width = 1  # blocks that one name stands for
    while width < longest:
        level = materialize(level, "copy_names")
        ready.append(level.where(F.col("blocks") <= width))
        pairs = (
            level.where(F.col("blocks") > width)
            .groupBy("row", "blocks", F.floor(F.col("place") / 2).alias("place"))
            .agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pair_names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"], ["left", "right"])
        level = pairs.join(pair_names, ["left", "right"]).select("row", "blocks", "place", "name")
        width *= 2
    for part in ready:
        level = level.unionByName(part)

    named = materialize(
        rows.select("row", "doc_id", "text_sha256").join(level.select("row", "blocks", "name"), "row"), "copy_identities"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = materialize(named.groupBy("blocks", "name").agg(first, F.count(F.lit(1)).alias("group_size")), "copy_groups")
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the exact copies of another document, all columns kept."""
    kept = copy_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    sha = F.sha2(squeezed(docs["text"]), 256)
    found = docs.withColumns({"_id": docs["doc_id"], "_sha": sha}).join(
        kept.withColumnsRenamed({"_id": "_id2", "_sha": "_sha2"}),
        F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_sha") == F.col("_sha2")),
        "left_semi",
    )
    return found.dropDuplicates(["_id", "_sha"]).drop("_id", "_sha")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    return copy_groups(read_table(spark, tables_dir, "documents"))
