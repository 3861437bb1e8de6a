"""Labelled documents to learn from, and documents held out to test what was learned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for about a fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, documents: int) -> DataFrame:
    """``doc_id, text, label`` of about ``documents`` labelled rows that aren't held out.

    Rows are chosen by a hash of their id, so the choice is the same every time.
    Rows without the label are left out; an empty result is possible."""
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(rows)) < documents)
    chosen = chosen.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
