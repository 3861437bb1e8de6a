"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and returns them with the
same columns; the last one returns where each piece of a document is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import benchmark_leaks, exact_copies, packing, similar_texts, toxicity
from crashlens.session import materialize
from crashlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic, learned from the ``labels`` table."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most of their five-word shingles."""
    return similar_texts.drop_near_copies(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that give items of the ``benchmark`` table away."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.default_vocabulary()))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written out before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
