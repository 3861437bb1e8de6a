"""What conversations share: a tree of all beginnings, each with its weight.

Identical conversations are collapsed into one sequence with a weight and a list of
the conversations that end there.  Sequences that others go on from are dropped by an
anti-join, which leaves the tips of the tree.  The numbers of every beginning are then
sums over the weighted sequences that start with it, so no branch is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


class PrefixTree(NamedTuple):
    """``nodes`` has a row per beginning.  ``ends`` lists the conversations that end at
    a node, in runs: ``node``, the run's ``first`` id, and its ``ids`` with commas between."""

    nodes: DataFrame
    ends: DataFrame


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a table with a row per turn, in the order of ``turn`` (null first; equal ones by role and text).

    A null role or text becomes an empty one."""
    row = F.struct(F.col("turn").isNotNull(), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the names of all its beginnings, and the bytes of text from there on.

    A name is a 128-bit digest of the last one and the turn."""
    for batch in batches:
        paths, tails = [], []
        for turns in batch.column(1):
            name, path, sizes = bytes(16), [bytes(16)], [0]
            for turn in turns:
                role, text = (str(turn[c]).encode() for c in ("role", "text"))
                name = blake2b(b"%s%d:%s%s" % (name, len(role), role, text), digest_size=16).digest()
                path.append(name)
                sizes.append(len(text))
            for i in reversed(range(len(sizes) - 1)):
                sizes[i] += sizes[i + 1]
            paths.append(path)
            tails.append(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(tails, pa.list_(pa.int64()))], ["conv_id", "path", "tails"]
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, batch by batch; the rows come in order."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        runs = [(node, [i for _, i in run]) for node, run in groupby(rows, lambda row: row[0])]
        lists = [(node, ids[0], ",".join(map(str, ids))) for node, ids in runs]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lists)], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        ready = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == last:
                digest.update(b",")
            else:
                if last is not None:
                    ready.append((last, digest.hexdigest()))
                last, digest = node, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in ready], pa.binary()), pa.array([d for _, d in ready], pa.string())], ["node", "ends_sha256"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> PrefixTree:
    """The tree of all beginnings of ``conversations`` (``conv_id``, ``turns``: an array of ``role, text``).

    Each distinct sequence of first turns is a node; the one without turns is the root.
    ``nodes`` has these columns: ``node`` and ``parent`` (names of 16 bytes), ``depth``
    in turns, ``conv_id`` and ``parent_conv_id`` (the least conversation with that
    beginning: its first ``depth`` turns are the node's), ``n_convs`` with that
    beginning, ``n_children``, ``n_leaves`` (nodes below, or this one, that nothing
    goes on from), and ``saved_tokens``: bytes of text that need no second copy, here
    and below, when each node is stored once.

    Conversations without turns end at the root.  One without an id is counted, but is
    in no list of ends.  An id that comes twice counts twice.  An empty table has no
    nodes.  Other columns are ignored.
    """
    paths = conversations.select("conv_id", "turns").mapInArrow(_paths, "conv_id long, path array<binary>, tails array<long>")
    paths = materialize(paths.withColumn("sequence", F.element_at("path", -1)), "turn_paths")
    sequences = materialize(
        paths.groupBy("sequence").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("path").alias("path"), F.first("tails").alias("tails")
        ),
        "turn_sequences",
    )
    depth = F.size("path") - 1
    goes_on = sequences.select(F.explode(F.slice("path", F.lit(1), depth)).alias("sequence")).distinct()
    tips = sequences.join(goes_on, "sequence", "left_anti")

    # Each node belongs to the least tip above it.  What a tip owns is the end of its path, from one depth on.
    owners = tips.select("sequence", F.posexplode("path").alias("depth", "node")).groupBy("node").agg(F.min("sequence").alias("sequence"), F.max("depth").alias("depth"))
    owned = owners.groupBy("sequence").agg(F.min("depth").alias("owned"))
    beginnings = sequences.join(owned, "sequence", "left").select("*", F.posexplode("path").alias("depth", "node"))
    is_tip = F.col("owned").isNotNull()
    own_child = is_tip & (F.col("depth") < depth) & (F.col("depth") + 1 >= F.col("owned"))
    own_bytes = F.when(is_tip, F.element_at("tails", F.greatest("depth", "owned") + 1)).otherwise(0)
    nodes = beginnings.groupBy("node").agg(
        F.max("depth").alias("depth"),
        F.max(F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1))).alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if(own_child).alias("n_children"),
        F.count_if(is_tip).alias("n_leaves"),
        F.sum(F.col("weight") * F.element_at("tails", F.col("depth") + 1) - own_bytes).alias("saved_tokens"),
    )
    nodes = materialize(nodes, "turn_nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ids = paths.where("conv_id IS NOT NULL").select("sequence", "conv_id")
    runs = ids.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    return PrefixTree(nodes.join(parents, "parent", "left"), runs.mapInArrow(_runs, "node binary, first long, ids string"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at each node, ascending, with commas between."""
    ordered = ends.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return ordered.mapInArrow(_digests, "node binary, ends_sha256 string")
