"""Proofs that documents belong to a dataset: a hash tree whose leaves are documents.

Leaves are appended to their tree in order.  Nodes wait in open runs of eight;
when a run is complete, each subtree in it gets the digests of the others as one
more step of its leaves' witness, and the run's own digest is appended one level up.

Spark appends aligned blocks of leaves side by side.  The digests of blocks are then
appended to a tree of their own, and its witnesses extend those of the leaves.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize

RUN = 8
LEVELS = 4
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left: binary, right: binary>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or as ``-`` if null."""
    said = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")) for s in said]), 256)


def append(digests: list[str], more: bool) -> tuple[str, list[list[tuple[bytes, bytes]]]]:
    """Append leaves one by one: the digest that is left in the end, and each leaf's witness.

    A witness has a step per level: the digests left and right of the leaf's own
    subtree.  With ``more`` the tree goes on elsewhere, so all levels are completed."""
    witnesses = [[] for _ in digests]
    runs = [[] for _ in range(LEVELS + 1)]

    def add(level: int, digest: str, first: int, end: int) -> None:
        runs[level].append((digest, first, end))
        if level < LEVELS and len(runs[level]) == RUN:
            complete(level)

    def complete(level: int) -> None:
        run, runs[level] = runs[level], []
        siblings = [bytes.fromhex(digest) for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = (b"".join(siblings[:i]), b"".join(siblings[i + 1 :]))
            for witness in witnesses[first:end]:
                witness.append(step)
        add(level + 1, sha256("".join(digest for digest, _, _ in run).encode()).hexdigest(), run[0][1], run[-1][2])

    for i, digest in enumerate(digests):
        add(0, digest, i, i + 1)
    for level in range(LEVELS):
        if runs[level] and (more or len(digests) > RUN**level):
            complete(level)
    return next(run[0][0] for run in runs if run), witnesses


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    root, _ = append(block["digest"].to_pylist(), size > BLOCK)
    first = block.slice(0, 1)
    return pa.table({"tree": first["tree"], "block": first["block"], "digest": [root], "size": [-(-size // BLOCK)]})


def _extend(block: pa.Table, above: pa.Table) -> pa.Table:
    """Witnesses of one block's leaves, carried on by that of the block's own digest."""
    if len(block) == 0:
        return block.append_column("witness", pa.array([], pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))))
    block = block.sort_by("place")
    _, witnesses = append(block["digest"].to_pylist(), block["size"][0].as_py() > BLOCK)
    further = [(s["left"], s["right"]) for s in above["witness"][0].as_py()] if len(above) else []
    steps = [step for witness in witnesses for step in witness + further]
    sides = pa.StructArray.from_arrays(
        [pa.array([left for left, _ in steps], pa.binary()), pa.array([right for _, right in steps], pa.binary())], ["left", "right"]
    )
    ends = np.cumsum([0] + [len(witness) + len(further) for witness in witnesses])
    return block.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides))


def _in_order(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, by ``doc_id``, and the tree's ``size``."""
    order = ["tree", "doc_id", "digest", "row"]
    leaves = materialize(leaves.withColumn("row", F.monotonically_increasing_id()), "manifest_leaves")
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ranges = materialize(ranges.withColumn("part", F.spark_partition_id()), "ordered_leaves")
    parts = ranges.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("length"))
    tree = Window.partitionBy("tree")
    begins = parts.select(
        "tree", "part", (F.sum("length").over(tree.orderBy("part")) - F.col("length") - F.col("first")).alias("shift"), F.sum("length").over(tree).alias("size")
    )
    return ranges.join(begins, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _roots(nodes: DataFrame) -> DataFrame:
    """The digest of each block, as a node (``under``: its tree and block below)."""
    schema = "tree string, block long, digest string, size long"
    roots = nodes.select("tree", "place", "size", "digest", "block").groupBy("tree", "block").applyInArrow(_block_root, schema)
    return materialize(roots.select(F.struct("tree", "block").alias("under"), "tree", F.col("block").alias("place"), "size", "digest"), "block_digests")


def manifest(docs: DataFrame, *carried: Column) -> DataFrame:
    """A leaf, its tree digests and a witness for each document.

    ``docs`` has the columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``;
    others are ignored.  Each language has a tree of its documents by ``doc_id``
    (null first; equal ids by digest), whose digest is ``subroot``.  The subroots by
    language (null first) make the tree of the dataset, with the digest ``root``.
    ``witness`` has what ``fold`` needs to get from ``leaf`` to ``root``.  Repeated rows
    are leaves of their own.  An empty table gives an empty result.  ``carried`` are
    further named columns, computed from ``docs``.
    """
    named = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", named.alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("digest"), F.struct(F.lit(0), *carried).alias("carried"))
    block = F.floor(F.col("place") / BLOCK).alias("block")
    levels = [materialize(_in_order(leaves).select("*", block), "placed_leaves")]
    largest = levels[0].agg(F.max("size")).first()[0]
    if largest is None:
        return docs.select("doc_id", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root")], F.array().cast(_STEPS).alias("witness"), *carried)

    def grow(largest: int) -> DataFrame:
        """Add levels until each tree has one digest left."""
        while True:
            roots = _roots(levels[-1])
            if largest <= BLOCK:
                return roots
            levels.append(roots.select("*", block))
            largest = -(-largest // BLOCK)

    subroots = grow(largest)
    trees = subroots.count()
    # One row per language.
    place = F.row_number().over(Window.orderBy("tree")).cast("long") - 1
    top = len(levels)
    levels.append(
        subroots.withColumns({"place": place, "size": F.lit(trees).cast("long")}).withColumn("tree", F.lit("")).select("*", block)
    )
    root = grow(trees).first()["digest"]

    above = levels[-1].select("under", F.array().cast(_STEPS).alias("witness")).limit(0)
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", witness {_STEPS}"
        keys = above.select(F.col("under.tree").alias("tree"), F.col("under.block").alias("block"), "witness")
        above = nodes.groupBy("tree", "block").cogroup(keys.groupBy("tree", "block")).applyInArrow(_extend, schema)
    names = levels[top].select(F.col("under.tree").alias("tree"), F.col("digest").alias("subroot"))
    return above.join(names, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "witness", *[F.col("carried")[c].alias(c) for c in docs.select(*carried).columns]
    )


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to: that of the manifest only if the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda digest, s: F.sha2(F.concat(_hex(s["left"]), digest, _hex(s["right"])), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests in a witness, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)
