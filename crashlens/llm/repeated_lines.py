"""Lines that several documents share, dropped from all but one, reversibly.

An exact table holds which document has which line, so documents can be added and
taken out again at any time.  From it, lines found in two documents or more go to
cuckoo filters, one for each shard of the lines' hashes, which also take insertions
and deletions.  When documents are cleaned, the filters pass over most lines where
they are read; only what they let through is looked up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import materialize
from crashlens.sources.tables import read_table

LEAST_CHARACTERS = 10
SHARD_KEYS = 150_000
BUCKETS = 1 << 16  # of four places each
SENT_FILTER_BYTES = 32 << 20
FILTER_COPIES = 16
_WHITE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> tuple[list[int], np.ndarray]:
    """Places and 128-bit keys of a text's lines that are long enough to compare:
    ends stripped of ASCII white space, A-Z lower-cased."""
    places, keys = [], []
    for place, line in enumerate((text or "").encode().split(b"\n")):
        line = line.strip(_WHITE).lower()
        if len(line) >= LEAST_CHARACTERS and (line.isascii() or len(line.decode()) >= LEAST_CHARACTERS):
            places.append(place)
            keys.append(blake2b(line, digest_size=16).digest())
    return places, np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)


def _spots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of keys and the two buckets that may hold each."""
    prints = (keys[:, 0] & np.uint64(0xFFFF)).astype(np.int64)
    prints[prints == 0] = 1
    first = (keys[:, 1] & np.uint64(BUCKETS - 1)).astype(np.int64)
    return prints, first, first ^ (prints * 0x5BD1E995 & (BUCKETS - 1))


def change_filter(filled: np.ndarray, keys: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Insert or delete keys in one cuckoo filter (``BUCKETS`` rows of four fingerprints)."""
    table = filled.tolist()
    for printed, one, other, add in zip(*(x.tolist() for x in _spots(keys)), added.tolist()):
        if not add:
            bucket = table[one] if printed in table[one] else table[other]
            bucket[bucket.index(printed)] = 0
            continue
        at = one if 0 in table[one] else other
        for turn in range(2000):
            if 0 in table[at]:
                table[at][table[at].index(0)] = printed
                break
            place = turn * 7 // 3 % 4
            printed, table[at][place] = table[at][place], printed
            at ^= printed * 0x5BD1E995 & (BUCKETS - 1)
        else:
            raise OverflowError("a filter of repeated lines is full; build the index anew with more shards")
    return np.array(table, dtype=np.uint16)


def maybe_repeated(filters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filters (shards x buckets x 4) may hold; false means surely not."""
    shard = ((keys[:, 0] >> np.uint64(16)) % np.uint64(len(filters))).astype(np.int64)
    prints, one, other = _spots(keys)
    return ((filters[shard, one] == prints[:, None]) | (filters[shard, other] == prints[:, None])).any(axis=1)


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = batch.slice(at, 500)
            keys = [np.unique(line_keys(text.as_py())[1], axis=0) for text in some.column(1)]
            ids = np.repeat(np.arange(len(some)), [len(k) for k in keys])
            a, b = np.concatenate(keys).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), some.column(0).take(pa.array(ids))], ["a", "b", "doc_id"])


def _updated(table: pa.Table) -> pa.Table:
    """One shard's filter after the changes to it."""
    old = [x for x in table["cells"].to_pylist() if x]
    filled = np.frombuffer(old[0], dtype=np.uint16) if old else np.zeros(BUCKETS * 4, dtype=np.uint16)
    changes = table.filter(pa.compute.is_valid(table["added"]))
    keys = np.column_stack([changes["a"].to_numpy().view(np.uint64), changes["b"].to_numpy().view(np.uint64)])
    cells = change_filter(filled.reshape(BUCKETS, 4), keys, changes["added"].to_numpy())
    return pa.table({"shard": table["shard"][:1], "cells": pa.array([cells.tobytes()], pa.binary())})


@dataclass
class LineIndex:
    """Which documents hold which lines (``a, b, doc_id``), and the filters of repeated ones (``shard, cells``)."""

    references: DataFrame
    filters: DataFrame
    shards: int

    @staticmethod
    def _held(references: DataFrame) -> DataFrame:
        return references.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))

    def repeated(self) -> DataFrame:
        """``a, b, documents, first`` of the lines in two documents or more."""
        return self._held(self.references).where("documents > 1")

    @classmethod
    def build(cls, docs: DataFrame) -> LineIndex:
        """Index ``docs`` (``doc_id``, ``text``).  Rows that repeat an id count as one document."""
        references = materialize(references_of(docs), "line_references")
        repeated = materialize(cls._held(references).where("documents > 1"), "repeated_lines")
        shards = repeated.count() // SHARD_KEYS + 1
        empty = repeated.sparkSession.createDataFrame([], "shard long, cells binary")
        return cls(references, cls._changed(empty, repeated.withColumn("added", F.lit(True)), shards), shards)

    @staticmethod
    def _changed(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
        high = F.shiftrightunsigned("a", 16)
        rows = changes.select((high % shards).alias("shard"), "a", "b", "added", F.lit(None).cast("binary").alias("cells"))
        old = filters.select("shard", *[F.lit(None).cast(t).alias(n) for n, t in (("a", "long"), ("b", "long"), ("added", "boolean"))], "cells")
        updated = rows.unionByName(old).groupBy("shard").applyInArrow(_updated, "shard long, cells binary")
        return materialize(updated, "line_filters")

    def _moved(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with other references; only lines in ``touched`` can have changed."""
        references = materialize(references, "line_references")
        keys = touched.select("a", "b").distinct()
        before = self._held(self.references.join(keys, ["a", "b"], "left_semi")).select("a", "b", F.col("documents").alias("was"))
        after = self._held(references.join(keys, ["a", "b"], "left_semi")).select("a", "b", F.col("documents").alias("now"))
        both = before.join(after, ["a", "b"], "full").na.fill(0, ["was", "now"])
        changes = both.where("(was > 1) <> (now > 1)").select("a", "b", (F.col("now") > 1).alias("added"))
        return LineIndex(references, self._changed(self.filters, changes, self.shards), self.shards)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs`` added; documents that it has already stay as they are."""
        fresh = materialize(references_of(docs.join(self.references.select("doc_id").distinct(), "doc_id", "left_anti")), "new_lines")
        return self._moved(self.references.unionByName(fresh), fresh)

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents in ``ids`` (``doc_id``), as if they had never been added."""
        ids = ids.select("doc_id").distinct()
        gone = self.references.join(ids, "doc_id", "left_semi")
        return self._moved(self.references.join(ids, "doc_id", "left_anti"), gone)


def references_of(docs: DataFrame) -> DataFrame:
    """``a, b, doc_id``: each line that is long enough, once for each document."""
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = chosen.mapInArrow(_references, "a long, b long, doc_id long")
    return lines.distinct()


def _candidates(filters: np.ndarray | None):
    """Lines that the filters let through; without filters, all lines."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                found = [line_keys(text.as_py()) for text in some.column(1)]
                ids = np.repeat(np.arange(len(some)), [len(places) for places, _ in found])
                places = np.concatenate([np.array(places, dtype=np.int32) for places, _ in found])
                keys = np.concatenate([keys for _, keys in found])
                kept = np.arange(len(keys)) if filters is None else np.flatnonzero(maybe_repeated(filters, keys))
                a, b = keys[kept].view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(b), *(some.column(i).take(pa.array(ids[kept])) for i in (0, 2)), pa.array(places[kept])],
                    ["a", "b", "doc_id", "version", "place"],
                )

    return find


def _through_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, each one's filter first (``cells``), then the lines to look up in it."""
    filters: dict[int, np.ndarray] = {}
    for batch in batches:
        cells, shards = batch.column("cells"), batch.column("shard").to_numpy()
        lines = batch.drop_columns(["cells"])
        for i in np.flatnonzero(cells.is_valid().to_numpy(zero_copy_only=False)):
            filters = {s: f for s, f in filters.items() if s in shards}
            filters[shards[i]] = np.frombuffer(cells[i].as_py(), dtype=np.uint16).reshape(1, BUCKETS, 4)
        is_line = batch.column("place").is_valid().to_numpy(zero_copy_only=False)
        for shard in np.unique(shards[is_line]):
            if shard in filters:
                rows = np.flatnonzero(is_line & (shards == shard))
                asked = lines.take(pa.array(rows))
                keys = np.column_stack([asked.column(c).to_numpy().view(np.uint64) for c in ("a", "b")])
                yield asked.filter(pa.array(maybe_repeated(filters[shard], keys))).drop_columns(["shard", "salt"])


def _looked_up(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Send lines to their shard's filter, where the filters are too large to send to the lines.

    Each filter has several copies, so that one frequent line isn't left to one task."""
    shard = F.shiftrightunsigned("a", 16) % index.shards
    names = [f.name for f in lines.schema]
    asked = lines.withColumns({"shard": shard, "salt": F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_COPIES)), "cells": F.lit(None).cast("binary")})
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in lines.schema]
    held = index.filters.select(*none, "shard", F.explode(F.expr(f"sequence(0L, {FILTER_COPIES - 1}L)")).alias("salt"), "cells")
    ordered = asked.unionByName(held).repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("cells").isNull())
    return ordered.mapInArrow(_through_filters, lines.schema).select(*names)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, places in zip(batch.column(1), batch.column(2)):
            own, gone = (text.as_py() or "").split("\n"), set(places.as_py() or ())
            texts.append("\n".join(line for i, line in enumerate(own) if i not in gone) if gone else text.as_py() or "")
            lines.append(len(own))
            dropped.append(len(gone))
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: each row of ``docs`` without lines that a document of a smaller id holds.

    Only lines of 10 characters or more are compared, with white space at the ends and
    A-Z case ignored.  A null or empty text is one empty line, which stays.  Rows that
    share an id are cleaned one by one.  Filters of up to ``SENT_FILTER_BYTES`` are sent to
    where texts are read; beyond, lines are sent to the filters."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    filters = None
    if index.shards * BUCKETS * 8 <= SENT_FILTER_BYTES:
        filters = np.zeros((index.shards, BUCKETS, 4), dtype=np.uint16)
        for row in index.filters.collect():
            filters[row.shard] = np.frombuffer(row.cells, dtype=np.uint16).reshape(BUCKETS, 4)
    lines = docs.mapInArrow(_candidates(filters), "a long, b long, doc_id long, version long, place int")
    if filters is None:
        lines = _looked_up(lines, index)
    repeated = materialize(index.repeated().select("a", "b", "first"), "repeated_lines")
    gone = lines.join(repeated, ["a", "b"]).where("doc_id > first").groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
    return docs.join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "places").mapInArrow(
        _without_lines, "doc_id long, text string, n_lines long, n_dropped long"
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's count of lines, of those dropped as repeated elsewhere, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents")
    cleaned = drop_repeated_lines(docs, LineIndex.build(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
