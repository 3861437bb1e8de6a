"""Benchmark items that occur in documents, word for word or paraphrased.

The benchmark's passages are weighted by how rare their words are among all documents.
A randomised singular value decomposition turns so many of them at a time into a space
that it has a direction for each, so that none is lost.  Passages of all documents are
projected into these spaces, and those close to an item's, or with enough of it, are
candidates.  A candidate is a leak if it has most of the item's words in
order, or half of them together with its answer, the item's last words.

The benchmark is taken in blocks.  Each block's spaces have a bounded size and go to
where the documents are read, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import slices, word_hashes
from crashlens.session import materialize
from crashlens.sources.tables import read_table

BLOCK_WORDS = 20_000  # words of the items that are searched for in one reading of the documents
DIRECTIONS = 256  # of a space, and the most passages in it
PASSAGE = 32  # words of an item that are searched for at once
LEAST_WIDTH = 4  # words; passages of documents are as wide as the item's, rounded up to a power of two, and a step
STEPS = 4  # from one passage of a document to the next, in parts of that width
AT_ONCE = 64  # passages of documents that are projected together
LEAST_COSINE = 0.5  # also the least share of an item's passage, by weight, where the words around it are heavier
SAME_ORDER = 0.7  # share of an item's words in order that makes a leak
WITH_ANSWER = 0.5  # the same where the answer is there too
ANSWER = 8  # words
_RARITY_BITS = 16


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _RARITY_BITS, dtype=np.int64)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0)):
            hashes, rows = word_hashes(data, offsets)
            places = (hashes >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)
            owners = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            counts += np.bincount(np.unique((owners << _RARITY_BITS) | places) & ((1 << _RARITY_BITS) - 1), minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["place", "documents"])


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Squared weight of a word by its hash's first bits: the logarithm of how few documents have it, over all documents."""
    counts = docs.select("text").mapInArrow(_document_counts, "place long, documents long")
    total = max(docs.count(), 1)
    rarity = np.full(1 << _RARITY_BITS, np.log(1 + total), dtype=np.float32)
    for place, documents in counts.groupBy("place").agg(F.sum("documents")).collect():
        rarity[place] = np.log(1 + total / documents)
    return (rarity - np.log(2) + 0.01) ** 2


def _rare(rarity: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rarity[(hashes >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)]


def passage_space(passages: list[np.ndarray], rarity: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of ``passages`` (hashes), each word's place in a space with as many directions as passages, and each passage's."""
    known = np.unique(np.concatenate(passages))
    matrix = np.zeros((len(passages), len(known)), dtype=np.float32)
    for row, passage in zip(matrix, passages):
        np.add.at(row, np.searchsorted(known, passage), 1)
    matrix *= np.sqrt(_rare(rarity, known))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    # Randomised decomposition: a random image of the rows, sharpened by two more turns through the matrix.
    image = matrix @ np.random.default_rng(1).normal(size=(len(known), len(passages))).astype(np.float32)
    for _ in range(2):
        image = matrix @ (matrix.T @ np.linalg.qr(image)[0])
    basis = np.linalg.svd(np.linalg.qr(image)[0].T @ matrix, full_matrices=False)[2]
    return known, np.ascontiguousarray(basis.T * np.sqrt(_rare(rarity, known))[:, None]), matrix @ basis.T


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time as the bits of one number."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for places in filter(None, map(where.get, text.tolist())):
        met = row & places
        row = (row + met | row - met) & full
    return len(item) - row.bit_count()


def _width(words: int) -> int:
    return min(max(1 << (words - 1).bit_length(), LEAST_WIDTH), PASSAGE)


def _norm(passage: np.ndarray, rarity: np.ndarray) -> float:
    words, times = np.unique(passage, return_counts=True)
    return float(np.sqrt((times.astype(np.float64) ** 2 * _rare(rarity, words)).sum()))


def _windows(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of passages that overlap so far that one of them has any ``width`` words in a row."""
    step = width // STEPS
    lengths = np.diff(rows)
    counts = np.where(lengths > 0, -(-np.maximum(lengths - width, 1) // step), 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    starts = rows[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
    return doc, starts, np.minimum(starts + width + step, rows[doc + 1])


def _finder(items: list[tuple[int, np.ndarray]], rarity: np.ndarray, least_cosine: float):
    cut = [(i, words[at : at + PASSAGE]) for i, (_, words) in enumerate(items) for at in range(0, max(len(words) - PASSAGE // 2, 1), PASSAGE)]
    # Passages of like width and weight share a space, so that light ones don't let every document near the others.
    cut = sorted(((_width(len(passage)), float(_rare(rarity, passage).sum()), i, passage) for i, passage in cut), key=lambda c: c[:3])
    spaces: dict[int, list[tuple]] = {}
    maybe = np.zeros(1 << 22, dtype=bool)
    for width, same in groupby(cut, key=lambda c: c[0]):
        same = list(same)
        for first in range(0, len(same), DIRECTIONS):
            _, weights, owner, passages = zip(*same[first : first + DIRECTIONS])
            known, places, queries = passage_space(passages, rarity)
            maybe[known >> np.uint64(42)] = True
            norms = np.array([_norm(passage, rarity) for passage in passages])
            spaces.setdefault(width, []).append((weights[0], norms, np.array(owner), known, places, queries))

    def candidates(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Documents, starts of passages in them, and the items that they are close to."""
        weight = _rare(rarity, words)
        sums = np.concatenate([[0], np.cumsum(weight, dtype=np.float64)])
        common = np.flatnonzero(maybe[words >> np.uint64(42)])
        for width, same in spaces.items():
            doc, starts, ends = _windows(rows, width)
            for i, item in close_to(same, words, weight, common, starts, ends, sums[ends] - sums[starts]):
                yield int(doc[i]), int(starts[i]), item

    def close_to(same, words, weight, common, starts, ends, length) -> Iterator[tuple[int, int]]:
        for lightest, norms, owner, known, places, queries in same:
            row = np.minimum(np.searchsorted(known, words[common]), len(known) - 1)
            hit = known[row] == words[common]
            at, row = common[hit], row[hit]
            shares = np.concatenate([[0], np.cumsum(weight[at], dtype=np.float64)])
            first, last = np.searchsorted(at, starts), np.searchsorted(at, ends)
            # A passage can't be closer to an item than the weight of the words that the space has at all.
            close = np.flatnonzero((last > first) & (shares[last] - shares[first] >= least_cosine**2 * np.minimum(length, lightest)))
            for some in np.split(close, range(AT_ONCE, len(close), AT_ONCE)):
                if len(some):
                    sizes = last[some] - first[some]
                    inside = np.unique(np.arange(sizes.sum()) + np.repeat(first[some] - np.cumsum(sizes) + sizes, sizes))
                    has = (inside >= first[some][:, None]) & (inside < last[some][:, None])
                    shared = has.astype(np.float32) @ places[row[inside]] @ queries.T
                    # Words around a short or light item don't count against it.
                    passage, query = np.nonzero(shared >= least_cosine * np.minimum(np.sqrt(length[some])[:, None], norms))
                    yield from sorted(set(zip(some[passage].tolist(), owner[query].tolist())))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in slices(batch.column(1)):
                hashes, rows = word_hashes(data, offsets)
                best: dict[tuple[int, int], tuple[float, bool]] = {}
                for doc, start, item in candidates(hashes, rows):
                    whole = items[item][1]
                    near = hashes[max(rows[doc], start - len(whole)) : min(rows[doc + 1], start + _width(len(whole)) + len(whole))]
                    share = common_in_order(whole, near) / len(whole)
                    if share < WITH_ANSWER:
                        continue
                    answer = whole[-ANSWER:]
                    told = common_in_order(answer, near) == len(answer)
                    if share >= SAME_ORDER or told:
                        best[doc, item] = max(best.get((doc, item), (0.0, False)), (share, told))
                found = [(first + doc, items[item][0], *values) for (doc, item), values in sorted(best.items())]
                row, ids, shares, told = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(ids, pa.int64()),
                        pa.array(shares, pa.float64()),
                        pa.array(told, pa.bool_()),
                    ],
                    ["doc_id", "item_id", "share", "answer"],
                )

    return find


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            hashes, rows = word_hashes(data, offsets)
            words = [hashes[rows[i] : rows[i + 1]].tobytes() for i in range(end - first)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(words)], ["item_id", "words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``doc_id, item_id, share, answer`` for each benchmark item that a document gives away.

    ``share`` is the part of the item's words that the document has in order, close
    together, and ``answer`` tells whether its last words are all among them.  Items
    and documents without words never match; repeated items and rows are matched
    one by one.  ``docs`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = materialize(items.mapInArrow(_item_words, "item_id long, words binary").where("length(words) > 0"), "benchmark_words")
    blocks = (items.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * BLOCK_WORDS) + 1
    schema = "doc_id long, item_id long, share double, answer boolean"
    leaks = docs.sparkSession.createDataFrame([], schema)
    rarity = word_rarity(docs)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).orderBy("item_id", "words").collect()
        if rows:
            words = [(r.item_id, np.frombuffer(r.words, dtype=np.uint64)) for r in rows]
            leaks = leaks.unionByName(docs.mapInArrow(_finder(words, rarity, least_cosine), schema))
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that give a benchmark item away."""
    gone = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that has a benchmark item in it, with the item and how much of it."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
