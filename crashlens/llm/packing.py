"""Documents packed into as few fixed-length token sequences as possible.

Only how many pieces there are of each length comes to the driver: one number per
length, however many documents.  From these counts it makes a plan of patterns,
such as "3 times: 1500 + 400 + 148".  For the longest pieces left, it looks for
one, two or three other lengths that fill the gap exactly, and uses up such a
pattern as often as the counts allow; what no exact sum fills takes the longest
piece that fits.  Pieces are then numbered within their length, and the plan says
which sequence each number goes to.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.word_ids import WordIds
from crashlens.session import materialize
from crashlens.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
_RANKED_ROWS = 100_000


def _cut(word_ids: Broadcast, capacity: int, keep_ids: bool):
    """Cut documents into pieces of token ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = word_ids.value  # one object for all tasks of a Python worker, so it keeps the words that they meet
        ids_of = shared.get("ids_of") or shared.setdefault("ids_of", WordIds(shared["vocabulary"]))
        end = np.array([END_ID], dtype="<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind, _ in zip(columns, kinds, names)], names)

    return cut


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``, four bytes each) of each document's pieces.

    A document is its token ids and an end id; null texts count as empty.  Only
    documents longer than ``capacity`` are cut.  The driver reads the vocabulary file."""
    with open(vocabulary_path, encoding="utf-8") as file:
        word_ids = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(_cut(word_ids, capacity, keep_ids), schema)


def _exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths left that add up to ``gap``, or nothing."""
    if left[gap]:
        return [gap]

    def pair(total: int) -> list[int]:
        small = np.arange(1, total // 2 + 1)
        usual = np.minimum(left[small], left[total - small])
        if total % 2 == 0 and len(usual):
            usual[-1] = left[total // 2] // 2
        return [int(total - small[usual.argmax()]), int(small[usual.argmax()])] if len(usual) and usual.max() else []

    if found := pair(gap):
        return found
    for length in np.flatnonzero(left[: gap - 1])[::-1]:
        left[length] -= 1
        found = pair(gap - int(length))
        left[length] += 1
        if found:
            return [int(length), *found]
    return []


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences take each, which use up ``counts`` (pieces by length).

    Every pattern uses up a length or leaves too few of it for another, so the plan's
    size depends on ``capacity``, not on the number of pieces."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            pattern, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                found = _exact_fill(left, gap)
                if not found:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    found = [int(fitting[-1])]
                for length in found:
                    left[length] -= 1
                gap -= sum(found)
                pattern += found
            uses = Counter(pattern)
            more = min(int(left[length]) // times for length, times in uses.items())
            for length, times in uses.items():
                left[length] -= more * times
            plan.append((tuple(pattern), 1 + more))
    return plan


def _placer(plan: list[tuple[tuple[int, ...], int]]):
    """Look up the sequence and offset of the n-th piece of a length."""
    slots, used, sequences = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            slots.append(((length << 44) + used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    slots.sort()
    keys, firsts, offsets = np.array(slots or [(0, 0, 0)], dtype=np.int64).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) + batch["rank"].to_numpy()
            slot = np.searchsorted(keys, key, side="right") - 1
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(firsts[slot] + key - keys[slot]), pa.array(offsets[slot])],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (as ``token_pieces`` returns them).

    Equal rows take places of their own; no pieces give no sequences."""
    pieces = materialize(pieces.drop("ids"), "token_pieces")
    total = pieces.count()
    # Pieces of one length are numbered in parts of bounded size, so that a common length is no single task's work.
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(total // _RANKED_ROWS + 1))
    pieces = pieces.withColumn("part", part)
    sizes = materialize(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("rows")), "length_counts")
    counts = {r.length: r.rows for r in sizes.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    before = F.sum("rows").over(Window.partitionBy("length").orderBy("part")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = (
        pieces.withColumn("within", within)
        .join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("rank"))
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(_placer(packing_plan(counts, capacity)), schema)


def packed_sequences(docs: DataFrame, places: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, four bytes each, for ``places`` as ``pack`` returns them."""
    pieces = token_pieces(docs, vocabulary_path, capacity, keep_ids=True).select("doc_id", "piece", "ids")
    rows = pieces.join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return rows.groupBy("sequence_id").agg(joined.alias("ids"))


def default_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with the sequence and place that each goes to."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), default_vocabulary()))
