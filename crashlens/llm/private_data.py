"""Personal data in documents, and the terms that give it away.

E-mail and network addresses, card and telephone numbers are found by pattern and
count as protected.  A word near one may reveal it as surely as the value itself: a
user name, a nickname, a customer number.  How strongly is estimated from the whole
corpus: of all different texts with the word, how many have it next to that value?
Words that pass a threshold are replaced by a general label too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import slices, word_bounds, word_hashes
from crashlens.session import materialize
from crashlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS_CHARACTERS = re.compile(r"[A-Za-z0-9._%+@-]*")
NUMBERS = {
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NEAR = 8  # words on either side of a value, also on other lines
LEAST_TEXTS = 3  # different texts that have a word next to the same value
LEAST_SHARE = 0.5  # of the different texts with the word, those that have it next to that value
BLOCK_TERMS = 1_000_000
_SPANS = "array<struct<rank:int,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _holds(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in value.split(".")))
    digits = re.sub(r"[^0-9]", "", value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``rank, start, end`` of the values found by pattern, by kind and then start."""
    spans = []
    at = text.find("@")
    while at >= 0:
        # Every address lies in a run of the characters that addresses have.
        begin = at - ADDRESS_CHARACTERS.match(text[max(0, at - 64) : at][::-1]).end()
        if begin == at - 64:
            begin = at - ADDRESS_CHARACTERS.match(text[:at][::-1]).end()
        end = ADDRESS_CHARACTERS.match(text, at).end()
        spans += [(0, match.start(), match.end()) for match in EMAIL.finditer(text, begin, end)]
        at = text.find("@", end)
    for rank, (kind, pattern) in enumerate(NUMBERS.items(), 1):
        if kind != "phone" or "+" in text:
            spans += [(rank, m.start(), m.end()) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return spans


def _hashed(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _words_around(text: str, start: int, end: int) -> list[str]:
    reach = 16 * NEAR  # characters, more if the words don't end within them
    while True:
        before, after = text[max(0, start - reach) : start].split(), text[end : end + reach].split()
        if (len(before) > NEAR or reach >= start) and (len(after) > NEAR or end + reach >= len(text)):
            return [*before[-NEAR:], *after[:NEAR]]
        reach *= 2


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words near protected values: hashes of the value, the word and the text."""
    for batch in batches:
        rows: set[tuple[int, int, int]] = set()
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            for _, start, end in known_spans(text):
                near = _words_around(text, start, end)
                if near:
                    _, _, data, offsets = next(slices(pa.array([" ".join(near)])))
                    words = word_hashes(data, offsets)[0].view(np.int64).tolist()
                    value = _hashed(text[start:end])
                    rows.update((value, word, key) for word in words)
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["value", "word", "key"])


def _texts_with(wanted: np.ndarray, most: np.ndarray):
    """Hashes of the different texts that have each word of ``wanted``.  Of a word in more than ``most`` texts, one more is enough to rule it out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), dtype=np.int64)
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                new = np.zeros(end - first, dtype=bool)
                for row, key in enumerate(keys[first:end].tolist()):
                    if key not in seen:
                        seen.add(key)
                        new[row] = True
                hashes, rows = word_hashes(data, offsets)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = np.flatnonzero((wanted[place] == hashes) & np.repeat(new, np.diff(rows)) & (totals[place] <= most[place]))
                owner = np.searchsorted(rows, hit, side="right") - 1
                word, owner = np.divmod(np.unique(place[hit] * len(new) + owner), len(new))
                nth = np.arange(len(word)) - np.searchsorted(word, word)
                few = totals[word] + nth <= most[word]
                word, owner = word[few], owner[few]
                np.add.at(totals, word, 1)
                yield pa.RecordBatch.from_arrays([pa.array(wanted[word].view(np.int64)), pa.array(keys[first:end][owner])], ["word", "key"])

    return find


def _blocks(words: DataFrame) -> Iterator[pa.Table]:
    """The table in parts of about ``BLOCK_TERMS`` rows, each by its words' hashes, which are distinct."""
    blocks = words.count() // BLOCK_TERMS + 1
    for block in range(blocks):
        rows = words.where(F.pmod("word", F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            yield rows.take(np.argsort(_hashes(rows)))


def _hashes(rows: pa.Table) -> np.ndarray:
    return rows["word"].to_numpy().view(np.uint64)


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``word, bits``: hashes of words that give a protected value away, and by how much.

    ``bits`` is the pointwise information: how much likelier the value is in a text with
    the word than in any.  Everything is counted in different texts, so that copies of a
    document change nothing.  All documents are counted."""
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    near = materialize(texts.mapInArrow(_neighbours, "value long, word long, key long").distinct(), "near_values")
    pairs = near.groupBy("value", "word").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= LEAST_TEXTS)
    pairs = materialize(pairs, "telling_pairs")
    values = near.groupBy("value").agg(F.count_distinct("key").alias("with_value"))
    found = docs.sparkSession.createDataFrame([], "word long, key long")
    for wanted in _blocks(pairs.groupBy("word").agg(F.max("together").alias("together"))):
        most = np.floor(wanted["together"].to_numpy() / LEAST_SHARE).astype(np.int64)
        found = found.unionByName(texts.mapInArrow(_texts_with(_hashes(wanted), most), "word long, key long"))
    counts = found.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    share = F.least(F.col("together") / F.col("texts"), F.lit(1.0))
    bits = F.log2(share * F.lit(max(texts.select("key").distinct().count(), 1)) / F.col("with_value"))
    telling = pairs.join(counts, "word").join(values, "value").where((share >= LEAST_SHARE) & (bits > 0))
    return materialize(telling.groupBy("word").agg(F.max(bits).alias("bits")), "revealing_terms")


def _span_finder(terms: np.ndarray | None, known: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans = [known_spans(text or "") for text in texts] if known else [
                [(s["rank"], s["start"], s["end"]) for s in own] for own in batch.column(2).to_pylist()
            ]
            for first, _, data, offsets in slices(batch.column(1)) if terms is not None else ():
                hashes, rows = word_hashes(data, offsets)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                starts, ends, _ = word_bounds(data, offsets)
                for word in np.flatnonzero(terms[place] == hashes):
                    row = int(np.searchsorted(rows, word, side="right")) - 1
                    raw = data[offsets[row] : ends[word]].tobytes()
                    start, end = len(raw[: starts[word] - offsets[row]].decode()), len(raw.decode())
                    if not any(a < end and start < b for _, a, b in spans[first + row]):
                        spans[first + row].append((len(KINDS) - 1, start, end))
            made = [[{"rank": r, "start": a, "end": b} for r, a, b in own] for own in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(made, kind)], ["doc_id", "text", "spans"])

    return find


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for each row of ``docs``: places of personal data and of revealing terms.

    Spans have the ``rank`` of their kind in ``KINDS``, ``start`` and ``end`` (characters,
    end exclusive), by kind and then start; terms don't overlap other spans.  A null text
    has none.  Repeated rows are searched one by one; other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = [_hashes(terms) for terms in _blocks(revealing_terms(docs).select("word"))] or [None]
    schema = f"doc_id long, text string, spans {_SPANS}"
    found = docs.mapInArrow(_span_finder(blocks[0], True), schema)
    for terms in blocks[1:]:
        found = found.mapInArrow(_span_finder(terms, False), schema)
    return found.withColumn("spans", F.array_sort("spans"))


def scrub(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with each span of personal data replaced by its kind, as in ``[email]``.  Where spans overlap, the first one counts; a null text stays null."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["rank"])))
    none = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    labels = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def add(state, span):
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        label = F.get(labels, span["rank"])
        replaced = F.struct(F.concat(state["text"], kept, label).alias("text"), span["end"].alias("at"))
        return F.when(span["start"] < state["at"], state).otherwise(replaced)

    rest = lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.char_length("text")))
    return private_spans(docs).select("doc_id", F.aggregate(ordered, none, add, rest).alias("text"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: how much of each known kind, a digest of those places, and all places."""
    found = private_spans(read_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])))
    of_rank = lambda rank: lambda span: span["rank"] == rank
    known = F.filter("spans", lambda s: s["rank"] < len(KINDS) - 1)
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", of_rank(rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:-1])],
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
