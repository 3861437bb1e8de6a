"""Toxic spans and scores of documents, by a linear-chain conditional random field.

Words are weighed by how much more often they, or words that begin alike, occur
in documents labelled toxic.  Words of toxic documents with a high weight are
labelled toxic tokens, all others clean, and from these the field learns how far to
trust a weight and how toxic words follow each other.  Its forward-backward
marginals give the offending spans, and a document's score is a logistic function
of the toxic tokens expected in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.labels import held_out, training_rows
from crashlens.llm.words import prefix_hashes, slices, word_bounds
from crashlens.session import materialize
from crashlens.sources.tables import read_table

TRAINING_DOCUMENTS = 10_000
PREFIX_BYTES = (4, 5, 6, 8, 64)
WINDOW = 64
FIELD_WINDOWS = 5_000
STRONG = 3.0  # weight from which a word of a toxic document is labelled toxic
_SCHEMA = "doc_id long, score double, toxic_words double, spans array<struct<start:int,end:int,chance:float>>"


@dataclass
class ToxicityModel:
    """What is learned: word weights by hash, the field's parameters, and the document score's."""

    hashes: np.ndarray
    weights: np.ndarray
    field: np.ndarray
    score: np.ndarray


def word_weights(hashes: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest weight among a word's beginnings, 0 if none is known."""
    best = np.zeros(hashes.shape[1], dtype=np.float32)
    if len(known) == 0:
        return best
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[known >> np.uint64(44)] = True
    for row in hashes:
        at = np.flatnonzero(maybe[row >> np.uint64(44)])
        place = np.minimum(np.searchsorted(known, row[at]), len(known) - 1)
        hit = known[place] == row[at]
        best[at[hit]] = np.maximum(best[at[hit]], weights[place[hit]])
    return best


def _factors(weights: np.ndarray, field: np.ndarray) -> tuple[np.ndarray, float, float]:
    """What each word speaks for being toxic, and the gains of staying clean and toxic, as factors."""
    bias, factor, clean, toxic = field
    emit = np.exp(np.clip(bias + factor * np.nan_to_num(weights), -30, 30))
    return emit, np.exp(clean), np.exp(toxic)


def _start(field: np.ndarray) -> np.ndarray:
    """The message into a text's first word: it leaves both states as they are."""
    clean, toxic = np.exp(field[2:])
    return np.linalg.lstsq(np.array([[clean, 1], [1, toxic]]), np.ones(2), rcond=None)[0]


def chain(
    weights: np.ndarray, field: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over rows of word weights (NaN: no word).

    ``field`` holds the toxic state's bias, the factor of a word's weight, and the
    gains of staying clean and staying toxic.  ``before`` and ``after`` are the messages
    from the words around a row (2 x rows); without them a row is a whole text.  Returns each word's chance to be
    toxic, the chance that it and the word before are both toxic, and both clean."""
    rows, steps = weights.shape
    word = ~np.isnan(weights)
    emit, stay_clean, stay_toxic = _factors(weights, field)
    forward = np.empty((steps, 2, rows))
    backward = np.ones((steps, 2, rows))
    if after is not None:
        backward[-1] = after
    for i in range(steps):
        a, b = forward[i - 1] if i else before if before is not None else np.repeat(_start(field)[:, None], rows, axis=1)
        passed = np.stack([a * stay_clean + b, (a + b * stay_toxic) * emit[:, i]])
        forward[i] = np.where(word[:, i], passed / passed.sum(axis=0), (a, b))
    both = np.zeros((2, rows, steps))
    for i in range(steps - 1, 0, -1):
        a, b = backward[i, 0], backward[i, 1] * emit[:, i]
        backward[i - 1] = np.where(word[:, i], (a * stay_clean + b, a + b * stay_toxic), backward[i])
        total = (forward[i - 1] * backward[i - 1]).sum(axis=0)
        both[0, :, i] = forward[i - 1, 1] * stay_toxic * b / total
        both[1, :, i] = forward[i - 1, 0] * stay_clean * a / total
        backward[i - 1] /= backward[i - 1].sum(axis=0)
    joint = forward * backward
    return (joint[:, 1] / joint.sum(axis=1)).T, both[0], both[1]


def _messages(rows: np.ndarray, field: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The messages into each window from both sides, for texts of ``counts`` windows.

    What a window does to a message is a 2 x 2 matrix, so they are carried from window to window."""
    emit, stay_clean, stay_toxic = _factors(rows, field)
    word = ~np.isnan(rows)
    carried = np.repeat(np.eye(2)[:, :, None], len(rows), axis=2)
    for i in range(rows.shape[1]):
        a, b = carried
        carried = np.where(word[:, i], np.stack([a * stay_clean + b, (a + b * stay_toxic) * emit[:, i]]), carried)
        carried /= carried.sum(axis=(0, 1))
    before, after = np.repeat(_start(field)[:, None], len(rows), axis=1), np.ones((2, len(rows)))
    end = 0
    for count in counts:
        first, end = end, end + count
        for i in range(first + 1, end):
            message = carried[:, :, i - 1] @ before[:, i - 1]
            before[:, i] = message / message.sum()
        for i in range(end - 1, first, -1):
            message = carried[:, :, i].T @ after[:, i]
            after[:, i - 1] = message / message.sum()
    return before, after


def windows(weights: np.ndarray) -> np.ndarray:
    """A document's word weights in rows of ``WINDOW``, the last one filled up with NaN."""
    padded = np.full(-(-max(len(weights), 1) // WINDOW) * WINDOW, np.nan, dtype=np.float32)
    padded[: len(weights)] = weights
    return padded.reshape(-1, WINDOW)


def fit_field(rows: np.ndarray, toxic: np.ndarray, turns: int = 200) -> np.ndarray:
    """Maximise the labelled tokens' likelihood by gradient steps; ``toxic`` marks the toxic ones."""
    field = np.array([-4.0, 1.0, 0.5, 0.5])
    word = ~np.isnan(rows)
    pairs = word[:, 1:] & word[:, :-1]
    value = np.nan_to_num(rows)
    count = max(word.sum(), 1)
    speed = np.zeros(4)
    square = np.zeros(4)
    for turn in range(1, turns + 1):
        chance, both_toxic, both_clean = chain(rows, field)
        missing = (toxic - chance) * word
        slope = np.array([
            missing.sum(),
            (missing * value).sum(),
            ((~toxic[:, 1:] & ~toxic[:, :-1]) * pairs).sum() - (both_clean[:, 1:] * pairs).sum(),
            ((toxic[:, 1:] & toxic[:, :-1]) * pairs).sum() - (both_toxic[:, 1:] * pairs).sum(),
        ]) / count - 1e-5 * field
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        field += 0.1 * speed / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return field


def _chances(documents: list[np.ndarray], field: np.ndarray) -> list[np.ndarray]:
    """For each document, each word's chance to be toxic, given all of its words."""
    if not documents:
        return []
    cut = [windows(weights) for weights in documents]
    rows = np.concatenate(cut)
    chance = np.zeros(rows.shape)
    before, after = _messages(rows, field, [len(c) for c in cut])
    for at in range(0, len(rows), 4096):
        some = slice(at, at + 4096)
        chance[some] = chain(rows[some], field, before[:, some], after[:, some])[0]
    parts = np.split(chance, np.cumsum([len(c) for c in cut])[:-1])
    return [part.ravel()[: len(weights)] for part, weights in zip(parts, documents)]


def _signs(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's score depends on: toxic words expected, and their share."""
    return np.stack([np.ones(len(words)), np.log1p(toxic_words * 10), np.sqrt(toxic_words / np.maximum(words, 1))])


def fit_score(signs: np.ndarray, toxic: np.ndarray, turns: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps."""
    line = np.zeros(len(signs))
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(line @ signs, -30, 30)))
        curve = (signs * np.maximum(chance * (1 - chance), 1e-6)) @ signs.T + 1e-2 * np.eye(len(signs))
        line += np.clip(np.linalg.solve(curve, signs @ (toxic - chance) - 1e-2 * line), -2, 2)
    return line


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for first, _, data, offsets in slices(batch.column(0)):
            hashes, rows = prefix_hashes(data, offsets, PREFIX_BYTES)
            for i in range(len(rows) - 1):
                own = np.unique(hashes[:, rows[i] : rows[i + 1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(np.full(len(own), labels[first + i], dtype=np.int32))], ["hash", "label"]
                )


def _weigher(hashes: np.ndarray, weights: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(0)):
                found, rows = prefix_hashes(data, offsets, PREFIX_BYTES)
                best = word_weights(found, hashes, weights)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(first, end - first),
                        pa.array([best[rows[i] : rows[i + 1]].tobytes() for i in range(end - first)]),
                    ],
                    ["label", "weights"],
                )

    return weigh


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``documents`` labelled rows of ``labels`` (``doc_id``, ``toxic``) that aren't held out.

    Half of them give the word weights, the other half the score and, with at most
    ``FIELD_WINDOWS`` windows of words, the field.
    The driver gets the weights of words that three toxic documents of the first half
    have, and one number for each word of the second half.  Without toxic or without clean examples, all scores are low."""
    rows = materialize(training_rows(docs, labels, "toxic", documents), "toxicity_examples")
    half = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2))
    first, second = rows.where(half == 0), rows.where(half == 1)
    toxic, clean = first.agg(F.count_if(F.col("label") == 1) + 1, F.count_if(F.col("label") == 0) + 1).first()
    weight = F.log((F.col("toxic") + 0.1) / F.lit(toxic)) - F.log((F.col("clean") + 0.5) / F.lit(clean))
    lexicon = (
        first.select("text", "label")
        .mapInArrow(_beginnings, "hash long, label int")
        .groupBy("hash")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .where("toxic >= 3")
        .select("hash", weight.alias("weight"))
        .where("weight > 1")
        .collect()
    )
    hashes = np.array([r.hash for r in lexicon], dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, weights = hashes[order], np.array([r.weight for r in lexicon], dtype=np.float32)[order]

    examples = second.select("text", "label").mapInArrow(_weigher(hashes, weights), "label int, weights binary").collect()
    examples.sort(key=lambda r: (r.weights, r.label))  # so that the order of files changes nothing
    if not examples:
        return ToxicityModel(hashes, weights, np.array([-4.0, 1.0, 0.5, 0.5]), np.array([-3.0, 2.0, 0.0]))
    values = [np.frombuffer(r.weights, dtype=np.float32) for r in examples]
    truth = np.array([r.label for r in examples], dtype=bool)
    cut = [windows(v) for v in values]
    busy = [np.nan_to_num(c).max(axis=1) > 0 for c in cut]
    tokens = np.concatenate([c[b] for c, b in zip(cut, busy)])
    of_toxic = np.concatenate([np.full(b.sum(), t) for b, t in zip(busy, truth)])
    step = len(tokens) // FIELD_WINDOWS + 1
    tokens, of_toxic = tokens[::step], of_toxic[::step]
    field = fit_field(tokens, (np.nan_to_num(tokens) >= STRONG) & of_toxic[:, None])
    expected = np.array([chance.sum() for chance in _chances(values, field)])
    score = fit_score(_signs(expected, np.array([len(v) for v in values])), truth)
    return ToxicityModel(hashes, weights, field, score)


def _scorer(model: ToxicityModel):
    hashes, weights, field, line = model.hashes, model.weights, model.field, model.score

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                found, rows = prefix_hashes(data, offsets, PREFIX_BYTES)
                best = word_weights(found, hashes, weights)
                expected, spans = np.zeros(end - first), [[] for _ in range(end - first)]
                filled = np.flatnonzero(rows[:-1] < rows[1:])
                top = np.zeros(end - first)
                if len(filled):
                    top[filled] = np.maximum.reduceat(best, rows[filled])
                busy = np.flatnonzero(top > 0)
                starts, ends, _ = word_bounds(data, offsets) if len(busy) else (None, None, None)
                for i, chance in zip(busy, _chances([best[rows[i] : rows[i + 1]] for i in busy], field)):
                    expected[i] = chance.sum()
                    bad = np.flatnonzero(np.diff(np.concatenate([[0], chance >= 0.5, [0]])))
                    if len(bad):
                        begins = (data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80
                        characters = np.concatenate([[0], np.cumsum(begins)])
                        spans[i] = [
                            {
                                "start": int(characters[starts[rows[i] + a] - offsets[i]]),
                                "end": int(characters[ends[rows[i] + b - 1] - offsets[i]]),
                                "chance": float(chance[a:b].max()),
                            }
                            for a, b in bad.reshape(-1, 2)
                        ]
                scores = 1 / (1 + np.exp(-np.clip(line @ _signs(expected, np.diff(rows)), -30, 30)))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(scores), pa.array(expected), pa.array(spans, kind)],
                    ["doc_id", "score", "toxic_words", "spans"],
                )

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, toxic_words, spans`` for each row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are the offending places in characters, end exclusive, each with its
    surest word's chance.  Null and empty texts have no spans and the lowest score.
    Repeated rows are scored one by one; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scorer(model), _SCHEMA)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more.

    Rows that share an id stay or go together; a row without an id stays."""
    gone = score_toxicity(docs, fit(docs, labels)).where(F.col("score") >= threshold).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and prediction, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
