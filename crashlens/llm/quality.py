"""Text quality, learned from good examples and unlabelled text.

Known good documents are trusted; all other text is a mix of good and bad.  With
the share of good text estimated from the labels, the risk on bad text is what the
mix's risk has beyond the good share's.  That difference can't be below zero in
truth, so where a step would make it so, the step is turned back (non-negative
positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.labels import held_out, training_rows
from crashlens.llm.words import slices, word_bounds, word_hashes
from crashlens.sources.tables import read_table

TRAINING_DOCUMENTS = 10_000
THRESHOLD = 0.3
# Bytes whose share of a text is a feature.
_GROUPS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32,), "line": (10,),
    "stop": b".,;:", "mark": b"!?", "symbol": b"#$%&*@^~", "bar": b"|<>{}[]\\=_/", "other": range(128, 256),
}


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text: what it is made of, and how much it repeats itself."""
    sizes = np.maximum(np.diff(offsets), 1)
    columns = [np.log1p(np.diff(offsets))]
    for group in _GROUPS.values():
        table = np.zeros(256, dtype=np.int64)
        table[list(group)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        columns.append(np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / sizes))
    hashes, rows = word_hashes(data, offsets)
    starts, ends, _ = word_bounds(data, offsets)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    words = np.maximum(np.diff(rows), 1)
    columns.append((lengths[rows[1:]] - lengths[rows[:-1]]) / words)
    distinct, common, again = np.zeros((3, len(sizes)))
    for i in np.flatnonzero(np.diff(rows)):
        own = hashes[rows[i] : rows[i + 1]]
        times = np.unique(own, return_counts=True)[1]
        distinct[i], common[i] = len(times) / len(own) ** 0.9, times.max() / len(own)
        pairs = own[:-1] * np.uint64(3) + own[1:]
        again[i] = 1 - len(np.unique(pairs)) / max(len(pairs), 1)
    return np.column_stack([*columns, distinct, common, again])


@dataclass
class QualityModel:
    """Means and spreads of the features, and the layers of the scoring function."""

    means: np.ndarray
    spreads: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.means, self.spreads, self.inner, self.outer


def _hidden(features: np.ndarray, means: np.ndarray, spreads: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = np.column_stack([np.clip((features - means) / spreads, -8, 8), np.ones(len(features))])
    return scaled, np.column_stack([np.tanh(scaled @ inner), np.ones(len(features))])


def fit_unlabelled(good: np.ndarray, mixed: np.ndarray, share: float, turns: int = 600, seed: int = 7) -> QualityModel:
    """Fit a small network to rows of good and of unlabelled examples; ``share`` of the latter are good."""
    means, spreads = mixed.mean(axis=0), mixed.std(axis=0) + 1e-6
    random = np.random.default_rng(seed)
    inner = random.normal(0, 0.3, (good.shape[1] + 1, 16))
    outer = random.normal(0, 0.1, 17)
    moments = [np.zeros_like(x) for x in (inner, outer, inner, outer)]
    for turn in range(1, turns + 1):
        slopes = []
        sides = []
        for rows in (good[random.integers(0, len(good), 1024)], mixed[random.integers(0, len(mixed), 1024)]):
            scaled, hidden = _hidden(rows, means, spreads, inner)
            sides.append((scaled, hidden, 1 / (1 + np.exp(-np.clip(hidden @ outer, -30, 30)))))
        (_, _, p_good), (_, _, p_mixed) = sides
        # Logistic losses: of good rows called bad, and of the bad part of the mix called good.
        bad_risk = -np.log(1 - p_mixed + 1e-9).mean() + share * np.log(1 - p_good + 1e-9).mean()
        if bad_risk >= 0:
            slopes = [share * (p_good - 1) - share * p_good, p_mixed]
        else:
            slopes = [share * p_good, -p_mixed]
        step_inner, step_outer = 1e-4 * inner, 1e-4 * outer
        for (scaled, hidden, _), slope in zip(sides, slopes):
            step_outer = step_outer + hidden.T @ slope / len(slope)
            step_inner = step_inner + scaled.T @ (slope[:, None] * outer[:-1] * (1 - hidden[:, :-1] ** 2)) / len(slope)
        for i, (layer, step) in enumerate(((inner, step_inner), (outer, step_outer))):
            moments[i] = 0.9 * moments[i] + 0.1 * step
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * step**2
            layer -= 0.01 * moments[i] / (1 - 0.9**turn) / (np.sqrt(moments[i + 2] / (1 - 0.99**turn)) + 1e-8)
    return QualityModel(means, spreads, inner, outer)


def _reader():
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(0)):
                rows = pa.array(list(_features(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows, batch.column(1).slice(first, end - first)], ["features", "label"])

    return read


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Learn from about ``documents`` labelled rows of ``labels`` (``doc_id``, ``quality``) that aren't held out,
    and as many documents of any kind.  The good share is that of the labelled rows.
    Without a good example or without documents there is no model."""
    rows = training_rows(docs, labels, "quality", documents).select("text", "label")
    total = max(docs.count(), 1)
    anyhow = docs.where(F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.lit(total)) < documents)
    read = lambda df: df.mapInArrow(_reader(), "features array<double>, label int").collect()
    labelled, mixed = read(rows), read(anyhow.select(F.coalesce("text", F.lit("")), F.lit(0)))
    good = np.array([r.features for r in labelled if r.label == 1])
    if not len(good) or not mixed:
        return None
    return fit_unlabelled(good, np.array([r.features for r in mixed]), min(len(good) / len(labelled), 0.99))


def _scorer(model: QualityModel | None):
    parts = model and model.parts()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                scores = np.full(end - first, 0.5)
                if parts:
                    means, spreads, inner, outer = parts
                    hidden = _hidden(_features(data, offsets), means, spreads, inner)[1]
                    scores = 1 / (1 + np.exp(-np.clip(hidden @ outer, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(scores)], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (``doc_id``, ``text``), higher for better text.

    Null texts count as empty, and get a score like any other.  Without a model every
    score is 0.5.  Repeated rows are scored one by one; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scorer(model), "doc_id long, score double"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and prediction, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
