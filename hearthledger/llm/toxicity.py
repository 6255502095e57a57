"""A toxicity score from hashed word n-grams and skip-grams.

The model is a logistic regression trained by FTRL-proximal: each weight has
its own learning rate, and an L1 penalty keeps most at exactly zero, so the
weights are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.words import U64, Words, mix, slices

BITS = 20
TRAINING_ROWS = 20_000
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 0.0
EPOCHS = 8
# Features found in less than one of so many training documents are left out.
RARE = 400


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts and where each text's begin: words, pairs and pairs with a word between."""
    # Punctuation at either end of a word is not part of it.
    words = Words(column, lower=True)
    data, starts, ends = words.data, words.starts, words.ends
    mark = (data < 48) | ((data > 57) & (data < 97)) | ((data > 122) & (data < 128))
    words.starts = starts + (mark[starts] & (ends - starts > 1)) if len(starts) else starts
    while len(words.ends) and (cut := mark[words.ends - 1] & (words.ends - words.starts > 1)).any():
        words.ends = words.ends - cut
    h = words.hashes()
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    slots, owners = [h], [text]
    for gap in (1, 2):
        if len(h) > gap:
            same = text[gap:] == text[:-gap]
            slots.append(mix(h[:-gap] * U64(2 * gap + 1) + h[gap:])[same])
            owners.append(text[gap:][same])
    slots, owners = np.concatenate(slots) >> U64(64 - BITS), np.concatenate(owners)
    key = np.unique(owners.astype(np.int64) << BITS | slots.astype(np.int64))
    return key & ((1 << BITS) - 1), np.searchsorted(key, np.arange(len(column) + 1) << BITS)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights (slot, weight) that are not zero; slot -1 is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows: list[tuple[np.ndarray, int]] = []
    for piece in slices(batches, "text"):
        slots, first = _features(piece.column("text"))
        labels = piece.column("label").to_pylist()
        rows += [(np.append(slots[a:b], 1 << BITS), y) for a, b, y in zip(first[:-1], first[1:], labels, strict=True)]

    # Features of few documents say little about others.
    common = np.bincount(np.concatenate([i for i, _ in rows]), minlength=len(z)) > max(2, len(rows) // RARE) if rows else np.zeros(len(z), bool)
    rows = [(i[common[i]], y) for i, y in rows]

    def weights(i: np.ndarray) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * L1) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        return np.where(np.abs(z[i]) <= L1, 0, w)

    # Both labels pull alike, however rare one is.
    ones = sum(y for _, y in rows)
    pull = max(1.0, (len(rows) - ones) / max(ones, 1))
    order = np.random.Generator(np.random.PCG64(1))
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            i, y = rows[k]
            w = weights(i)
            g = (float(_probability(w.sum())) - y) * (pull if y else 1.0)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w)
    yield pa.record_batch([pa.array(kept, pa.int32()), pa.array(w[kept], pa.float64())], names=["slot", "weight"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a model for documents (doc_id, text) and their labels (doc_id, label 0 or 1).

    It learns from at most ``rows`` labels, chosen by a hash of their doc_id
    and as far as possible half of each kind. Null labels are not used.
    Without any labelled document all weights are zero.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    half = [labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for y in (0, 1)]
    # The choice has at most ``rows`` small rows, so texts are read in place and only those chosen are moved.
    chosen = F.broadcast(half[0].unionByName(half[1]))
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    found = labelled.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(_train, "slot int, weight double").toArrow()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[found.column("slot").to_numpy()] = found.column("weight").to_numpy()
    return weights


def scored(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """Score whole texts (doc_id long, text): doc_id, score from 0 to 1, and predicted, 1 from ``threshold``.

    Null and blank texts get the score of a text without features. Repeated
    rows are returned as often as they occur. Other columns are ignored.
    """
    slots = np.flatnonzero(weights)
    values = weights[slots]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1, np.float32)
        table[slots] = values
        for piece in slices(batches, "text"):
            found, first = _features(piece.column("text"))
            total = np.concatenate([[0], np.cumsum(table[found], dtype=np.float64)])
            score = _probability(total[first[1:]] - total[first[:-1]] + table[-1])
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")
