"""Removal of long passages that repeat an earlier one.

The search works level by level on word windows. At the first level only a
few windows of half the wanted length are looked at: of every run of such
windows that one long window covers, the one with the smallest hash, so equal
long windows always choose the same. Where a chosen window occurs once, no
long window around it repeats. Only those that do repeat are extended to
twice the length, and the extended windows decide what is removed. Still
longer windows would cover no further words, so the search ends there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearthledger.llm.tables import with_marks
from hearthledger.llm.words import U64, Words, inside, mix, slices, windows

_FOUND = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("pos", pa.int32()), ("known", pa.bool_())])
_LAST = U64(2**64 - 1)


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half-length windows, the smallest within each long window, and which long windows lie in one text."""
    hashes = words.hashes()
    half = windows(hashes, length // 2)
    span = length - length // 2 + 1
    least = _least(half, span) if len(half) >= span else np.zeros(0, U64)
    return half, least, inside(words.first, length, len(least))


def _found(keys: np.ndarray, ids: np.ndarray, pos: np.ndarray, first_known: bool) -> pa.RecordBatch:
    """Rows of windows, with repeats within these rows settled at once.

    Of equal keys one row keeps the key, so a very frequent window adds one
    row per piece of input to the rows compared later; the others are known
    to repeat and get keys of their own, which spread over all tasks. A window
    that occurs again at its own place comes from a repeated row and counts once.
    """
    order = np.lexsort((pos, ids, keys))
    keys, ids, pos = keys[order], ids[order], pos[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]) | (pos[1:] != pos[:-1])
    keys, ids, pos = keys[new], ids[new], pos[new]
    later = np.zeros(len(keys), bool)
    later[1:] = keys[1:] == keys[:-1]
    known = later.copy()
    if first_known:
        known[:-1] |= later[1:]
    keys = np.where(later, mix(keys + mix(ids.astype(U64)) + pos.astype(U64)), keys)
    return pa.record_batch([keys.view(np.int64), ids, pos.astype(np.int32), known], schema=_FOUND)


def _owners(words: Words, piece: pa.RecordBatch, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """doc_id and position within the text of words given by their place in the piece."""
    text = np.searchsorted(words.first, at, "right") - 1
    return piece.column("doc_id").to_numpy(zero_copy_only=False)[text].astype(np.int64), at - words.first[text]


def _chosen(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece.column("text"))
            half, least, valid = _anchors(words, length)
            if not valid.any():
                continue
            # A window is chosen if it is the smallest of some long window around it.
            span = len(half) - len(least) + 1
            edge = np.full(span - 1, _LAST, U64)
            largest = ~_least(np.concatenate([edge, np.where(valid, ~least, _LAST), edge]), span)
            picked = np.flatnonzero(largest == half)
            yield _found(half[picked], *_owners(words, piece, picked), True)

    return run


def _extended(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece.column("text"))
            half, least, valid = _anchors(words, length)
            marks = piece.column("marks")
            counts = marks.value_lengths().fill_null(0).to_numpy()
            at = marks.flatten().to_numpy() + np.repeat(words.first[:-1], counts)
            repeated = np.unique(half[at[at < len(half)]])
            if not len(repeated) or not valid.any():
                continue
            place = np.minimum(np.searchsorted(repeated, least), len(repeated) - 1)
            starts = np.flatnonzero(valid & (repeated[place] == least))
            yield _found(windows(words.hashes(), length)[starts], *_owners(words, piece, starts), False)

    return run


def _cut(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            totals, removed, kept = [], [], []
            for text, marks in zip(piece.column("text"), piece.column("marks"), strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if marks.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(marks.values.to_numpy())
                    starts = starts[starts <= len(words) - length]
                    change[starts] += 1
                    change[starts + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([piece.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], schema=schema)

    return run


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Cut every word that lies in a window of ``length`` words which also starts earlier.

    Earlier means in a document (doc_id long, text) with a smaller id, or
    before it in the same document. Windows are judged on the texts as given.
    Returns per document doc_id, n_words, n_removed and kept, the remaining
    words joined by single spaces.

    Null and blank texts have no words. Documents with a null doc_id are
    returned whole and are not compared. Repeated rows are one document,
    returned as often as it occurs. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null")
    columns = "key long, doc_id long, pos int, known boolean"
    chosen = named.mapInArrow(_chosen(length), columns)
    span = W.partitionBy("key")
    place = F.struct("doc_id", "pos")
    repeated = (
        chosen.withColumns({"low": F.min(place).over(span), "high": F.max(place).over(span)})
        .where("known or low <> high")
        .select("doc_id", "pos")
    )
    starts = with_marks(named, repeated, only=True).select("doc_id", "text", "marks").mapInArrow(_extended(length), columns)
    later = starts.withColumn("low", F.min(place).over(span)).where(F.col("known") | (place > F.col("low"))).select("doc_id", "pos")
    return with_marks(docs, later).select("doc_id", "text", "marks").mapInArrow(
        _cut(length), "doc_id long, n_words long, n_removed long, kept string"
    )
