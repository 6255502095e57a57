"""Stretches of text that repeat the same few words over and over.

Texts are cut into words and all texts of a piece of input share one suffix
array, in which suffixes of different texts never compare equal. Every LCP
value splits its interval of the array into two sides. Where a suffix of the
smaller side, moved by that many words, lands in the other side, a repeat of
two equal halves ends that cannot be moved to the right. Moving it to the left
as far as it goes gives the whole run. Looking at the smaller side alone keeps
the work near the number of words times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.words import U64, Words, mix, runs, slices

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("kept", pa.string())])
COLUMNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"


class Suffixes:
    """Suffix array of a sequence of values, with the ranks of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.n = n = len(values)
        # ranks[k][i] tells stretches of 2**k values apart by their first position i; past the end all are -1.
        self.ranks = [np.unique(values, return_inverse=True)[1].astype(np.int64)]
        while True:
            rank = self.ranks[-1]
            if n == 0 or rank.max() == n - 1:
                break
            step = 1 << (len(self.ranks) - 1)
            after = np.full(n, -1, np.int64)
            after[: max(n - step, 0)] = rank[step:]
            self.ranks.append(np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1])
        self.place = self.ranks[-1]
        self.order = np.empty(n, np.int64)
        self.order[self.place] = np.arange(n)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values are equal from each a and b (different positions) onwards."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a + length, b + length
            inside = np.maximum(x, y) + (1 << k) <= self.n
            same = inside & (self.ranks[k][np.where(inside, x, 0)] == self.ranks[k][np.where(inside, y, 0)])
            length += same.astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values are equal going back from just before each a and b."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a - length - (1 << k), b - length - (1 << k)
            inside = np.minimum(x, y) >= 0
            same = inside & (self.ranks[k][np.where(inside, x, 0)] == self.ranks[k][np.where(inside, y, 0)])
            length += same.astype(np.int64) << k
        return length


def _sides(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each split between neighbouring suffixes, the first and the end of its interval in the array."""
    values = lcp.tolist()
    n = len(values)
    first, end, open_ = [0] * n, [n + 1] * n, []
    for i, v in enumerate(values):
        while open_ and values[open_[-1]] > v:
            end[open_.pop()] = i + 1
        first[i] = open_[-1] + 1 if open_ else 0
        open_.append(i)
    return np.array(first, np.int64), np.array(end, np.int64)


def _squares(text: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every repeat of two equal halves that the next value breaks."""
    lcp = text.common_after(text.order[:-1], text.order[1:])
    split = np.flatnonzero(lcp > 0)
    if not len(split):
        return split, split
    first, end = _sides(lcp)
    # Split i parts the array places first..i from i+1..end-1.
    first, end, depth = first[split], end[split], lcp[split]
    left = split + 1 - first <= end - split - 1
    low, high = np.where(left, first, split + 1), np.where(left, split + 1, end)
    other_low, other_high = np.where(left, split + 1, first), np.where(left, end, split + 1)
    count = high - low
    here = text.order[np.repeat(low, count) + runs(count)]
    depth, other_low, other_high = np.repeat(depth, count), np.repeat(other_low, count), np.repeat(other_high, count)
    starts, halves = [], []
    for there, start in ((here + depth, here), (here - depth, here - depth)):
        ok = (there >= 0) & (there < text.n)
        place = text.place[np.where(ok, there, 0)]
        ok &= (place >= other_low) & (place < other_high)
        starts.append(start[ok])
        halves.append(depth[ok])
    return np.concatenate(starts), np.concatenate(halves)


def periodic(values: np.ndarray, least: int, times: int) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), by start, then period.

    A run is a longest stretch in which values one period apart are equal. It
    has at least ``least`` values and ``times`` (two or more) periods; of several
    periods the smallest counts.
    """
    if len(values) < 2:
        return np.zeros((0, 3), np.int64)
    text = Suffixes(values)
    start, period = _squares(text)
    end = start + 2 * period
    start = start - text.common_before(start, start + period)
    long = end - start >= np.maximum(least, times * period)
    found = np.stack([start, end - start, period], 1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece.column("text"))
            sizes = np.diff(words.first)
            # Equal words of different texts get different values.
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            found = periodic(mix(words.hashes() + mix(text_of.astype(U64) + U64(1))), least, times)
            owner = np.searchsorted(words.first, found[:, 0], "right") - 1
            # Everything after a run's first period goes.
            change = np.zeros(len(text_of) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
            texts = []
            for i in range(len(sizes)):
                each = words.texts(i)
                if bounds[i] < bounds[i + 1]:
                    each = [each[k] for k in np.flatnonzero(kept[words.first[i] : words.first[i + 1]])]
                texts.append(b" ".join(each).decode())
            rows = pa.StructArray.from_arrays(
                [pa.array(found[:, 0] - words.first[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])], fields=list(_RUN)
            )
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
            yield pa.record_batch([piece.column("doc_id"), pa.array(sizes, pa.int64()), lists, pa.array(texts, pa.string())], schema=_OUT)

    return run


def without_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Find runs of repeating words in each document (doc_id, text) and keep only their first period.

    Words are parted by ASCII white space. A run is a longest stretch of words
    in which words one period apart are the same, of at least ``least`` words
    and ``times`` periods (two or more). Returns per document doc_id, n_words,
    runs (an array of start, length and period in words, by start, then
    period) and kept, the remaining words joined by single spaces.

    Null, empty and blank texts have no words and no runs. Texts are searched
    whole, however long. Repeated rows and null ids are returned as they come;
    an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_collapsed(least, times), COLUMNS)
