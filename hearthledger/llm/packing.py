"""Packing of tokenised documents into sequences of limited length.

Documents follow each other in the order in which they are stored. A dynamic
program chooses where sequences end: at the end of a document, else of a
sentence, else anywhere, so that padding and cut penalties together are
smallest. The best start for each end is the head of a monotone queue, so the
work grows with the number of places to cut.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.words import Words, runs, slices

# Penalties in tokens of padding: a cut within a document after a sentence, and within a sentence.
SENTENCE_CUT = 8
WORD_CUT = 64
# Where no sentence ends, a cut is possible every so many tokens.
GAP = 128
_SENTENCE_ENDS = (b".", b"!", b"?", b".\"", "。".encode(), "…".encode())
_MOST_WORDS = 1_500_000


class _WordIds:
    """Token ids by word. White space always parts tokens, so a word has the same ids in every text."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.clear()

    def clear(self) -> None:
        # The empty word stands for the end of a text.
        self.index: dict[bytes, int] = {b"": 0}
        self.counts, self.first, self.flags = np.array([1]), np.array([0]), np.array([2], np.int8)
        self.ids = np.array([self.end_id], np.uint32)

    def _learn(self, new: list[bytes]) -> None:
        # A full stop or comma after a letter is always a token of its own.
        closed = [len(w) > 1 and w[-1] in b".," and 97 <= w[-2] <= 122 for w in new]
        bare = [w[:-1] if c else w for w, c in zip(new, closed, strict=True)]
        fresh = list({*bare, b".", b","}.difference(self.index))
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in fresh], add_special_tokens=False)]
        self._add(fresh, np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32))
        marked = [w for w, c in zip(new, closed, strict=True) if c]
        if marked:
            at = np.fromiter((self.index[w[:-1]] for w in marked), np.int64, len(marked))
            counts = self.counts[at] + 1
            ends = np.cumsum(counts)
            ids = self.ids[np.minimum(np.repeat(self.first[at], counts) + runs(counts), len(self.ids) - 1)]
            ids[ends - 1] = self.ids[self.first[[self.index[w[-1:]] for w in marked]]]
            self._add(marked, counts, ids)

    def _add(self, words: list[bytes], counts: np.ndarray, ids: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.counts), len(self.counts) + len(words)), strict=True))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.flags = np.concatenate([self.flags, np.array([w.endswith(_SENTENCE_ENDS) for w in words], np.int8)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the texts one after another, each closed by the end id; the ends of words and what ends there: 2 a text, 1 a sentence."""
        if len(self.index) > _MOST_WORDS:
            self.clear()
        new = list(set().union(*texts).difference(self.index))
        if new:
            self._learn(new)
        closed = chain.from_iterable(chain(words, (b"",)) for words in texts)
        at = np.fromiter(map(self.index.__getitem__, closed), np.int64)
        counts = self.counts[at]
        return self.ids[np.repeat(self.first[at], counts) + runs(counts)], np.cumsum(counts), self.flags[at]


_encoders: dict[tuple[str, int], _WordIds] = {}


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Ends of sequences of at most ``length`` tokens with the least padding and penalties.

    ``places`` are ascending positions, no further apart than ``length``,
    where a sequence may end. The last end chosen is within ``length`` of the
    last place; what follows it is left for the next call.
    """
    at, extra = [0, *places.tolist()], [0, *penalties.tolist()]
    cost, back = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        cost[j] = total = cost[i] + length - here + at[i] + extra[j]
        back[j] = i
        total += here
        while queue and cost[queue[-1]] + at[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    last = min((j for j in range(len(at) - 1, 0, -1) if at[-1] - at[j] < length), key=lambda j: cost[j], default=0)
    ends = []
    while last:
        ends.append(at[last])
        last = back[last]
    return ends[::-1]


def _places(ends: np.ndarray, flags: np.ndarray, start: int, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut after ``start`` and their penalties."""
    some = flags > 0
    at, penalty = ends[some], np.where(flags[some] == 2, 0, SENTENCE_CUT)
    before = np.concatenate([[start], at[:-1]])
    more = np.maximum(at - before - 1, 0) // gap
    between = np.repeat(before, more) + (runs(more) + 1) * gap
    at, penalty = np.concatenate([at, between]), np.concatenate([penalty, np.full(len(between), WORD_CUT)])
    order = np.argsort(at, kind="stable")
    return at[order], penalty[order]


def _packed(path: str, length: int, end_id: int):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get((path, end_id))
        if encoder is None:
            encoder = _encoders[path, end_id] = _WordIds(path, end_id)
        sequence = TaskContext.get().partitionId() << 32
        # What is not packed yet: ids, places to cut, and the documents' ids, first positions and sizes.
        ids, places, penalties = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs: list = []
        begins, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def pieces(ends: list[int]) -> pa.RecordBatch:
            nonlocal ids, places, penalties, docs, begins, sizes, sequence
            upto, stops = ends[-1], np.array(ends)
            cuts = np.unique(np.concatenate([[0], stops, begins[(begins > 0) & (begins < upto)]]))
            a, b = cuts[:-1], cuts[1:]
            doc = np.searchsorted(begins, a, "right") - 1
            number = np.searchsorted(stops, a, "right")
            crc = [zlib.crc32(ids[i:j].tobytes()) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
            columns = [
                pa.array([docs[i] for i in doc], pa.int64()), a - begins[doc], b - a, pa.array(crc, pa.int64()), sizes[doc],
                sequence + number, a - np.concatenate([[0], stops])[number],
            ]
            sequence += len(ends)
            left = int(np.searchsorted(begins + sizes, upto, "right"))
            ids, docs, begins, sizes = ids[upto:], docs[left:], begins[left:] - upto, sizes[left:]
            later = places > upto
            places, penalties = places[later] - upto, penalties[later]
            return pa.record_batch([pa.array(c) for c in columns], names=names)

        for piece in slices(batches, "text"):
            words = Words(piece.column("text"), lower=True)
            if b"<|" in words.data.tobytes():
                words = Words(piece.column("text"))  # special tokens are written in lower case only
            new, ends, flags = encoder.encode([words.texts(i) for i in range(piece.num_rows)])
            closes = ends[flags == 2] + len(ids)
            at, penalty = _places(ends + len(ids), flags, len(ids), min(GAP, length))
            places, penalties = np.concatenate([places, at]), np.concatenate([penalties, penalty])
            docs += piece.column("doc_id").to_pylist()
            opens = np.concatenate([[len(ids)], closes[:-1]])
            begins, sizes = np.concatenate([begins, opens]), np.concatenate([sizes, closes - opens])
            ids = np.concatenate([ids, new])
            ends = choose_cuts(places, penalties, length)
            if ends:
                yield pieces(ends)
        if len(ids):
            # The rest needs no padding when it is cut at powers of two.
            ends, rest = [], len(ids)
            while rest:
                step = min(length, 1 << (rest.bit_length() - 1))
                ends.append((ends[-1] if ends else 0) + step)
                rest -= step
            yield pieces(ends)

    return run


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents (doc_id long, text) into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a vocabulary file whose tokens never span
    white space; every executor reads it. ``end_id`` closes each document.
    ``length`` is a power of two. Each input partition is packed by itself
    and in order, so no text is shuffled.

    Returns the pieces of documents: doc_id, start (the document's tokens
    before it), length, ids_crc32 (checksum of its ids as little-endian
    32-bit values), doc_tokens, sequence_id and offset in the sequence.

    Null and blank texts are documents of the end id alone. A null doc_id is
    passed through. Repeated rows are packed as often as they occur. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.mapInArrow(_packed(tokenizer, length, end_id), schema)
