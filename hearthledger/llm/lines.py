"""Removal of lines that nearly repeat an earlier line.

Lines are normalised and summed up in a SimHash. Two hashes that differ in
fewer bits than there are blocks agree in one block whole, so lines meet by
block. Lines with more changes meet by runs of three words: a changed word
breaks three runs at most, so in an order that all lines share, one of the
first runs of each stays whole. Unrelated lines often share a pair of words
but seldom three. Lines that meet are linked if the word sequences' edit
similarity is high enough. Of each connected group of lines
the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearthledger.llm.groups import linked_groups
from hearthledger.llm.tables import with_marks
from hearthledger.llm.words import U64, Words, mix, run_hashes, runs, slices, text_bytes
from hearthledger.sources.tables import stored

BLOCKS = 4
# Bytes that do not count: ASCII punctuation. Runs of digits count as one.
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
# Letters that stand for words begin here, with so many for each class of word lengths.
_LETTER, _CLASS = 0x0800, 6656


def _normalised(column: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Every line with a character, as it is, and without punctuation and with 0 for each number; its text's index and its position there."""
    data, bounds = text_bytes(column)
    starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds, starts, "right") - 1
    pos = np.arange(len(starts)) - np.searchsorted(starts, bounds[owner])
    given = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    keep = ~_MARK[data]
    at = np.concatenate([[0], np.cumsum(keep)])[np.append(starts, len(data))]
    data = data[keep]
    digit = _DIGIT[data]
    again = np.zeros(len(data), bool)
    again[1:] = digit[1:] & digit[:-1]
    again[at[at < len(data)]] = False
    at = np.concatenate([[0], np.cumsum(~again)])[at]
    data = np.where(digit, np.uint8(0x30), data)[~again]
    lines = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
    return given, lines, owner, pos


def _simhashes(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """128 bits for each run of words: those set in more than half of the words' hashes."""
    # Eight bits are counted at once in the bytes of a long, which hold the counts of 255 words.
    parts = -(-counts // 255)
    begin = np.repeat(first, parts) + 255 * runs(parts)
    line = np.cumsum(parts) - parts
    bits = np.empty((len(first), 16, 8), bool)
    for half, values in enumerate((hashes, mix(hashes + U64(1)))):
        for k in range(8):
            lanes = np.add.reduceat((values >> U64(k)) & U64(0x0101010101010101), begin)
            sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), line, axis=0, dtype=np.int32)
            bits[:, half * 8 + k] = sums * 2 > counts[:, None]
    return np.packbits(bits.reshape(len(first), 128), axis=1).view(np.int32)


def _hashes(min_words: int, compared: bool):
    """Rows (doc_id, pos, hash, n, simhash, words) for each line with a word.

    The last two are null for lines with too few words to differ in one, and for all unless lines are to be ``compared``.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("pos", pa.int32()), ("hash", pa.int64()), ("n", pa.int32()), ("simhash", pa.list_(pa.int32())), ("words", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 1 << 20):
            given, lines, owner, pos = _normalised(piece.column("text"))
            words = Words(lines, lower=True)
            counts = np.diff(words.first)
            # Short lines must be equal in every character that is not white space, but for case.
            short = np.flatnonzero((counts > 0) & (counts < min_words))
            few = Words(given.take(pa.array(short)), lower=True)
            if len(short):
                same = mix(run_hashes(few.hashes(), few.first[:-1], few.first[1:]) + U64(1))
                nothing = pa.nulls(len(short), schema.field("simhash").type), pa.nulls(len(short), pa.string())
                yield pa.record_batch(
                    [piece.column("doc_id").take(pa.array(owner[short])), pa.array(pos[short], pa.int32()), pa.array(same.view(np.int64)), pa.array(counts[short], pa.int32()), *nothing],
                    schema=schema,
                )
            some = np.flatnonzero(counts >= min_words)
            if not len(some):
                continue
            # Only the words of these lines, so that each line's follow the last one's.
            long = np.repeat(counts >= min_words, counts)
            h = words.hashes()[long]
            counts = counts[some]
            ends = np.cumsum(counts)
            places = [piece.column("doc_id").take(pa.array(owner[some])), pa.array(pos[some], pa.int32()), pa.array(run_hashes(h, ends - counts, ends).view(np.int64)), pa.array(counts, pa.int32())]
            if not compared:
                yield pa.record_batch([*places, pa.nulls(len(some), schema.field("simhash").type), pa.nulls(len(some), pa.string())], schema=schema)
                continue
            simhash = _simhashes(h, ends - counts, counts)
            # One letter stands for one word, so the edit distance of these strings counts words. Each has three bytes.
            sizes = (words.ends - words.starts)[long]
            letters = (h % U64(_CLASS)).astype(np.uint32) + (np.minimum(sizes // 2, 7) * _CLASS + _LETTER).astype(np.uint32)
            code = np.stack([0xE0 | letters >> 12, 0x80 | letters >> 6 & 63, 0x80 | letters & 63], axis=1).astype(np.uint8)
            offsets = np.concatenate([[0], ends * 3]).astype(np.int32)
            yield pa.record_batch(
                [*places, pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * 4, pa.int32()), pa.array(simhash.ravel())),
                 pa.StringArray.from_buffers(len(some), pa.py_buffer(offsets), pa.py_buffer(code))],
                schema=schema,
            )

    return run


def _word_runs(percent: int):
    """Rows (key, node): the first runs of three words of each line, so many that similar lines share one; runs of long words come first.

    In lines of fewer than ``few`` words the changes may break every run of three, so these also have pairs.
    """
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64())])
    few = max(n for n in range(100) if n - 2 <= 3 * _changes(n, percent)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "words", 1 << 20):
            letters, first = _letters(piece.column("words"))
            n = np.diff(first)
            rank = U64(7) - (letters - U64(_LETTER)) // U64(_CLASS)
            owner = np.repeat(np.arange(len(n)), n)
            for size in (3, 2):
                at = np.arange(max(len(letters) - size + 1, 0))
                at = at[owner[at] == owner[at + size - 1]]
                if size == 2:
                    at = at[n[owner[at]] < few]
                line = owner[at]
                code, order = np.zeros(len(at), U64), np.zeros(len(at), U64)
                for k in range(size):
                    code, order = code << U64(16) | letters[at + k], order + rank[at + k]
                keys = order << U64(59) | mix(code) >> U64(5)
                order = np.lexsort((keys, line))
                keys, line = keys[order], line[order]
                # A change breaks as many runs as a run has words, an added word one less. A partner that is longer by a word or two may allow one change more.
                most = np.max([size * _changes(n + more, percent) - more + 1 for more in range(size)], axis=0)
                keep = runs(np.bincount(line, minlength=len(n))) < most[line]
                keep[1:] &= (keys[1:] != keys[:-1]) | (line[1:] != line[:-1])
                keys, line = keys[keep], line[keep]
                if len(keys):
                    yield pa.record_batch([pa.array(keys.view(np.int64)), piece.column("node").take(pa.array(line))], schema=schema)

    return run


def _changes(n, percent: int):
    """How many words may differ where the longer line has n."""
    return n * (100 - percent) // 100


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters that stand for words, and where each line's begin, with the end of the last."""
    data, bounds = text_bytes(column)
    code = data.reshape(-1, 3).astype(U64)
    return (code[:, 0] & U64(15)) << U64(12) | (code[:, 1] & U64(63)) << U64(6) | code[:, 2] & U64(63), bounds // 3


def _word_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, n, b0, b1): 128 bits for each line, set where an odd number of words has them; a changed word alters two at most."""
    for piece in slices(batches, "words", 1 << 20):
        letters, first = _letters(piece.column("words"))
        slots = np.repeat(np.arange(len(first) - 1), np.diff(first)) * 128 + (letters % U64(128)).astype(np.int64)
        odd = np.bincount(slots, minlength=(len(first) - 1) * 128) & 1
        bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 2)
        yield pa.record_batch([piece.column("node"), piece.column("n"), pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy())], names=["node", "n", "b0", "b1"])


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove lines that repeat or nearly repeat an earlier one.

    Lines count as equal but for case, digits and punctuation. Lines link when
    at least ``percent`` (70 or more) of the longer one's words can stay in
    place; no such pair is missed. Lines too short to have a word changed link
    when they are equal but for case and white space, digits and punctuation
    included. The first line of a linked group, by doc_id and position, is
    kept. Lines without a letter or digit always stay.

    ``docs`` has doc_id (long), text and any other columns, which are passed
    on. Returns the same columns with the shortened text, and n_lines and
    n_removed, which replace columns so named. Null texts stay null, and
    documents with a null doc_id stay whole. Repeated rows are one document,
    returned as often as it occurs.
    """
    docs = docs.drop("n_lines", "n_removed", "marks")
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    columns = "doc_id long, pos int, hash long, n int, simhash array<int>, words string"
    # Hashing the lines again at the end takes less room than a table of them all.
    lines, again = (named.mapInArrow(_hashes(-(-100 // (100 - percent)), compared), columns) for compared in (True, False))
    place = F.struct("doc_id", "pos")
    each = lines.groupBy("hash").agg(F.min(place).alias("place"), F.first("n").alias("n"), F.first("simhash").alias("simhash"), F.first("words").alias("words"))
    # Small numbers take less room than hashes in the tables of keys.
    every = stored(each.withColumn("node", F.monotonically_increasing_id()), "nodes")
    nodes = every.where("words is not null")
    blocks = nodes.select("node", F.posexplode("simhash").alias("block", "value")).select(F.xxhash64("block", "value").alias("key"), "node")
    # The keys themselves give their order.
    keys = blocks.unionByName(nodes.select("node", "words").mapInArrow(_word_runs(percent), "key long, node long")).withColumn("pos", F.lit(0))
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9).cast("int").alias("band")
    bits = nodes.select("node", "n", "words").mapInArrow(_word_bits, "node long, n int, b0 long, b1 long").select("*", band)

    def near(x: str, y: str) -> Column:
        longer = F.greatest(f"{x}.n", f"{y}.n")
        changed = sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in ("b0", "b1")), F.lit(0))
        return (F.least(f"{x}.n", f"{y}.n") * 100 >= longer * percent) & (changed * 100 <= longer * 2 * (100 - percent))

    def close(x: str, y: str) -> Column:
        return F.lit(True)

    def verify(pairs: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("words").alias(f"w{end}")), end)
        most = f"cast(greatest(length(wa), length(wb)) * {100 - percent} / 100 as int)"
        return pairs.where(F.expr(f"levenshtein(wa, wb, {most}) >= 0")).select("a", "b")

    groups = linked_groups(keys, bits, nodes.select("node"), near, close, verify)
    firsts = every.select("node", "hash", "place").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = firsts.join(firsts.groupBy("root").agg(F.min("place").alias("first")), "root").select("hash", "first")
    repeated = again.select("doc_id", "pos", "hash").join(firsts, "hash").where(place > F.col("first")).select("doc_id", "pos").distinct()
    split = F.split("text", "\n")
    kept = F.filter(split, lambda line, i: ~F.array_contains("marks", i))
    return with_marks(docs, repeated).select(
        *[F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.when(F.col("marks").isNull(), 0).otherwise(F.size("marks")).alias("n_removed"),
    )
