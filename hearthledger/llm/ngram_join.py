"""Similarity join of documents on their word n-grams.

A document is the set of its distinct word n-grams (shingles). Two documents
link when the sets' Jaccard similarity reaches the threshold. Candidates meet
in tiles keyed by a shingle: sets that are similar enough share one of the
few first shingles of each in any fixed order, and an order that puts
frequent shingles last keeps tiles small. Within a tile only sets whose sizes
fall in the same or the next size band are compared. A pair first passes a
bound on the overlap taken from the bit counts of two hashed bitmaps, then an
exact intersection of the sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.groups import linked_groups
from hearthledger.llm.words import U64, Words, mix, runs, slices, windows
from hearthledger.operators.filters import id_filter, may_hold
from hearthledger.sources.tables import stored

BITMAP_LONGS = 16
FOLDED = 8
# Shingles that may count as frequent at once (4 MB); others keep their place in the order.
MAX_FREQUENT = 500_000
_COUNTED = 1 << 20


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle of all its words.

    Shingles with many letters come first, as those of short words are the
    ones that unrelated texts share by chance.
    """
    words = Words(column, lower=True)
    hashes, first = words.hashes(), words.first
    grams = windows(hashes, size)
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = np.minimum((letters[size:] - letters[:-size]) >> 1, 63).astype(U64)
    grams = ((U64(63) - letters) << U64(58)) | (grams >> U64(6))
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            found = np.sort(grams[a : b - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        else:
            out.append(windows(hashes[a:b], int(b - a)) if b > a else np.zeros(0, U64))
    return out


def _node(shingles: np.ndarray) -> int:
    """An id of the set; equal sets have the same."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum() + U64(len(shingles))], U64)).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash value, set where an odd number of shingles has it."""
    slots = 64 * BITMAP_LONGS
    odd = np.bincount((shingles & U64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequent(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, U64), np.zeros(0, int))
    return values[counts > 2], counts[counts > 2]


def _describe(size: int):
    """Rows (doc_id, n, node, bits) of documents, and (null, -count, shingle, null) of shingles frequent among them."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("bits", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts: list[np.ndarray] = []
        held = 0

        def counted() -> pa.RecordBatch:
            values, counts = _frequent(parts)
            return pa.record_batch([pa.nulls(len(values), pa.int64()), pa.array(-counts), pa.array(values.view(np.int64)), pa.nulls(len(values), schema.field("bits").type)], schema=schema)

        for piece in slices(batches, "text"):
            sets = _sets(piece.column("text"), size)
            nodes = [_node(s) if len(s) else None for s in sets]
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array([_bitmap(s) for s in sets], pa.list_(pa.int64()))],
                schema=schema,
            )
            for s, node in zip(sets, nodes, strict=True):
                if node is not None and node not in seen:
                    seen.add(node)
                    parts.append(s)
                    held += len(s)
            if held > _COUNTED:
                yield counted()
                parts.clear()
                held = 0
        yield counted()

    return run


def _prefixes(size: int, percent: int, frequent: np.ndarray, rank: np.ndarray):
    """Rows (key, node, pos): the first shingles of each set, so many that similar sets share one; ``frequent`` ones go last, by rank."""
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("pos", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in slices(batches, "text"):
            keys, nodes = [], []
            for s in _sets(piece.column("text"), size):
                n = len(s)
                length = n - -(-percent * n // 100) + 1
                # So small a set links with equal ones only, and those are one node.
                if n * 100 < percent * (n + 1):
                    continue
                node = _node(s)
                if node in seen:
                    continue
                seen.add(node)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    common = frequent[at] == s
                    rare = s[~common]
                    s = rare if len(rare) >= length else np.concatenate([rare, s[common][np.argsort(rank[at[common]])]])
                keys.append(s[:length])
                nodes.append(node)
            if keys:
                counts = np.array([len(k) for k in keys])
                yield pa.record_batch(
                    [np.concatenate(keys).view(np.int64), np.repeat(np.array(nodes, np.int64), counts), runs(counts).astype(np.int32)], schema=schema
                )

    return run


def _linked(size: int, percent: int):
    """Keep the pairs whose sets are similar enough, by intersecting the sorted arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "ta"):
            keep = []
            for s, t in zip(*(_sets(piece.column(c), size) for c in ("ta", "tb")), strict=True):
                s, t = (s, t) if len(s) <= len(t) else (t, s)
                both = int((t[np.minimum(np.searchsorted(t, s), len(t) - 1)] == s).sum())
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def ngram_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id long, text) whose word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, letters A-Z count as lower case.
    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. Every pair of different texts that is
    similar enough is part of the groups; none is left out for a group's size.

    Null and blank texts have no shingles and stand alone. Rows with a null
    doc_id keep a null component unless they link with others. Repeated rows
    are returned as often as they occur. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(docs.mapInArrow(_describe(words), "doc_id long, n long, node long, bits array<long>"), "documents")
    frequent = described.where("n < 0").groupBy("node").agg(F.sum("n").alias("n")).orderBy("n", "node").limit(MAX_FREQUENT)
    # From the most frequent on; sorted by value for the search, with each one's rank from the rarest.
    frequent = frequent.select("node").toArrow().column("node").to_numpy().view(np.uint64)
    by_value = np.argsort(frequent)
    frequent, rank = frequent[by_value], (len(frequent) - by_value).astype(np.int32)
    described = described.where("n >= 0")
    nodes = stored(
        described.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits")),
        "nodes",
    )

    def near(x: str, y: str) -> Column:
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    def may_link(bits_x: list[Column], bits_y: list[Column], size: Column) -> Column:
        # Sets differ in at least as many shingles as their bitmaps differ in bits, which bounds the overlap.
        differ = [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(bits_x, bits_y, strict=True)]
        return (size - sum(differ[1:], differ[0])) * (100 + percent) >= size * 2 * percent

    # For tiles the bitmaps are folded to a few longs.
    folded = [reduce(Column.bitwiseXOR, [F.col("bits")[i] for i in range(k, BITMAP_LONGS, FOLDED)]).alias(f"f{k}") for k in range(FOLDED)]

    def close(x: str, y: str) -> Column:
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        # Nothing before the first shared shingle is common, which bounds the overlap as well.
        left = F.least(n - F.col(f"{x}.pos"), m - F.col(f"{y}.pos"))
        return (left * (100 + percent) >= (n + m) * percent) & may_link(*([F.col(f"{z}.f{k}") for k in range(FOLDED)] for z in (x, y)), n + m)

    def verify(pairs: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("doc_id", "n", "bits")]), end)
        bits = ([F.col(f"bits_{end}")[i] for i in range(BITMAP_LONGS)] for end in "ab")
        pairs = stored(pairs.where(may_link(*bits, F.col("n_a") + F.col("n_b"))).select("a", "b", "doc_id_a", "doc_id_b"), "pairs")
        ends = pairs.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id"))
        texts = docs.where(may_hold(id_filter(ends, "doc_id"), F.col("doc_id")))
        for end in "ab":
            pairs = pairs.join(texts.select(F.col("doc_id").alias(f"doc_id_{end}"), F.col("text").alias(f"t{end}")), f"doc_id_{end}")
        return pairs.select("a", "b", "ta", "tb").mapInArrow(_linked(words, percent), "a long, b long").distinct()

    keys = docs.mapInArrow(_prefixes(words, percent, frequent, rank), "key long, node long, pos int")
    # Sizes of linked sets lie at most one band apart.
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9) if percent < 100 else F.col("n")
    items = nodes.select("node", "n", band.cast("int").alias("band"))
    links = linked_groups(keys, items, nodes.select("node", *folded), near, close, verify)
    groups = nodes.select("node", "doc_id").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (
        described.join(groups.join(smallest, "root").select("node", "component_id"), "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )
