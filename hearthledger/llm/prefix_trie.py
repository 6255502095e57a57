"""The tree of openings that conversations share, built by cutting them in half.

A conversation is a sequence of turns and every distinct opening is a node.
Neighbouring blocks of one turn are joined to blocks of two, four and so on,
until a conversation is a single block. On the way back every block is cut at
half its depth: the opening up to the cut gets a name, which ends the upper
tree and tells the tree below it from all others. All blocks of one size are
handled at once, so the number of steps grows with the logarithm of the
longest conversation, and no step needs a whole conversation in one place.
Totals of subtrees go the same way: a lower half's total is added to that of
the upper half it hangs from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearthledger.sources.tables import stored


# Name of the opening without turns.
ROOT = "X''"
# Conversation ids are joined to text in sets that differ in this many low bits only.
SET_BITS = 10


def numbered(turns: DataFrame, order: list[str], **carried: Column) -> DataFrame:
    """Place of each row within its conv_id in the given order, from 0, and the number of rows there.

    Returns conv_id, place, size and the ``carried`` columns. Rows are sorted
    over all tasks, so a conversation may be longer than one task can take.
    """
    spread = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    at = F.monotonically_increasing_id()
    rows = stored(spread.select("conv_id", at.alias("at"), *[c.alias(k) for k, c in carried.items()]), "turns")
    # The upper bits of these ids are the partition.
    rows = rows.withColumn("part", F.shiftright("at", 33))
    whole = W.partitionBy("conv_id")
    sizes = (
        rows.groupBy("conv_id", "part")
        .agg(F.min("at").alias("head"), F.count(F.lit(1)).alias("n"))
        .withColumns({"size": F.sum("n").over(whole), "upto": F.sum("n").over(whole.orderBy("part"))})
    )
    place = F.col("upto") - F.col("n") + F.col("at") - F.col("head")
    return rows.join(sizes, ["conv_id", "part"]).select("conv_id", place.alias("place"), "size", *carried)


def _halved(blocks: DataFrame, size: int, joined: Callable, alone: Callable, cut: Callable) -> DataFrame:
    """What is known about each block once its surroundings are known.

    ``blocks``: conv_id, block (0, 1, ...), last (the conversation's last
    block) and value; ``size``: the most blocks a conversation has. ``joined``
    makes one value of an upper and a lower half, ``alone`` says what is known of
    a block that is a whole conversation, and ``cut`` turns that of both halves
    together into that of each. Returns conv_id, block, known.
    """
    done = blocks.where("last = 0").select("conv_id", "block", alone(F.col("value")).alias("known"))
    if size <= 1:
        return done
    half = F.col("block") % 2
    pairs = (
        blocks.where("last > 0")
        .groupBy("conv_id", F.shiftright("block", 1).alias("block"))
        .agg(
            F.max(F.when(half == 0, F.col("value"))).alias("upper"),
            F.max(F.when(half == 1, F.col("value"))).alias("lower"),
            F.shiftright(F.max("last"), 1).alias("last"),
        )
    )
    pairs = stored(pairs, "halves")
    upper, lower = F.col("upper"), F.col("lower")
    value = F.when(lower.isNull(), upper).otherwise(joined(upper, lower))
    around = _halved(pairs.select("conv_id", "block", "last", value.alias("value")), (size + 1) // 2, joined, alone, cut)
    first, second = cut(upper, F.col("known"))
    block = F.col("block") * 2
    each = F.array(F.struct(block.alias("block"), first.alias("known")), F.struct((block + 1).alias("block"), second.alias("known")))
    parts = F.when(lower.isNull(), F.slice(each, 1, 1)).otherwise(each)
    return done.unionByName(pairs.join(around, ["conv_id", "block"]).select("conv_id", F.inline(parts)))


def _name(before: Column, value: Column) -> Column:
    """Name of an opening followed by a block, or of two blocks."""
    return F.unhex(F.md5(F.concat(before, value)))


def _openings(before: Column, after: Column) -> Column:
    return F.struct(before.alias("before"), after.alias("after"))


def _sum(a: Column, b: Column, sign: int = 1) -> Column:
    return F.struct(*[(a[c] + sign * b[c]).alias(c) for c in ("leaves", "saved")])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each name's lists, which come one after the other, joined by commas."""
    name, digest = None, None
    for batch in batches:
        found = []
        for now, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if now != name:
                found += [(name, digest.hexdigest())] if digest else []
                name, digest = now, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digest_rows(found)
    yield _digest_rows([(name, digest.hexdigest())] if digest else [])


def _digest_rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())], names=["name", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations (conv_id long, turn, role, text) and what sharing it saves.

    Turns are taken in order of turn (null first), then role and text; null
    role or text counts as empty. Each distinct sequence of first turns is a
    node, also that of no turns, the root. Returns per node:

    * conv_id: the smallest conversation that starts with it, and depth, its turns;
    * parent_conv_id: the conv_id of the node one turn shorter, null for the root;
    * n_convs conversations start with it, n_children nodes are one turn longer;
    * n_leaves: nodes in its subtree, itself included, that nothing continues;
    * saved_tokens: bytes of text in its subtree that need no second copy;
    * ends_sha256: SHA-256 of the ascending ids of conversations that end there, joined by commas.

    ``conversations`` (conv_id) names conversations that count even without
    turns. Rows with a null conv_id are ignored, repeated rows are turns of
    their own, and other columns are ignored. Texts of any length are
    compared whole. Without conversations there is no node.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    given = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text)
    code = F.unhex(F.md5(F.concat(F.md5("role"), "text")))
    rows = stored(numbered(given, ["turn", "role", "text"], code=code, bytes=F.octet_length("text").cast("long")), "numbered")
    longest = rows.agg(F.max("size")).first()[0] or 0

    blocks = rows.select("conv_id", F.col("place").alias("block"), (F.col("size") - 1).alias("last"), F.col("code").alias("value"))
    named = _halved(
        blocks,
        longest,
        joined=_name,
        alone=lambda value: _openings(F.expr(ROOT), _name(F.expr(ROOT), value)),
        cut=lambda upper, known: (
            _openings(known["before"], _name(known["before"], upper)),
            _openings(_name(known["before"], upper), known["after"]),
        ),
    )
    rows = rows.join(named.withColumnRenamed("block", "place"), ["conv_id", "place"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), "size", "bytes", F.col("known.before").alias("parent"), F.col("known.after").alias("name")
    )
    ids = rows.select("conv_id", "size").where("depth = 1")
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("size"))
        ids = ids.unionByName(more).groupBy("conv_id").agg(F.max("size").alias("size"))
    nothing = F.lit(0).cast("long")
    starts = ids.select("conv_id", nothing.alias("depth"), "size", nothing.alias("bytes"), F.lit(None).cast("binary").alias("parent"), F.expr(ROOT).alias("name"))
    rows = stored(rows.unionByName(starts), "openings")

    nodes = rows.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_convs")
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "nodes")

    # Each node's own figures count once, in the smallest conversation that holds it.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    value = F.struct(*[F.coalesce(c, nothing).alias(c) for c in ("leaves", "saved")])
    blocks = rows.join(own, ["conv_id", "depth"], "left").select("conv_id", F.col("depth").alias("block"), F.col("size").alias("last"), value.alias("value"))
    below = _halved(
        blocks,
        longest + 1,
        joined=_sum,
        alone=lambda value: value,
        cut=lambda upper, known: (known, _sum(known, upper, -1)),
    )
    totals = (
        rows.select("conv_id", "depth", "name")
        .join(below.withColumnRenamed("block", "depth"), ["conv_id", "depth"])
        .groupBy("name")
        .agg(F.sum("known.leaves").alias("n_leaves"), F.sum("known.saved").alias("saved_tokens"))
    )
    ends = (
        rows.where("depth = size")
        .groupBy("name", F.shiftright("conv_id", SET_BITS).alias("part"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("name")
        .sortWithinPartitions("name", "part")
        .select("name", "ids")
        .mapInArrow(_digests, "name binary, ends_sha256 string")
    )
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "name")
        .join(ends, "name", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.expr(ROOT), 256)).alias("ends_sha256"),
        )
    )
