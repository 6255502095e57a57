"""Connected groups of similar items, found from shared keys.

Items that share a key are candidates. Comparing all pairs under a key would
grow with the square of a group of copies, so the work has two steps. First
each item is compared with one pivot of its key only; the links found merge
most copies into groups. Then only items that are still in different groups
are compared pair by pair. A pair within one group needs no comparison, as it
cannot change the groups, so the groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearthledger.sources.tables import stored


# Keys are dealt into so many classes, each with its own choice of pivots, so
# that a member of a large group meets several others.
PIVOTS = 4


def connected(edges: DataFrame) -> DataFrame:
    """Smallest member of each item's connected group.

    ``edges``: columns a and b (long). Returns (node, root), one row per node
    that has an edge to another. Every round links each node's neighbours to
    the smallest of them, which ends in one star per group after a number of
    rounds that grows with the logarithm of a group's width.
    """

    def written(links: DataFrame) -> tuple[DataFrame, dict]:
        # The write itself reports whether the links changed.
        seen = Observation()
        links = links.distinct().observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sign"))
        return stored(links, "edges"), seen.get

    now, sign = written(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    before = None
    while sign["n"] and sign != before:
        before = sign
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u")
        now, sign = written(
            near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        )
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def linked_groups(
    keys: DataFrame,
    items: DataFrame,
    sketches: DataFrame,
    near: Callable[[str, str], Column],
    close: Callable[[str, str], Column],
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Groups of items linked directly or through others, as ``connected`` returns them.

    ``keys`` has a row per item and key: key, node (long) and pos (int), the
    key's place in an order that all items share. ``items`` has a row per
    node: node, band (int) and other attributes. Items are compared within a
    band and with the next lower one. ``near(x, y)`` is a condition on these
    attributes, for two rows with the aliases x and y, that every linked pair
    meets. ``close`` is one that it meets at the first key they share; it may
    also use pos and the columns of ``sketches``, which has one row per node.
    ``verify`` takes distinct pairs (a, b) and keeps those truly linked.
    """
    by_key = W.partitionBy("key")
    by_band = by_key.orderBy("band")
    # Most keys occur once; only the others are joined to what items are compared by.
    ends = {"low": F.min("node").over(by_key), "high": F.max("node").over(by_key)}
    shared = stored(keys.withColumns(ends).where("low <> high").drop("low", "high").distinct(), "shared")
    rest = [c for c in items.columns if c != "node"]
    order = F.xxhash64("node", F.pmod("key", F.lit(PIVOTS)))
    item = F.struct(order.alias("order"), "node", *rest)
    tiles = shared.join(items, "node").withColumns({"pivot": F.min(item).over(by_band.rangeBetween(0, 0)), "below": F.min(item).over(by_band.rangeBetween(-1, -1))})
    pivots = tiles.select(item.alias("x"), F.explode(F.array("pivot", "below")).alias("y")).where("x.node <> y.node")
    pairs = (
        pivots.where(near("x", "y"))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )
    # Pairs are stored before they are verified, so that the disks never hold the shuffles of both steps.
    stars = stored(verify(stored(pairs, "pairs")), "links")
    roots = connected(stars)
    before = F.lag("key").over(W.partitionBy("node").orderBy("pos", "key"))
    grouped = shared.withColumn("before", before).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # What items are compared by only goes to keys that still join different groups.
    ends = {"low": F.min("root").over(by_key), "high": F.max("root").over(by_key)}
    mixed = stored(grouped.withColumns(ends).where("low <> high").drop("low", "high"), "mixed").join(items, "node").join(sketches, "node")
    # Two items that also share the key before this one have met there.
    met = F.coalesce(F.col("x.before") == F.col("y.before"), F.lit(False))
    apart = F.col("x.root") < F.col("y.root")
    pairs = (
        mixed.alias("x")
        .join(
            mixed.alias("y"),
            (F.col("x.key") == F.col("y.key"))
            & apart
            & ~met
            & F.abs(F.col("x.band") - F.col("y.band")).between(0, 1)
            & near("x", "y")
            & close("x", "y"),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )
    return connected(stars.unionByName(verify(stored(pairs, "pairs"))))
