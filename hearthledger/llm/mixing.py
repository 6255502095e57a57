"""Choice of documents so that sources reach target weights.

Documents belong to the leaves of a tree, such as domain, language, source. A
token budget flows from the root to the leaves by weight. A child that cannot
use its share passes the rest to its siblings; only what a whole subtree
cannot use goes to the siblings of its parent. Each leaf then takes documents
in a seeded order, epoch after epoch, until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearthledger.sources.tables import stored


# Documents of a leaf are dealt to buckets of about this many, so no task orders a whole leaf.
BUCKET_DOCS = 2000


def _join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on columns in which null equals null; they are returned once."""
    renamed = right.select(*[F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in right.columns])
    return left.join(renamed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]).drop(*[f"_{c}" for c in on])


def _shares(nodes: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Split ``budget`` among the rows that share a parent, none above its ``room``.

    Rows are filled in order of room per weight: up to some point each takes
    all its room, and the rest is divided by weight among the others.
    """
    nodes = nodes.withColumn("_w", weight).withColumn("_r", F.when(F.col("_w") > 0, F.col("room") / F.col("_w")).otherwise(float("inf")))
    whole = W.partitionBy(*parent)
    upto = whole.orderBy("_r", *[c for c in nodes.columns if c.startswith("level_")]).rowsBetween(W.unboundedPreceding, -1)
    left = F.greatest(F.col("budget") - F.coalesce(F.sum("room").over(upto), F.lit(0.0)), F.lit(0.0))
    weights = F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(upto), F.lit(0.0))
    nodes = nodes.withColumn("_rate", F.when(F.col("_w") > 0, left / weights))
    # The first row whose room exceeds its share sets the rate for itself and all after it.
    rate = F.max(F.when(F.col("_rate") <= F.col("_r"), F.col("_rate"))).over(whole)
    share = F.when(F.col("_w") > 0, F.least(F.col("room"), F.coalesce(rate, F.lit(float("inf"))) * F.col("_w"))).otherwise(0.0)
    return nodes.withColumn("budget", share).drop("_w", "_r", "_rate")


def _weight(given: Mapping[str, float], value: str, parent: Sequence[str]) -> Column:
    """Weight of each node by its value; those without an entry share the smallest positive one among their siblings."""
    if not given:
        return F.lit(1.0)
    listed = F.element_at(F.create_map(*[F.lit(x) for k, v in given.items() for x in (k, float(v))]), F.coalesce(F.col(value), F.lit("")))
    others = F.count(F.when(listed.isNull(), 1)).over(W.partitionBy(*parent))
    return F.coalesce(listed, F.lit(float(min((v for v in given.values() if v > 0), default=1))) / others)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: Column) -> DataFrame:
    """Tokens for each leaf. ``leaves`` has the level columns and ``room``, the most tokens a leaf can give.

    Leaves below a value of weight 0 have no room, so nothing is held back for them.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    tree = leaves.select(*[F.col(c).alias(n) for c, n in zip(levels, names, strict=True)], F.col("room").cast("double"))
    barred = F.lit(False)
    for name, level in zip(names, levels, strict=True):
        barred = barred | F.coalesce(F.col(name).isin([k for k, v in weights.get(level, {}).items() if v == 0]), F.lit(False))
    usable = F.when(barred, 0.0).otherwise(F.col("room"))
    budgets = tree.agg(F.least(total, F.sum(usable)).cast("double").alias("budget")).withColumn("root", F.lit(0))
    tree = tree.withColumn("room", usable)
    above = ["root"]
    for depth, level in enumerate(levels):
        own = names[: depth + 1]
        nodes = tree.groupBy(*own).agg(F.sum("room").alias("room")).withColumn("root", F.lit(0))
        nodes = _join(nodes, budgets.select(*above, "budget"), above)
        budgets = _shares(nodes, above, _weight(weights.get(level, {}), own[-1], above))
        above = ["root", *own]
    return budgets.select(*[F.col(n).alias(c) for n, c in zip(names, levels, strict=True)], "room", "budget")


def mixed(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Select documents (doc_id, text and the level columns) so that the tree's nodes reach their weights.

    ``weights`` gives weights by level and value; a level without an entry
    weighs all values alike. Null and values missing from an entry share its
    smallest positive weight; only a weight of 0 keeps documents out.
    The budget is ``share`` times the tokens present, counted as runs of
    non-space characters. A leaf can give its documents up to ``epochs``
    times, each epoch in an order of its own set by ``seed``. The document
    that reaches a leaf's budget is the last one taken.

    Returns doc_id, the level columns, n_tokens and epoch (from 0), one row
    for each time a document is taken. Null levels form a leaf of their own.
    Null and blank texts have no tokens and are left out, as are rows with a
    null doc_id. Of repeated rows one counts. Other columns are ignored.
    """
    tokens = F.size(F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+"), "")).cast("long")
    sized = stored(
        docs.select("doc_id", *levels, tokens.alias("n_tokens")).where("doc_id is not null and n_tokens > 0").dropDuplicates(["doc_id"]), "sizes"
    )
    leaves = stored(sized.groupBy(*levels).agg(F.sum("n_tokens").alias("size"), F.count("*").alias("docs")), "leaves")
    budgets = leaf_budgets(leaves.withColumn("room", F.col("size") * epochs), levels, weights, F.sum("room") / epochs * share)
    plan = _join(leaves, budgets, levels).select(
        *levels,
        F.floor(F.col("budget") / F.col("size")).cast("int").alias("full"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("size")) * F.col("size")).alias("rest"),
        F.ceil(F.col("docs") / BUCKET_DOCS).alias("buckets"),
    )
    plan = stored(plan, "plan")
    rows = _join(sized, plan, levels)
    whole = rows.where("full > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full") - 1)))
    # The last epoch takes a prefix: whole buckets first, then documents of the one in which the budget ends.
    order = F.xxhash64("doc_id", F.lit(seed), F.col("full"))
    last = rows.where("rest > 0").withColumn("order", order).withColumn("bucket", F.pmod("order", "buckets"))
    sums = last.groupBy(*levels, "bucket").agg(F.sum("n_tokens").alias("held"))
    before = W.partitionBy(*levels).orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    here = _join(last, sums, [*levels, "bucket"])
    inner = W.partitionBy(*levels, "bucket").orderBy("order", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    ends = here.where("before < rest and before + held > rest").withColumn("taken", F.col("before") + F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)))
    columns = ["doc_id", *levels, "n_tokens", "epoch"]
    return (
        whole.select(columns)
        .unionByName(here.where("before + held <= rest").withColumn("epoch", F.col("full")).select(columns))
        .unionByName(ends.where("taken < rest").withColumn("epoch", F.col("full")).select(columns))
    )
