"""Running totals and row-to-row changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, keys: Sequence[str], order: str, value: str | Column, out: str
) -> DataFrame:
    """Cumulative sum per key with a ``RANGE`` frame, so rows tied on ``order`` share a total."""
    v = F.col(value) if isinstance(value, str) else value
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(order).asc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(v).over(w))


def period_delta(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
) -> DataFrame:
    """Change from the previous row of the same key; a missing or NULL previous value counts as 0."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.col(value) - F.coalesce(F.lag(value).over(w), F.lit(0)))


def neighbor_in_order(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    direction: str = "next",
) -> DataFrame:
    """``lead``/``lag`` of ``value`` within ordered groups, safe for very large groups.

    A plain window sends a whole group to one task, so one hot key (a sensor
    or a shared name holding a large share of all rows) would be sorted by a
    single task. Here each group is cut into buckets by ``bucket``, which must
    be a non-decreasing function of ``order_by`` (for example the hour of a
    timestamp). The neighbour is taken inside each (group, bucket) window.
    The first (or last) row of every bucket, one row per bucket, forms a small
    summary in which each bucket looks up its adjacent non-empty bucket; the
    one row per bucket that lacks a neighbour reads it from there. The
    summary is derived from the same windowed rows and joined back with a
    NULL-safe key, so the input is scanned and shuffled once. ``order_by``
    columns must not be NULL, and rows tied on all of them must carry equal
    ``value``.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    nxt = direction == "next"
    w = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
    lead_one = F.lead(F.lit(1)).over(w).isNotNull()
    lag_one = F.lag(F.lit(1)).over(w).isNotNull()
    inner = df.withColumn("_bucket", bucket).select(
        "*",
        (F.lead(value) if nxt else F.lag(value)).over(w).alias(out),
        (lead_one if nxt else lag_one).alias("_has_near"),
        # The row an adjacent bucket needs: its first row (for next) or last row (for previous).
        (~lag_one if nxt else ~lead_one).alias("_is_edge"),
    )
    ws = Window.partitionBy(*partition_by).orderBy("_bucket")
    edges = inner.filter(F.col("_is_edge")).select(*partition_by, "_bucket", F.col(value).alias("_edge_value"))
    adjacent = edges.select(
        *[F.col(c).alias(f"_s_{c}") for c in partition_by],
        F.col("_bucket").alias("_s_bucket"),
        (F.lead("_edge_value") if nxt else F.lag("_edge_value")).over(ws).alias("_adjacent"),
    )
    keys = [inner[c].eqNullSafe(adjacent[f"_s_{c}"]) for c in partition_by] + [inner["_bucket"].eqNullSafe(adjacent["_s_bucket"])]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    joined = inner.join(adjacent, cond, "left")
    filled = F.when(F.col("_has_near"), F.col(out)).otherwise(F.col("_adjacent"))
    return joined.withColumn(out, filled).drop(
        "_bucket", "_has_near", "_is_edge", "_adjacent", "_s_bucket", *[f"_s_{c}" for c in partition_by]
    )
