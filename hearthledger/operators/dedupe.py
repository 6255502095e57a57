"""Newest version per key over an append-only version log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "_ingested_at",
    tiebreak: Sequence[str | Column] = (),
) -> DataFrame:
    """Keep the whole row with the greatest ``order`` value per key (top-1 per group).

    The version is chosen before any filter, so a later tombstone wins and an
    older edit never does. Rows that share a key and run id are copies, so any
    of them may be kept; ``tiebreak`` makes the choice deterministic when they
    are not. Spark plans ``row_number() == 1`` as a partial group limit before
    the shuffle and a final one after it, so each key ships at most one row per
    input partition.
    """
    order_cols = [F.col(order).desc()] + [
        (F.col(t) if isinstance(t, str) else t).desc() for t in tiebreak
    ]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def earliest_by_key(df: DataFrame, keys: Sequence[str], order: str = "_ingested_at") -> DataFrame:
    """Keep the whole row with the least ``order`` value per key (first landing)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")
