"""Dimension lookups, star joins and period expansion.

No join here carries a broadcast hint: dimension sizes grow with the data, so
the choice is left to adaptive execution, which broadcasts a side only after
measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
keeps the sort-merge join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    cols: Mapping[str, str],
) -> DataFrame:
    """Left equi-join adding dimension columns; orphans and NULL keys keep NULL names.

    ``on`` maps fact columns to dimension columns, ``cols`` maps dimension
    columns to their output names. The dimension must be unique on its key.
    """
    right = dim.select(
        *[F.col(d).alias(f"_lk_{i}") for i, d in enumerate(on.values())],
        *[F.col(src).alias(dst) for src, dst in cols.items()],
    )
    cond = [F.col(f) == right[f"_lk_{i}"] for i, f in enumerate(on.keys())]
    joined = df.join(right, on=_and(cond), how="left")
    return joined.drop(*[f"_lk_{i}" for i in range(len(on))])


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """Chain of inner equi-joins; NULL and orphan keys drop the fact row."""
    out = fact
    for n, (dim, on) in enumerate(dims):
        renamed = dim.select(
            *[F.col(c).alias(f"_sj{n}_{c}") if c in on.values() else F.col(c) for c in dim.columns]
        )
        cond = [F.col(f) == renamed[f"_sj{n}_{d}"] for f, d in on.items()]
        out = out.join(renamed, on=_and(cond), how="inner").drop(
            *[f"_sj{n}_{d}" for d in on.values()]
        )
    return out


def expand_periods(df: DataFrame, start_col: str, end: Column, out: str) -> DataFrame:
    """One row per month from ``start_col`` through ``end`` (inclusive); none when start is later.

    A per-row ``sequence`` replaces a cross join with a ``>=`` filter.
    """
    guarded = df.filter(F.col(start_col).isNotNull() & (F.col(start_col) <= end))
    return guarded.withColumn(
        out, F.explode(F.sequence(F.col(start_col), end, F.expr("INTERVAL 1 MONTH")))
    )


def fill_gaps(spine: DataFrame, facts: DataFrame, on: Sequence[str], value: str) -> DataFrame:
    """Left join a dense spine to sparse facts and zero-fill missing values."""
    return spine.join(facts, on=list(on), how="left").withColumn(
        value, F.coalesce(F.col(value), F.lit(0))
    )


def select_labelled(df: DataFrame, labels: DataFrame, label: str = "logged", key: str = "entity_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` carries ``label`` in ``labels`` (a semi join).

    Each row is kept once however often its key repeats the label.
    """
    chosen = labels.filter(F.col("label") == F.lit(label)).select(key)
    return df.join(chosen, key, "left_semi")


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
