"""Data-quality checks: NULL counts, repeated values and key uniqueness.

Each check is one aggregation pass; results are small (one row per column or
per table), never the offending rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, null_count, row_count)`` per column, in one aggregation."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(stacked, F.col("_rows").alias("row_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column of ``df`` (an empty string is not NULL)."""
    return check_not_null(df, df.columns)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated non-NULL value tuples with their counts."""
    non_null = df
    for c in cols:
        non_null = non_null.filter(F.col(c).isNotNull())
    return non_null.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """One row: number of rows whose non-NULL ``col`` value occurs more than once."""
    rep = check_unique(df, [col])
    return rep.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``row_count``, ``distinct_keys`` and ``duplicate_keys`` (NULL key parts count as values)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
    )
