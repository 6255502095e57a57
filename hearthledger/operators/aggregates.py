"""Grouped totals; all are partial-then-final aggregations (map-side combine)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_totals(
    df: DataFrame, keys: Sequence[str], date: str, value: str | Column, period: str, out: str
) -> DataFrame:
    """Sum of ``value`` per key and calendar month (``period`` = first day of the month)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys, F.trunc(F.col(date), "MM").alias(period)).agg(F.sum(v).alias(out))


def first_period(df: DataFrame, keys: Sequence[str], period: str, out: str) -> DataFrame:
    """Earliest non-NULL period per key."""
    return df.groupBy(*keys).agg(F.min(period).alias(out))


def earliest(df: DataFrame, period: str):
    """Earliest period overall, or ``None`` on empty input (a single-value action)."""
    return df.agg(F.min(period)).first()[0]
