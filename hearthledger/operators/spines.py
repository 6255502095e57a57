"""Row generators: day and month spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_spine(spark: SparkSession, start: dt.date, end_exclusive: dt.date, out: str = "date") -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end_exclusive``.

    Generated with ``spark.range`` so the rows are spread over tasks rather
    than built as one array.
    """
    n = max((end_exclusive - start).days, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(out))


def month_spine(df: DataFrame, period: str, as_of: dt.date, out: str = "month") -> DataFrame:
    """One row per month from the earliest ``period`` in ``df`` through ``as_of``'s month."""
    lo = df.agg(F.min(period).alias("_lo"))
    hi = F.trunc(F.lit(as_of), "MM")
    return lo.filter(F.col("_lo").isNotNull() & (F.col("_lo") <= hi)).select(
        F.explode(F.sequence(F.col("_lo"), hi, F.expr("INTERVAL 1 MONTH"))).alias(out)
    )
