"""Merging the many small files of hourly landing runs into monthly ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.sources.landing import LANDING_CALL, read_landed, table_path
from hearthledger.sources.schemas import VERSION_LOGS


# Rows of one month that are merged and written by one task; larger months are dealt out.
ROWS_PER_SLICE = 1_000_000


def _merged(landed: DataFrame, month: Column) -> DataFrame:
    """Distinct rows with their month, each month in as many slices as its rows need.

    Equal rows meet in the slice that is then written, so rows move once.
    """
    largest = landed.groupBy(month).count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64(*landed.columns), F.lit(1 + largest // ROWS_PER_SLICE))
    dealt = landed.withColumns({LANDING_CALL: month, "_slice": part}).repartition(LANDING_CALL, "_slice")
    return dealt.distinct().drop("_slice")


def compact_landing(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write every version log below ``root`` to the new folder ``target``, one partition per landing month.

    Rows that are equal in every column are kept once; every version of every
    key stays. The number of files follows the rows of a month and not the runs. The landed
    files are only read: a stopped run loses nothing and is started again with
    another folder. ``target`` is itself a landing root.

    Returns table_name, month, rows_before and rows_after, one row per table
    and month that has rows.
    """
    month = F.substring("_ingested_at", 1, 6)
    counts = []
    for name in VERSION_LOGS:
        landed = read_landed(spark, root, name)
        _merged(landed, month).write.partitionBy(LANDING_CALL).parquet(table_path(target, name))
        both = landed.select(month.alias("month"), F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
            read_landed(spark, target, name).select(month.alias("month"), F.lit(0).alias("before"), F.lit(1).alias("after"))
        )
        counts.append(
            both.groupBy(F.lit(name).alias("table_name"), "month").agg(
                F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")
            )
        )
    return reduce(DataFrame.unionByName, counts)
