"""Extraction cursors, one version per source and landing run.

A run saves its source's cursors after its data, and reads those saved before
it. A run that stopped between the two, or is repeated later, so fetches the
same records again, and its landing replaces what the first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearthledger.sources.tables import read_table, replace_parts

CURSOR_SCHEMA = StructType([StructField(c, StringType(), True) for c in ("source", "cursor_key", "cursor_value")])
_SAVED = StructType([*CURSOR_SCHEMA.fields, StructField("_version", StringType(), True)])


def save_cursors(cursors: DataFrame, folder: str, version: str) -> None:
    """Write ``(source, cursor_key, cursor_value)`` rows as version ``version`` (a run id) of their source."""
    rows = cursors.select(*CURSOR_SCHEMA.fieldNames()).distinct().withColumn("_version", F.lit(version))
    replace_parts(rows, folder, "source", "_version")


def load_cursors(spark: SparkSession, folder: str, source: str | None = None, before: str | None = None) -> DataFrame:
    """The newest saved cursors of each source (or of one), with ``before`` those from earlier runs only."""
    saved = read_table(spark, folder, _SAVED)
    if source is not None:
        saved = saved.where(F.col("source") == source)
    if before is not None:
        saved = saved.where(F.col("_version") < before)
    newest = saved.groupBy("source").agg(F.max("_version").alias("_version"))
    return saved.join(newest, ["source", "_version"], "left_semi").select(*CURSOR_SCHEMA.fieldNames())
