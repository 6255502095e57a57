"""Incremental maintenance of current transactions by folding in newly landed runs.

The state lies in hash buckets of the key. Folding an increment adds those of
its rows that are newer than what the state holds of their key, which takes
the keys and runs of the state but not its other columns. Readers take each
key's newest row. A bucket that has grown to many files is rewritten without
its older rows. Folding a run again, or a run that arrives in parts, adds
nothing beyond its new rows. The runs folded in are noted afterwards, so a
stopped job folds its run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hearthledger.operators import latest_by_key
from hearthledger.sources.schemas import flat_schema
from hearthledger.sources.tables import add_rows, read_table, replace_parts, stored

RUNS_SCHEMA = flat_schema("_ingested_at string")
KEYS = ["_budget_id", "id"]
# A bucket with more files than this is rewritten.
MOST_FILES = 32


def folded_runs(spark: SparkSession, state: str) -> DataFrame:
    """Run ids already folded into the state."""
    return read_table(spark, f"{state}/runs", RUNS_SCHEMA).distinct()


def _newest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, KEYS)


def read_state(spark: SparkSession, state: str, schema: StructType, newest: Callable[[DataFrame], DataFrame] = _newest) -> DataFrame:
    """The current newest version per key, as ``newest`` picks it from the rows held."""
    return newest(read_table(spark, f"{state}/data", schema))


def fold_increment(spark: SparkSession, state: str, increment: DataFrame, buckets: int = 64) -> int:
    """Fold one increment of landed rows into the state; returns the number of runs not folded before."""
    known = read_table(spark, f"{state}/data", increment.schema).select(*KEYS, "_ingested_at", F.lit(True).alias("_known"))
    rows = increment.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int"))
    # A bucket's rows meet in one task, which writes one file of them. Sorted rows compress to less on the way.
    dealt = rows.sortWithinPartitions(*KEYS).repartition("bucket")
    # Of equally new rows the known one counts, so a replayed run adds nothing.
    newer = latest_by_key(dealt, ["bucket", *KEYS], tiebreak=["_known"]).where("not _known").drop("_known")
    add_rows(newer, f"{state}/data", "bucket")
    _rewrite_crowded(spark, state, increment.schema)
    runs = increment.select("_ingested_at").distinct().join(folded_runs(spark, state), "_ingested_at", "left_anti")
    found = runs.collect()
    if found:
        spark.createDataFrame(found, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/runs")
    return len(found)


def _rewrite_crowded(spark: SparkSession, state: str, schema: StructType) -> None:
    """Rewrite buckets of many files with the newest row of each key alone."""
    held = read_table(spark, f"{state}/data", StructType([*schema.fields, StructField("bucket", IntegerType())]))
    files = held.select("bucket", F.input_file_name().alias("file")).distinct().groupBy("bucket").count()
    crowded = [r.bucket for r in files.where(F.col("count") > MOST_FILES).collect()]
    if crowded:
        # The buckets are complete beside the state before they replace their old versions.
        merged = stored(latest_by_key(held.where(F.col("bucket").isin(crowded)).repartition("bucket"), ["bucket", *KEYS]), "folded")
        replace_parts(merged, f"{state}/data", "bucket")
