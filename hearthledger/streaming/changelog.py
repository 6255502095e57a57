"""A change log of stream batches on plain Parquet, written from ``foreachBatch``.

Each micro-batch is one ``epoch=<id>`` partition. A batch replayed after a
failure replaces its own partition, so a restart never doubles or drops one.
Readers take, per key, the row of the highest epoch: the current state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hearthledger.sources.tables import read_table, replace_parts


def write_epoch(df: DataFrame, sink: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as epoch ``epoch_id`` (a replay replaces it)."""
    replace_parts(df.withColumn("epoch", F.lit(int(epoch_id)).cast("long")), sink.rstrip("/"), "epoch", *partition_by)


def read_log(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Every row of the change log with its ``epoch``."""
    full = StructType(schema.fields + [StructField("epoch", LongType(), True)])
    return read_table(spark, sink.rstrip("/"), full)


def read_current(
    spark: SparkSession, sink: str, schema: StructType, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Current state: per key, the row of the highest epoch (then highest ``order``)."""
    log = read_log(spark, sink, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc(), *[F.col(o).desc() for o in order])
    return log.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "epoch")
