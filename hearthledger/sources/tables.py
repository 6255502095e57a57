"""Tables as plain Parquet folders, replaced whole or part by part.

A part is one value of a partition column, such as a landing run or a stream's
batch. Spark writes new files aside and moves them in when the job commits, so
a failed or repeated task never shows, and writing a part again replaces it and
leaves all others alone.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthledger.session import work_dir

# Spark removes a query's shuffle files as soon as it has ended, which keeps a chain of tables from filling the disks.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Ids and texts take about a third less room than with Spark's default.
COMPRESSION = "zstd"
_lock = threading.Lock()
_writes: list[str] = []


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries started inside remove their shuffle files; the setting returns to what it was after the last of several concurrent writes."""
    with _lock:
        _writes.append(_writes[0] if _writes else spark.conf.get(CLEANUP_CONF))
        spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            before = _writes.pop()
            if not _writes:
                spark.conf.set(CLEANUP_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder under the shared checkpoint folder and read them from there."""
    path = work_dir(df.sparkSession, name)
    with _shuffles_removed(df.sparkSession):
        df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the only version of the table at ``path`` and read it from there."""
    with _shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_parts(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` partitioned by the given columns, replacing exactly the parts it has rows for."""
    with _shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(*by).parquet(path)


def add_rows(df: DataFrame, path: str, *by: str) -> None:
    """Add rows to the table at ``path``, partitioned by the given columns, and leave all present ones."""
    with _shuffles_removed(df.sparkSession):
        df.write.mode("append").option("compression", COMPRESSION).partitionBy(*by).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema``, by name, of the table at ``path``; no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*[F.col(f"`{c}`") for c in schema.fieldNames()])
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
