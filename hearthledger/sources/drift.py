"""Drift-tolerant scan of landed Parquet files whose inferred column types differ.

Extractors infer column types per batch, so one entity's files can disagree:
a money column may be ``int64`` in one file and ``double`` in another, a
column that was all NULL may land as ``int32``, and a column may be missing.
A single scan with the declared schema fails on such files, and
``mergeSchema`` fails on the conflicting types. Instead the file footers are
read by a Spark job (one task per slice of the file list), files are grouped
by their physical schema, each group is read with its own schema and cast to
the declared one, and the groups are unioned by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthledger.operators.reshape import union_by_name


def file_schemas(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """``(path, physical_schema)`` of every Parquet file under ``folder``, read from the footers."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs in the executors; kept self-contained so only pyarrow is needed there.
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            out = []
            for uri in batch["path"]:
                if uri.startswith("file:") and not uri.startswith("file://"):
                    uri = "file://" + uri[len("file:"):]
                fs, path = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(path) as f:
                    schema = pq.read_schema(f)
                out.append(";".join(f"{field.name}:{field.type}" for field in schema))
            yield pd.DataFrame({"path": batch["path"], "physical_schema": out})

    return files.mapInPandas(footers, "path string, physical_schema string")


def read_drifting(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet") -> DataFrame:
    """Read every file under ``folder`` into the declared ``schema``, aligning columns by name.

    A column missing from a file is NULL for that file's rows; a column whose
    physical type differs is cast to the declared type. Rows are never dropped.
    Only the file list (not row data) reaches the driver, as for any scan.
    """
    groups = (
        file_schemas(spark, folder, pattern)
        .groupBy("physical_schema")
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    if not groups:
        return spark.createDataFrame([], schema)
    return union_by_name([spark.read.parquet(*g.paths) for g in groups], schema)
