"""Reading and writing landed (bronze) data, seeds and warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthledger.operators.reshape import union_by_name
from hearthledger.sources.schemas import LANDED, PLAN_MONTH_COLUMNS, PLAN_TARGETS
from hearthledger.sources.tables import read_table, replace_parts

# Partition column of landed tables: the landing call that wrote a row.
LANDING_CALL = "_landed_in"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table ``<root>/<name>.parquet`` with its declared schema; no rows before it first lands."""
    return read_table(spark, table_path(root, name), LANDED[name])


def land(records: DataFrame, root: str, name: str, run: str) -> int:
    """Append what the landing call ``run`` fetched to a landed table; returns the rows landed.

    Columns are aligned by name and cast to the declared types, so files of all
    runs agree. Landing the same call again replaces what it wrote before and
    nothing else; without records nothing is written.
    """
    seen = Observation()
    batch = union_by_name([records], LANDED[name]).observe(seen, F.count(F.lit(1)).alias("n"))
    replace_parts(batch.withColumn(LANDING_CALL, F.lit(run)), table_path(root, name), LANDING_CALL)
    return seen.get["n"]


def read_entity(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: StructType,
    file_column: str | None = None,
) -> DataFrame:
    """Read only the files of a shared landing folder whose names match ``pattern``.

    The pattern is a file-name glob applied during listing (``pathGlobFilter``),
    so files of other entities are never opened. With ``file_column`` the name
    of each row's file is added from the scan's hidden ``_metadata`` column.
    """
    reader = spark.read.schema(schema).option("pathGlobFilter", pattern)
    df = reader.parquet(folder)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load the hand-kept wide yearly plan from CSV.

    Headers of month columns are ISO dates (``2026-MM-01``); they are read into
    the declared ``month_2026_MM`` columns. Empty cells are NULL. Header names
    are checked against the declared schema rather than trusted by position.
    """
    header_names = {c: f"2026-{c[-2:]}-01" for c in PLAN_MONTH_COLUMNS}
    csv_schema = StructType(
        [f.__class__(header_names.get(f.name, f.name), f.dataType, True) for f in PLAN_TARGETS.fields]
    )
    raw = (
        spark.read.schema(csv_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[F.col(f"`{header_names.get(f.name, f.name)}`").alias(f.name) for f in PLAN_TARGETS.fields]
    )


def write_bronze(df: DataFrame, folder: str, run_column: str = "_ingested_at") -> bool:
    """Append one run's batch to an entity's landing folder, one partition per run id.

    An empty batch writes nothing. Writing a run that already landed replaces
    that run; others are untouched. Returns whether anything was written.
    """
    # An empty batch must not even create the folder; the check stops at the first row.
    if df.isEmpty():
        return False
    replace_parts(df, folder, run_column)
    return True


def read_payloads(spark: SparkSession, path: str, schema: StructType, record_path: Sequence[str], carry: dict[str, str]) -> DataFrame:
    """Unwrap landed JSON response documents into one row per record.

    ``record_path`` names the nested array of records (e.g. ``data``,
    ``budget``, ``transactions``); ``carry`` maps output column names to
    document fields copied onto every record. A missing or empty array gives
    no rows.
    """
    docs = spark.read.schema(schema).json(path)
    array = F.col(".".join(record_path))
    return docs.select(*[F.col(src).alias(dst) for dst, src in carry.items()], F.inline(array))
