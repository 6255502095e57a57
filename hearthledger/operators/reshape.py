"""Reshaping: unpivot, nested encoding, stamping and splitting of API documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def conform(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename: ``{output name: expression or input column}`` in output order."""
    return df.select(
        *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    )


def union_by_name(dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Bag union aligned by column name into ``schema``: missing columns are NULL, others cast."""
    parts = []
    for df in dfs:
        present = set(df.columns)
        parts.append(
            df.select(
                *[
                    (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpivot_periods(
    df: DataFrame,
    ids: Sequence[str],
    periods: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    """Wide period columns to rows, dropping NULL cells and keeping repeated rows."""
    long = df.unpivot(list(ids), list(periods), name, value)
    return long.filter(F.col(value).isNotNull())


def encode_nested(df: DataFrame) -> DataFrame:
    """Encode struct, array and map columns as JSON text; scalars and NULLs stay as they are.

    JSON nulls inside a value are kept as null fields, and a NULL value stays
    NULL rather than becoming the text ``null``.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            c = F.when(c.isNotNull(), F.to_json(c, {"ignoreNullFields": "false"}))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def stamp(df: DataFrame, run_ts: str, **extra: str) -> DataFrame:
    """Add ``_ingested_at`` = ``run_ts`` and constant lineage columns such as ``_budget_id``."""
    cols = {k: F.lit(v).cast("string") for k, v in extra.items()}
    cols["_ingested_at"] = F.lit(run_ts).cast("string")
    return df.withColumns(cols)


def split_entities(
    df: DataFrame, arrays: Sequence[str], carry: Sequence[str]
) -> dict[str, DataFrame]:
    """One record DataFrame per array column of a document; a missing or empty array yields no rows."""
    return {a: explode_records(df, a, carry) for a in arrays if a in df.columns}


def explode_records(df: DataFrame, array: str, carry: Sequence[str | Column]) -> DataFrame:
    """One row per element of an array of structs, with carried columns; NULL or empty arrays give none."""
    return df.select(*carry, F.inline(F.col(array)))


def parent_rows(df: DataFrame, array: str, drop: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per nested parent record with its child array fields removed."""
    parent = F.explode(F.col(array)).alias("_parent")
    exploded = df.select(*carry, parent)
    record = F.col("_parent")
    for d in drop:
        record = record.dropFields(d)
    return exploded.select(*carry, record.alias("_parent")).select(*carry, "_parent.*")


def flatten_children(
    df: DataFrame,
    parent_array: str,
    child_array: str,
    parent_key: str,
    carried_as: str,
    carry: Sequence[str],
) -> DataFrame:
    """Parents x children: one row per nested child, carrying the parent's key as ``carried_as``."""
    p = df.select(*carry, F.explode(F.col(parent_array)).alias("_parent"))
    return p.select(
        *carry,
        F.col(f"_parent.{parent_key}").alias(carried_as),
        F.inline(F.col(f"_parent.{child_array}")),
    )


def tagged_union(
    df: DataFrame, arrays: Mapping[str, str], tag_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Concatenate several record arrays, tagging each record by the array it came from.

    The tag replaces any ``tag_col`` field the records already carry.
    """
    parts = []
    for array, tag in arrays.items():
        part = df.select(*carry, F.inline(F.col(array)))
        if tag_col in part.columns:
            part = part.drop(tag_col)
        parts.append(part.withColumn(tag_col, F.lit(tag)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def first_series(df: DataFrame, col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Records of the first inner list of a list-of-lists response; an empty response gives none."""
    return df.select(*carry, F.inline(F.get(F.col(col), 0)))
