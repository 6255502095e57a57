"""Incremental extraction against a cursor table.

A cursor table holds one extraction position per key (an entity name, a
sensor id or a budget id). Each operator is a join between the landed or
fetched rows and that table, so it works for any number of keys without a
driver-side loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.calendar import ts_literal


def changed_since(df: DataFrame, cursors: DataFrame, key: str, ts: Column, cursor_col: str = "cursor") -> DataFrame:
    """Rows updated strictly after their key's cursor; no cursor (or a NULL one) keeps every row.

    ``ts`` is the row's update instant; rows whose instant is NULL are kept only
    when there is no cursor. A row exactly at the cursor is excluded.
    """
    c = cursors.select(F.col(key).alias("_ck"), F.col(cursor_col).alias("_cursor"))
    joined = df.join(c, df[key] == c["_ck"], "left")
    keep = F.col("_cursor").isNull() | (ts > F.col("_cursor"))
    return joined.filter(F.coalesce(keep, F.lit(False))).drop("_ck", "_cursor")


def advance_cursors(batch: DataFrame, starts: DataFrame, key: str, ts: Column, start_col: str = "start") -> DataFrame:
    """New cursor per key of ``starts``: newest non-NULL ``ts`` in the batch, else the key's start.

    Keys present only in the batch are not output.
    """
    newest = batch.select(F.col(key).alias("_k"), ts.alias("_ts")).groupBy("_k").agg(F.max("_ts").alias("_newest"))
    out = starts.join(newest, starts[key] == newest["_k"], "left")
    return out.select(F.col(key), F.coalesce(F.col("_newest"), F.col(start_col)).alias("new_cursor"))


def lookback_window(
    df: DataFrame,
    cursors: DataFrame,
    key: str,
    ts: Column,
    as_of: dt.datetime,
    days: int = 30,
    cursor_col: str = "cursor",
) -> DataFrame:
    """Rows with ``ts`` from the later of the key's cursor and ``as_of - days`` through ``as_of``.

    Both ends are inclusive, so a row exactly at the cursor lands again (the
    newest-version step absorbs it). A missing or NULL cursor means
    ``as_of - days``; a NULL ``ts`` drops the row.
    """
    floor = ts_literal(as_of - dt.timedelta(days=days))
    c = cursors.select(F.col(key).alias("_ck"), F.col(cursor_col).alias("_cursor"))
    # Every key shares these bounds, so older rows are dropped before the join.
    recent = df.filter(ts.between(floor, ts_literal(as_of)))
    joined = recent.join(c, recent[key] == c["_ck"], "left")
    return joined.filter(F.col("_cursor").isNull() | (ts >= F.col("_cursor"))).drop("_ck", "_cursor")


def window_starts(cursors: DataFrame, keys: DataFrame, key: str, as_of: dt.datetime, days: int = 30, cursor_col: str = "cursor") -> DataFrame:
    """Window start per key: the later of its cursor and ``as_of - days``."""
    floor = ts_literal(as_of - dt.timedelta(days=days))
    joined = keys.select(key).join(cursors.select(key, cursor_col), key, "left")
    return joined.select(key, F.greatest(F.col(cursor_col), floor).alias("start"))


def version_delta(
    df: DataFrame, cursors: DataFrame, key: str, version: Column, cursor_col: str = "cursor"
) -> DataFrame:
    """Rows newer than their key's saved integer version, plus ``new_version`` per key.

    A missing or non-integer cursor means a full load of that key. The new
    version is the greatest version among the key's kept rows.
    """
    c = cursors.select(F.col(key).alias("_ck"), F.col(cursor_col).cast("string").try_cast("long").alias("_cursor"))
    joined = df.withColumn("_version", version).join(c, df[key] == c["_ck"], "left")
    kept = joined.filter(F.col("_cursor").isNull() | (F.col("_version") > F.col("_cursor")))
    newest = kept.groupBy(F.col(key).alias("_nk")).agg(F.max("_version").alias("new_version"))
    out = kept.join(newest, kept[key] == newest["_nk"], "inner")
    return out.drop("_ck", "_cursor", "_version", "_nk")


def snapshot_range(df: DataFrame, ts: Column, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Rows whose ``ts`` lies between ``start`` and ``as_of`` inclusive; NULL ``ts`` drops."""
    return df.filter(ts.between(ts_literal(start), ts_literal(as_of)))


def merge_cursors(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value: str, keep_unseen: bool
) -> DataFrame:
    """Merge saved and new cursors per key.

    With ``keep_unseen`` every old key stays and takes the new value where one
    exists; otherwise the new set replaces the old one entirely.
    """
    if not keep_unseen:
        return new.select(*keys, value)
    o = old.select(*keys, F.col(value).alias("_old"))
    n = new.select(*keys, F.col(value).alias("_new"))
    return o.join(n, list(keys), "full_outer").select(
        *keys, F.coalesce(F.col("_new"), F.col("_old")).alias(value)
    )
