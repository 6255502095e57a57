"""Bag comparison of Spark results with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

from hearthledger.sources.schemas import LANDED


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_bag(spark_df, con, sql: str, columns: list[str] | None = None):
    """Spark rows and SQL rows are equal as bags (doubles to 6 decimals, instants in UTC)."""
    left = spark_rows(spark_df if columns is None else spark_df.select(*columns))
    right = duck_rows(con, sql)
    lb, rb = bag(left), bag(right)
    if lb != rb:
        only_l = list((lb - rb).items())[:5]
        only_r = list((rb - lb).items())[:5]
        raise AssertionError(
            f"bags differ: spark {sum(lb.values())} rows, sql {sum(rb.values())} rows\n"
            f"only in spark: {only_l}\nonly in sql: {only_r}"
        )
