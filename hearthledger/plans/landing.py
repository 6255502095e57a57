"""Landing runs of the four sources, re-aimed from API polling to table operators.

Each run takes what a source returned (as DataFrames of response records),
keeps only what is new against the cursors saved by earlier runs, stamps the
run id, appends the batch to the landed tables that silver reads and only then
saves the advanced cursors. A run that stopped half-way or is repeated starts
from the same cursors, so it fetches at least what it landed before and
replaces that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions import json_text, try_instant, try_local_ts
from hearthledger.operators import encode_nested, parent_rows, flatten_children, split_entities, stamp, tagged_union
from hearthledger.operators.cursors import advance_cursors, changed_since, lookback_window, merge_cursors, snapshot_range, window_starts
from hearthledger.sources.cursor_store import load_cursors, save_cursors
from hearthledger.sources.landing import land, read_landed
from hearthledger.sources.schemas import ACTIVITY_LISTS
from hearthledger.sources.tables import stored

BUDGET_ENTITIES = ["accounts", "payees", "transactions", "category_groups", "categories"]
SNAPSHOT_START = dt.datetime(2015, 1, 1)


def _summary(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "entity string, run_id string, rows_landed bigint")


def _stamp_runs(df: DataFrame, run_ts: str, **extra: str) -> DataFrame:
    """Stamp records with the landing run, keeping the run id of records that carry their own.

    Responses fetched by earlier runs and landed together keep the run that
    fetched them, so one key still has one version per run.
    """
    own = "_ingested_at" in df.columns
    stamped = stamp(df.withColumnRenamed("_ingested_at", "_fetched_in") if own else df, run_ts, **extra)
    if own:
        stamped = stamped.withColumn("_ingested_at", F.coalesce(F.col("_fetched_in"), F.col("_ingested_at"))).drop("_fetched_in")
    return stamped


def land_source(
    spark: SparkSession,
    source: str,
    fetch: Callable[[dict[str, str]], Mapping[str, DataFrame]],
    landing: str,
    cursors: str,
    run_ts: str,
) -> dict[str, int]:
    """Land what a source has since earlier runs, then move its cursors; returns the rows landed per table.

    ``fetch`` gets the newest ``_ingested_at`` landed per table by runs before
    this one (none at first) and returns records per landed table, stamped
    with the run that read them from the source. If it fails, nothing moves.
    """
    saved = load_cursors(spark, cursors, source, before=run_ts)
    since = {r.cursor_key: r.cursor_value for r in saved.collect()}
    landed = {table: land(records, landing, table, run_ts) for table, records in fetch(dict(since)).items()}
    for table in landed:
        newest = read_landed(spark, landing, table).agg(F.max("_ingested_at")).first()[0]
        if newest is not None:
            since[table] = newest
    if since:
        rows = [(source, table, newest) for table, newest in since.items()]
        save_cursors(spark.createDataFrame(rows, "source string, cursor_key string, cursor_value string"), cursors, run_ts)
    return landed


def budget_source_landing(
    spark: SparkSession,
    documents: DataFrame,
    landing: str,
    cursors: str,
    run_ts: str,
) -> DataFrame:
    """Land budget-detail documents newer than each budget's saved server version.

    ``documents`` has ``budget_id``, ``server_knowledge`` and a ``budget``
    struct holding the entity arrays and a ``months`` array whose elements
    nest their ``categories``; an optional ``_ingested_at`` names the run that
    fetched each document (else ``run_ts``). A missing or non-integer cursor
    means a full load. Cursors keep budgets not seen in this run.
    """
    saved = load_cursors(spark, cursors, "budgeting", before=run_ts).select(
        F.col("cursor_key").alias("budget_id"), F.col("cursor_value").try_cast("long").alias("_cursor")
    )
    # The fetched documents are split several ways; a stored table computes them once, cuts
    # their lineage, so a lost executor does not refetch them, and is read by column.
    docs = stored(
        documents.join(saved, "budget_id", "left").filter(F.col("_cursor").isNull() | (F.col("server_knowledge") > F.col("_cursor"))),
        "documents",
    )
    carry = ["budget_id"] + (["_ingested_at"] if "_ingested_at" in docs.columns else [])
    flat = docs.select(*carry, "server_knowledge", "budget.*")
    counts = []

    def add(name: str, records: DataFrame) -> None:
        batch = _stamp_runs(records.withColumnRenamed("budget_id", "_budget_id"), run_ts)
        counts.append((name, run_ts, land(batch, landing, f"fin_{name}", run_ts)))

    # A document without a name brings changes of its records only, not the budget's header.
    if "name" in flat.columns:
        add("budgets", flat.drop(*BUDGET_ENTITIES, "months", "server_knowledge").where("name is not null").withColumn("id", F.col("budget_id")))
    for name, records in split_entities(flat, BUDGET_ENTITIES, carry).items():
        add(name, records)
    if "months" in flat.columns:
        add("months", parent_rows(flat, "months", ["categories"], carry))
        add("category_months", flatten_children(flat, "months", "categories", "month", "_month", carry))
    new = docs.groupBy("budget_id").agg(F.max("server_knowledge").cast("string").alias("cursor_value"))
    old = load_cursors(spark, cursors, "budgeting", before=run_ts).select(F.col("cursor_key").alias("budget_id"), "cursor_value")
    merged = merge_cursors(old, new, ["budget_id"], "cursor_value", keep_unseen=True)
    save_cursors(merged.select(F.lit("budgeting").alias("source"), F.col("budget_id").alias("cursor_key"), "cursor_value"), cursors, run_ts)
    return _summary(spark, counts)


def accounting_landing(
    spark: SparkSession,
    records: Mapping[str, DataFrame],
    landing: str,
    cursors: str,
    run_ts: str,
) -> DataFrame:
    """Land accounting records updated strictly after their entity's cursor, then advance the cursors.

    ``records`` maps entity names to their fetched records (with ``MetaData``
    JSON, and optionally the ``_ingested_at`` of the run that fetched them).
    The new cursor is the newest ``LastUpdatedTime`` landed; an entity with
    nothing new keeps its previous cursor. The saved set replaces the old.
    """
    saved = load_cursors(spark, cursors, "accounting", before=run_ts).select(
        F.col("cursor_key").alias("entity"), try_instant("cursor_value").alias("cursor")
    )
    counts = []
    newest = []
    for entity, df in records.items():
        updated = try_instant(json_text("MetaData", "$.LastUpdatedTime"))
        tagged = df.withColumn("entity", F.lit(entity))
        changed = changed_since(tagged, saved, "entity", updated).drop("entity")
        batch = stored(_stamp_runs(changed, run_ts), entity)
        counts.append((entity, run_ts, land(batch, landing, f"qb_{entity}", run_ts)))
        newest.append(
            batch.select(F.lit(entity).alias("entity"), updated.alias("_ts"))
        )
    batch_ts = newest[0]
    for n in newest[1:]:
        batch_ts = batch_ts.unionByName(n)
    starts = spark.createDataFrame([(e,) for e in records], "entity string").join(saved, "entity", "left").select(
        "entity", F.col("cursor").alias("start")
    )
    advanced = advance_cursors(batch_ts, starts, "entity", F.col("_ts"))
    save_cursors(
        advanced.filter(F.col("new_cursor").isNotNull()).select(
            F.lit("accounting").alias("source"),
            F.col("entity").alias("cursor_key"),
            F.date_format(F.col("new_cursor"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("cursor_value"),
        ),
        cursors,
        run_ts,
    )
    return _summary(spark, counts)


def time_tracking_landing(
    spark: SparkSession,
    activity_lists: DataFrame,
    entries: DataFrame,
    landing: str,
    run_ts: str,
    as_of: dt.datetime,
    start: dt.datetime = SNAPSHOT_START,
) -> DataFrame:
    """Land a full snapshot: every activity, with the name of its list, and every entry started since ``start``.

    Nested values are encoded as JSON text before landing. Records that carry
    the ``_ingested_at`` of the snapshot that fetched them keep it.
    """
    carry = ["_ingested_at"] if "_ingested_at" in activity_lists.columns else []
    acts = tagged_union(activity_lists, {name: name for name in ACTIVITY_LISTS}, "_list", carry)
    started = try_local_ts(F.col("duration.startedAt")) if dict(entries.dtypes).get("duration", "").startswith("struct") \
        else try_local_ts(json_text("duration", "$.startedAt"))
    snap = encode_nested(snapshot_range(entries, started, start, as_of))
    counts = [
        ("activities", run_ts, land(_stamp_runs(encode_nested(acts), run_ts), landing, "activities", run_ts)),
        ("time_entries", run_ts, land(_stamp_runs(snap, run_ts), landing, "time_entries", run_ts)),
    ]
    return _summary(spark, counts)


def sensor_landing(
    spark: SparkSession,
    history: DataFrame,
    labels: DataFrame,
    landing: str,
    cursors: str,
    run_ts: str,
    as_of: dt.datetime,
    label: str = "logged",
    days: int = 30,
) -> DataFrame:
    """Land the history of labelled sensors from their cursor (at most ``days`` back) through ``as_of``.

    The window is inclusive at both ends, so the boundary report lands again.
    Each labelled sensor's new cursor is its newest landed report, or its
    window start when it reported nothing. The saved set replaces the old.
    """
    chosen = labels.filter(F.col("label") == F.lit(label)).select("entity_id").distinct()
    reports = history.join(chosen, "entity_id", "left_semi")
    saved = load_cursors(spark, cursors, "sensors", before=run_ts).select(
        F.col("cursor_key").alias("entity_id"), try_instant("cursor_value").alias("cursor")
    )
    ts = try_instant("last_updated")
    batch = stored(stamp(lookback_window(reports, saved, "entity_id", ts, as_of, days), run_ts), "reports")
    n = land(batch, landing, "sensor_states", run_ts)
    starts = window_starts(saved, chosen, "entity_id", as_of, days)
    advanced = advance_cursors(batch, starts, "entity_id", ts)
    save_cursors(
        advanced.select(
            F.lit("sensors").alias("source"),
            F.col("entity_id").alias("cursor_key"),
            F.date_format(F.col("new_cursor"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("cursor_value"),
        ),
        cursors,
        run_ts,
    )
    return _summary(spark, [("sensor_states", run_ts, n)])
