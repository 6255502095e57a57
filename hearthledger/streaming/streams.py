"""Structured Streaming forms of landing, newest-version, dedupe and mart maintenance.

All queries read landed files as a file stream with a declared schema, keep
their progress in a checkpoint folder and run with ``availableNow`` triggers,
so a scheduled run processes exactly what landed since the last one and a
stopped query resumes from its checkpoint. Each equals its batch counterpart.
A batch takes all files that wait, or at most ``files_per_batch``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearthledger.sources.schemas import flat_schema

from hearthledger.functions import from_milliunits, hour_start_utc, parse_run_ts, try_date_text, try_instant, utc_date
from hearthledger.plans import gold, silver
from hearthledger.plans.sensors import hourly_stats
from hearthledger.session import STATE_CONF, use
from hearthledger.streaming.changelog import read_current, read_log, write_epoch


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None, archive: str | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (read with the declared schema).

    ``archive``: for an inbox folder that nothing else reads, the folder to
    which Spark moves files once a later batch has committed. Listing then
    costs what is new, not all that ever arrived.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.parquet(folder)


def land_stream(sdf: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Copy a stream to a Parquet file sink exactly once.

    The file sink commits each batch in its metadata log together with the
    checkpoint's offsets, so a restart neither duplicates nor drops a batch;
    readers of ``sink`` see only committed files.
    """
    return (
        sdf.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def latest_stream(sdf: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Newest version per key over the whole stream, kept in the state store.

    ``max`` of a struct led by ``order`` keeps, per key, the row with the
    greatest order value, so an old version arriving late never wins. In
    update mode each batch emits the keys it touched with their newest row.
    The state of all keys lies on disk.
    """
    use(sdf.sparkSession, STATE_CONF)
    others = [c for c in sdf.columns if c not in keys and c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in others])
    agg = sdf.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return agg.select(*keys, "_newest.*")


def dedupe_stream(sdf: DataFrame, keys: Sequence[str], event_time: str, delay: str = "30 days") -> DataFrame:
    """Drop re-delivered copies of a key, keeping dedupe state for ``delay`` of event time.

    Keeps the first copy to arrive; copies must agree on every output column.
    """
    use(sdf.sparkSession, STATE_CONF)
    return sdf.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(keys))


def to_changelog(sdf: DataFrame, sink: str, checkpoint: str, transform=None) -> StreamingQuery:
    """Write an update-mode stream to a change log, optionally transforming each batch first."""

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch) if transform else batch, sink, epoch_id)

    return (
        sdf.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


# Transactions ---------------------------------------------------------------------

TXN_KEYS = ["_budget_id", "id"]


def latest_transactions_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the newest landed version of every transaction in a change log."""
    latest = latest_stream(file_stream(spark, source, schema, files_per_batch), TXN_KEYS, "_ingested_at")
    return to_changelog(latest, sink, checkpoint)


def read_latest_transactions(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Current newest versions from :func:`latest_transactions_stream`'s change log."""
    return read_current(spark, sink, schema, TXN_KEYS, ["_ingested_at"])


EXPENSE_COLUMNS = ["budget", "category_group", "category", "payee", "date", "amount", "category_id", "payee_id"]


def expenses_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    cats: DataFrame,
    budgets: DataFrame,
    payees: DataFrame,
    sink: str,
    checkpoint: str,
    since: dt.date = gold.DEFAULT_SINCE,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the expenses mart current as transaction versions stream in.

    Each batch carries the newest version of every transaction it touched.
    Its expense row (or, when the newest version is deleted, blue-flagged,
    moved to an inflow or hidden category, or unmatched, a retraction) goes to
    the change log keyed by transaction, so the mart is the live rows of the
    newest entry per transaction.
    """
    # Only the columns the mart needs are kept in the state store (memos can be long).
    needed = ["id", "_budget_id", "_ingested_at", "date", "amount", "flag_color", "payee_id", "category_id", "deleted"]
    latest = latest_stream(file_stream(spark, source, schema, files_per_batch).select(*needed), TXN_KEYS, "_ingested_at")

    def to_rows(batch: DataFrame) -> DataFrame:
        typed = batch.select(
            F.col("id").alias("transaction_id"),
            F.col("_budget_id").alias("budget_id"),
            try_date_text("date").alias("transaction_date"),
            from_milliunits("amount").alias("amount"),
            "flag_color",
            "payee_id",
            "category_id",
            F.col("deleted").alias("is_deleted"),
            parse_run_ts("_ingested_at").alias("ingested_at"),
        )
        rows = gold.expense_rows(typed, cats, budgets, payees, since).select(
            "budget_id", "transaction_id",
            F.col("budget_name").alias("budget"), F.col("category_group_name").alias("category_group"),
            F.col("category_name").alias("category"), F.col("payee_name").alias("payee"),
            F.col("transaction_date").alias("date"), F.col("spend").alias("amount"), "category_id", "payee_id",
        )
        keys = typed.select("budget_id", "transaction_id", "ingested_at")
        return keys.join(rows, ["budget_id", "transaction_id"], "left").withColumn("is_live", F.col("budget").isNotNull())

    return to_changelog(latest, sink, checkpoint, to_rows)


def read_expenses(spark: SparkSession, sink: str) -> DataFrame:
    """The expenses mart from :func:`expenses_stream`'s change log."""
    schema = flat_schema(
        "budget_id string, transaction_id string, ingested_at timestamp_ntz, budget string, category_group string, "
        "category string, payee string, date date, amount double, category_id string, payee_id string, is_live boolean"
    )
    current = read_current(spark, sink, schema, ["budget_id", "transaction_id"], ["ingested_at"])
    return current.filter("is_live").select(*EXPENSE_COLUMNS)


# Sensors --------------------------------------------------------------------------

SENSOR_OUTPUT = ["entity_id", "state", "attributes", "last_changed", "last_updated"]


def sensor_redelivery_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                             delay: str = "30 days", files_per_batch: int | None = None) -> StreamingQuery:
    """Land sensor reports once each: re-delivered copies within ``delay`` of event time are dropped."""
    reports = file_stream(spark, source, schema, files_per_batch).withColumn("_event_time", try_instant("last_updated"))
    unique = dedupe_stream(reports, ["entity_id", "last_updated"], "_event_time", delay)
    return land_stream(unique.select(*SENSOR_OUTPUT), sink, checkpoint)


REPORT_SCHEMA = flat_schema(
    "entity_id string, state string, attributes string, last_changed string, last_updated string, _ingested_at string, day date"
)
HOURLY_SCHEMA = flat_schema(
    "entity_id string, hour_start timestamp, reports bigint, min_value double, max_value double, mean_value double"
)


def sensor_hourly_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Hourly numeric statistics per sensor, updated in place as reports stream in.

    Each batch appends its reports to a report log partitioned by day, then
    recomputes only the (sensor, hour) groups it touched from the reports of
    those days, with re-delivered copies collapsed, and writes them to the
    hourly change log. Replaying a batch rewrites the same epoch folders.
    """
    reports_log = f"{sink.rstrip('/')}/reports"
    hours_log = f"{sink.rstrip('/')}/hours"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        ts = try_instant("last_updated")
        stamped = batch.withColumn("day", utc_date(ts))
        write_epoch(stamped.select(*REPORT_SCHEMA.fieldNames()), reports_log, epoch_id, ("day",))
        touched = stamped.filter(ts.isNotNull()).select("entity_id", hour_start_utc(ts).alias("hour_start")).distinct()
        days = [r.day for r in stamped.select("day").distinct().collect() if r.day is not None]
        if not days:
            return
        log = read_log(spark, reports_log, REPORT_SCHEMA).filter(F.col("day").isin(days))
        states = silver.sensor_states(log.drop("day", "epoch"))
        stats = hourly_stats(states).join(touched, ["entity_id", "hour_start"], "left_semi")
        write_epoch(stats, hours_log, epoch_id)

    return (
        file_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_sensor_hourly(spark: SparkSession, sink: str) -> DataFrame:
    """Hourly statistics from :func:`sensor_hourly_stream`'s change log."""
    return read_current(spark, f"{sink.rstrip('/')}/hours", HOURLY_SCHEMA, ["entity_id", "hour_start"])
