"""Sensor-history statistics over the deduplicated sensor reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions import hour_start_utc, utc_date
from hearthledger.operators.windows import neighbor_in_order

DEFAULT_PERIOD_END = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _numeric(states: DataFrame) -> DataFrame:
    return states.filter(F.col("state_numeric").isNotNull() & F.col("last_updated_at").isNotNull())


def hourly_stats(states: DataFrame) -> DataFrame:
    """Count, min, max and mean of numeric readings per sensor and UTC hour."""
    return _numeric(states).groupBy("entity_id", hour_start_utc("last_updated_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("state_numeric").alias("min_value"),
        F.max("state_numeric").alias("max_value"),
        F.avg("state_numeric").alias("mean_value"),
    )


def state_durations(states: DataFrame, period_end: dt.datetime = DEFAULT_PERIOD_END) -> DataFrame:
    """Seconds each sensor held each state: until its next report, the last one until ``period_end``.

    The next report is found with :func:`neighbor_in_order` over minute
    buckets, so one very busy sensor is split over many tasks instead of one.
    """
    end = F.lit(period_end).cast("timestamp")
    reports = states.filter(F.col("last_updated_at").isNotNull() & (F.col("last_updated_at") < end)).select(
        "entity_id", F.coalesce(F.col("state"), F.lit("")).alias("_state_order"), "state",
        F.unix_micros("last_updated_at").alias("_t"),
    )
    # Minute buckets: a bucket holds at most a minute of one sensor's reports, and the
    # per-sensor summary at most one row per minute of the period, however busy the sensor.
    minute = F.floor(F.col("_t") / F.lit(60_000_000))
    with_next = neighbor_in_order(reports, ["entity_id"], ["_t", "_state_order"], minute, "_t", "_next_t", "next")
    held_micros = F.coalesce(F.col("_next_t"), F.unix_micros(end)) - F.col("_t")
    return with_next.groupBy("entity_id", "state").agg(
        (F.sum(held_micros) / F.lit(1_000_000.0)).alias("seconds"),
        F.count(F.lit(1)).alias("reports"),
    )


def daily_percentiles(states: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile per numeric sensor, with the exact count.

    ``percentile_approx`` returns values present in the group with a rank
    error of at most ``readings / accuracy``, from mergeable summaries built
    map-side.
    """
    return _numeric(states).groupBy("entity_id", utc_date("last_updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("state_numeric", [0.5, 0.95], accuracy).alias("_q"),
    ).select("entity_id", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
