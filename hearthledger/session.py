"""Session setup, shared work folders and job parameters."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for; any can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# JSON text with a repeated key is still JSON; its last value counts.
JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Joins accept rows that already lie together by some of their keys, so a chain of lookups moves a large table once.
CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Streaming state lies in RocksDB on local disk, so it may outgrow memory; checkpoints hold only what a batch changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Job parameters may be given as session settings, e.g. ``--conf hearthledger.as_of=2026-12-31``.
AS_OF_CONF = "hearthledger.as_of"
WAREHOUSE_CONF = "hearthledger.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "hearthledger", **conf: str) -> SparkSession:
    """A session with adaptive execution on, UTC clock and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set what a job relies on, whoever built the session."""
    for k, v in conf.items():
        spark.conf.set(k, v)


@contextmanager
def using(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Queries run inside see these settings; they return to what they were afterwards."""
    before = {k: spark.conf.get(k) for k in conf}
    use(spark, conf)
    try:
        yield
    finally:
        use(spark, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in one process (a local run or a test) a fresh local folder
    is set as the checkpoint directory, so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the setting as given.
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="hearthledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the silver and gold tables: ``hearthledger.warehouse.dir``, else one folder below the shared checkpoint folder."""
    return spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/warehouse"


def conf_date(spark: SparkSession, key: str) -> dt.date | None:
    value = spark.conf.get(key, None)
    return dt.date.fromisoformat(value) if value else None
