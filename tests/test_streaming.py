"""Streaming queries equal their batch forms, including across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from hearthledger.operators import latest_by_key
from hearthledger.sources import schemas
from hearthledger.streaming import changelog, streams
from tests.compare import bag, spark_rows

SCHEMA = schemas.FIN_TRANSACTIONS
NAMES = SCHEMA.fieldNames()


def rows(spark, *items):
    # Invented transaction versions for the test.
    return spark.createDataFrame([tuple(d.get(n) for n in NAMES) for d in items], SCHEMA)


def test_latest_stream_keeps_newest_across_restart(spark):
    source, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    first = rows(
        spark,
        {"id": "t1", "_budget_id": "b", "amount": 2, "_ingested_at": "20260102T000000Z"},
        {"id": "t2", "_budget_id": "b", "amount": 5, "_ingested_at": "20260101T000000Z"},
    )
    late_old = rows(
        spark,
        {"id": "t1", "_budget_id": "b", "amount": 1, "_ingested_at": "20260101T000000Z"},
        {"id": "t2", "_budget_id": "b", "amount": 6, "_ingested_at": "20260103T000000Z", "deleted": True},
    )
    first.write.parquet(f"{source}/a")
    streams.latest_transactions_stream(spark, f"{source}/*", SCHEMA, sink, ckpt).awaitTermination()
    late_old.write.parquet(f"{source}/b")
    streams.latest_transactions_stream(spark, f"{source}/*", SCHEMA, sink, ckpt).awaitTermination()
    got = streams.read_latest_transactions(spark, sink, SCHEMA)
    want = latest_by_key(first.unionByName(late_old), ["_budget_id", "id"])
    assert bag(spark_rows(got.select(*NAMES))) == bag(spark_rows(want.select(*NAMES)))
    assert {r.id: (r.amount, r.deleted) for r in got.collect()} == {"t1": (2, None), "t2": (6, True)}


def test_file_stream_lands_every_row_once_across_restart(spark):
    source, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    a = rows(spark, {"id": "x", "_budget_id": "b", "_ingested_at": "r1"}, {"id": "x", "_budget_id": "b", "_ingested_at": "r1"})
    b = rows(spark, {"id": "y", "_budget_id": "b", "_ingested_at": "r2"})
    a.write.parquet(f"{source}/a")
    streams.land_stream(streams.file_stream(spark, f"{source}/*", SCHEMA), sink, ckpt).awaitTermination()
    b.write.parquet(f"{source}/b")
    streams.land_stream(streams.file_stream(spark, f"{source}/*", SCHEMA), sink, ckpt).awaitTermination()
    landed = spark.read.schema(SCHEMA).parquet(sink)
    assert sorted(r.id for r in landed.collect()) == ["x", "x", "y"]


def test_replayed_epoch_replaces_the_first_attempt(spark):
    sink = tempfile.mkdtemp(prefix="log-")
    schema = schemas.flat_schema("k string, v long")
    changelog.write_epoch(spark.createDataFrame([("a", 1)], schema), sink, 0)
    changelog.write_epoch(spark.createDataFrame([("a", 2), ("b", 1)], schema), sink, 1)
    changelog.write_epoch(spark.createDataFrame([("a", 3)], schema), sink, 1)
    current = {r.k: r.v for r in changelog.read_current(spark, sink, schema, ["k"]).collect()}
    assert current == {"a": 3}
    assert changelog.read_log(spark, sink, schema).count() == 2


def test_sensor_dedupe_stream_drops_redeliveries(spark):
    source, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    report = ("sensor.t", "21.5", '{"friendly_name": "T"}', "2026-12-01T00:00:00+00:00", "2026-12-01T00:00:00+00:00")
    spark.createDataFrame([(*report, "20261201T010000Z")], schemas.SENSOR_STATES).write.parquet(f"{source}/a")
    streams.sensor_redelivery_stream(spark, f"{source}/*", schemas.SENSOR_STATES, sink, ckpt).awaitTermination()
    spark.createDataFrame([(*report, "20261202T010000Z")], schemas.SENSOR_STATES).write.parquet(f"{source}/b")
    streams.sensor_redelivery_stream(spark, f"{source}/*", schemas.SENSOR_STATES, sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 1


def test_hourly_stream_equals_batch_statistics(spark):
    from hearthledger.plans import silver
    from hearthledger.plans.sensors import hourly_stats

    source, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    data = [
        ("sensor.t", s, None, ts, ts, run)
        for s, ts, run in [
            ("20", "2026-12-01T00:10:00+00:00", "20261201T010000Z"),
            ("22", "2026-12-01T00:50:00+00:00", "20261201T010000Z"),
            ("off", "2026-12-01T00:55:00+00:00", "20261201T010000Z"),
        ]
    ]
    again = [("sensor.t", "22", None, "2026-12-01T00:50:00+00:00", "2026-12-01T00:50:00+00:00", "20261201T020000Z"),
             ("sensor.t", "30", None, "2026-12-01T00:59:00+00:00", "2026-12-01T00:59:00+00:00", "20261201T020000Z")]
    first = spark.createDataFrame(data, schemas.SENSOR_STATES)
    second = spark.createDataFrame(again, schemas.SENSOR_STATES)
    first.write.parquet(f"{source}/a")
    streams.sensor_hourly_stream(spark, f"{source}/*", schemas.SENSOR_STATES, sink, ckpt).awaitTermination()
    second.write.parquet(f"{source}/b")
    streams.sensor_hourly_stream(spark, f"{source}/*", schemas.SENSOR_STATES, sink, ckpt).awaitTermination()
    got = streams.read_sensor_hourly(spark, sink)
    want = hourly_stats(silver.sensor_states(first.unionByName(second)))
    assert bag(spark_rows(got)) == bag(spark_rows(want.select(*got.columns)))
    assert got.first().reports == 3


def test_inbox_files_are_archived_and_arrive_once(spark):
    # Files made up for the test arrive before each of four runs.
    inbox, archive, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("inbox-", "archive-", "sink-", "ckpt-"))
    schema = schemas.flat_schema("k string, v long")
    for i in range(4):
        spark.createDataFrame([("a", i)], schema).coalesce(1).write.mode("append").parquet(inbox)
        streams.land_stream(streams.file_stream(spark, inbox, schema, archive=archive), sink, ckpt).awaitTermination()
    assert sorted(r.v for r in spark.read.schema(schema).parquet(sink).collect()) == [0, 1, 2, 3]
    left = [f for f in os.listdir(inbox) if f.endswith(".parquet")]
    assert len(left) < 4


def test_newest_version_state_survives_a_restart_on_disk(spark):
    source, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    schema = schemas.FIN_TRANSACTIONS
    for i, run in enumerate(["r5", "r3", "r7"]):
        # Versions made up for the test; the second arrives late.
        row = {"id": "t", "_budget_id": "b", "amount": i, "_ingested_at": run}
        spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames())], schema).write.parquet(f"{source}/{i}")
        streams.latest_transactions_stream(spark, f"{source}/*", schema, sink, ckpt).awaitTermination()
        newest = streams.read_latest_transactions(spark, sink, schema).collect()
        assert [r._ingested_at for r in newest] == [["r5"], ["r5"], ["r7"]][i]
    kinds = {f.split(".")[-1] for _, _, files in os.walk(f"{ckpt}/state") for f in files if not f.startswith(".")}
    assert "changelog" in kinds
