"""Reruns, split runs and malformed values: nothing is lost, doubled or made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearthledger.functions.casts import try_instant, try_local_ts
from hearthledger.functions.json import json_fragment, json_text, valid_json
from hearthledger.plans.landing import accounting_landing, land_source
from hearthledger.session import JSON_CONF, use
from hearthledger.sources.cursor_store import load_cursors, save_cursors
from hearthledger.sources.landing import read_landed
from hearthledger.streaming import incremental
from hearthledger.streaming.incremental import fold_increment, read_state


def test_cursors_saved_twice_are_kept_once(spark, tmp_path):
    cursors = spark.createDataFrame([("accounting", "Invoice", "5")], "source string, cursor_key string, cursor_value string")
    for _ in range(2):
        save_cursors(cursors, str(tmp_path / "cursors"), "20260101T000000Z")
    assert load_cursors(spark, str(tmp_path / "cursors")).count() == 1


def test_a_run_that_arrives_in_two_parts_is_folded_whole(spark, tmp_path):
    schema = "_budget_id string, id string, _ingested_at string"
    for key in "ab":
        fold_increment(spark, str(tmp_path), spark.createDataFrame([("x", key, "20260101T000000Z")], schema))
    rows = spark.createDataFrame([], schema)
    assert {r.id for r in read_state(spark, str(tmp_path), rows.schema).collect()} == {"a", "b"}


def test_json_with_trailing_text_is_invalid(spark):
    texts = ['{"a":1}', '{"a":1} junk', '1,"b":2', "1} ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(valid_json("t").alias("v"), json_text("t", "$.a").alias("a")).collect()
    assert [r.v for r in got] == ['{"a":1}', None, None, None, None, None]
    assert [r.a for r in got] == ["1", None, None, None, None, None]


def test_partial_instants_are_null(spark):
    df = spark.createDataFrame([(t,) for t in ["2026-12", "2026", "T12:30:00Z", "2026-12-01T10:00:00Z"]], "t string")
    got = df.select(F.isnotnull(try_instant("t")).alias("i"), F.isnotnull(try_local_ts("t")).alias("l")).collect()
    assert [tuple(r) for r in got] == [(False, False)] * 3 + [(True, True)]


def test_each_source_keeps_its_own_cursors(spark, tmp_path):
    folder, schema = str(tmp_path / "cursors"), "source string, cursor_key string, cursor_value string"
    for source in ("accounting", "sensors"):
        save_cursors(spark.createDataFrame([(source, "k", "1")], schema), folder, "20260101T000000Z")
    save_cursors(spark.createDataFrame([("sensors", "k", "2")], schema), folder, "20260102T000000Z")
    assert {tuple(r) for r in load_cursors(spark, folder).collect()} == {("accounting", "k", "1"), ("sensors", "k", "2")}
    assert load_cursors(spark, folder, "sensors", before="20260102T000000Z").first().cursor_value == "1"


def test_a_repeated_run_keeps_what_it_landed_and_adds_what_is_new(spark, tmp_path):
    landing, cursors = str(tmp_path / "landing"), str(tmp_path / "cursors")
    # Payments as an accounting source would return them; ids and runs are made up for the test.
    held = [("1", "20260101T000000Z")]

    def fetch(since: dict[str, str]) -> dict:
        rows = [r for r in held if r[1] > since.get("qb_payments", "")]
        return {"qb_payments": spark.createDataFrame(rows, "Id string, _ingested_at string")}

    def payments(run: str) -> list[str]:
        land_source(spark, "accounting", fetch, landing, cursors, run)
        return sorted(r.Id for r in read_landed(spark, landing, "qb_payments").collect())

    assert payments("20260101T010000Z") == ["1"]
    held.append(("2", "20260101T000500Z"))
    assert payments("20260101T010000Z") == ["1", "2"]
    held.append(("3", "20260102T000000Z"))
    assert payments("20260102T010000Z") == ["1", "2", "3"]
    assert payments("20260102T010000Z") == ["1", "2", "3"]
    assert read_landed(spark, landing, "qb_invoices").count() == 0


def test_accounting_run_repeated_with_more_records(spark, tmp_path):
    landing, cursors, run = str(tmp_path / "landing"), str(tmp_path / "cursors"), "20260103T000000Z"

    def invoices(*ids: str):
        # Invoices made up for the test, one updated each day.
        rows = [(i, f'{{"LastUpdatedTime": "2026-01-0{i}T10:00:00-08:00"}}') for i in ids]
        return {"invoices": spark.createDataFrame(rows, "Id string, MetaData string")}

    for ids in (["1", "2"], ["1", "2", "3"]):
        accounting_landing(spark, invoices(*ids), landing, cursors, run)
    assert sorted(r.Id for r in read_landed(spark, landing, "qb_invoices").collect()) == ["1", "2", "3"]


def test_json_with_a_repeated_key_is_valid(spark):
    use(spark, JSON_CONF)
    text = '{"a":1,"b":{"c":[2]},"a":3}'
    got = spark.createDataFrame([(text,)], "t string").select(valid_json("t"), json_text("t", "$.a"), json_fragment("t", "$.b")).first()
    assert tuple(got) == (text, "3", '{"c":[2]}')


def test_folding_writes_only_newer_rows_and_rewrites_crowded_buckets(spark, tmp_path, monkeypatch):
    schema = "id string, _budget_id string, amount long, _ingested_at string"

    def fold(*rows):
        fold_increment(spark, str(tmp_path), spark.createDataFrame(list(rows), schema), buckets=1)
        return sorted((r.id, r.amount) for r in spark.read.parquet(f"{tmp_path}/data").collect())

    assert fold(("a", "x", 1, "r1"), ("b", "x", 1, "r1")) == [("a", 1), ("b", 1)]
    assert fold(("a", "x", 1, "r1"), ("b", "x", 0, "r0")) == [("a", 1), ("b", 1)]
    assert fold(("a", "x", 2, "r2")) == [("a", 1), ("a", 2), ("b", 1)]
    monkeypatch.setattr(incremental, "MOST_FILES", 2)
    assert fold(("a", "x", 3, "r3")) == [("a", 3), ("b", 1)]
