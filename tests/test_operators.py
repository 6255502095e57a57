"""Operators on small invented inputs: cursors, neighbours, checks, reshaping, landing files."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthledger.operators import (
    check_not_null,
    encode_nested,
    first_series,
    flatten_children,
    key_profile,
    parent_rows,
    select_labelled,
    split_entities,
    stamp,
    tagged_union,
    unique_failures,
)
from hearthledger.operators import cursors as cur
from hearthledger.operators.windows import neighbor_in_order
from hearthledger.sources.drift import read_drifting
from hearthledger.sources.landing import read_seed, write_bronze
from hearthledger.sources.tables import read_table
from hearthledger.sources import schemas
from hearthledger.streaming import incremental

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_changed_since_is_strict_and_lookback_is_inclusive(spark):
    rows = spark.createDataFrame(
        [("e", ts("2026-06-01T00:00:00")), ("e", ts("2026-06-01T00:00:01")), ("e", None), ("f", None)],
        "k string, t timestamp",
    )
    cursors = spark.createDataFrame([("e", ts("2026-06-01T00:00:00"))], "k string, cursor timestamp")
    kept = cur.changed_since(rows, cursors, "k", F.col("t")).collect()
    assert sorted((r.k, r.t is None) for r in kept) == [("e", False), ("f", True)]
    win = cur.lookback_window(rows, cursors, "k", F.col("t"), ts("2026-06-10T00:00:00"), 30).collect()
    # Collected instants are naive wall-clock values in the session's UTC zone.
    assert sorted(r.t for r in win) == [dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1, 0, 0, 1)]


def test_idle_cursor_moves_to_the_lookback_floor(spark):
    as_of = ts("2026-06-30T00:00:00")
    cursors = spark.createDataFrame([("e", as_of - dt.timedelta(days=45))], "entity_id string, cursor timestamp")
    keys = spark.createDataFrame([("e",)], "entity_id string")
    starts = cur.window_starts(cursors, keys, "entity_id", as_of, 30)
    empty = spark.createDataFrame([], "entity_id string, t timestamp")
    out = cur.advance_cursors(empty, starts, "entity_id", F.col("t")).first()
    assert out.new_cursor == dt.datetime(2026, 5, 31)


def test_version_delta_and_bad_cursors(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 5), ("b", 2), ("c", 3)], "k string, v long")
    cursors = spark.createDataFrame([("a", "3"), ("b", "abc")], "k string, cursor string")
    out = sorted(tuple(r) for r in cur.version_delta(rows, cursors, "k", F.col("v")).collect())
    assert out == [("a", 5, 5), ("b", 2, 2), ("c", 3, 3)]


def test_merge_cursors_keeps_or_replaces(spark):
    old = spark.createDataFrame([("a", "1"), ("b", "1")], "k string, v string")
    new = spark.createDataFrame([("b", "2"), ("c", "2")], "k string, v string")
    keep = sorted(tuple(r) for r in cur.merge_cursors(old, new, ["k"], "v", True).collect())
    assert keep == [("a", "1"), ("b", "2"), ("c", "2")]
    assert sorted(tuple(r) for r in cur.merge_cursors(old, new, ["k"], "v", False).collect()) == [("b", "2"), ("c", "2")]


def test_labels_never_duplicate_rows(spark):
    rows = spark.createDataFrame([("climate.x", 1), ("climate.x", 1), ("switch.y", 2)], "entity_id string, v int")
    labels = spark.createDataFrame([("climate.x", "logged"), ("climate.x", "logged"), ("switch.y", "ignored")], "entity_id string, label string")
    assert select_labelled(rows, labels).count() == 2


@pytest.mark.parametrize("direction", ["next", "previous"])
def test_neighbour_matches_a_plain_window(spark, direction):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), rnd.randrange(0, 500), rnd.choice("xyz")) for _ in range(400)]
    rows = list({(g, t, s): None for g, t, s in rows})
    df = spark.createDataFrame(rows, "g string, t long, s string")
    w = Window.partitionBy("g").orderBy("t", "s")
    expected = df.withColumn("n", (F.lead if direction == "next" else F.lag)("t").over(w))
    got = neighbor_in_order(df, ["g"], ["t", "s"], F.floor(F.col("t") / 37), "t", "n", direction)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (None, "b")], "k int, v string")
    nn = {r.column_name: r.null_count for r in check_not_null(df, ["k", "v"]).collect()}
    assert nn == {"k": 1, "v": 1}
    assert unique_failures(df, "k").first().failures == 2
    kp = key_profile(df, ["k"]).first()
    assert (kp.row_count, kp.distinct_keys, kp.duplicate_keys) == (3, 2, 1)


def test_document_reshaping(spark):
    doc = spark.createDataFrame(
        [("b", [("2026-01-01", [("c1",), ("c2",)]), ("2026-02-01", [])], [("p1",)], None)],
        "bid string, months array<struct<month:string,categories:array<struct<id:string>>>>, "
        "payees array<struct<id:string>>, accounts array<struct<id:string>>",
    )
    assert parent_rows(doc, "months", ["categories"], ["bid"]).count() == 2
    kids = flatten_children(doc, "months", "categories", "month", "_month", ["bid"]).collect()
    assert sorted((r._month, r.id) for r in kids) == [("2026-01-01", "c1"), ("2026-01-01", "c2")]
    parts = split_entities(doc, ["payees", "accounts"], ["bid"])
    assert parts["payees"].count() == 1 and parts["accounts"].count() == 0


def test_tagged_union_overrides_status(spark):
    doc = spark.createDataFrame(
        [([("a", "stale")], [("b", "stale")], [])],
        "activities array<struct<id:string,status:string>>, inactiveActivities array<struct<id:string,status:string>>, "
        "archivedActivities array<struct<id:string,status:string>>",
    )
    out = tagged_union(doc, {"activities": "active", "inactiveActivities": "inactive", "archivedActivities": "archived"}, "status")
    assert sorted(tuple(r) for r in out.collect()) == [("a", "active"), ("b", "inactive")]


def test_first_series_ignores_later_lists_and_empty_responses(spark):
    df = spark.createDataFrame([([[("s1",)], [("copy",)]],), ([],)], "r array<array<struct<state:string>>>")
    assert [r.state for r in first_series(df, "r").collect()] == ["s1"]


def test_encode_nested_keeps_nulls(spark):
    df = spark.createDataFrame([(("x", None), None, 1)], "a struct<p:string,q:string>, b struct<p:string>, n int")
    r = encode_nested(stamp(df, "20260101T000000Z", _budget_id="b")).first()
    assert (r.a, r.b, r.n, r._budget_id, r._ingested_at) == ('{"p":"x","q":null}', None, 1, "b", "20260101T000000Z")


def test_bronze_writes_skip_empty_batches_and_replace_reruns(spark):
    folder = tempfile.mkdtemp(prefix="bronze-")
    schema = schemas.FIN_PAYEES
    run1 = spark.createDataFrame([("p1", "A", None, False, "b", "r1"), ("p2", "B", None, False, "b", "r1")], schema)
    run2 = spark.createDataFrame([("p1", "A2", None, False, "b", "r2")], schema)
    assert write_bronze(run1, folder) and write_bronze(run2, folder)
    assert not write_bronze(run2.limit(0), folder)
    assert write_bronze(run2, folder)
    out = sorted((r.id, r.name, r._ingested_at) for r in read_table(spark, folder, schema).collect())
    assert out == [("p1", "A", "r1"), ("p1", "A2", "r2"), ("p2", "B", "r1")]


def test_drifting_files_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([("1", 5000, None, "m")], "id string, amount long, transfer_account_id int, memo string") \
        .write.parquet(f"{folder}/a")
    spark.createDataFrame([("2", 7000.0, "t")], "id string, amount double, transfer_account_id string") \
        .write.parquet(f"{folder}/b")
    target = schemas.flat_schema("id string, amount long, transfer_account_id string, memo string")
    out = sorted(tuple(r) for r in read_drifting(spark, folder, target).collect())
    assert out == [("1", 5000, None, "m"), ("2", 7000, "t", None)]


def test_seed_csv_with_iso_headers(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    header = "budget_id,category_id," + ",".join(f"2026-{m:02d}-01" for m in range(1, 13))
    lines = [header, "b,c,1,,3,,,,,,,,,12", "b,c,,,,,,,,,,,,", "b,d,5,6,7,8,,,,,,,,"]
    with open(f"{folder}/plan.csv", "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    rows = read_seed(spark, folder).collect()
    assert len(rows) == 3
    assert (rows[0].month_2026_01, rows[0].month_2026_02, rows[0].month_2026_12) == (1, None, 12)


def test_incremental_fold_is_idempotent_and_newest_wins(spark):
    state = tempfile.mkdtemp(prefix="fold-")
    schema = schemas.FIN_TRANSACTIONS
    names = schema.fieldNames()

    def rows(*items):
        return spark.createDataFrame([tuple(d.get(n) for n in names) for d in items], schema)

    newer = rows({"id": "t", "_budget_id": "b", "amount": 2, "_ingested_at": "r2"})
    older = rows({"id": "t", "_budget_id": "b", "amount": 1, "_ingested_at": "r1"},
                 {"id": "u", "_budget_id": "b", "amount": 9, "_ingested_at": "r1"})
    assert incremental.fold_increment(spark, state, newer, buckets=4) == 1
    assert incremental.fold_increment(spark, state, older, buckets=4) == 1
    assert incremental.fold_increment(spark, state, older, buckets=4) == 0
    got = sorted((r.id, r.amount) for r in incremental.read_state(spark, state, schema).collect())
    assert got == [("t", 2), ("u", 9)]


def test_small_building_blocks(spark):
    import datetime as dt

    from hearthledger.functions import format_run_ts, storage_key
    from hearthledger.operators import conform, day_spine, earliest, first_period, month_spine, period_totals

    df = spark.createDataFrame(
        [("a", dt.date(2026, 1, 5), 10), ("a", dt.date(2026, 1, 20), 5), ("a", dt.date(2026, 3, 1), 1), ("b", None, 7)],
        "k string, d date, v long",
    )
    totals = sorted((r.k, r.m, r.total) for r in period_totals(df, ["k"], "d", "v", "m", "total").collect() if r.m)
    assert totals == [("a", dt.date(2026, 1, 1), 15), ("a", dt.date(2026, 3, 1), 1)]
    firsts = {r.k: r.first for r in first_period(df.withColumn("m", F.trunc("d", "MM")), ["k"], "m", "first").collect()}
    assert firsts == {"a": dt.date(2026, 1, 1), "b": None}
    assert earliest(df, "d") == dt.date(2026, 1, 5) and earliest(df.limit(0), "d") is None
    months = [r.month for r in month_spine(df.withColumn("m", F.trunc("d", "MM")), "m", dt.date(2026, 4, 9)).collect()]
    assert months == [dt.date(2026, m, 1) for m in range(1, 5)]
    assert month_spine(df.withColumn("m", F.trunc("d", "MM")), "m", dt.date(2025, 1, 1)).count() == 0
    assert day_spine(spark, dt.date(2026, 2, 27), dt.date(2026, 3, 2)).count() == 3
    renamed = conform(df, {"key": "k", "double_v": F.col("v") * 2})
    assert renamed.columns == ["key", "double_v"]
    r = spark.createDataFrame([("sensor.a_b",)], "e string").select(
        storage_key("e"), format_run_ts(F.lit("2026-03-01 10:11:12").cast("timestamp_ntz"))
    ).first()
    assert tuple(r) == ("sensor_a_b", "20260301T101112Z")
