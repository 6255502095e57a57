"""Column functions on hand-made values, including the traps of lenient casting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthledger.functions import (
    hour_start_utc,
    json_fragment,
    json_text,
    minutes_between,
    numeric_text,
    parse_run_ts,
    round_half_even_int,
    run_date,
    try_date_text,
    try_instant,
    try_local_ts,
    utc_date,
    valid_json,
    weekday_number,
)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_dates_need_a_real_full_day(spark):
    values = ["2025-03-04", "2025/03/04", "2025-01", "2025-13-01", "2025-02-30", "03/04/2025", "", None, "2025-3-4"]
    got = [r[0] for r in one_col(spark, values).select(try_date_text("v")).collect()]
    assert got == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), None, None, None, None, None, None, None]


def test_month_dates_reject_slashes(spark):
    got = one_col(spark, ["2026/01/01"]).select(try_date_text("v", allow_slashes=False)).first()[0]
    assert got is None


def test_numeric_states_accept_plain_numerals_only(spark):
    values = ["21.5", " 22.5", "-3", ".5", "1e3", "1.", "unavailable", "1d", "1f", "1_000", "21,5", "NaN", "Infinity", "", None]
    got = [r[0] for r in one_col(spark, values).select(numeric_text("v")).collect()]
    assert got == [21.5, 22.5, -3.0, 0.5, 1000.0, 1.0] + [None] * 9


def test_halves_round_to_even(spark):
    got = [r[0] for r in one_col(spark, [62.5, 63.5, 66.6, None], "double").select(round_half_even_int("v")).collect()]
    assert got == [62, 64, 67, None]


def test_wall_clock_ignores_offsets(spark):
    values = ["2025-03-01T10:00:00-08:00", "2026-02-02T03:31:31.708Z", "2026-01-12T03:36:00.158+01:00", "junk", None]
    got = [r[0] for r in one_col(spark, values).select(try_local_ts("v")).collect()]
    assert got == [
        dt.datetime(2025, 3, 1, 10, 0),
        dt.datetime(2026, 2, 2, 3, 31, 31, 708000),
        dt.datetime(2026, 1, 12, 3, 36, 0, 158000),
        None,
        None,
    ]


def test_instants_apply_offsets(spark):
    df = one_col(spark, ["2026-12-26T01:34:24+00:00", "2026-12-25T19:34:24-06:00", "2026-12-26T01:34:24Z", "x"])
    got = [r[0] for r in df.select(F.unix_seconds(try_instant("v"))).collect()]
    assert got[0] == got[1] == got[2] and got[3] is None


def test_minute_boundaries_crossed(spark):
    rows = [
        ("2025-01-01 10:00:59", "2025-01-01 10:01:00"),
        ("2025-01-01 10:00:00", "2025-01-01 10:00:59"),
        ("2025-01-01 10:05:00", "2025-01-01 10:00:30"),
        ("2025-01-01 10:00:00", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, 0, -5, None]


def test_run_ids(spark):
    df = one_col(spark, ["20260301T101112Z"])
    r = df.select(parse_run_ts("v"), run_date("v")).first()
    assert r[0] == dt.datetime(2026, 3, 1, 10, 11, 12) and r[1] == dt.date(2026, 3, 1)


def test_sunday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 11),)], "d date")
    assert [r[0] for r in df.select(weekday_number("d")).collect()] == [0, 6]


def test_json_fields_need_valid_json(spark):
    values = ['{"friendly_name": "Hall", "u": 1}', '{"friendly_name": "Living Room', "", None, "null", '{"u": 1}']
    df = one_col(spark, values)
    got = [tuple(r) for r in df.select(json_text("v", "$.friendly_name"), valid_json("v")).collect()]
    assert got == [
        ("Hall", values[0]),
        (None, None),
        (None, None),
        (None, None),
        (None, "null"),
        (None, values[5]),
    ]


def test_json_fragment_keeps_text_and_structure(spark):
    df = one_col(spark, ['{"tags": [{"label": "🚀 launch"}], "text": null}', '{"text": "x"}', '{"tags": null}'])
    got = [r[0] for r in df.select(json_fragment("v", "$.tags")).collect()]
    assert got == ['[{"label":"🚀 launch"}]', None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_clock_helpers_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_col(spark, ["2026-12-31T23:30:00Z"]).select(try_instant("v").alias("t"))
        r = df.select(F.unix_seconds(hour_start_utc("t")), utc_date("t")).first()
        assert r[0] == int(dt.datetime(2026, 12, 31, 23, tzinfo=dt.timezone.utc).timestamp())
        assert r[1] == dt.date(2026, 12, 31)
        naive = one_col(spark, ["2026-12-31T23:30:00"]).select(F.unix_seconds(try_instant("v"))).first()[0]
        assert naive == int(dt.datetime(2026, 12, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
