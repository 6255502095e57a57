"""Calendar and clock helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start_utc(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(_SECONDS_PER_DAY)).cast("int"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def minute_index(ts_ntz: Column | str) -> Column:
    """Whole minutes from the Unix epoch to a wall-clock timestamp (floor)."""
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts_ntz))
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def minutes_between(start_ntz: Column | str, stop_ntz: Column | str) -> Column:
    """Minute boundaries crossed from start to stop (10:00:59 -> 10:01:00 is 1).

    Negative when stop precedes start; NULL when either is NULL.
    """
    return minute_index(stop_ntz) - minute_index(start_ntz)


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "MM")


def month_end(d: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(d))


def weekday_number(d: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(d)) - F.lit(1)).cast("long")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(_col(d), "EEEE")


def month_label(d: Column | str) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def ts_literal(value) -> Column:
    """A timestamp literal that never depends on the Python or session time zone.

    A naive ``datetime`` becomes a wall-clock ``timestamp_ntz``; an aware one
    becomes the instant it names.
    """
    if value.tzinfo is None:
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp")
