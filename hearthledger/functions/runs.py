"""Landing run ids: UTC text ``YYYYMMDDTHHMMSSZ`` that sorts in time order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a landing run id, e.g. 20260301T101112Z.
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
RUN_ID_REGEX = r"^[0-9]{8}T[0-9]{6}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_ts(c: Column | str) -> Column:
    """Run id to its wall-clock (UTC) timestamp without zone."""
    return F.to_timestamp_ntz(_col(c), F.lit(RUN_ID_FORMAT))


def run_date(c: Column | str) -> Column:
    """UTC calendar date of a run id."""
    t = _col(c)
    return F.when(
        t.rlike(RUN_ID_REGEX),
        F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)).try_cast("date"),
    )


def format_run_ts(c: Column | str) -> Column:
    """Wall-clock timestamp to a run id string."""
    return F.date_format(_col(c), RUN_ID_FORMAT)
