"""Column functions: lenient casts, run-id parsing, JSON access and calendar helpers.

Every function here returns a ``Column`` built only from ``pyspark.sql.functions``
so expressions stay inside whole-stage code generation. None depends on the
session time zone: instants are handled through epoch arithmetic and wall-clock
values through ``timestamp_ntz``.
"""

from hearthledger.functions.casts import (
    from_milliunits,
    as_text,
    null_of,
    try_bool,
    try_date_text,
    try_double,
    try_instant,
    try_local_ts,
    round_half_even_int,
    numeric_text,
)
from hearthledger.functions.runs import parse_run_ts, run_date, format_run_ts
from hearthledger.functions.json import json_text, json_fragment, valid_json
from hearthledger.functions.calendar import (
    hour_start_utc,
    utc_date,
    minute_index,
    minutes_between,
    month_start,
    month_end,
    weekday_number,
    month_name,
    day_name,
    month_label,
    ts_literal,
)
from hearthledger.functions.predicates import (
    differs,
    matches,
    not_flagged,
    on_or_after,
    domain_of,
    storage_key,
)

__all__ = [
    "from_milliunits",
    "as_text",
    "null_of",
    "try_bool",
    "try_date_text",
    "try_double",
    "try_instant",
    "try_local_ts",
    "round_half_even_int",
    "numeric_text",
    "parse_run_ts",
    "run_date",
    "format_run_ts",
    "json_text",
    "json_fragment",
    "valid_json",
    "hour_start_utc",
    "utc_date",
    "minute_index",
    "minutes_between",
    "month_start",
    "month_end",
    "weekday_number",
    "month_name",
    "day_name",
    "month_label",
    "ts_literal",
    "differs",
    "matches",
    "not_flagged",
    "on_or_after",
    "domain_of",
    "storage_key",
]
