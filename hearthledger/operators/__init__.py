"""Composable ``DataFrame -> DataFrame`` operators of the warehouse."""

from hearthledger.operators.dedupe import earliest_by_key, latest_by_key
from hearthledger.operators.windows import period_delta, running_total
from hearthledger.operators.reshape import (
    conform,
    encode_nested,
    explode_records,
    first_series,
    flatten_children,
    parent_rows,
    split_entities,
    stamp,
    tagged_union,
    union_by_name,
    unpivot_periods,
)
from hearthledger.operators.joins import expand_periods, fill_gaps, lookup, select_labelled, star_join
from hearthledger.operators.aggregates import earliest, first_period, period_totals
from hearthledger.operators.spines import day_spine, month_spine
from hearthledger.operators.quality import (
    check_not_null,
    check_unique,
    key_profile,
    null_profile,
    unique_failures,
)

__all__ = [
    "earliest_by_key",
    "latest_by_key",
    "period_delta",
    "running_total",
    "conform",
    "encode_nested",
    "explode_records",
    "first_series",
    "flatten_children",
    "parent_rows",
    "split_entities",
    "stamp",
    "tagged_union",
    "union_by_name",
    "unpivot_periods",
    "expand_periods",
    "fill_gaps",
    "lookup",
    "star_join",
    "select_labelled",
    "earliest",
    "first_period",
    "period_totals",
    "day_spine",
    "month_spine",
    "check_not_null",
    "check_unique",
    "key_profile",
    "null_profile",
    "unique_failures",
]
