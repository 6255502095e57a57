"""Declared data tests of the gold marts and the plan, and silver key checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.operators import key_profile, unique_failures

# Columns that must never be NULL, per table (gold tables and the plan seed).
NOT_NULL_TESTS: dict[str, list[str]] = {
    "income": ["budget", "date", "amount", "category_id"],
    "expenses": ["budget", "date", "amount", "category_id"],
    "net_worth": ["account", "budget", "year_month", "balance"],
    "savings_balance": ["category_name", "budget_month", "amount", "amount_delta"],
    "budget": ["budget_month", "budget_amount", "budget_id", "category_id"],
    "dim_categories": ["category_id"],
    "dim_category_groups": ["category_group_id"],
    "dim_payees": ["payee_id"],
    "dim_plans": ["plan_id"],
    "dates": ["date"],
    "plan_targets": ["budget_id", "category_id"],
}

# Columns whose non-NULL values must not repeat, per table.
UNIQUE_TESTS: dict[str, list[str]] = {
    "dim_plans": ["plan_id"],
    "dates": ["date"],
}


def null_counts(table: str) -> list[Column]:
    """One count of NULLs per declared not-NULL test of a table, named after the test, to observe while it is written."""
    return [F.count(F.when(F.col(c).isNull(), 1)).alias(f"not_null.{table}.{c}") for c in NOT_NULL_TESTS.get(table, [])]


def unique_tests(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """One frame of ``test_name`` and ``failures`` per declared unique test."""
    return [
        unique_failures(tables[table], c).select(F.lit(f"unique.{table}.{c}").alias("test_name"), F.col("failures"))
        for table, cols in UNIQUE_TESTS.items()
        if table in tables
        for c in cols
    ]


# Declared keys of the current-state queries.
CURRENT_STATE_KEYS: dict[str, list[str]] = {
    "budgets_current": ["budget_id"],
    "accounts_current": ["budget_id", "account_id"],
    "payees_current": ["budget_id", "payee_id"],
    "category_groups_current": ["budget_id", "category_group_id"],
    "categories_current": ["budget_id", "category_id"],
    "months_current": ["budget_id", "month"],
    "category_months_current": ["budget_id", "month", "category_id"],
    "transactions_current": ["budget_id", "transaction_id"],
    "invoices_current": ["invoice_id"],
    "time_entries_current": ["time_entry_id"],
}


def key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``row_count``, ``distinct_keys`` and ``duplicate_keys`` over its declared key."""
    return reduce(
        DataFrame.unionByName,
        [key_profile(df, CURRENT_STATE_KEYS[name]).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()],
    )
