"""Expected-result SQL (DuckDB dialect) for the key checks and refresh row counts.

Composed from the per-table queries, so each states what the check reports
for the tables as their own queries define them.
"""

from __future__ import annotations

from hearthledger.plans import silver_sql
from hearthledger.plans.checks import CURRENT_STATE_KEYS

SILVER_TABLE_SQL = {
    "budgets": silver_sql.BUDGETS_CURRENT_SQL,
    "accounts": silver_sql.ACCOUNTS_CURRENT_SQL,
    "payees": silver_sql.PAYEES_CURRENT_SQL,
    "category_groups": silver_sql.CATEGORY_GROUPS_CURRENT_SQL,
    "categories": silver_sql.CATEGORIES_CURRENT_SQL,
    "months": silver_sql.MONTHS_CURRENT_SQL,
    "category_months": silver_sql.CATEGORY_MONTHS_CURRENT_SQL,
    "transactions": silver_sql.TRANSACTIONS_CURRENT_SQL,
    "budget_targets": silver_sql.BUDGET_TARGETS_LONG_SQL,
    "invoices": silver_sql.INVOICES_CURRENT_SQL,
    "time_entries": silver_sql.TIME_ENTRIES_CURRENT_SQL,
    "sensor_states": silver_sql.SENSOR_STATES_CURRENT_SQL,
}

CURRENT_STATE_SQL = {
    "budgets_current": silver_sql.BUDGETS_CURRENT_SQL,
    "accounts_current": silver_sql.ACCOUNTS_CURRENT_SQL,
    "payees_current": silver_sql.PAYEES_CURRENT_SQL,
    "category_groups_current": silver_sql.CATEGORY_GROUPS_CURRENT_SQL,
    "categories_current": silver_sql.CATEGORIES_CURRENT_SQL,
    "months_current": silver_sql.MONTHS_CURRENT_SQL,
    "category_months_current": silver_sql.CATEGORY_MONTHS_CURRENT_SQL,
    "transactions_current": silver_sql.TRANSACTIONS_CURRENT_SQL,
    "invoices_current": silver_sql.INVOICES_CURRENT_SQL,
    "time_entries_current": silver_sql.TIME_ENTRIES_CURRENT_SQL,
}


SILVER_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, "
    f"CAST(count(*) AS BIGINT) AS distinct_keys, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys "
    f"FROM (SELECT {', '.join(keys)}, count(*) AS n FROM ({CURRENT_STATE_SQL[name]}) q GROUP BY ALL) k"
    for name, keys in CURRENT_STATE_KEYS.items()
)


def _counts(tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) q" for name, sql in tables.items()
    )


SILVER_REFRESH_SQL = _counts(SILVER_TABLE_SQL)
