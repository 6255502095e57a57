"""Silver models and gold marts equal their expected-result SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from hearthledger import jobs
from hearthledger.plans import gold_sql, silver_sql
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import data_root

CASES = {
    "budgets_current": silver_sql.BUDGETS_CURRENT_SQL,
    "accounts_current": silver_sql.ACCOUNTS_CURRENT_SQL,
    "payees_current": silver_sql.PAYEES_CURRENT_SQL,
    "category_groups_current": silver_sql.CATEGORY_GROUPS_CURRENT_SQL,
    "categories_current": silver_sql.CATEGORIES_CURRENT_SQL,
    "months_current": silver_sql.MONTHS_CURRENT_SQL,
    "category_months_current": silver_sql.CATEGORY_MONTHS_CURRENT_SQL,
    "transactions_current": silver_sql.TRANSACTIONS_CURRENT_SQL,
    "budget_targets_long": silver_sql.BUDGET_TARGETS_LONG_SQL,
    "invoices_current": silver_sql.INVOICES_CURRENT_SQL,
    "time_entries_current": silver_sql.TIME_ENTRIES_CURRENT_SQL,
    "sensor_states_current": silver_sql.SENSOR_STATES_CURRENT_SQL,
    "income": gold_sql.INCOME_SQL,
    "expenses": gold_sql.EXPENSES_SQL,
    "net_worth_by_account_id": gold_sql.NET_WORTH_BY_ACCOUNT_ID_SQL,
    "budget_plan": gold_sql.BUDGET_PLAN_SQL,
    "dim_categories": gold_sql.DIM_CATEGORIES_SQL,
    "dim_category_groups": gold_sql.DIM_CATEGORY_GROUPS_SQL,
    "dim_payees": gold_sql.DIM_PAYEES_SQL,
    "dim_plans": gold_sql.DIM_PLANS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb_over(root)
    df = getattr(jobs, name)(spark, root)
    assert_same_bag(df, con, CASES[name])
