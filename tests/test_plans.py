"""Plan checks: no Python UDFs, no Cartesian products, no single-partition windows, pruned scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hearthledger import jobs
from hearthledger.plans import compaction, refresh, silver
from hearthledger.plans.warehouse import Warehouse
from hearthledger.session import CO_PARTITION_CONF, using
from hearthledger.sources.landing import read_landed
from tests.conftest import data_root

BATCH_JOBS = [
    "budgets_current", "accounts_current", "payees_current", "category_groups_current", "categories_current",
    "months_current", "category_months_current", "transactions_current", "budget_targets_long",
    "invoices_current", "time_entries_current", "sensor_states_current", "income", "expenses", "net_worth",
    "net_worth_by_account_id", "savings_balance", "budget_plan", "calendar_dates", "dim_categories",
    "dim_category_groups", "dim_payees", "dim_plans", "monthly_spend_by_category", "monthly_cash_flow",
    "budget_vs_actual", "top_payees_by_spend", "account_balance_reconciliation",
    "category_activity_reconciliation", "transaction_version_history", "duplicate_import_check",
    "late_landing_report", "distinct_payees_approx", "time_by_activity_month", "invoice_aging",
    "sensor_hourly_stats", "sensor_state_durations", "sensor_daily_percentiles", "null_rate_profile",
    "silver_key_check",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def unpartitioned_windows(plan: str) -> list[str]:
    """Windows fed by a single-partition exchange, which sort all their rows in one task."""
    lines = plan.splitlines()
    return [
        line.strip()
        for i, line in enumerate(lines)
        if "Window [" in line and any("Exchange SinglePartition" in nxt for nxt in lines[i + 1 : i + 4])
    ]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_slow_operators(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = physical_plan(df)
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plans {found}"
    assert not unpartitioned_windows(plan), f"{name} plans an unpartitioned window"


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(physical_plan(df))


def test_mart_scans_read_only_needed_columns(spark):
    plan = physical_plan(jobs.expenses(spark, os.path.join(data_root(), "sf0.001")))
    assert "memo" not in plan and "import_payee_name" not in plan


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_refresh_moves_transactions_once_for_all_names(spark, tmp_path, monkeypatch):
    plans = {}

    def recorded(df, path):
        plans[os.path.basename(path)] = physical_plan(df)
        return write(df, path)

    write = refresh.replace_table
    monkeypatch.setattr(refresh, "replace_table", recorded)
    with using(spark, NO_BROADCAST):
        refresh.Refresh(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path)).silver()
    # The transactions, for newest versions and names together, and the three tables of names.
    assert plans["transactions"].count("Exchange hashpartitioning(") == 4


def test_names_attached_together_equal_those_of_single_lookups(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    named = silver.transactions_named_together(wh.transactions_unnamed, wh.accounts, wh.payees, wh.categories)
    assert named.count() == wh.transactions.count()
    assert named.exceptAll(wh.transactions).isEmpty()


def test_compaction_moves_rows_once(spark):
    from pyspark.sql import functions as F

    landed = read_landed(spark, os.path.join(data_root(), "sf0.001"), "fin_transactions")
    merged = compaction._merged(landed.unionByName(landed), F.substring("_ingested_at", 1, 6))
    assert physical_plan(merged).count("Exchange ") == 1
    assert merged.count() == landed.distinct().count()


def test_refresh_moves_category_months_once_for_versions_and_names(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    landed = wh.landed("fin_category_months")
    groups = wh.category_groups.localCheckpoint()
    with using(spark, NO_BROADCAST | CO_PARTITION_CONF):
        together = silver.category_months_together(landed, groups)
        # The months, for newest versions and names together, and the names.
        assert physical_plan(together).count("Exchange hashpartitioning(") == 2
        assert together.count() == wh.category_months.count()
        assert together.exceptAll(wh.category_months).isEmpty()


def test_net_worth_computes_monthly_totals_once(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    with using(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(wh.net_worth(dt.date(2026, 12, 31)))
    # Transactions, accounts and budgets are read once each; later uses read the first one's shuffle.
    assert plan.count("FileScan ") == 3
