"""Job entry points: each takes a session and a landing root and returns a DataFrame.

The landing root holds one ``<table>.parquet`` per landed table. Most jobs are
lazy: they build the plan and leave the action (write, count, collect) to the
caller. The net worth mart and the refresh runs write their tables under the
session's warehouse folder (``hearthledger.warehouse.dir``) and return what
they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthledger.plans import changes, checks, compaction, gold, refresh, reports, sensors
from hearthledger.plans.warehouse import Warehouse
from hearthledger.sources.landing import read_landed
from hearthledger.sources.tables import replace_table
from hearthledger.operators import null_profile
from hearthledger.session import warehouse_dir, work_dir

log = logging.getLogger(__name__)


# Silver ----------------------------------------------------------------------

def budgets_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each budget header."""
    return Warehouse(spark, root).budgets


def accounts_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each account per budget."""
    return Warehouse(spark, root).accounts


def payees_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each payee per budget."""
    return Warehouse(spark, root).payees


def category_groups_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each category group per budget."""
    return Warehouse(spark, root).category_groups


def categories_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each category per budget, with its group name."""
    return Warehouse(spark, root).categories


def months_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each budget month."""
    return Warehouse(spark, root).months


def category_months_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each category in each budget month."""
    return Warehouse(spark, root).category_months


def transactions_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every transaction, tombstones kept, names attached."""
    return Warehouse(spark, root).transactions


def budget_targets_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide yearly plan unpivoted to one row per budget, category and month."""
    return Warehouse(spark, root).budget_targets


def invoices_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each accounting invoice."""
    return Warehouse(spark, root).invoices


def time_entries_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each time entry with start, stop and whole-minute duration."""
    return Warehouse(spark, root).time_entries


def sensor_states_current(spark: SparkSession, root: str) -> DataFrame:
    """Sensor reports with re-deliveries removed and a numeric view of the state."""
    return Warehouse(spark, root).sensor_states


def ledger_accounts_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each accounting ledger account."""
    return Warehouse(spark, root).ledger_accounts


def customers_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each accounting customer with e-mail and billing address."""
    return Warehouse(spark, root).customers


def payments_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each accounting payment."""
    return Warehouse(spark, root).payments


def activities_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each time-tracking activity: active, inactive or archived."""
    return Warehouse(spark, root).activities


# Gold ------------------------------------------------------------------------

def income(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Income mart."""
    return Warehouse(spark, root).income(since)


def expenses(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Expenses mart."""
    return Warehouse(spark, root).expenses(since)


def net_worth(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Net worth mart keyed by account name, written as the new version of the gold table.

    The mart is written under the session's warehouse folder, replacing the
    previous version, and the written table is returned.
    """
    mart = Warehouse(spark, root).net_worth(as_of)
    return replace_table(mart, f"{warehouse_dir(spark)}/gold/net_worth")


def net_worth_by_account_id(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Net worth keyed by account id."""
    return Warehouse(spark, root).net_worth_by_account_id(as_of)


def savings_balance(spark: SparkSession, root: str) -> DataFrame:
    """Savings balance mart with month-over-month change."""
    return Warehouse(spark, root).savings_balance()


def budget_plan(spark: SparkSession, root: str) -> DataFrame:
    """Yearly plan with names attached."""
    return Warehouse(spark, root).budget_plan()


def calendar_dates(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Date dimension from 2025-01-01 through the end of the as-of year."""
    return Warehouse(spark, root).calendar_dates(as_of)


def dim_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension."""
    return gold.dim_categories(Warehouse(spark, root).categories)


def dim_category_groups(spark: SparkSession, root: str) -> DataFrame:
    """Category-group dimension."""
    return gold.dim_category_groups(Warehouse(spark, root).category_groups)


def dim_payees(spark: SparkSession, root: str) -> DataFrame:
    """Payee dimension."""
    return gold.dim_payees(Warehouse(spark, root).payees)


def dim_plans(spark: SparkSession, root: str) -> DataFrame:
    """Budgets presented as plans."""
    return gold.dim_plans(Warehouse(spark, root).budgets)


# Reports ---------------------------------------------------------------------

def monthly_spend_by_category(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Monthly spending per budget and category."""
    return reports.monthly_spend_by_category(Warehouse(spark, root).expenses(since))


def monthly_cash_flow(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Income, spending and net per budget and month."""
    wh = Warehouse(spark, root)
    return reports.monthly_cash_flow(wh.income(since), wh.expenses(since))


def budget_vs_actual(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Planned versus actual spending per budget, category and month of the plan year."""
    wh = Warehouse(spark, root)
    return reports.budget_vs_actual(wh.budget_targets, wh.expense_rows(since))


def top_payees_by_spend(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE, k: int = 10) -> DataFrame:
    """The k payees with the most spending in each budget."""
    wh = Warehouse(spark, root)
    return reports.top_payees_by_spend(wh.expense_rows(since), wh.payees, k)


def account_balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported account balances against the sum of current transactions."""
    wh = Warehouse(spark, root)
    return reports.account_balance_reconciliation(wh.accounts, wh.transactions_unnamed)


def category_activity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported category-month activity against the sum of current transactions."""
    wh = Warehouse(spark, root)
    return reports.category_activity_reconciliation(wh.category_months, wh.transactions_unnamed)


def transaction_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every landed version of every transaction with the period it was current."""
    return reports.transaction_version_history(read_landed(spark, root, "fin_transactions"))


def duplicate_import_check(spark: SparkSession, root: str) -> DataFrame:
    """Bank imports that produced more than one live transaction in a budget."""
    return reports.duplicate_import_check(Warehouse(spark, root).transactions_unnamed)


def late_landing_report(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Per budget, transactions of a year that first landed more than a week after their date."""
    return reports.late_landing_report(read_landed(spark, root, "fin_transactions"), year)


def distinct_payees_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct payees per budget and month."""
    return reports.distinct_payees_approx(Warehouse(spark, root).transactions_unnamed)


def closed_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How late, edited and deleted transactions changed each budget's months after they closed."""
    return reports.closed_month_restatement(read_landed(spark, root, "fin_transactions"))


def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's invoices and payments in date order with a running balance."""
    wh = Warehouse(spark, root)
    return reports.customer_statement(wh.invoices, wh.payments, wh.customers)


def billing_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Amounts invoiced and collected against hours tracked, per month."""
    wh = Warehouse(spark, root)
    return reports.billing_by_month(wh.invoices, wh.payments, wh.time_entries)


def transaction_coverage(spark: SparkSession, root: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Which mart shows each budget's transactions, or why none does."""
    wh = Warehouse(spark, root)
    return reports.transaction_coverage(wh.transactions_unnamed, wh.categories, wh.budgets, wh.payees, since)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Time entries and activities added, edited or deleted from one snapshot to the next."""
    return changes.snapshot_changes({name: read_landed(spark, root, name) for name in ("time_entries", "activities")})


def mart_changes(spark: SparkSession, root: str, run: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Rows that left and joined the income and expenses marts through the landing runs from ``run`` on."""
    return changes.mart_changes(spark, root, run, since)


def withdraw_runs(spark: SparkSession, root: str, first_run: str, last_run: str, as_of: dt.date | None = None, cursors: str | None = None) -> DataFrame:
    """Take landing runs back: a new landing without them, the warehouse rebuilt from it, and cursors set back.

    Returns what each landed table lost. The new landing lies in a work folder
    that the log names.
    """
    target = work_dir(spark, "landing")
    lost = replace_table(changes.withdraw_runs(spark, root, target, first_run, last_run), work_dir(spark, "withdrawn"))
    refresh.hourly_refresh(spark, target, warehouse_dir(spark), as_of, more=refresh.SILVER_MORE)
    if cursors:
        changes.set_cursors_back(spark, cursors, first_run, last_run)
    log.info("the landing without runs %s to %s is %s", first_run, last_run, target)
    return lost


def time_by_activity_month(spark: SparkSession, root: str) -> DataFrame:
    """Tracked minutes and entries per activity and month."""
    return reports.time_by_activity_month(Warehouse(spark, root).time_entries)


def invoice_aging(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Open receivables by days past due on the as-of date."""
    wh = Warehouse(spark, root)
    return reports.invoice_aging(wh.invoices, wh.as_of(as_of))


def sensor_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, min, max and mean of numeric sensor readings."""
    return sensors.hourly_stats(Warehouse(spark, root).sensor_states)


def sensor_state_durations(spark: SparkSession, root: str, period_end: dt.datetime = sensors.DEFAULT_PERIOD_END) -> DataFrame:
    """Time each sensor spent in each reported state up to ``period_end``."""
    return sensors.state_durations(Warehouse(spark, root).sensor_states, period_end)


def sensor_daily_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median and 95th percentile per numeric sensor."""
    return sensors.daily_percentiles(Warehouse(spark, root).sensor_states)


def null_rate_profile(spark: SparkSession, root: str, table: str = "fin_transactions") -> DataFrame:
    """NULL count of every column of a landed table."""
    return null_profile(read_landed(spark, root, table))


# Checks and refresh runs ---------------------------------------------------------

def finance_tests(spark: SparkSession, root: str, as_of: dt.date | None = None, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """The 29 declared not-NULL and unique tests over the gold tables and the plan, each table written once for them."""
    run = refresh.Refresh(spark, root, work_dir(spark, "tested"))
    run.silver()
    run.gold(as_of, since)
    return spark.createDataFrame(list(run.failures.items()), "test_name string, failures bigint")


def silver_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and repeated keys of each current-state table."""
    wh = Warehouse(spark, root)
    return checks.key_check(
        {
            "budgets_current": wh.budgets,
            "accounts_current": wh.accounts,
            "payees_current": wh.payees,
            "category_groups_current": wh.category_groups,
            "categories_current": wh.categories,
            "months_current": wh.months,
            "category_months_current": wh.category_months,
            "transactions_current": wh.transactions,
            "invoices_current": wh.invoices,
            "time_entries_current": wh.time_entries,
        }
    )


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the landed version logs as monthly files without repeated rows; one row per table and month."""
    return compaction.compact_landing(spark, root, work_dir(spark, "compacted-landing"))


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write every silver table under the session's warehouse folder; one row per table."""
    return refresh.silver_refresh(spark, root, warehouse_dir(spark))


def gold_refresh(spark: SparkSession, root: str, as_of: dt.date | None = None, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Write silver, then every gold table, then test them; one row per gold table."""
    return refresh.gold_refresh(spark, root, warehouse_dir(spark), as_of, since)


def hourly_refresh(spark: SparkSession, root: str, as_of: dt.date | None = None, sources: Sequence[tuple[str, Callable[[], object]]] = ()) -> DataFrame:
    """The scheduled run: land the sources below ``root``, then rebuild the warehouse; one row per table written."""
    return refresh.hourly_refresh(spark, root, warehouse_dir(spark), as_of, sources=sources)
