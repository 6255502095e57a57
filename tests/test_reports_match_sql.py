"""Reports and exact sensor statistics equal their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from hearthledger import jobs
from hearthledger.plans import checks_sql, reports_sql, sensors_sql
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import data_root

CASES = {
    "monthly_spend_by_category": reports_sql.MONTHLY_SPEND_BY_CATEGORY_SQL,
    "monthly_cash_flow": reports_sql.MONTHLY_CASH_FLOW_SQL,
    "budget_vs_actual": reports_sql.BUDGET_VS_ACTUAL_SQL,
    "top_payees_by_spend": reports_sql.TOP_PAYEES_BY_SPEND_SQL,
    "account_balance_reconciliation": reports_sql.ACCOUNT_BALANCE_RECONCILIATION_SQL,
    "category_activity_reconciliation": reports_sql.CATEGORY_ACTIVITY_RECONCILIATION_SQL,
    "transaction_version_history": reports_sql.TRANSACTION_VERSION_HISTORY_SQL,
    "duplicate_import_check": reports_sql.DUPLICATE_IMPORT_CHECK_SQL,
    "late_landing_report": reports_sql.LATE_LANDING_REPORT_SQL,
    "time_by_activity_month": reports_sql.TIME_BY_ACTIVITY_MONTH_SQL,
    "invoice_aging": reports_sql.INVOICE_AGING_SQL,
    "null_rate_profile": reports_sql.NULL_RATE_PROFILE_SQL,
    "sensor_hourly_stats": sensors_sql.SENSOR_HOURLY_STATS_SQL,
    "sensor_state_durations": sensors_sql.SENSOR_STATE_DURATIONS_SQL,
    "silver_key_check": checks_sql.SILVER_KEY_CHECK_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_expected_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb_over(root)
    df = getattr(jobs, name)(spark, root)
    assert_same_bag(df, con, CASES[name])
