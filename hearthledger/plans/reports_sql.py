"""Expected-result SQL (DuckDB dialect) for the finance and operations reports."""

from __future__ import annotations

from hearthledger.plans.gold_sql import AS_OF_CTE, MARTS
from hearthledger.plans.silver_sql import (
    CATEGORY_MONTHS_CTE,
    INVOICES_CTE,
    SILVER_CORE,
    TARGETS_CTE,
    TIME_ENTRIES_CTE,
    day,
    run_ts,
    with_ctes,
)
from hearthledger.sources.schemas import FIN_TRANSACTIONS

MILLI = "CAST(round({c} * 1000) AS BIGINT)"


def milli(c: str) -> str:
    return MILLI.format(c=c)


MONTHLY_SPEND_BY_CATEGORY_SQL = with_ctes(
    *MARTS,
    select=f"""
SELECT budget, category_group, category_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
       sum({milli('amount')}) / 1000.0 AS total_spend, count(*) AS transactions
FROM expense_rows GROUP BY ALL
""",
)

MONTHLY_CASH_FLOW_SQL = with_ctes(
    *MARTS,
    select=f"""
, i AS (SELECT budget, CAST(date_trunc('month', date) AS DATE) AS month, sum({milli('amount')}) AS m FROM income_rows GROUP BY ALL)
, e AS (SELECT budget, CAST(date_trunc('month', date) AS DATE) AS month, sum({milli('amount')}) AS m FROM expense_rows GROUP BY ALL)
SELECT coalesce(i.budget, e.budget) AS budget, coalesce(i.month, e.month) AS month,
       coalesce(i.m, 0) / 1000.0 AS income, coalesce(e.m, 0) / 1000.0 AS spending,
       (coalesce(i.m, 0) - coalesce(e.m, 0)) / 1000.0 AS net
FROM i FULL OUTER JOIN e ON i.budget = e.budget AND i.month = e.month
""",
)

BUDGET_VS_ACTUAL_SQL = with_ctes(
    *MARTS,
    TARGETS_CTE,
    select=f"""
, p AS (SELECT budget_id, category_id, budget_month AS month, sum({milli('budget_amount')}) AS m
        FROM budget_targets_long GROUP BY ALL)
, a AS (SELECT budget_id, category_id, CAST(date_trunc('month', date) AS DATE) AS month, sum({milli('amount')}) AS m
        FROM expense_rows WHERE year(date) = 2026 GROUP BY ALL)
SELECT coalesce(p.budget_id, a.budget_id) AS budget_id, coalesce(p.category_id, a.category_id) AS category_id,
       coalesce(p.month, a.month) AS month, coalesce(p.m, 0) / 1000.0 AS planned,
       coalesce(a.m, 0) / 1000.0 AS actual, (coalesce(p.m, 0) - coalesce(a.m, 0)) / 1000.0 AS variance
FROM p FULL OUTER JOIN a ON p.budget_id = a.budget_id AND p.category_id = a.category_id AND p.month = a.month
WHERE year(coalesce(p.month, a.month)) = 2026
""",
)

TOP_PAYEES_BY_SPEND_SQL = with_ctes(
    *MARTS,
    select=f"""
, totals AS (SELECT budget_id, payee_id, sum({milli('amount')}) AS m FROM expense_rows GROUP BY ALL)
, ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY budget_id ORDER BY m DESC, payee_id ASC) AS INTEGER) AS rank
             FROM totals)
SELECT r.budget_id, r.rank, r.payee_id, p.payee_name, r.m / 1000.0 AS total_spend
FROM ranked r LEFT JOIN payees_current p ON p.budget_id = r.budget_id AND p.payee_id = r.payee_id
WHERE r.rank <= 10
""",
)

ACCOUNT_BALANCE_RECONCILIATION_SQL = with_ctes(
    *SILVER_CORE,
    select=f"""
SELECT a.budget_id, a.account_id, a.account_name, a.balance AS reported_balance,
       coalesce(s.m, 0) / 1000.0 AS computed_balance,
       ({milli('a.balance')} - coalesce(s.m, 0)) / 1000.0 AS difference
FROM accounts_current a
LEFT JOIN (SELECT budget_id, account_id, sum({milli('amount')}) AS m FROM transactions_current
           WHERE NOT coalesce(is_deleted, false) GROUP BY ALL) s
  ON s.budget_id = a.budget_id AND s.account_id = a.account_id
WHERE NOT coalesce(a.is_deleted, false)
""",
)

CATEGORY_ACTIVITY_RECONCILIATION_SQL = with_ctes(
    *SILVER_CORE,
    CATEGORY_MONTHS_CTE,
    select=f"""
SELECT cm.budget_id, cm.category_id, cm.month, cm.activity AS reported_activity,
       coalesce((SELECT sum({milli('t.amount')}) FROM transactions_current t
                 WHERE NOT coalesce(t.is_deleted, false) AND t.budget_id = cm.budget_id
                   AND t.category_id = cm.category_id
                   AND t.transaction_date BETWEEN cm.month AND last_day(cm.month)), 0) / 1000.0 AS computed_activity,
       ({milli('cm.activity')} - coalesce((SELECT sum({milli('t.amount')}) FROM transactions_current t
                 WHERE NOT coalesce(t.is_deleted, false) AND t.budget_id = cm.budget_id
                   AND t.category_id = cm.category_id
                   AND t.transaction_date BETWEEN cm.month AND last_day(cm.month)), 0)) / 1000.0 AS difference
FROM category_months_current cm
WHERE cm.month IS NOT NULL
""",
)

TRANSACTION_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (_budget_id, id, _ingested_at) * FROM fin_transactions)
SELECT _budget_id AS budget_id, id AS transaction_id,
       CAST(row_number() OVER w AS INTEGER) AS version_number,
       {run_ts('_ingested_at')} AS valid_from,
       {run_ts('lead(_ingested_at) OVER w')} AS valid_to,
       lead(_ingested_at) OVER w IS NULL AS is_current,
       CAST(amount AS DOUBLE) / 1000.0 AS amount, category_id, deleted AS is_deleted
FROM v
WINDOW w AS (PARTITION BY _budget_id, id ORDER BY _ingested_at)
"""

DUPLICATE_IMPORT_CHECK_SQL = with_ctes(
    *SILVER_CORE,
    select=f"""
SELECT budget_id, import_id, count(*) AS transactions, sum({milli('amount')}) / 1000.0 AS total_amount
FROM transactions_current
WHERE NOT coalesce(is_deleted, false) AND import_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
""",
)

LATE_LANDING_REPORT_SQL = f"""
WITH first AS (
    SELECT _budget_id, id, _ingested_at, date
    FROM fin_transactions
    QUALIFY row_number() OVER (PARTITION BY _budget_id, id ORDER BY _ingested_at) = 1
), typed AS (
    SELECT _budget_id, CAST({run_ts('_ingested_at')} AS DATE) AS first_landed, {day('date')} AS txn_date FROM first
), lagged AS (
    SELECT _budget_id, datediff('day', txn_date, first_landed) AS lag_days
    FROM typed WHERE year(txn_date) = 2026
)
SELECT _budget_id AS budget_id, count(*) AS late_transactions, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lagged WHERE lag_days > 7 GROUP BY ALL
"""

TIME_BY_ACTIVITY_MONTH_SQL = with_ctes(
    TIME_ENTRIES_CTE,
    select="""
SELECT activity_id, activity_name, CAST(date_trunc('month', started_at) AS DATE) AS month,
       count(*) AS entries, CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM time_entries_current
WHERE started_at IS NOT NULL AND duration_minutes IS NOT NULL AND duration_minutes >= 0
GROUP BY ALL
""",
)

INVOICE_AGING_SQL = with_ctes(
    INVOICES_CTE,
    AS_OF_CTE,
    select="""
, aged AS (
    SELECT i.balance, CASE
        WHEN i.due_date IS NULL THEN 'no_due_date'
        WHEN datediff('day', i.due_date, c.as_of) <= 0 THEN 'current'
        WHEN datediff('day', i.due_date, c.as_of) <= 30 THEN '1-30'
        WHEN datediff('day', i.due_date, c.as_of) <= 60 THEN '31-60'
        WHEN datediff('day', i.due_date, c.as_of) <= 90 THEN '61-90'
        ELSE '90+' END AS bucket
    FROM invoices_current i, clock c WHERE i.balance > 0
)
SELECT bucket, count(*) AS invoices, sum(balance) AS open_balance FROM aged GROUP BY ALL
""",
)

NULL_RATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count FROM fin_transactions"
    for c in FIN_TRANSACTIONS.fieldNames()
)
