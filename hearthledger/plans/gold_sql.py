"""Expected-result SQL (DuckDB dialect) stating what each gold mart and dimension holds.

The as-of date is the UTC date of the newest landing run, as in the jobs.
"""

from __future__ import annotations

from hearthledger.plans.silver_sql import (
    BUDGETS_CTE,
    CATEGORY_MONTHS_CTE,
    GROUPS_CTE,
    SILVER_CORE,
    TARGETS_CTE,
    CATEGORIES_CTE,
    PAYEES_CTE,
    with_ctes,
)

AS_OF_CTE = """
clock AS (
    SELECT CAST(strptime(max(r), '%Y%m%dT%H%M%SZ') AS DATE) AS as_of FROM (
        SELECT max(_ingested_at) AS r FROM fin_transactions
        UNION ALL SELECT max(_ingested_at) FROM fin_budgets
        UNION ALL SELECT max(_ingested_at) FROM fin_accounts
        UNION ALL SELECT max(_ingested_at) FROM sensor_states
        UNION ALL SELECT max(_ingested_at) FROM time_entries
        UNION ALL SELECT max(_ingested_at) FROM qb_invoices
    )
)"""

MART_ROWS_CTE = """
mart_rows AS (
    SELECT t.*, c.category_group_name AS group_name, c.category_name AS cat_name,
           c.is_hidden AS cat_hidden, b.budget_name AS bud_name, p.payee_name AS pay_name
    FROM transactions_current t
    JOIN categories_current c ON c.budget_id = t.budget_id AND c.category_id = t.category_id
    JOIN budgets_current b ON b.budget_id = t.budget_id
    JOIN payees_current p ON p.budget_id = t.budget_id AND p.payee_id = t.payee_id
    WHERE t.flag_color IS DISTINCT FROM 'blue'
      AND t.transaction_date >= DATE '2025-01-01'
      AND NOT coalesce(t.is_deleted, false)
)"""

INCOME_ROWS_CTE = """
income_rows AS (
    SELECT bud_name AS budget, pay_name AS payee, transaction_date AS date, amount, category_id, payee_id
    FROM mart_rows WHERE cat_name LIKE '%Inflow%'
)"""

EXPENSE_ROWS_CTE = """
expense_rows AS (
    SELECT bud_name AS budget, group_name AS category_group, cat_name AS category, pay_name AS payee,
           transaction_date AS date, -amount + 0.0 AS amount, category_id, payee_id, budget_id
    FROM mart_rows WHERE cat_name NOT LIKE '%Inflow%' AND NOT coalesce(cat_hidden, false)
)"""

MARTS = (*SILVER_CORE, BUDGETS_CTE, MART_ROWS_CTE, INCOME_ROWS_CTE, EXPENSE_ROWS_CTE)

INCOME_SQL = with_ctes(*MARTS, select="SELECT * FROM income_rows")

EXPENSES_SQL = with_ctes(
    *MARTS,
    select="SELECT budget, category_group, category, payee, date, amount, category_id, payee_id FROM expense_rows",
)

NET_WORTH_BY_ACCOUNT_ID_SQL = with_ctes(
    *SILVER_CORE,
    BUDGETS_CTE,
    AS_OF_CTE,
    select="""
, kept AS (
    SELECT t.budget_id, t.account_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS m,
           CAST(round(t.amount * 1000) AS BIGINT) AS milli
    FROM transactions_current t
    JOIN accounts_current a ON a.budget_id = t.budget_id AND a.account_id = t.account_id
    WHERE NOT coalesce(t.is_deleted, false) AND t.transaction_date IS NOT NULL AND NOT coalesce(a.is_closed, false)
), spine AS (
    SELECT k.budget_id, k.account_id, CAST(gs.m AS DATE) AS year_month
    FROM (SELECT budget_id, account_id, min(m) AS f FROM kept GROUP BY ALL) k, clock,
         generate_series(CAST(k.f AS TIMESTAMP), CAST(date_trunc('month', clock.as_of) AS TIMESTAMP), INTERVAL 1 MONTH) gs(m)
)
SELECT s.budget_id, s.account_id, s.year_month, a.account_name, b.budget_name,
       (SELECT sum(k.milli) FROM kept k
         WHERE k.budget_id = s.budget_id AND k.account_id = s.account_id AND k.m <= s.year_month) / 1000.0 AS balance
FROM spine s
JOIN accounts_current a ON a.budget_id = s.budget_id AND a.account_id = s.account_id
LEFT JOIN budgets_current b ON b.budget_id = s.budget_id
""",
)

BUDGET_PLAN_SQL = with_ctes(
    TARGETS_CTE,
    BUDGETS_CTE,
    GROUPS_CTE,
    CATEGORIES_CTE,
    select="""
SELECT b.budget_name AS budget, c.category_group_name AS category_group, c.category_name AS category,
       t.budget_month, t.budget_amount, t.budget_id, t.category_id
FROM budget_targets_long t
LEFT JOIN budgets_current b ON b.budget_id = t.budget_id
LEFT JOIN categories_current c ON c.budget_id = t.budget_id AND c.category_id = t.category_id
""",
)

DIM_CATEGORIES_SQL = with_ctes(GROUPS_CTE, CATEGORIES_CTE, select="SELECT category_id, category_name FROM categories_current")
DIM_CATEGORY_GROUPS_SQL = with_ctes(
    GROUPS_CTE, select="SELECT category_group_id, category_group_name FROM category_groups_current"
)
DIM_PAYEES_SQL = with_ctes(PAYEES_CTE, select="SELECT payee_id, payee_name FROM payees_current")
DIM_PLANS_SQL = with_ctes(
    BUDGETS_CTE,
    select="SELECT budget_id AS plan_id, budget_name AS plan_name, first_month, last_month FROM budgets_current",
)
