"""Expected-result SQL (DuckDB dialect) stating what each silver table holds.

Each constant is a complete query over the landed tables registered as views
under their own names (``fin_transactions`` ...). Tests run them next to the
Spark jobs and compare the results as bags.
"""

from __future__ import annotations


def run_ts(c: str) -> str:
    return f"strptime({c}, '%Y%m%dT%H%M%SZ')"


def day(c: str, slashes: bool = True) -> str:
    ok = f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    if slashes:
        ok += f" OR regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')"
    return f"(CASE WHEN {ok} THEN try_cast(replace({c}, '/', '-') AS DATE) END)"


def instant(c: str) -> str:
    return f"try_cast({c} AS TIMESTAMPTZ)"


def wall_clock(c: str) -> str:
    return f"try_cast(regexp_replace(trim({c}), '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP)"


def jtext(c: str, path: str) -> str:
    return f"(CASE WHEN json_valid({c}) THEN json_extract_string({c}, '{path}') END)"


def money(c: str) -> str:
    return f"(CAST({c} AS DOUBLE) / 1000.0)"


def newest(table: str, keys: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _ingested_at DESC) = 1)"


BUDGETS_CTE = f"""
budgets_current AS (
    SELECT id AS budget_id, name AS budget_name,
           {day('first_month')} AS first_month, {day('last_month')} AS last_month,
           {instant('last_modified_on')} AS last_modified_on,
           {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('fin_budgets', 'id')}
)"""

ACCOUNTS_CTE = f"""
accounts_current AS (
    SELECT id AS account_id, _budget_id AS budget_id, name AS account_name, type AS account_type,
           on_budget AS is_on_budget, closed AS is_closed, note,
           {money('balance')} AS balance, {money('cleared_balance')} AS cleared_balance,
           {money('uncleared_balance')} AS uncleared_balance, transfer_payee_id,
           direct_import_linked AS is_direct_import_linked,
           direct_import_in_error AS has_direct_import_error,
           {instant('last_reconciled_at')} AS last_reconciled_at,
           deleted AS is_deleted, {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('fin_accounts', '_budget_id, id')}
)"""

PAYEES_CTE = f"""
payees_current AS (
    SELECT id AS payee_id, _budget_id AS budget_id, name AS payee_name, transfer_account_id,
           deleted AS is_deleted, {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('fin_payees', '_budget_id, id')}
)"""

GROUPS_CTE = f"""
category_groups_current AS (
    SELECT id AS category_group_id, _budget_id AS budget_id, name AS category_group_name,
           hidden AS is_hidden, internal AS is_internal, deleted AS is_deleted,
           {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('fin_category_groups', '_budget_id, id')}
)"""

CATEGORIES_CTE = f"""
categories_current AS (
    SELECT c.id AS category_id, c._budget_id AS budget_id, c.category_group_id,
           g.category_group_name, c.name AS category_name, c.hidden AS is_hidden,
           c.internal AS is_internal, c.note,
           {money('c.budgeted')} AS budgeted, {money('c.activity')} AS activity,
           {money('c.balance')} AS balance, c.goal_type, {money('c.goal_target')} AS goal_target,
           CAST(round_even(c.goal_percentage_complete, 0) AS INTEGER) AS goal_percentage_complete,
           c.deleted AS is_deleted, {run_ts('c._ingested_at')} AS ingested_at
    FROM {newest('fin_categories', '_budget_id, id')} c
    LEFT JOIN category_groups_current g
      ON g.budget_id = c._budget_id AND g.category_group_id = c.category_group_id
)"""

MONTHS_CTE = f"""
months_current AS (
    SELECT {day('month', slashes=False)} AS month, _budget_id AS budget_id, CAST(note AS VARCHAR) AS note,
           {money('income')} AS income, {money('budgeted')} AS budgeted,
           {money('activity')} AS activity, {money('to_be_budgeted')} AS to_be_budgeted,
           CAST(age_of_money AS INTEGER) AS age_of_money, deleted AS is_deleted,
           {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('fin_months', '_budget_id, month')}
)"""

CATEGORY_MONTHS_CTE = f"""
category_months_current AS (
    SELECT cm.id AS category_id, cm._budget_id AS budget_id, {day('cm._month', slashes=False)} AS month,
           cm.category_group_id, g.category_group_name, cm.name AS category_name,
           cm.hidden AS is_hidden, cm.internal AS is_internal,
           {money('cm.budgeted')} AS budgeted, {money('cm.activity')} AS activity,
           {money('cm.balance')} AS balance, cm.goal_type, {money('cm.goal_target')} AS goal_target,
           cm.deleted AS is_deleted, {run_ts('cm._ingested_at')} AS ingested_at
    FROM {newest('fin_category_months', '_budget_id, _month, id')} cm
    LEFT JOIN category_groups_current g
      ON g.budget_id = cm._budget_id AND g.category_group_id = cm.category_group_id
)"""

TRANSACTIONS_CTE = f"""
transactions_current AS (
    SELECT t.id AS transaction_id, t._budget_id AS budget_id, {day('t.date')} AS transaction_date,
           {money('t.amount')} AS amount, t.memo, t.cleared AS cleared_status,
           t.approved AS is_approved, t.flag_color, CAST(NULL AS VARCHAR) AS flag_name,
           t.account_id, a.account_name, t.payee_id, p.payee_name, t.category_id, c.category_name,
           t.transfer_account_id, t.transfer_transaction_id, t.matched_transaction_id,
           t.import_id, t.import_payee_name, t.import_payee_name_original,
           t.deleted AS is_deleted, {run_ts('t._ingested_at')} AS ingested_at
    FROM {newest('fin_transactions', '_budget_id, id')} t
    LEFT JOIN accounts_current a ON a.budget_id = t._budget_id AND a.account_id = t.account_id
    LEFT JOIN payees_current p ON p.budget_id = t._budget_id AND p.payee_id = t.payee_id
    LEFT JOIN categories_current c ON c.budget_id = t._budget_id AND c.category_id = t.category_id
)"""

TARGETS_CTE = """
budget_targets_long AS (
    SELECT budget_id, category_id,
           make_date(2026, CAST(right(period, 2) AS INTEGER), 1) AS budget_month,
           CAST(amount AS DOUBLE) AS budget_amount
    FROM (UNPIVOT plan_targets ON COLUMNS('^month_2026_') INTO NAME period VALUE amount)
    WHERE amount IS NOT NULL
)"""

INVOICES_CTE = f"""
invoices_current AS (
    SELECT Id AS invoice_id, DocNumber AS doc_number,
           {jtext('CustomerRef', '$.value')} AS customer_id, {jtext('CustomerRef', '$.name')} AS customer_name,
           {day('TxnDate')} AS txn_date, {day('DueDate')} AS due_date,
           CAST(TotalAmt AS DOUBLE) AS total_amount, CAST(Balance AS DOUBLE) AS balance,
           EmailStatus AS email_status, PrintStatus AS print_status,
           {jtext('BillEmail', '$.Address')} AS bill_email, PrivateNote AS private_note,
           {wall_clock(jtext('MetaData', '$.CreateTime'))} AS created_at,
           {wall_clock(jtext('MetaData', '$.LastUpdatedTime'))} AS updated_at,
           {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('qb_invoices', 'Id')}
)"""

TIME_ENTRIES_CTE = f"""
time_entries_current AS (
    SELECT id AS time_entry_id,
           {jtext('activity', '$.id')} AS activity_id, {jtext('activity', '$.name')} AS activity_name,
           {wall_clock(jtext('duration', '$.startedAt'))} AS started_at,
           {wall_clock(jtext('duration', '$.stoppedAt'))} AS stopped_at,
           datediff('minute', {wall_clock(jtext('duration', '$.startedAt'))},
                    {wall_clock(jtext('duration', '$.stoppedAt'))}) AS duration_minutes,
           {jtext('note', '$.text')} AS note_text,
           (CASE WHEN json_valid(note) THEN CAST(json_extract(note, '$.tags') AS VARCHAR) END) AS note_tags,
           {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('time_entries', 'id')}
)"""

SENSOR_STATES_CTE = f"""
sensor_states_current AS (
    SELECT entity_id, split_part(entity_id, '.', 1) AS domain,
           {jtext('attributes', '$.friendly_name')} AS friendly_name, state,
           (CASE WHEN regexp_full_match(trim(state), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(state) AS DOUBLE) END) AS state_numeric,
           (CASE WHEN json_valid(attributes) THEN attributes END) AS attributes,
           {instant('last_changed')} AS last_changed_at, {instant('last_updated')} AS last_updated_at,
           {run_ts('_ingested_at')} AS ingested_at
    FROM {newest('sensor_states', 'entity_id, last_updated')}
)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


BUDGETS_CURRENT_SQL = with_ctes(BUDGETS_CTE, select="SELECT * FROM budgets_current")
ACCOUNTS_CURRENT_SQL = with_ctes(ACCOUNTS_CTE, select="SELECT * FROM accounts_current")
PAYEES_CURRENT_SQL = with_ctes(PAYEES_CTE, select="SELECT * FROM payees_current")
CATEGORY_GROUPS_CURRENT_SQL = with_ctes(GROUPS_CTE, select="SELECT * FROM category_groups_current")
CATEGORIES_CURRENT_SQL = with_ctes(GROUPS_CTE, CATEGORIES_CTE, select="SELECT * FROM categories_current")
MONTHS_CURRENT_SQL = with_ctes(MONTHS_CTE, select="SELECT * FROM months_current")
CATEGORY_MONTHS_CURRENT_SQL = with_ctes(
    GROUPS_CTE, CATEGORY_MONTHS_CTE, select="SELECT * FROM category_months_current"
)
SILVER_CORE = (ACCOUNTS_CTE, PAYEES_CTE, GROUPS_CTE, CATEGORIES_CTE, TRANSACTIONS_CTE)
TRANSACTIONS_CURRENT_SQL = with_ctes(*SILVER_CORE, select="SELECT * FROM transactions_current")
BUDGET_TARGETS_LONG_SQL = with_ctes(TARGETS_CTE, select="SELECT * FROM budget_targets_long")
INVOICES_CURRENT_SQL = with_ctes(INVOICES_CTE, select="SELECT * FROM invoices_current")
TIME_ENTRIES_CURRENT_SQL = with_ctes(TIME_ENTRIES_CTE, select="SELECT * FROM time_entries_current")
SENSOR_STATES_CURRENT_SQL = with_ctes(SENSOR_STATES_CTE, select="SELECT * FROM sensor_states_current")
