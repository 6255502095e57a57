"""Silver and gold models on small invented rows that each exercise one rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthledger.plans import gold, silver
from hearthledger.sources import schemas


def bronze(spark, schema, rows):
    """A landed table from dicts; missing columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


# Invented budgets, accounts and transactions for the tests.
B1, B2 = "b1", "b2"


def budgets(spark, rows=None):
    rows = rows or [
        {"id": B1, "_budget_id": B1, "name": "Household", "first_month": "2025-01-01", "_ingested_at": "20260101T000000Z"},
        {"id": B2, "_budget_id": B2, "name": "Joint Accounts", "first_month": "2025-01-01", "_ingested_at": "20260101T000000Z"},
    ]
    return silver.budgets(bronze(spark, schemas.FIN_BUDGETS, rows))


def accounts(spark, rows):
    base = {"on_budget": True, "closed": False, "balance": 0, "cleared_balance": 0, "uncleared_balance": 0,
            "transfer_payee_id": "tp", "direct_import_linked": False, "direct_import_in_error": False,
            "_ingested_at": "20260101T000000Z"}
    return silver.accounts(bronze(spark, schemas.FIN_ACCOUNTS, [{**base, **r} for r in rows]))


def txns(spark, rows):
    base = {"cleared": "cleared", "approved": True, "_ingested_at": "20260101T000000Z", "deleted": False}
    landed = bronze(spark, schemas.FIN_TRANSACTIONS, [{**base, **r} for r in rows])
    return silver.transactions_typed(silver.transactions_latest(landed))


def test_same_id_in_two_budgets_stays_twice(spark):
    acc = accounts(spark, [{"id": "a", "_budget_id": B1, "name": "x"}, {"id": "a", "_budget_id": B2, "name": "y"}])
    assert acc.count() == 2


def test_later_tombstone_wins_and_late_old_edit_loses(spark):
    t = txns(spark, [
        {"id": "t1", "_budget_id": B1, "account_id": "a", "amount": -5000, "_ingested_at": "20260102T000000Z", "deleted": True},
        {"id": "t1", "_budget_id": B1, "account_id": "a", "amount": -5000, "_ingested_at": "20260101T000000Z"},
        {"id": "t2", "_budget_id": B1, "account_id": "a", "amount": -100, "_ingested_at": "20260103T000000Z"},
        {"id": "t2", "_budget_id": B1, "account_id": "a", "amount": -999, "_ingested_at": "20260101T000000Z"},
    ])
    got = {r.transaction_id: (r.amount, r.is_deleted) for r in t.collect()}
    assert got == {"t1": (-5.0, True), "t2": (-0.1, False)}


def _dims(spark):
    groups = silver.category_groups(bronze(spark, schemas.FIN_CATEGORY_GROUPS, [
        {"id": "g", "_budget_id": B1, "name": "Bills", "hidden": False, "deleted": False, "_ingested_at": "20260101T000000Z"},
    ]))
    cats = silver.categories(bronze(spark, schemas.FIN_CATEGORIES, [
        {"id": "c_in", "_budget_id": B1, "category_group_id": "g", "name": "Inflow: Ready to Assign", "hidden": False,
         "budgeted": 0, "activity": 0, "balance": 0, "deleted": False, "_ingested_at": "20260101T000000Z"},
        {"id": "c_food", "_budget_id": B1, "category_group_id": "g", "name": "Food", "hidden": False,
         "budgeted": 0, "activity": 0, "balance": 0, "deleted": False, "_ingested_at": "20260101T000000Z"},
        {"id": "c_hid", "_budget_id": B1, "category_group_id": "g", "name": "Old", "hidden": True,
         "budgeted": 0, "activity": 0, "balance": 0, "deleted": False, "_ingested_at": "20260101T000000Z"},
    ]), groups)
    pays = silver.payees(bronze(spark, schemas.FIN_PAYEES, [
        {"id": "p", "_budget_id": B1, "name": "Shop", "_ingested_at": "20260101T000000Z"},
    ]))
    return cats, budgets(spark), pays


def test_expense_rules(spark):
    cats, buds, pays = _dims(spark)
    t = txns(spark, [
        {"id": "refund", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2025-02-01", "amount": 2500},
        {"id": "spend", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2025-01-01", "amount": -12500},
        {"id": "red", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2025-01-01", "amount": -1000, "flag_color": "red"},
        {"id": "blue", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2025-01-01", "amount": -1000, "flag_color": "blue"},
        {"id": "old", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2024-12-31", "amount": -1000},
        {"id": "nopayee", "_budget_id": B1, "account_id": "a", "category_id": "c_food", "date": "2025-01-01", "amount": -1000},
        {"id": "orphan", "_budget_id": B1, "account_id": "a", "payee_id": "zz", "category_id": "c_food", "date": "2025-01-01", "amount": -1000},
        {"id": "hidden", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_hid", "date": "2025-01-01", "amount": -1000},
        {"id": "zero", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2025-01-02", "amount": 0},
        {"id": "inflow", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_in", "date": "2025-01-01", "amount": 900000},
        {"id": "gone", "_budget_id": B1, "account_id": "a", "payee_id": "p", "category_id": "c_food", "date": "2025-01-01", "amount": -1000, "deleted": True},
    ])
    exp = sorted((r.amount, r.category) for r in gold.expenses(t, cats, buds, pays).collect())
    assert exp == [(-2.5, "Food"), (0.0, "Food"), (1.0, "Food"), (12.5, "Food")]
    assert str(min(a for a, _ in exp if a == 0.0)) == "0.0"
    inc = [(r.amount, r.payee) for r in gold.income(t, cats, buds, pays).collect()]
    assert inc == [(900.0, "Shop")]


def test_net_worth_carries_balances_through_gaps(spark):
    acc = accounts(spark, [{"id": "a", "_budget_id": B1, "name": "Checking", "type": "checking"}])
    t = txns(spark, [
        {"id": "1", "_budget_id": B1, "account_id": "a", "date": "2026-01-10", "amount": 100000},
        {"id": "2", "_budget_id": B1, "account_id": "a", "date": "2026-03-10", "amount": -30000},
        {"id": "3", "_budget_id": B1, "account_id": "a", "date": "2026-06-10", "amount": 5000},
    ])
    out = gold.net_worth(t, acc, budgets(spark), dt.date(2026, 4, 15)).orderBy("year_month").collect()
    assert [(r.year_month.month, r.balance) for r in out] == [(1, 100.0), (2, 100.0), (3, 70.0), (4, 70.0)]
    by_id = gold.net_worth_by_account_id(t, acc, budgets(spark), dt.date(2026, 4, 15)).orderBy("year_month").collect()
    assert [(r.year_month.month, r.balance) for r in by_id] == [(1, 100.0), (2, 100.0), (3, 70.0), (4, 70.0)]


def test_same_named_accounts_merge_and_multiply(spark):
    acc = accounts(spark, [
        {"id": "a1", "_budget_id": B1, "name": "Cash", "type": "cash"},
        {"id": "a2", "_budget_id": B1, "name": "Cash", "type": "checking"},
        {"id": "a3", "_budget_id": B1, "name": "Shut", "type": "cash", "closed": True},
    ])
    t = txns(spark, [
        {"id": "1", "_budget_id": B1, "account_id": "a1", "date": "2026-01-05", "amount": 10000},
        {"id": "2", "_budget_id": B1, "account_id": "a2", "date": "2026-01-06", "amount": 5000},
        {"id": "3", "_budget_id": B1, "account_id": "a3", "date": "2026-01-06", "amount": 5000},
    ])
    out = gold.net_worth(t, acc, budgets(spark), dt.date(2026, 1, 31)).collect()
    assert sorted(r.balance for r in out) == [30.0] * 4
    by_id = gold.net_worth_by_account_id(t, acc, budgets(spark), dt.date(2026, 1, 31)).collect()
    assert sorted(r.balance for r in by_id) == [5.0, 10.0]


def test_savings_delta_uses_previous_row(spark):
    rows = [
        {"id": "s", "_budget_id": B1, "_month": m, "category_group_id": "g", "name": "Savings", "hidden": False,
         "budgeted": 0, "activity": 0, "balance": b, "deleted": False, "_ingested_at": "20260101T000000Z"}
        for m, b in [("2026-01-01", 50000), ("2026-02-01", 80000), ("2026-04-01", 60000)]
    ] + [
        {"id": "t", "_budget_id": B1, "_month": "2026-01-01", "category_group_id": "g", "name": "savings", "hidden": False,
         "budgeted": 0, "activity": 0, "balance": 1, "deleted": False, "_ingested_at": "20260101T000000Z"},
    ]
    groups = silver.category_groups(bronze(spark, schemas.FIN_CATEGORY_GROUPS, []))
    cm = silver.category_months(bronze(spark, schemas.FIN_CATEGORY_MONTHS, rows), groups)
    out = gold.savings_balance(cm, budgets(spark)).orderBy("budget_month").collect()
    assert [(r.budget_month.month, r.amount, r.amount_delta) for r in out] == [(1, 50.0, 50.0), (2, 80.0, 30.0), (4, 60.0, -20.0)]


def test_plan_unpivot_drops_empty_cells_and_keeps_repeats(spark):
    full = {c: 100 for c in schemas.PLAN_MONTH_COLUMNS}
    four = {c: 5 for c in schemas.PLAN_MONTH_COLUMNS[:4]}
    rows = [{"budget_id": B1, "category_id": "c", **full}, {"budget_id": B1, "category_id": "c", **full},
            {"budget_id": B1, "category_id": "d", **four}, {"budget_id": B1, "category_id": "e"}]
    long = silver.budget_targets(bronze(spark, schemas.PLAN_TARGETS, rows))
    assert long.count() == 28
    assert long.filter(F.col("budget_month") == dt.date(2026, 12, 1)).count() == 2


def test_plan_keeps_unmatched_rows(spark):
    cats, buds, _ = _dims(spark)
    rows = [{"budget_id": B1, "category_id": "nope", "month_2026_01": 7}]
    plan = gold.budget_plan(silver.budget_targets(bronze(spark, schemas.PLAN_TARGETS, rows)), buds, cats).collect()
    assert [(r.budget, r.category, r.category_group, r.budget_amount) for r in plan] == [("Household", None, None, 7.0)]


def test_calendar(spark):
    cal = gold.calendar_dates(spark, dt.date(2026, 5, 1))
    assert cal.count() == 730
    r = cal.filter(F.col("date") == dt.date(2025, 1, 5)).first()
    assert (r.day_of_week_number, r.day_of_week_name, r.is_weekend, r.month_name) == (0, "Sunday", True, "January")
    r = cal.filter(F.col("date") == dt.date(2025, 12, 29)).first()
    assert (r.year, r.week_of_year, r.month_year) == (2025, 1, "2025-12")
    assert cal.filter("is_last_day_of_month").count() == 24


def test_time_entry_durations(spark):
    rows = [
        {"id": "e1", "activity": '{"id": "1", "name": "Work"}', "duration": '{"startedAt": "2026-01-01T10:00:59.000", "stoppedAt": "2026-01-01T10:01:00.000Z"}', "note": None, "_ingested_at": "20260201T000000Z"},
        {"id": "e2", "activity": '{"id": "1", "name": "Work"}', "duration": '{"startedAt": "2026-01-01T10:00:00.000+01:00", "stoppedAt": "2026-01-01T10:00:59.999"}', "note": '{"text": null, "tags": []}', "_ingested_at": "20260201T000000Z"},
        {"id": "e3", "activity": '{"id": "1", "name": "Work"}', "duration": '{"startedAt": "2026-01-01T10:00:00.000", "stoppedAt": null}', "note": '{"text": "x", "tags": [{"label": "a"}]}', "_ingested_at": "20260201T000000Z"},
    ]
    out = {r.time_entry_id: r for r in silver.time_entries(bronze(spark, schemas.TIME_ENTRIES, rows)).collect()}
    assert (out["e1"].duration_minutes, out["e2"].duration_minutes, out["e3"].duration_minutes) == (1, 0, None)
    assert (out["e1"].note_text, out["e1"].note_tags, out["e2"].note_tags, out["e3"].note_text) == (None, None, "[]", "x")


def test_sensor_state_numbers_and_redeliveries(spark):
    rows = [
        {"entity_id": "sensor.t", "state": s, "attributes": '{"friendly_name": "T"}', "last_changed": ts, "last_updated": ts, "_ingested_at": run}
        for s, ts, run in [
            ("21.5", "2026-12-01T00:00:00+00:00", "20261201T010000Z"),
            ("21.5", "2026-12-01T00:00:00+00:00", "20261201T020000Z"),
            ("unavailable", "2026-12-01T01:00:00+00:00", "20261201T020000Z"),
            ("1d", "2026-11-30T19:00:00-06:00", "20261201T020000Z"),
        ]
    ]
    out = silver.sensor_states(bronze(spark, schemas.SENSOR_STATES, rows)).collect()
    assert len(out) == 3
    assert sorted((r.state, r.state_numeric) for r in out) == [("1d", None), ("21.5", 21.5), ("unavailable", None)]
    assert {r.domain for r in out} == {"sensor"} and {r.friendly_name for r in out} == {"T"}
