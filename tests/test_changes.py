"""Changes between landing runs, marts kept up to date from them, and runs taken back."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hearthledger import jobs
from hearthledger.plans import changes, reports
from hearthledger.plans.gold import DEFAULT_SINCE
from hearthledger.plans.warehouse import Warehouse
from hearthledger.sources import schemas
from hearthledger.sources.cursor_store import load_cursors, save_cursors
from hearthledger.sources.landing import land, read_landed
from tests.conftest import tables

RUN = "20260401T000000Z"
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_snapshot_changes_follow_the_snapshots(spark, folder):
    root = tables(folder)
    want = set()
    for entity in ("time_entries", "activities"):
        snapshots = defaultdict(dict)
        for r in read_landed(spark, root, entity).collect():
            snapshots[r._ingested_at][r.id] = {k: v for k, v in r.asDict().items() if k != "_ingested_at"}
        before = {}
        for run in sorted(snapshots):
            now = snapshots[run]
            want |= {(entity, run, i, "added") for i in now.keys() - before.keys()}
            want |= {(entity, run, i, "deleted") for i in before.keys() - now.keys()}
            want |= {(entity, run, i, "edited") for i in now.keys() & before.keys() if now[i] != before[i]}
            before = now
    got = [tuple(r) for r in jobs.snapshot_changes(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


@FOLDERS
def test_marts_before_plus_changes_are_the_marts_after(spark, folder):
    root = tables(folder)
    found = jobs.mart_changes(spark, root, RUN).cache()
    assert found.where("change = 0").count() == 0 < found.count()
    for name in ("income", "expenses"):
        before = getattr(Warehouse(spark, root, before=RUN), name)()
        after = Counter(getattr(Warehouse(spark, root), name)().collect())
        assert Counter(changes.with_changes(before, name, found).collect()) == after


def test_stored_marts_follow_each_run(spark, tmp_path):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    # One transaction made up for the test: it lands, gets another amount, its payee a new name, and is deleted.
    stamp = {"_budget_id": "b"}
    txn = {"id": "t", "date": "2026-01-05", "amount": -5000, "category_id": "c", "payee_id": "p", "deleted": False} | stamp
    runs = [
        {"fin_budgets": {"id": "b", "name": "Home"}, "fin_category_groups": {"id": "g", "name": "Daily"},
         "fin_categories": {"id": "c", "category_group_id": "g", "name": "Food", "hidden": False}, "fin_payees": {"id": "p", "name": "Shop"}, "fin_transactions": txn},
        {"fin_transactions": txn | {"amount": -7000}},
        {"fin_payees": {"id": "p", "name": "Market"}},
        {},
        {"fin_transactions": txn | {"deleted": True}},
    ]
    seen = []
    for i, landed in enumerate(runs):
        run = f"202601{i + 10}T000000Z"
        for name, row in landed.items():
            names = schemas.LANDED[name].fieldNames()
            land(spark.createDataFrame([tuple((row | stamp | {"_ingested_at": run}).get(c) for c in names)], schemas.LANDED[name]), landing, name, run)
        found = changes.update_marts(spark, landing, warehouse)
        mart = [(r.payee, r.amount) for r in spark.read.parquet(f"{warehouse}/gold/expenses").collect()]
        assert mart == [(r.payee, r.amount) for r in jobs.expenses(spark, landing).collect()]
        seen.append((mart, found.count()))
    assert seen == [([("Shop", 5.0)], 1), ([("Shop", 7.0)], 2), ([("Market", 7.0)], 2), ([("Market", 7.0)], 0), ([], 1)]


@FOLDERS
def test_coverage_accounts_for_every_transaction(spark, folder):
    root = tables(folder)
    rows = jobs.transaction_coverage(spark, root).collect()
    assert len({(r.budget_id, r.outcome) for r in rows}) == len(rows)
    total = Counter()
    for r in rows:
        total[r.outcome] += r.transactions
    wh = Warehouse(spark, root)
    assert total["income"] == wh.income(DEFAULT_SINCE).count() and total["expenses"] == wh.expenses(DEFAULT_SINCE).count()
    assert sum(total.values()) == wh.transactions.count()
    landed = {(r.budget_id): r.a for r in wh.transactions_unnamed.groupBy("budget_id").agg({"amount_milliunits": "sum"}).toDF("budget_id", "a").collect()}
    sums = defaultdict(int)
    for r in rows:
        sums[r.budget_id] += r.amount or 0
    assert sums == {k: v or 0 for k, v in landed.items()}


def test_billing_by_month(spark):
    # Documents and time entries made up for the test.
    docs = "txn_date date, total_amount double"
    invoices = spark.sql("SELECT * FROM VALUES (DATE'2026-01-05', 100D), (DATE'2026-01-31', 20D), (NULL, 9D), (DATE'2026-03-01', CAST('NaN' AS DOUBLE)) AS t(txn_date, total_amount)")
    payments = spark.sql("SELECT DATE'2026-02-01' AS txn_date, 50D AS total_amount")
    tag = '[{"label":"billable"},{"label":"billable"}]'
    entries = spark.sql(f"""SELECT CAST(s AS TIMESTAMP_NTZ) AS started_at, CAST(m AS BIGINT) AS duration_minutes, n AS note_tags FROM VALUES
        ('2026-01-31 23:59:00', 90, '{tag}'), ('2026-01-02 08:00:00', 30, '[{{"label":"Billable"}}]'), ('2026-01-02 08:00:00', 5, NULL),
        ('2026-04-01 00:00:00', NULL, '{tag}'), (NULL, 7, '{tag}'), ('2026-04-01 00:00:00', -1, '{tag}') AS t(s, m, n)""")
    got = {(str(r.month)[:7], *tuple(r)[1:]) for r in reports.billing_by_month(invoices, payments, entries).collect()}
    assert got == {("2026-01", 120.0, 0.0, 125, 90, 80.0), ("2026-02", 0.0, 50.0, 0, 0, None), ("2026-03", 0.0, 0.0, 0, 0, None)}
    assert reports.billing_by_month(spark.createDataFrame([], docs), payments.limit(0), entries.limit(0)).count() == 0


@FOLDERS
def test_withdrawn_runs_leave_no_trace(spark, folder, tmp_path):
    root, target = tables(folder), str(tmp_path / "landing")
    first, last = "20261201T000000Z", "20261207T235959Z"
    lost = {r.table_name: r for r in changes.withdraw_runs(spark, root, target, first, last).collect()}
    assert len(lost) == 15 and any(r.keys_reverted for r in lost.values()) and any(r.keys_gone for r in lost.values())
    for name, r in lost.items():
        keys = changes.LOG_KEYS[name]
        rows = [(tuple(x[k] for k in keys), x._ingested_at) for x in read_landed(spark, root, name).collect()]
        out = [x for x in rows if first <= x[1] <= last]
        left, newest = {k for k, run in rows if not first <= run <= last}, dict(sorted(rows, key=lambda x: x[1]))
        reverted = sum(first <= run <= last and k in left for k, run in newest.items())
        assert tuple(r)[1:] == (len(out), len(rows) - len(out), reverted, len(newest.keys() - left))
        kept = read_landed(spark, root, name).where(f"not _ingested_at between '{first}' and '{last}'")
        assert kept.exceptAll(read_landed(spark, target, name)).count() == 0
    again = changes.withdraw_runs(spark, target, str(tmp_path / "again"), first, last)
    assert again.where("rows_removed > 0").count() == 0


def test_keys_that_lose_nothing_are_counted_together(spark):
    rows = spark.range(1000).selectExpr("id % 500 AS id", "if(id < 3, '20261202', '20260101') AS _ingested_at")
    found = changes.rows_per_key(rows, ["id"], "20261201", "20261207").select("id", "out", "left", "newest_out").collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, True), (1, 1, 1, True), (2, 1, 1, True), (None, 0, 994, False)}


def test_cursors_go_back_before_withdrawn_runs(spark, tmp_path):
    folder = str(tmp_path / "cursors")
    for run, value in (("20261101T000000Z", "1"), ("20261203T000000Z", "2")):
        save_cursors(spark.createDataFrame([("sensors", "k", value)], "source string, cursor_key string, cursor_value string"), folder, run)
    changes.set_cursors_back(spark, folder, "20261201T000000Z", "20261207T235959Z")
    assert [r.cursor_value for r in load_cursors(spark, folder).collect()] == ["1"]
