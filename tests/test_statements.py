"""Statements, restated months and compacted landings on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hearthledger import jobs
from hearthledger.plans import compaction, reports
from hearthledger.plans.warehouse import Warehouse
from hearthledger.session import work_dir
from hearthledger.sources import schemas
from tests.compare import duckdb_over
from tests.conftest import tables
from tests.test_models import bronze


def test_restatement_of_closed_months(spark):
    def row(id, run, amount, date="2026-03-05", deleted=False):
        return {"_budget_id": "b", "id": id, "amount": amount, "date": date, "deleted": deleted, "_ingested_at": run}

    rows = [
        row("kept", "20260310T000000Z", 1), row("kept", "20260310T000000Z", 1),
        row("edited", "20260310T000000Z", 10), row("edited", "20260331T235959Z", 20), row("edited", "20260401T000000Z", 30),
        row("gone", "20260310T000000Z", 100), row("gone", "20260402T000000Z", 100, deleted=True),
        row("late", "20260405T000000Z", 1000, "2026/03/31"),
        row("moved", "20260310T000000Z", 5), row("moved", "20260410T000000Z", 5, "2026-04-01"),
        row("open", "20260410T000000Z", 7, "2026-04-09"), row("old", "20260310T000000Z", 9, "2026-01-02"), row("bad", "20260310T000000Z", 9, "2026-13-02"),
    ]
    got = {r.month: tuple(r)[2:] for r in reports.closed_month_restatement(bronze(spark, schemas.FIN_TRANSACTIONS, rows)).collect()}
    assert got == {dt.date(2026, 3, 1): (126, 1031, 1, 2, 1), dt.date(2026, 4, 1): (12, 12, 0, 0, 0)}


def test_statement_runs_through_months(spark):
    columns = "customer_id string, {} string, txn_date date, total_amount double"
    day = dt.date
    invoices = spark.createDataFrame(
        [("c", "2", day(2026, 1, 5), 10.005), ("c", "10", day(2026, 1, 5), 1.0), ("c", "3", None, 2.0), ("c", "4", day(2026, 2, 1), float("nan")), (None, "5", None, 1.0)],
        columns.format("invoice_id"),
    )
    payments = spark.createDataFrame([("c", "1", day(2026, 1, 5), 4.0), ("d", "2", day(2026, 3, 1), 1.0)], columns.format("payment_id"))
    customers = spark.createDataFrame([("c", "Cee")], "customer_id string, display_name string")
    got = [tuple(r) for r in reports.customer_statement(invoices, payments, customers).collect()]
    amounts = {(r[2], r[3]): (r[1], r[5], r[6]) for r in got}
    assert len(got) == 6 and amounts == {
        ("invoice", "3"): ("Cee", Decimal("2.00"), Decimal("2.00")),
        ("invoice", "10"): ("Cee", Decimal("1.00"), Decimal("3.00")),
        ("invoice", "2"): ("Cee", Decimal("10.01"), Decimal("13.01")),
        ("payment", "1"): ("Cee", Decimal("-4.00"), Decimal("9.01")),
        ("invoice", "4"): ("Cee", None, Decimal("9.01")),
        ("payment", "2"): (None, Decimal("-1.00"), Decimal("-1.00")),
    }


def test_compaction_keeps_every_version_once(spark):
    root, target = tables("odd"), work_dir(spark, "compacted")
    got = {(r.table_name, r.month): (r.rows_before, r.rows_after) for r in compaction.compact_landing(spark, root, target).collect()}
    con = duckdb_over(root)
    want = {}
    for name in schemas.VERSION_LOGS:
        for source, at in ((name, 0), (f"(SELECT DISTINCT * FROM {name})", 1)):
            for month, n in con.sql(f"SELECT _ingested_at[1:6], count(*) FROM {source} GROUP BY 1").fetchall():
                want.setdefault((name, month), [0, 0])[at] = n
    assert got == {k: tuple(v) for k, v in want.items()}
    again = compaction.compact_landing(spark, target, work_dir(spark, "compacted")).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    for name in ("payments", "activities", "months"):
        before, after = getattr(Warehouse(spark, root), name), getattr(Warehouse(spark, target), name)
        assert before.count() == after.count() and before.exceptAll(after).count() <= before.count() // 10


def test_accounting_and_activity_tables_have_one_row_per_key(spark):
    root = tables("sf0.01")
    for job, table, key in ((jobs.ledger_accounts_current, "qb_accounts", "Id"), (jobs.customers_current, "qb_customers", "Id"),
                            (jobs.payments_current, "qb_payments", "Id"), (jobs.activities_current, "activities", "id")):
        assert job(spark, root).count() == duckdb_over(root).sql(f"SELECT count(DISTINCT {key}) FROM {table}").fetchall()[0][0]
    assert {r.status for r in jobs.activities_current(spark, root).select("status").distinct().collect()} <= {"active", "inactive", "archived"}
    assert jobs.customers_current(spark, root).where("balance is not null and is_active is not null").count() > 0
