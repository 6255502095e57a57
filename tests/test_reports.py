"""Reports on small invented rows: bucket edges, ties, missing sides and first landings."""

from __future__ import annotations

import datetime as dt

from hearthledger.plans import reports, silver
from hearthledger.sources import schemas
from tests.test_models import bronze, txns


def test_invoice_aging_bucket_edges(spark):
    due = {0: "2026-12-31", 1: "2026-12-30", 30: "2026-12-01", 31: "2026-11-30", 60: "2026-11-01",
           61: "2026-10-31", 90: "2026-10-02", 91: "2026-10-01"}
    rows = [
        {"Id": str(d), "CustomerRef": '{"value": "1", "name": "A"}', "TxnDate": "2026-01-01", "DueDate": day,
         "TotalAmt": 10.0, "Balance": 10.0, "EmailStatus": "x", "PrintStatus": "x",
         "MetaData": '{"CreateTime": "2026-01-01T00:00:00-08:00", "LastUpdatedTime": "2026-01-01T00:00:00-08:00"}',
         "_ingested_at": "20260101T000000Z"}
        for d, day in due.items()
    ] + [
        {"Id": "nodue", "TxnDate": "2026-01-01", "TotalAmt": 5.0, "Balance": 5.0, "_ingested_at": "20260101T000000Z"},
        {"Id": "paid", "TxnDate": "2026-01-01", "DueDate": "2026-01-01", "TotalAmt": 5.0, "Balance": 0.0, "_ingested_at": "20260101T000000Z"},
    ]
    inv = silver.invoices(bronze(spark, schemas.QB_INVOICES, rows))
    got = {r.bucket: (r.invoices, r.open_balance) for r in reports.invoice_aging(inv, dt.date(2026, 12, 31)).collect()}
    assert got == {
        "current": (1, 10.0), "1-30": (2, 20.0), "31-60": (2, 20.0), "61-90": (2, 20.0), "90+": (1, 10.0),
        "no_due_date": (1, 5.0),
    }


def test_top_payees_break_ties_by_id_and_keep_k(spark):
    rows = spark.createDataFrame(
        [("b", "p2", 10.0), ("b", "p1", 10.0), ("b", "p3", 30.0), ("b", "p4", 1.0), ("c", "q", 2.0)],
        "budget_id string, payee_id string, spend double",
    )
    payees = spark.createDataFrame([("b", "p1", "One")], "budget_id string, payee_id string, payee_name string")
    got = [(r.budget_id, r.rank, r.payee_id, r.payee_name) for r in reports.top_payees_by_spend(rows, payees, 3).orderBy("budget_id", "rank").collect()]
    assert got == [("b", 1, "p3", None), ("b", 2, "p1", "One"), ("b", 3, "p2", None), ("c", 1, "q", None)]


def test_cash_flow_fills_missing_sides(spark):
    inc = spark.createDataFrame([("B", dt.date(2026, 1, 5), 100.0)], "budget string, date date, amount double")
    exp = spark.createDataFrame([("B", dt.date(2026, 2, 5), 30.0)], "budget string, date date, amount double")
    got = sorted((r.month.month, r.income, r.spending, r.net) for r in reports.monthly_cash_flow(inc, exp).collect())
    assert got == [(1, 100.0, 0.0, 100.0), (2, 0.0, 30.0, -30.0)]


def test_late_landing_uses_the_first_version(spark):
    rows = [
        {"id": "late", "_budget_id": "b", "account_id": "a", "amount": 1, "approved": True, "cleared": "c",
         "date": "2026-03-01", "_ingested_at": "20260320T000000Z"},
        {"id": "late", "_budget_id": "b", "account_id": "a", "amount": 1, "approved": True, "cleared": "c",
         "date": "2026-03-19", "_ingested_at": "20260321T000000Z"},
        {"id": "ontime", "_budget_id": "b", "account_id": "a", "amount": 1, "approved": True, "cleared": "c",
         "date": "2026-03-15", "_ingested_at": "20260320T000000Z"},
        {"id": "old", "_budget_id": "b", "account_id": "a", "amount": 1, "approved": True, "cleared": "c",
         "date": "2025-01-01", "_ingested_at": "20260101T000000Z"},
        {"id": "bad", "_budget_id": "b", "account_id": "a", "amount": 1, "approved": True, "cleared": "c",
         "date": "2026-13-01", "_ingested_at": "20260320T000000Z"},
    ]
    got = reports.late_landing_report(bronze(spark, schemas.FIN_TRANSACTIONS, rows)).collect()
    assert [(r.budget_id, r.late_transactions, r.max_lag_days) for r in got] == [("b", 1, 19)]


def test_duplicate_imports_count_live_rows_only(spark):
    t = txns(spark, [
        {"id": "1", "_budget_id": "b", "account_id": "a", "amount": -1000, "import_id": "YNAB:1"},
        {"id": "2", "_budget_id": "b", "account_id": "a", "amount": -2000, "import_id": "YNAB:1"},
        {"id": "3", "_budget_id": "b", "account_id": "a", "amount": -2000, "import_id": "YNAB:1", "deleted": True},
        {"id": "4", "_budget_id": "b", "account_id": "a", "amount": -2000, "import_id": "ynab:1"},
    ])
    got = [(r.import_id, r.transactions, r.total_amount) for r in reports.duplicate_import_check(t).collect()]
    assert got == [("YNAB:1", 2, -3.0)]


def test_version_history_periods(spark):
    rows = [
        {"id": "t", "_budget_id": "b", "account_id": "a", "amount": a, "approved": True, "cleared": "c", "_ingested_at": run}
        for a, run in [(1000, "20260101T000000Z"), (1000, "20260101T000000Z"), (2000, "20260105T000000Z"), (3000, "20260105T120000Z")]
    ]
    got = reports.transaction_version_history(bronze(spark, schemas.FIN_TRANSACTIONS, rows)).orderBy("version_number").collect()
    assert [(r.version_number, r.amount, r.is_current) for r in got] == [(1, 1.0, False), (2, 2.0, False), (3, 3.0, True)]
    assert got[0].valid_to == got[1].valid_from and got[2].valid_to is None
