"""Refresh runs: every table written once per run, failures isolated, reruns stable."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from hearthledger import jobs
from hearthledger.plans import refresh
from hearthledger.plans.warehouse import Warehouse
from hearthledger.sources.landing import read_landed
from tests.conftest import data_root


def root() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_silver_counts_equal_the_current_state_queries(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    counts = {r.table_name: r.row_count for r in refresh.silver_refresh(spark, root(), warehouse).collect()}
    assert counts["transactions"] == jobs.transactions_current(spark, root()).count()
    assert counts["categories"] == jobs.categories_current(spark, root()).count()
    assert counts["budget_targets"] == jobs.budget_targets_long(spark, root()).count()
    assert len(counts) == 12


def test_failing_source_is_skipped_and_reruns_are_stable(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    landed = []

    def broken():
        raise RuntimeError("source unavailable (made up for the test)")

    sources = [("budgeting", broken), ("sensors", lambda: landed.append("sensors"))]
    first = {tuple(r) for r in refresh.hourly_refresh(spark, root(), warehouse, sources=sources).collect()}
    second = {tuple(r) for r in refresh.hourly_refresh(spark, root(), warehouse).collect()}
    assert landed == ["sensors"]
    assert len(first) == 22 and first == second
    assert {layer for _, layer, _ in first} == {"silver", "gold"}


def test_gold_refresh_reports_tests_per_table(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    rows = {r.table_name: (r.row_count, r.tests_failed) for r in refresh.gold_refresh(spark, root(), warehouse).collect()}
    assert set(rows) == set(refresh.GOLD_ORDER)
    assert rows["dates"][1] == 0 and rows["dim_plans"][1] == 0
    assert rows["income"][0] == jobs.income(spark, root()).count()


def test_data_tests_count_the_rows_that_fail(spark):
    at = os.path.join(data_root(), "odd") if os.path.isdir(os.path.join(data_root(), "odd")) else root()
    got = {r.test_name: r.failures for r in jobs.finance_tests(spark, at).collect()}
    assert len(got) == 29
    tables = Warehouse(spark, at).gold_tables() | {"plan_targets": read_landed(spark, at, "plan_targets")}
    for name, failures in got.items():
        kind, table, column = name.split(".")
        values = [r[0] for r in tables[table].select(column).collect()]
        seen = Counter(v for v in values if v is not None)
        assert failures == (values.count(None) if kind == "not_null" else sum(n for n in seen.values() if n > 1)), name
