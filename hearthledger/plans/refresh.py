"""Refresh runs: land sources, rebuild silver, rebuild gold, run the data tests.

Silver tables are written to ``<warehouse>/silver/<name>`` and read back for
the tables that look names up in them and for gold, so each silver table is
computed once per run and its lineage is cut at the write. Gold tables go to
``<warehouse>/gold/<name>``. Each write replaces the previous version of its
table, and counts its rows and the NULLs of its not-NULL tests as it goes.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthledger.plans import checks, gold, silver
from hearthledger.plans.warehouse import Warehouse
from hearthledger.session import CO_PARTITION_CONF, using
from hearthledger.sources.tables import replace_table

log = logging.getLogger(__name__)

SILVER_FIRST = [
    "budgets", "accounts", "payees", "category_groups", "months", "budget_targets",
    "invoices", "time_entries", "sensor_states",
]
# Written after the tables they look names up in.
SILVER_DEPENDENT = ["categories", "category_months", "transactions"]
SILVER_ORDER = SILVER_FIRST + SILVER_DEPENDENT
# Further silver tables, which no gold table needs.
SILVER_MORE = ["ledger_accounts", "customers", "payments", "activities"]
GOLD_ORDER = [
    "income", "expenses", "net_worth", "savings_balance", "budget", "dates",
    "dim_categories", "dim_category_groups", "dim_payees", "dim_plans",
]


class Refresh:
    """One run of writes to a warehouse, with the rows and data test failures seen so far."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str, parallelism: int = 4):
        self.spark = spark
        self.warehouse = warehouse
        self.parallelism = parallelism
        self.built = Warehouse(spark, root)
        self.written = Warehouse(spark, root)
        self.rows: dict[tuple[str, str], int] = {}
        # Failures by test name, e.g. not_null.income.date.
        self.failures: dict[str, int] = {}

    def _write(self, layer: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs and read them back.

        Jobs submitted from several threads share the cluster, so small tables do
        not leave executors idle while a large one is written.
        """

        def one(name: str) -> DataFrame:
            seen = Observation()
            tests = checks.null_counts(name) if layer == "gold" else []
            back = replace_table(frames[name].observe(seen, F.count(F.lit(1)).alias("rows"), *tests), f"{self.warehouse}/{layer}/{name}")
            found = dict(seen.get)
            self.rows[layer, name] = found.pop("rows")
            self.failures |= found
            return back

        with ThreadPoolExecutor(max_workers=max(1, self.parallelism)) as pool:
            return dict(zip(frames, pool.map(one, frames), strict=True))

    def silver(self, more: Sequence[str] = ()) -> None:
        """Write every silver table, and ``more`` of the others; those that look names up come after the tables they read."""
        built, written = self.built, self.written
        plan = Observation()
        targets = built.landed("plan_targets").observe(plan, F.count(F.lit(1)).alias("rows"), *checks.null_counts("plan_targets"))
        first = {name: getattr(built, name) for name in [*SILVER_FIRST, *more]} | {"budget_targets": silver.budget_targets(targets)}
        written.use(**self._write("silver", first))
        self.failures |= {k: v for k, v in plan.get.items() if k != "rows"}
        groups = written.category_groups
        second = {
            "categories": silver.categories(built.landed("fin_categories"), groups),
            "category_months": silver.category_months_together(built.landed("fin_category_months"), groups),
        }
        with using(self.spark, CO_PARTITION_CONF):
            written.use(**self._write("silver", second))
        current = silver.transactions_typed(silver.transactions_latest_dealt(built.landed("fin_transactions")))
        named = silver.transactions_named_together(current, written.accounts, written.payees, written.categories)
        with using(self.spark, CO_PARTITION_CONF):
            written.use(**self._write("silver", {"transactions": named}))
        written.use(transactions_unnamed=written.transactions)

    def gold(self, as_of: dt.date | None, since: dt.date) -> None:
        """Write every gold table from the written silver tables, then run the unique tests on them."""
        tables = self._write("gold", self.written.gold_tables(as_of, since))
        for test in checks.unique_tests(tables):
            self.failures |= {r.test_name: r.failures for r in test.collect()}
        for name, n in sorted(self.failures.items()):
            if n:
                log.warning("data test %s failed on %d rows", name, n)

    def counts(self, layer: str, names: Sequence[str]) -> list[tuple[str, int]]:
        return [(name, self.rows[layer, name]) for name in names]


def silver_refresh(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Rebuild all silver tables from the landed version logs; one row per table written."""
    run = Refresh(spark, root, warehouse)
    run.silver()
    return spark.createDataFrame(run.counts("silver", SILVER_ORDER), "table_name string, row_count bigint")


def gold_refresh(
    spark: SparkSession,
    root: str,
    warehouse: str,
    as_of: dt.date | None = None,
    since: dt.date = gold.DEFAULT_SINCE,
) -> DataFrame:
    """Rebuild silver, then the gold tables, and test what is written.

    Failing tests are reported per table; the written tables are kept.
    """
    run = Refresh(spark, root, warehouse)
    run.silver()
    run.gold(as_of, since)
    failed = [test.split(".")[1] for test, n in run.failures.items() if n]
    rows = [(name, n, failed.count(name)) for name, n in run.counts("gold", GOLD_ORDER)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, tests_failed bigint")


def hourly_refresh(
    spark: SparkSession,
    root: str,
    warehouse: str,
    as_of: dt.date | None = None,
    since: dt.date = gold.DEFAULT_SINCE,
    sources: Sequence[tuple[str, Callable[[], object]]] = (),
    more: Sequence[str] = (),
) -> DataFrame:
    """The scheduled run: land every source, rebuild silver and gold, run the data tests.

    ``sources`` are (name, landing step) pairs, such as :func:`land_source` with
    its arguments; each step lands below ``root`` and then saves its own
    cursors. A failing source is logged and skipped so the others and the
    transform still run. ``more`` names further silver tables to write.
    """
    for name, step in sources:
        try:
            step()
        except Exception:
            log.exception("landing %s failed; continuing without it", name)
    run = Refresh(spark, root, warehouse)
    run.silver(more)
    run.gold(as_of, since)
    rows = [(name, layer, n) for layer, names in (("silver", [*SILVER_ORDER, *more]), ("gold", GOLD_ORDER)) for name, n in run.counts(layer, names)]
    return spark.createDataFrame(rows, "table_name string, layer string, row_count bigint")
