"""Lazily built silver and gold DataFrames over one landing root.

A :class:`Warehouse` reads each landed table once per plan with its declared
schema and composes the silver models into gold marts. Nothing is computed
until an action runs; the same silver DataFrame object is reused wherever a
plan needs it, so Spark can reuse its exchanges.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthledger.plans import gold, silver
from hearthledger.session import AS_OF_CONF, JSON_CONF, conf_date, use
from hearthledger.sources.landing import read_landed

class Warehouse:
    """Silver and gold DataFrames of the landed tables under ``root``; tables that have not landed yet are empty."""

    def __init__(self, spark: SparkSession, root: str, before: str | None = None):
        """``before``: leave out what this landing run and later ones landed."""
        use(spark, JSON_CONF)
        self.spark = spark
        self.root = root
        self.before = before

    def use(self, **tables: DataFrame) -> "Warehouse":
        """Stand given DataFrames (e.g. silver tables read back after a write) in for built ones."""
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise KeyError(f"not a silver table: {name}")
            self.__dict__[name] = df
        return self

    def landed(self, name: str) -> DataFrame:
        rows = read_landed(self.spark, self.root, name)
        return rows if self.before is None or "_ingested_at" not in rows.columns else rows.where(rows["_ingested_at"] < self.before)

    def as_of(self, as_of: dt.date | None = None) -> dt.date:
        """The as-of date: explicit, else ``hearthledger.as_of``, else today (UTC)."""
        return as_of or conf_date(self.spark, AS_OF_CONF) or dt.datetime.now(dt.timezone.utc).date()

    # Silver -----------------------------------------------------------------

    @cached_property
    def budgets(self) -> DataFrame:
        return silver.budgets(self.landed("fin_budgets"))

    @cached_property
    def accounts(self) -> DataFrame:
        return silver.accounts(self.landed("fin_accounts"))

    @cached_property
    def payees(self) -> DataFrame:
        return silver.payees(self.landed("fin_payees"))

    @cached_property
    def category_groups(self) -> DataFrame:
        return silver.category_groups(self.landed("fin_category_groups"))

    @cached_property
    def categories(self) -> DataFrame:
        return silver.categories(self.landed("fin_categories"), self.category_groups)

    @cached_property
    def months(self) -> DataFrame:
        return silver.months(self.landed("fin_months"))

    @cached_property
    def category_months(self) -> DataFrame:
        return silver.category_months(self.landed("fin_category_months"), self.category_groups)

    @cached_property
    def transactions_unnamed(self) -> DataFrame:
        """Current transactions, typed, without the name lookups (for marts that join names themselves)."""
        return self.typed_transactions(self.landed("fin_transactions"))

    @staticmethod
    def typed_transactions(landed: DataFrame) -> DataFrame:
        return silver.transactions_typed(silver.transactions_latest(landed))

    @cached_property
    def transactions(self) -> DataFrame:
        return silver.transactions(
            self.landed("fin_transactions"), self.accounts, self.payees, self.categories
        )

    @cached_property
    def budget_targets(self) -> DataFrame:
        return silver.budget_targets(self.landed("plan_targets"))

    @cached_property
    def invoices(self) -> DataFrame:
        return silver.invoices(self.landed("qb_invoices"))

    @cached_property
    def time_entries(self) -> DataFrame:
        return silver.time_entries(self.landed("time_entries"))

    @cached_property
    def sensor_states(self) -> DataFrame:
        return silver.sensor_states(self.landed("sensor_states"))

    @cached_property
    def ledger_accounts(self) -> DataFrame:
        return silver.ledger_accounts(self.landed("qb_accounts"))

    @cached_property
    def customers(self) -> DataFrame:
        return silver.customers(self.landed("qb_customers"))

    @cached_property
    def payments(self) -> DataFrame:
        return silver.payments(self.landed("qb_payments"))

    @cached_property
    def activities(self) -> DataFrame:
        return silver.activities(self.landed("activities"))

    def silver_tables(self) -> dict[str, DataFrame]:
        """The twelve silver tables a refresh writes, by table name."""
        return {
            "budgets": self.budgets,
            "accounts": self.accounts,
            "payees": self.payees,
            "category_groups": self.category_groups,
            "categories": self.categories,
            "months": self.months,
            "category_months": self.category_months,
            "transactions": self.transactions,
            "budget_targets": self.budget_targets,
            "invoices": self.invoices,
            "time_entries": self.time_entries,
            "sensor_states": self.sensor_states,
        }

    # Gold -------------------------------------------------------------------

    def _mart_dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.categories, self.budgets, self.payees

    def income(self, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
        return gold.income(self.transactions_unnamed, *self._mart_dims(), since)

    def expenses(self, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
        return gold.expenses(self.transactions_unnamed, *self._mart_dims(), since)

    def expense_rows(self, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
        return gold.expense_rows(self.transactions_unnamed, *self._mart_dims(), since)

    def net_worth(self, as_of: dt.date | None = None) -> DataFrame:
        return gold.net_worth(self.transactions_unnamed, self.accounts, self.budgets, self.as_of(as_of))

    def net_worth_by_account_id(self, as_of: dt.date | None = None) -> DataFrame:
        return gold.net_worth_by_account_id(
            self.transactions_unnamed, self.accounts, self.budgets, self.as_of(as_of)
        )

    def savings_balance(self) -> DataFrame:
        return gold.savings_balance(self.category_months, self.budgets)

    def budget_plan(self) -> DataFrame:
        return gold.budget_plan(self.budget_targets, self.budgets, self.categories)

    def calendar_dates(self, as_of: dt.date | None = None) -> DataFrame:
        return gold.calendar_dates(self.spark, self.as_of(as_of))

    def gold_tables(self, as_of: dt.date | None = None, since: dt.date = gold.DEFAULT_SINCE) -> dict[str, DataFrame]:
        """The ten gold tables a refresh writes, by table name."""
        day = self.as_of(as_of)
        return {
            "income": self.income(since),
            "expenses": self.expenses(since),
            "net_worth": self.net_worth(day),
            "savings_balance": self.savings_balance(),
            "budget": self.budget_plan(),
            "dates": self.calendar_dates(day),
            "dim_categories": gold.dim_categories(self.categories),
            "dim_category_groups": gold.dim_category_groups(self.category_groups),
            "dim_payees": gold.dim_payees(self.payees),
            "dim_plans": gold.dim_plans(self.budgets),
        }
