"""Properties over the sf0.01 tables: replays, incremental folds, balances and deltas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hearthledger.plans import gold, silver
from hearthledger.plans.warehouse import Warehouse
from hearthledger.sources import schemas
from hearthledger.sources.landing import read_landed
from hearthledger.streaming import incremental
from tests.compare import bag, spark_rows
from tests.conftest import data_root


def root() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_replaying_a_run_leaves_silver_unchanged(spark):
    tx = read_landed(spark, root(), "fin_transactions")
    run = tx.agg(F.max("_ingested_at")).first()[0]
    replayed = tx.unionByName(tx.filter(F.col("_ingested_at") == run))
    typed = lambda landed: silver.transactions_typed(silver.transactions_latest(landed))
    assert bag(spark_rows(typed(replayed))) == bag(spark_rows(typed(tx)))


def test_incremental_fold_equals_full_rebuild(spark):
    tx = read_landed(spark, root(), "fin_transactions")
    state = tempfile.mkdtemp(prefix="fold-property-")
    for lo, hi in [("20260901", "20270101"), ("20260101", "20260501"), ("20260501", "20260901")]:
        incremental.fold_increment(spark, state, tx.filter(F.col("_ingested_at").between(lo, hi) & (F.col("_ingested_at") < hi)))
    folded = incremental.read_state(spark, state, schemas.FIN_TRANSACTIONS)
    assert bag(spark_rows(folded.select("_budget_id", "id", "_ingested_at", "amount", "deleted"))) == bag(
        spark_rows(silver.transactions_latest(tx).select("_budget_id", "id", "_ingested_at", "amount", "deleted"))
    )


def test_last_balance_is_the_sum_of_kept_transactions(spark):
    wh = Warehouse(spark, root())
    as_of = dt.date(2026, 12, 31)
    nw = wh.net_worth_by_account_id(as_of)
    last = nw.groupBy("budget_id", "account_id").agg(F.max_by("balance", "year_month").alias("last"))
    open_accounts = wh.accounts.filter(~F.coalesce("is_closed", F.lit(False))).select("budget_id", "account_id")
    kept = (
        wh.transactions_unnamed.filter(
            ~F.coalesce("is_deleted", F.lit(False))
            & F.col("transaction_date").isNotNull()
            & (F.trunc("transaction_date", "MM") <= F.lit(dt.date(2026, 12, 1)))
        )
        .join(open_accounts, ["budget_id", "account_id"])
        .groupBy("budget_id", "account_id")
        .agg(F.sum(gold.milliunits("amount")).alias("m"))
    )
    rows = last.join(kept, ["budget_id", "account_id"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.last is not None and r.m is not None
        assert round(r.last * 1000) == r.m


def test_savings_deltas_sum_to_the_last_amount(spark):
    sav = Warehouse(spark, root()).savings_balance()
    per_group = sav.groupBy("account_name", "category_name").agg(
        F.sum(gold.milliunits("amount_delta")).alias("d"),
        F.max_by(gold.milliunits("amount"), F.struct(F.col("budget_month").isNotNull().cast("int"), "budget_month")).alias("last"),
        F.countDistinct("budget_month").alias("months"),
        F.count(F.lit(1)).alias("rows"),
    )
    for r in per_group.filter("months = rows").collect():
        assert r.d == r.last


def test_every_silver_key_is_unique(spark):
    from hearthledger import jobs

    for r in jobs.silver_key_check(spark, root()).collect():
        assert r.duplicate_keys == 0 and r.row_count == r.distinct_keys, r.table_name
