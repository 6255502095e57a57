"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hearthledger import jobs
from hearthledger.plans.warehouse import Warehouse
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_payees_within_error(spark, folder):
    root = tables(folder)
    est = jobs.distinct_payees_approx(spark, root)
    t = Warehouse(spark, root).transactions_unnamed
    exact = (
        t.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)) & F.col("payee_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("budget_id", F.trunc("transaction_date", "MM").alias("month"))
        .agg(F.countDistinct("payee_id").alias("exact"))
    )
    rows = est.join(exact, ["budget_id", "month"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.payees is not None and r.exact is not None
        if r.exact < 20:
            assert r.payees == r.exact
        else:
            assert abs(r.payees - r.exact) <= 0.1 * r.exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_percentiles_rank_within_one_percent(spark, folder):
    root = tables(folder)
    out = {(r.entity_id, r.day): r for r in jobs.sensor_daily_percentiles(spark, root).collect()}
    st = Warehouse(spark, root).sensor_states.filter(
        F.col("state_numeric").isNotNull() & F.col("last_updated_at").isNotNull()
    )
    groups = (
        st.groupBy("entity_id", F.to_date(F.col("last_updated_at")).alias("day"))
        .agg(F.sort_array(F.collect_list("state_numeric")).alias("v"))
        .collect()
    )
    assert len(groups) == len(out)
    for g in groups:
        r = out[(g.entity_id, g.day)]
        n = len(g.v)
        assert r.readings == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == got]
            assert ranks, "value must be present in the group"
            assert min(abs(k - target) for k in ranks) <= tol
