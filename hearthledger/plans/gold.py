"""Gold models: finance marts and dimensions built from silver DataFrames.

Money is summed as integer milliunits and divided once at the end, so totals
are exact and do not depend on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.functions import (
    day_name,
    differs,
    matches,
    month_end,
    month_label,
    month_name,
    month_start,
    not_flagged,
    on_or_after,
    weekday_number,
)
from hearthledger.operators import day_spine, expand_periods, fill_gaps, lookup, running_total, star_join
from hearthledger.operators.windows import neighbor_in_order

DEFAULT_SINCE = dt.date(2025, 1, 1)
CALENDAR_START = dt.date(2025, 1, 1)
SAVINGS_CATEGORY = "Savings"
JOINT_BUDGET = "Joint Accounts"
READY_TO_ASSIGN = "Inflow: Ready to Assign"
INFLOW_PATTERN = "%Inflow%"
EXCLUDED_FLAG = "blue"


def milliunits(amount: str | Column) -> Column:
    """Exact integer milliunits back from a currency amount that was milliunits / 1000."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(a * F.lit(1000.0)).cast("long")


def to_currency(milli: str | Column) -> Column:
    m = F.col(milli) if isinstance(milli, str) else milli
    return m.cast("double") / F.lit(1000.0)


def _mart_rows(txns: DataFrame, cats: DataFrame, budgets: DataFrame, pays: DataFrame, since: dt.date) -> DataFrame:
    """Current, non-deleted, not blue-flagged transactions since a date with their names.

    Inner joins drop NULL and orphan category, budget and payee ids.
    """
    t = txns.filter(
        differs("flag_color", EXCLUDED_FLAG)
        & on_or_after("transaction_date", since)
        & not_flagged("is_deleted")
    ).select(
        "budget_id", "transaction_id", "category_id", "payee_id", "transaction_date", "amount",
    )
    c = cats.select(
        "budget_id", "category_id", "category_name", "category_group_name",
        F.col("is_hidden").alias("category_is_hidden"),
    )
    b = budgets.select("budget_id", "budget_name")
    p = pays.select("budget_id", "payee_id", "payee_name")
    return star_join(
        t,
        [
            (c, {"budget_id": "budget_id", "category_id": "category_id"}),
            (b, {"budget_id": "budget_id"}),
            (p, {"budget_id": "budget_id", "payee_id": "payee_id"}),
        ],
    )


def income(txns: DataFrame, cats: DataFrame, budgets: DataFrame, pays: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """One row per current inflow transaction since ``since``, sign kept."""
    rows = _mart_rows(txns, cats, budgets, pays, since).filter(matches("category_name", INFLOW_PATTERN))
    return rows.select(
        F.col("budget_name").alias("budget"),
        F.col("payee_name").alias("payee"),
        F.col("transaction_date").alias("date"),
        F.col("amount"),
        F.col("category_id"),
        F.col("payee_id"),
    )


def expense_rows(txns: DataFrame, cats: DataFrame, budgets: DataFrame, pays: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Expense transactions with ids and names; ``amount`` is positive spend (refunds negative)."""
    rows = _mart_rows(txns, cats, budgets, pays, since).filter(
        ~matches("category_name", INFLOW_PATTERN) & not_flagged("category_is_hidden")
    )
    # Adding 0.0 turns -0.0 into 0.0.
    return rows.withColumn("spend", -F.col("amount") + F.lit(0.0))


def expenses(txns: DataFrame, cats: DataFrame, budgets: DataFrame, pays: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """One row per current spending transaction since ``since``, amount shown as positive spend."""
    return expense_rows(txns, cats, budgets, pays, since).select(
        F.col("budget_name").alias("budget"),
        F.col("category_group_name").alias("category_group"),
        F.col("category_name").alias("category"),
        F.col("payee_name").alias("payee"),
        F.col("transaction_date").alias("date"),
        F.col("spend").alias("amount"),
        F.col("category_id"),
        F.col("payee_id"),
    )


def _account_months(txns: DataFrame, accts: DataFrame) -> DataFrame:
    """Milliunit totals per open account and month of non-deleted transactions.

    Transactions are aggregated per (budget, account, month) before joining
    accounts, so a very busy account is combined map-side instead of being
    shipped row by row through the join.
    """
    per_month = (
        txns.filter(not_flagged("is_deleted"))
        .groupBy("budget_id", "account_id", month_start("transaction_date").alias("month"))
        .agg(F.sum(milliunits("amount")).alias("milli"))
    )
    open_accounts = accts.filter(not_flagged("is_closed")).select(
        "budget_id", "account_id", "account_name", "account_type", "note"
    )
    return per_month.join(open_accounts, ["budget_id", "account_id"], "inner")


def net_worth(txns: DataFrame, accts: DataFrame, budgets: DataFrame, as_of: dt.date) -> DataFrame:
    """Gap-free monthly running balance per open account, keyed by account name.

    Months run from each (name, type, note, budget) group's first active month
    through ``as_of``'s month. Spine months pair with every group of equal
    name, budget and month, so same-named accounts merge, and multiply when
    their type or note differs.
    """
    last = F.trunc(F.lit(as_of), "MM")
    b = budgets.select("budget_id", F.col("budget_name").alias("budget"))
    grp = ["account", "account_type", "account_note", "budget"]
    monthly = (
        _account_months(txns, accts)
        .join(b, "budget_id", "inner")
        .groupBy(
            F.col("account_name").alias("account"),
            F.col("account_type"),
            F.col("note").alias("account_note"),
            F.col("budget"),
            F.col("month"),
        )
        .agg(F.sum("milli").alias("milli"))
        .where(F.col("month") <= last)
    )
    # Taking the total along lets Spark compute the monthly totals once for this and for what follows.
    firsts = monthly.groupBy(*grp).agg(F.min(F.struct("month", "milli"))["month"].alias("first_month"))
    # Each month's total counts once per group that has begun by then, so running totals need active months only.
    key = ["account", "budget"]
    begun = firsts.select(*key, F.col("first_month").alias("month"), F.lit(0).alias("milli"), F.lit(0).alias("facts"), F.lit(1).alias("begun"))
    facts = monthly.select(*key, "month", "milli", F.lit(1).alias("facts"), F.lit(0).alias("begun"))
    active = facts.unionByName(begun).groupBy(*key, "month").agg(*[F.sum(c).alias(c) for c in ("milli", "facts", "begun")])
    by_month = Window.partitionBy(*key).orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    steps = active.withColumns({"_step": F.col("milli") * F.sum("begun").over(upto), "_next": F.lead("month").over(by_month)})
    steps = steps.withColumn("_running", F.sum("_step").over(upto))
    until = F.coalesce(F.add_months("_next", -1), last)
    months = steps.select(*key, "month", "facts", "_running", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("year_month"))
    # A group's row appears once for every group with a total in that month.
    copies = F.when(F.col("year_month") == F.col("month"), F.col("facts")).otherwise(1).cast("int")
    rows = firsts.join(months, key).where("year_month >= first_month").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    return rows.select(*grp, "year_month", to_currency("_running").alias("balance"))


def net_worth_by_account_id(txns: DataFrame, accts: DataFrame, budgets: DataFrame, as_of: dt.date) -> DataFrame:
    """Gap-free monthly running balance per open account keyed by (budget, account id).

    Uses the sparse plan: a running sum over the active months only, then each
    active month is expanded up to the month before the next one (or through
    ``as_of``'s month), which avoids joining a dense spine back to the facts.
    """
    last = F.trunc(F.lit(as_of), "MM")
    active = _account_months(txns.filter(F.col("transaction_date").isNotNull()), accts).filter(
        F.col("month") <= last
    )
    key = ["budget_id", "account_id"]
    w = Window.partitionBy(*key).orderBy("month")
    sparse = active.select(
        *key,
        "account_name",
        "month",
        F.sum("milli").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.lead("month").over(w).alias("next_month"),
    )
    until = F.coalesce(F.add_months(F.col("next_month"), -1), last)
    dense = sparse.select(
        *key,
        "account_name",
        F.explode(F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))).alias("year_month"),
        "running",
    )
    named = lookup(dense, budgets, on={"budget_id": "budget_id"}, cols={"budget_name": "budget_name"})
    return named.select(
        *key, "year_month", "account_name", "budget_name", to_currency("running").alias("balance")
    )


def savings_balance(
    cat_months: DataFrame,
    budgets: DataFrame,
    category: str = SAVINGS_CATEGORY,
    joint_budget: str = JOINT_BUDGET,
    excluded: str = READY_TO_ASSIGN,
) -> DataFrame:
    """Month-by-month balance of savings categories and of every joint-budget category.

    ``amount_delta`` is the change from the previous row of the same (budget
    name, category name), which may be several months earlier; the first
    row's delta is its full balance. Budgets share names, so one group can
    span many budgets; the previous row is found per month bucket with
    :func:`neighbor_in_order` rather than by one window over the whole group.
    """
    named = lookup(cat_months, budgets, on={"budget_id": "budget_id"}, cols={"budget_name": "budget_name"})
    kept = named.filter(
        (F.col("category_name") == F.lit(category))
        | ((F.col("budget_name") == F.lit(joint_budget)) & (F.col("category_name") != F.lit(excluded)))
    ).withColumns(
        {
            # NULL months sort last; ties are broken by budget id, then category id.
            "_month_order": F.coalesce(F.col("month"), F.lit(dt.date(9999, 12, 31))),
            "_milli": milliunits("balance"),
        }
    )
    # Buckets follow the order: the month, then the first two characters of the budget id,
    # so a name shared by many budgets is split within each month as well.
    bucket = F.concat(F.col("_month_order").cast("string"), F.lit("|"), F.substring("budget_id", 1, 2))
    ordered = neighbor_in_order(
        kept,
        ["budget_name", "category_name"],
        ["_month_order", "budget_id", "category_id"],
        bucket,
        "_milli",
        "_previous",
        direction="previous",
    )
    delta = F.col("_milli") - F.coalesce(F.col("_previous"), F.lit(0))
    return ordered.select(
        F.col("category_name"),
        F.col("budget_name").alias("account_name"),
        F.col("month").alias("budget_month"),
        F.col("balance").alias("amount"),
        to_currency(delta).alias("amount_delta"),
    )


def budget_plan(targets: DataFrame, budgets: DataFrame, cats: DataFrame) -> DataFrame:
    """The long yearly plan with budget, group and category names; unmatched rows kept."""
    out = lookup(targets, budgets, on={"budget_id": "budget_id"}, cols={"budget_name": "budget"})
    out = lookup(
        out,
        cats,
        on={"budget_id": "budget_id", "category_id": "category_id"},
        cols={"category_group_name": "category_group", "category_name": "category"},
    )
    return out.select("budget", "category_group", "category", "budget_month", "budget_amount", "budget_id", "category_id")


def calendar_dates(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` through 31 December of ``as_of``'s year."""
    days = day_spine(spark, start, dt.date(as_of.year + 1, 1, 1))
    d = F.col("date")
    dow = weekday_number(d)
    return days.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("long").alias("quarter"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        dow.alias("day_of_week_number"),
        day_name(d).alias("day_of_week_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (d == month_end(d)).alias("is_last_day_of_month"),
        month_start(d).alias("first_day_of_month"),
        month_end(d).alias("last_day_of_month"),
        month_label(d).alias("month_year"),
    )


def dim_categories(cats: DataFrame) -> DataFrame:
    """Category dimension, budget dropped, not made distinct."""
    return cats.select("category_id", "category_name")


def dim_category_groups(groups: DataFrame) -> DataFrame:
    """Category-group dimension, budget dropped, not made distinct."""
    return groups.select("category_group_id", "category_group_name")


def dim_payees(pays: DataFrame) -> DataFrame:
    """Payee dimension, budget dropped, not made distinct."""
    return pays.select("payee_id", "payee_name")


def dim_plans(budgets: DataFrame) -> DataFrame:
    """Budgets presented as plans."""
    return budgets.select(
        F.col("budget_id").alias("plan_id"),
        F.col("budget_name").alias("plan_name"),
        "first_month",
        "last_month",
    )
