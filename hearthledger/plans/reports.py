"""Finance and operations reports built on the silver tables and marts.

Every report aggregates with partial (map-side) aggregation before its
shuffle; money is summed in integer milliunits and converted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions import month_start, not_flagged, parse_run_ts, run_date, try_date_text
from hearthledger.operators.joins import lookup
from hearthledger.plans.gold import EXCLUDED_FLAG, INFLOW_PATTERN, milliunits, to_currency


def monthly_spend_by_category(expenses: DataFrame) -> DataFrame:
    """Total spend and transaction count per budget name, category and month."""
    return expenses.groupBy(
        "budget", "category_group", "category_id", "category", month_start("date").alias("month")
    ).agg(
        to_currency(F.sum(milliunits("amount"))).alias("total_spend"),
        F.count(F.lit(1)).alias("transactions"),
    )


def monthly_cash_flow(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Income, spending and net cash flow per budget name and month; a missing side is 0."""
    inc = income.groupBy("budget", month_start("date").alias("month")).agg(
        F.sum(milliunits("amount")).alias("_in")
    )
    spend = expenses.groupBy("budget", month_start("date").alias("month")).agg(
        F.sum(milliunits("amount")).alias("_out")
    )
    both = inc.join(spend, ["budget", "month"], "full_outer")
    i = F.coalesce(F.col("_in"), F.lit(0))
    o = F.coalesce(F.col("_out"), F.lit(0))
    return both.select(
        "budget", "month", to_currency(i).alias("income"), to_currency(o).alias("spending"), to_currency(i - o).alias("net")
    )


def budget_vs_actual(targets: DataFrame, expense_rows: DataFrame, year: int = 2026) -> DataFrame:
    """Planned against actual spend per (budget id, category id, month) of the plan year."""
    planned = targets.groupBy("budget_id", "category_id", F.col("budget_month").alias("month")).agg(
        F.sum(milliunits("budget_amount")).alias("_plan")
    )
    actual = (
        expense_rows.filter(F.year("transaction_date") == F.lit(year))
        .groupBy("budget_id", "category_id", month_start("transaction_date").alias("month"))
        .agg(F.sum(milliunits("spend")).alias("_actual"))
    )
    both = planned.join(actual, ["budget_id", "category_id", "month"], "full_outer").filter(
        F.year("month") == F.lit(year)
    )
    p = F.coalesce(F.col("_plan"), F.lit(0))
    a = F.coalesce(F.col("_actual"), F.lit(0))
    return both.select(
        "budget_id", "category_id", "month",
        to_currency(p).alias("planned"), to_currency(a).alias("actual"), to_currency(p - a).alias("variance"),
    )


def top_payees_by_spend(expense_rows: DataFrame, payees: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payees with the most spend per budget; ties by payee id.

    The per-payee totals are aggregated first, and ``row_number() <= k`` is
    planned as a partial group limit before the shuffle.
    """
    totals = expense_rows.groupBy("budget_id", "payee_id").agg(F.sum(milliunits("spend")).alias("_milli"))
    w = Window.partitionBy("budget_id").orderBy(F.col("_milli").desc(), F.col("payee_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    names = payees.select("budget_id", "payee_id", "payee_name")
    return ranked.join(names, ["budget_id", "payee_id"], "left").select(
        "budget_id", F.col("rank").cast("int"), "payee_id", "payee_name", to_currency("_milli").alias("total_spend")
    )


def account_balance_reconciliation(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Each live account's reported balance against the sum of its live transactions."""
    sums = (
        txns.filter(not_flagged("is_deleted"))
        .groupBy("budget_id", "account_id")
        .agg(F.sum(milliunits("amount")).alias("_milli"))
    )
    live = accounts.filter(not_flagged("is_deleted")).select("budget_id", "account_id", "account_name", "balance")
    joined = live.join(sums, ["budget_id", "account_id"], "left")
    computed = F.coalesce(F.col("_milli"), F.lit(0))
    return joined.select(
        "budget_id", "account_id", "account_name",
        F.col("balance").alias("reported_balance"),
        to_currency(computed).alias("computed_balance"),
        to_currency(milliunits("balance") - computed).alias("difference"),
    )


def category_activity_reconciliation(cat_months: DataFrame, txns: DataFrame) -> DataFrame:
    """Each category-month's reported activity against the sum of its live transactions that month."""
    sums = (
        txns.filter(not_flagged("is_deleted") & F.col("transaction_date").isNotNull())
        .groupBy("budget_id", "category_id", month_start("transaction_date").alias("month"))
        .agg(F.sum(milliunits("amount")).alias("_milli"))
    )
    cm = cat_months.filter(F.col("month").isNotNull()).select("budget_id", "category_id", "month", "activity")
    joined = cm.join(sums, ["budget_id", "category_id", "month"], "left")
    computed = F.coalesce(F.col("_milli"), F.lit(0))
    return joined.select(
        "budget_id", "category_id", "month",
        F.col("activity").alias("reported_activity"),
        to_currency(computed).alias("computed_activity"),
        to_currency(milliunits("activity") - computed).alias("difference"),
    )


def transaction_version_history(bronze: DataFrame) -> DataFrame:
    """Every landed version of every transaction with the period it was current (type 2 history).

    A transaction has at most one version per landing run, so one window over
    its versions numbers them and finds the next.
    """
    by_key = Window.partitionBy("_budget_id", "id").orderBy("_ingested_at")
    numbered = bronze.select("_budget_id", "id", "_ingested_at", "amount", "category_id", "deleted").withColumns(
        {"_number": F.dense_rank().over(by_key), "_next": F.lead("_ingested_at").over(by_key)}
    )
    # Of copies of one version the last is followed by another run or by none.
    return numbered.where(~F.col("_next").eqNullSafe(F.col("_ingested_at"))).select(
        F.col("_budget_id").alias("budget_id"),
        F.col("id").alias("transaction_id"),
        F.col("_number").alias("version_number"),
        parse_run_ts("_ingested_at").alias("valid_from"),
        parse_run_ts("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        (F.col("amount").cast("double") / F.lit(1000.0)).alias("amount"),
        F.col("category_id"),
        F.col("deleted").alias("is_deleted"),
    )


def duplicate_import_check(txns: DataFrame) -> DataFrame:
    """Bank import ids shared by two or more live transactions of a budget."""
    live = txns.filter(not_flagged("is_deleted") & F.col("import_id").isNotNull())
    return (
        live.groupBy("budget_id", "import_id")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(milliunits("amount")).alias("_milli"))
        .filter(F.col("transactions") >= 2)
        .select("budget_id", "import_id", "transactions", to_currency("_milli").alias("total_amount"))
    )


def late_landing_report(bronze: DataFrame, year: int = 2026, days: int = 7) -> DataFrame:
    """Per budget, transactions of ``year`` whose first landing came more than ``days`` after their date.

    The first version per key is found with a hash aggregation (``min`` and
    ``min_by``), which combines map-side instead of sorting every version.
    """
    first = bronze.groupBy("_budget_id", "id").agg(
        F.min("_ingested_at").alias("_first_run"),
        F.min_by("date", "_ingested_at").alias("_first_date"),
    )
    typed = first.select(
        "_budget_id",
        run_date("_first_run").alias("first_landed"),
        try_date_text("_first_date").alias("txn_date"),
    ).filter(F.year("txn_date") == F.lit(year))
    lagged = typed.withColumn("lag_days", F.datediff("first_landed", "txn_date")).filter(F.col("lag_days") > days)
    return lagged.groupBy(F.col("_budget_id").alias("budget_id")).agg(
        F.count(F.lit(1)).alias("late_transactions"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def distinct_payees_approx(txns: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct payees per budget and month from mergeable HLL sketches.

    ``hll_sketch_agg`` keeps an exact coupon list while a group is small and
    switches to a fixed-size HLL sketch when it grows; ``lg_config_k = 12``
    gives a relative standard error of about 1.6%. Partial sketches merge
    map-side, so only one small sketch per group and task is shuffled.
    """
    live = txns.filter(
        not_flagged("is_deleted") & F.col("payee_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    sketches = live.groupBy("budget_id", month_start("transaction_date").alias("month")).agg(
        F.hll_sketch_agg("payee_id", lg_config_k).alias("_sketch")
    )
    return sketches.select("budget_id", "month", F.hll_sketch_estimate("_sketch").alias("payees"))


def time_by_activity_month(entries: DataFrame) -> DataFrame:
    """Minutes and entry counts per activity and month of start; running and negative entries left out."""
    done = entries.filter(
        F.col("started_at").isNotNull() & F.col("duration_minutes").isNotNull() & (F.col("duration_minutes") >= 0)
    )
    return done.groupBy(
        "activity_id", "activity_name", F.trunc(F.to_date("started_at"), "MM").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("duration_minutes").cast("long").alias("minutes"),
    )


# Aging buckets of open receivables: days past due upper bounds and labels.
AGING_BUCKETS = [(0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90")]


def invoice_aging(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Open invoices (balance > 0) by days past due on ``as_of``."""
    open_ = invoices.filter(F.col("balance") > 0)
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = F.when(F.col("due_date").isNull(), F.lit("no_due_date"))
    for bound, label in AGING_BUCKETS:
        bucket = bucket.when(days <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit("90+"))
    # Summing as decimals makes the total exact and independent of row order.
    return open_.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(F.col("balance").cast("decimal(38,10)")).cast("double").alias("open_balance"),
    )


def closed_month_restatement(bronze: DataFrame) -> DataFrame:
    """Per budget and month, the transactions as they stood when the month closed and as they stand now.

    A month closes as the next one begins (UTC). A version counts in the month
    of its date unless it is deleted. It is the month's closing version when
    it landed before the close and the next version did not, and the current
    one when none follows. Months that closed before the budget's first run
    are left out. Amounts are in milliunits.
    """
    keys = ["_budget_id", "id"]
    landed = bronze.select(*keys, "_ingested_at", "date", "amount", "deleted").filter(F.col("_ingested_at").isNotNull())
    later = F.lead("_ingested_at").over(Window.partitionBy(*keys).orderBy("_ingested_at"))
    # Of copies of one version the last is followed by another run or by none.
    versions = landed.withColumn("_next", later).filter(~F.col("_next").eqNullSafe(F.col("_ingested_at")))
    month = month_start(try_date_text("date"))
    dated = versions.filter(not_flagged("deleted")).withColumn("month", month).filter(F.col("month").isNotNull())
    close = F.date_format(F.add_months("month", 1), "yyyyMMdd'T000000Z'")
    closing = (F.col("_ingested_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close))
    states = (
        dated.withColumns({"_close": close, "_closing": closing, "_current": F.col("_next").isNull()})
        .filter("_closing or _current")
        .groupBy(*keys, "month", "_close")
        .agg(
            F.max("_closing").alias("_closing"),
            F.max("_current").alias("_current"),
            F.max(F.when(F.col("_closing"), F.col("amount"))).alias("_then"),
            F.max(F.when(F.col("_current"), F.col("amount"))).alias("_now"),
        )
    )
    first = bronze.groupBy(F.col("_budget_id").alias("budget_id")).agg(F.min("_ingested_at").alias("_first"))
    changed = F.col("_closing") & F.col("_current") & ~F.col("_then").eqNullSafe(F.col("_now"))
    months = states.groupBy(F.col("_budget_id").alias("_budget"), "month", "_close").agg(
        F.coalesce(F.sum("_then"), F.lit(0)).alias("closed_amount"),
        F.coalesce(F.sum("_now"), F.lit(0)).alias("current_amount"),
        F.count_if(~F.col("_closing")).alias("added"),
        F.count_if(~F.col("_current")).alias("removed"),
        F.count_if(changed).alias("changed"),
    )
    return months.join(first, F.col("_budget").eqNullSafe(F.col("budget_id")) & (F.col("_close") >= F.col("_first"))).select(
        "budget_id", "month", "closed_amount", "current_amount", "added", "removed", "changed"
    )


def customer_statement(invoices: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices and payments of each customer in date order, with the balance after each.

    Payments count as negative amounts. Undated documents come first, and on
    one day invoices come before payments. The balance is built from totals
    per month and a sum within the month, so a customer with very many
    documents is spread over tasks.
    """
    def documents(df: DataFrame, kind: str, doc_id: str, sign: int) -> DataFrame:
        finite = F.when(F.abs("total_amount") < float("inf"), F.round("total_amount", 2) * sign)
        return df.filter(F.col("customer_id").isNotNull()).select(
            "customer_id", F.lit(kind).alias("doc_type"), F.col(doc_id).alias("doc_id"), "txn_date",
            finite.try_cast("decimal(18,2)").alias("amount"),
        )

    docs = documents(invoices, "invoice", "invoice_id", 1).unionByName(documents(payments, "payment", "payment_id", -1))
    docs = docs.withColumn("_month", F.coalesce(month_start("txn_date"), F.lit("0001-01-01").cast("date")))
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    before = F.sum("_total").over(Window.partitionBy("customer_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1))
    totals = docs.groupBy("customer_id", "_month").agg(F.sum(amount).alias("_total"))
    opening = totals.select("customer_id", "_month", F.coalesce(before, F.lit(0)).alias("_opening"))
    inner = Window.partitionBy("customer_id", "_month").orderBy(F.asc_nulls_first("txn_date"), "doc_type", "doc_id")
    running = F.sum(amount).over(inner.rowsBetween(Window.unboundedPreceding, 0))
    names = customers.select("customer_id", F.col("display_name").alias("customer_name"))
    return (
        docs.withColumn("_running", running)
        .join(opening, ["customer_id", "_month"])
        .join(names, "customer_id", "left")
        .select(
            "customer_id", "customer_name", "doc_type", "doc_id", "txn_date", "amount",
            (F.col("_opening") + F.col("_running")).cast("decimal(18,2)").alias("running_balance"),
        )
    )


BILLABLE_TAG = "billable"


def billing_by_month(invoices: DataFrame, payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Amounts invoiced and collected and minutes tracked per month, with the rate earned per billable hour.

    Documents count by their date and time entries by their start; undated
    ones, running entries and those that stop before they start are left out.
    """
    def amounts(docs: DataFrame, name: str) -> DataFrame:
        # Decimal sums are exact and independent of row order.
        finite = F.when(F.abs("total_amount") < float("inf"), F.col("total_amount")).try_cast("decimal(38,10)")
        return docs.select(month_start("txn_date").alias("month"), finite.alias(name))

    tags = F.from_json("note_tags", "array<struct<label: string>>")
    billable = F.exists(tags, lambda t: t.label == BILLABLE_TAG)
    minutes = entries.where("started_at is not null and duration_minutes >= 0").select(
        F.trunc(F.to_date("started_at"), "MM").alias("month"),
        F.col("duration_minutes").alias("tracked_minutes"),
        F.when(billable, F.col("duration_minutes")).alias("billable_minutes"),
    )
    every = amounts(invoices, "invoiced").unionByName(amounts(payments, "collected"), allowMissingColumns=True).unionByName(minutes, allowMissingColumns=True)

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    sums = every.where("month is not null").groupBy("month").agg(
        total("invoiced", "double"), total("collected", "double"), total("tracked_minutes", "long"), total("billable_minutes", "long")
    )
    return sums.withColumn("hourly_rate", F.when(F.col("billable_minutes") > 0, F.col("invoiced") * 60 / F.col("billable_minutes")))


def transaction_coverage(txns: DataFrame, cats: DataFrame, budgets: DataFrame, pays: DataFrame, since: dt.date) -> DataFrame:
    """Per budget, how many current transactions the income and expenses marts show, and why they leave out the others.

    The first reason that applies counts. ``amount`` is in milliunits.
    """
    named = lookup(txns, cats, {"budget_id": "budget_id", "category_id": "category_id"}, {"category_id": "_category", "category_name": "_name", "is_hidden": "_hidden"})
    named = lookup(named, budgets, {"budget_id": "budget_id"}, {"budget_id": "_budget"})
    named = lookup(named, pays, {"budget_id": "budget_id", "payee_id": "payee_id"}, {"payee_id": "_payee"})
    outcome = (
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("flag_color") == EXCLUDED_FLAG, "blue")
        .when(F.col("transaction_date").isNull(), "no_date")
        .when(F.col("transaction_date") < since, "too_early")
        .when(F.col("category_id").isNull() & F.col("transfer_account_id").isNotNull(), "transfer")
        .when(F.col("_category").isNull(), "no_category")
        .when(F.col("_budget").isNull(), "no_budget")
        .when(F.col("_payee").isNull(), "no_payee")
        .when(F.col("_name").like(INFLOW_PATTERN), "income")
        .when(F.col("_hidden"), "hidden")
        .otherwise("expenses")
    )
    return named.groupBy("budget_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount_milliunits").alias("amount"))
