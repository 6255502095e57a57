"""What changed between landing runs, and taking runs back out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.operators.filters import id_filter, may_hold
from hearthledger.plans import gold
from hearthledger.plans.warehouse import Warehouse
from hearthledger.session import work_dir
from hearthledger.sources.cursor_store import load_cursors, save_cursors
from hearthledger.sources.landing import LANDING_CALL, read_landed, table_path
from hearthledger.sources.schemas import LANDED, VERSION_LOGS
from hearthledger.sources.tables import replace_parts, replace_table

MART_COLUMNS = ["mart", "budget", "category_group", "category", "payee", "date", "amount", "category_id", "payee_id"]
# Tables whose newest versions decide the income and expenses marts.
MART_SOURCES = ["fin_transactions", "fin_categories", "fin_category_groups", "fin_budgets", "fin_payees"]


def snapshot_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Records added, edited or deleted from one full snapshot of a table to the next.

    Each table has an ``id`` and its snapshots' ``_ingested_at``; the first
    snapshot follows an empty one. Returns entity, snapshot, id and change.
    """
    parts = []
    for entity, df in tables.items():
        # One small row per snapshot, numbered in order.
        runs = df.agg(F.array_sort(F.collect_set("_ingested_at")).alias("runs")).select(F.posexplode("runs").alias("_n", "_ingested_at"))
        content = F.struct(*[c for c in df.columns if c not in ("id", "_ingested_at")])
        rows = df.dropDuplicates(["id", "_ingested_at"]).select("id", "_ingested_at", content.alias("_content")).join(runs, "_ingested_at")
        by_id = Window.partitionBy("id").orderBy("_n")
        rows = rows.withColumns({"_before": F.lag("_n").over(by_id), "_old": F.lag("_content").over(by_id), "_after": F.lead("_n").over(by_id)})
        known = F.coalesce(F.col("_before") == F.col("_n") - 1, F.lit(False))
        change = F.when(~known, "added").when(~F.col("_old").eqNullSafe(F.col("_content")), "edited")
        came = rows.select(F.col("_ingested_at").alias("snapshot"), "id", change.alias("change")).where("change is not null")
        missing = rows.where("_after is null or _after > _n + 1").select("id", (F.col("_n") + 1).alias("_n"))
        went = missing.join(runs, "_n").select(F.col("_ingested_at").alias("snapshot"), "id", F.lit("deleted").alias("change"))
        parts.append(came.unionByName(went).select(F.lit(entity).alias("entity"), "snapshot", "id", "change"))
    return reduce(DataFrame.unionByName, parts)


def _mart_rows(txns: DataFrame, wh: Warehouse, since: dt.date) -> DataFrame:
    """Rows of the income and expenses marts over the given landed transactions, in one shape."""
    current = Warehouse.typed_transactions(txns)
    dims = (wh.categories, wh.budgets, wh.payees)
    income = gold.income(current, *dims, since).withColumns({"mart": F.lit("income"), "category_group": F.lit(None).cast("string"), "category": F.lit(None).cast("string")})
    expenses = gold.expenses(current, *dims, since).withColumn("mart", F.lit("expenses"))
    return income.select(*MART_COLUMNS).unionByName(expenses.select(*MART_COLUMNS))


def mart_changes(spark: SparkSession, root: str, run: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Rows that left and joined the income and expenses marts through the landing runs from ``run`` on.

    Only transactions that landed since, or whose category, payee or budget
    changed its name, group or visibility, are looked at: their rows before
    count as -1 and those after as 1. Returns the mart's columns and
    ``change``, the difference in how often the row occurs, never 0.
    """
    before, after = Warehouse(spark, root, before=run), Warehouse(spark, root)
    landed = after.landed("fin_transactions")
    keys = ["_budget_id", "id"]
    touched = [landed.where(F.col("_ingested_at") >= run).select(*keys)]
    for table, on, shown in (
        ("categories", ["budget_id", "category_id"], ["category_name", "category_group_name", "is_hidden"]),
        ("payees", ["budget_id", "payee_id"], ["payee_name"]),
        ("budgets", ["budget_id"], ["budget_name"]),
    ):
        old, new = (getattr(wh, table).select(*on, *shown) for wh in (before, after))
        changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select(*on).distinct().withColumnRenamed("budget_id", "_budget_id")
        touched.append(landed.join(changed, ["_budget_id", *on[1:]], "left_semi").select(*keys))
    rows = landed.join(reduce(DataFrame.unionByName, touched).distinct(), keys, "left_semi")
    gone = _mart_rows(rows.where(F.col("_ingested_at") < run), before, since).withColumn("change", F.lit(-1))
    come = _mart_rows(rows, after, since).withColumn("change", F.lit(1))
    return gone.unionByName(come).groupBy(*MART_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")


def with_changes(mart: DataFrame, name: str, changes: DataFrame) -> DataFrame:
    """A mart after :func:`mart_changes`: each row as often as before plus its change."""
    own = changes.where(F.col("mart") == name).select(*mart.columns, "change")
    counted = mart.withColumn("change", F.lit(1).cast("long")).unionByName(own).groupBy(*mart.columns).agg(F.sum("change").alias("_n"))
    return counted.where("_n > 0").withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).drop("_n")


def update_marts(spark: SparkSession, root: str, warehouse: str, since: dt.date = gold.DEFAULT_SINCE) -> DataFrame:
    """Bring the stored income and expenses marts up to date with the runs landed since the last call; returns the changes.

    The first call builds the marts. The run reached is saved after the marts
    are written, and a call without new runs changes nothing.
    """
    marts = {name: f"{warehouse}/gold/{name}" for name in ("income", "expenses")}
    after = Warehouse(spark, root)
    runs = reduce(DataFrame.unionByName, [after.landed(t).agg(F.max("_ingested_at").alias("run")) for t in MART_SOURCES])
    newest = runs.agg(F.max("run")).first()[0] or ""
    reached = load_cursors(spark, f"{warehouse}/marts_reached", "marts").first()
    # The next later run id in text order is past this one with any character added.
    start = f"{reached.cursor_value}+" if reached else ""
    changes = replace_table(mart_changes(spark, root, start, since), work_dir(spark, "mart-changes"))
    for name, path in marts.items():
        old = spark.read.parquet(path) if reached else getattr(Warehouse(spark, root, before=""), name)(since)
        # Written aside first, as a table cannot be read while it is replaced.
        replace_table(replace_table(with_changes(old, name, changes), work_dir(spark, name)), path)
    save_cursors(spark.createDataFrame([("marts", "run", newest)], "source string, cursor_key string, cursor_value string"), f"{warehouse}/marts_reached", newest)
    return changes


# Key of each version log.
LOG_KEYS = {name: ["_budget_id", "id"] for name in VERSION_LOGS if name.startswith("fin_")} | {
    "fin_budgets": ["id"],
    "fin_months": ["_budget_id", "month"],
    "fin_category_months": ["_budget_id", "_month", "id"],
    "sensor_states": ["entity_id", "last_updated"],
    "time_entries": ["id"],
    "activities": ["id"],
    **{name: ["Id"] for name in VERSION_LOGS if name.startswith("qb_")},
}


def rows_per_key(rows: DataFrame, keys: list[str], first_run: str, last_run: str) -> DataFrame:
    """Per key with a row of the runs from ``first_run`` through ``last_run``: rows ``out`` of and ``left`` by them, and whether the newest is out.

    The rows of all other keys are counted together, so hardly any of them are moved.
    """
    out = F.col("_ingested_at").between(first_run, last_run)
    newest_out = F.max("_ingested_at").between(first_run, last_run)
    key = F.xxhash64(*keys)
    marked = rows.withColumn("_hit", may_hold(id_filter(rows.where(out).select(key.alias("key")), "key"), key))
    return marked.groupBy("_hit", *[F.when(F.col("_hit"), F.col(c)).alias(c) for c in keys]).agg(
        F.count_if(out).alias("out"), F.count_if(~out).alias("left"), newest_out.alias("newest_out")
    )


def withdraw_runs(spark: SparkSession, root: str, target: str, first_run: str, last_run: str) -> DataFrame:
    """Write the landing below ``root`` without the runs from ``first_run`` through ``last_run`` to the new landing ``target``.

    The old landing is only read, so a run stopped half-way loses nothing.
    Returns per version log table_name, rows_removed, rows_left, keys_reverted
    (their newest row went, an older one stays) and keys_gone.
    """
    counts = []
    for name in LANDED:
        rows = read_landed(spark, root, name)
        if name not in LOG_KEYS:
            rows.write.parquet(table_path(target, name))
            continue
        out = F.col("_ingested_at").between(first_run, last_run)
        replace_parts(rows.where(~out).withColumn(LANDING_CALL, F.lit(last_run)), table_path(target, name), LANDING_CALL)
        per_key = rows_per_key(rows, LOG_KEYS[name], first_run, last_run)
        counts.append(
            per_key.agg(
                F.coalesce(F.sum("out"), F.lit(0)).alias("rows_removed"),
                F.coalesce(F.sum("left"), F.lit(0)).alias("rows_left"),
                F.count_if(F.col("newest_out") & (F.col("left") > 0)).alias("keys_reverted"),
                F.count_if(F.col("left") == 0).alias("keys_gone"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, counts)


def set_cursors_back(spark: SparkSession, cursors: str, first_run: str, run: str) -> None:
    """Save every source's cursors again as they stood before ``first_run``, so its next run fetches what was withdrawn."""
    save_cursors(load_cursors(spark, cursors, before=first_run), cursors, run)
