"""Silver models: the current, typed state of every landed entity.

Each model takes the landed version log as a DataFrame, keeps the newest
version per key (before any filter, so tombstones win), then types and renames
columns. Lookups of names from other silver tables are left joins on the
composite (budget, id) key, so orphans keep a NULL name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions import (
    as_text,
    from_milliunits,
    json_fragment,
    json_text,
    minutes_between,
    null_of,
    numeric_text,
    parse_run_ts,
    round_half_even_int,
    try_bool,
    try_date_text,
    try_double,
    try_instant,
    try_local_ts,
    valid_json,
    domain_of,
)
from hearthledger.operators import latest_by_key, lookup, unpivot_periods
from hearthledger.sources.schemas import ACTIVITY_LISTS, PLAN_MONTH_COLUMNS

# Declared keys of the silver tables, by output column names.
SILVER_KEYS: dict[str, list[str]] = {
    "budgets": ["budget_id"],
    "accounts": ["budget_id", "account_id"],
    "payees": ["budget_id", "payee_id"],
    "category_groups": ["budget_id", "category_group_id"],
    "categories": ["budget_id", "category_id"],
    "months": ["budget_id", "month"],
    "category_months": ["budget_id", "month", "category_id"],
    "transactions": ["budget_id", "transaction_id"],
    "invoices": ["invoice_id"],
    "time_entries": ["time_entry_id"],
    "ledger_accounts": ["account_id"],
    "customers": ["customer_id"],
    "payments": ["payment_id"],
    "activities": ["activity_id"],
}


def _ingested(c: str = "_ingested_at"):
    return parse_run_ts(c).alias("ingested_at")


def budgets(bronze: DataFrame) -> DataFrame:
    """Budget headers: one row per budget id."""
    latest = latest_by_key(bronze, ["id"])
    return latest.select(
        F.col("id").alias("budget_id"),
        F.col("name").alias("budget_name"),
        try_date_text("first_month").alias("first_month"),
        try_date_text("last_month").alias("last_month"),
        try_instant("last_modified_on").alias("last_modified_on"),
        _ingested(),
    )


def accounts(bronze: DataFrame) -> DataFrame:
    """Accounts per budget; closed and deleted accounts stay, money in currency units."""
    latest = latest_by_key(bronze, ["_budget_id", "id"])
    return latest.select(
        F.col("id").alias("account_id"),
        F.col("_budget_id").alias("budget_id"),
        F.col("name").alias("account_name"),
        F.col("type").alias("account_type"),
        F.col("on_budget").alias("is_on_budget"),
        F.col("closed").alias("is_closed"),
        F.col("note"),
        from_milliunits("balance").alias("balance"),
        from_milliunits("cleared_balance").alias("cleared_balance"),
        from_milliunits("uncleared_balance").alias("uncleared_balance"),
        F.col("transfer_payee_id"),
        F.col("direct_import_linked").alias("is_direct_import_linked"),
        F.col("direct_import_in_error").alias("has_direct_import_error"),
        try_instant("last_reconciled_at").alias("last_reconciled_at"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
    )


def payees(bronze: DataFrame) -> DataFrame:
    """Payees per budget, names exactly as landed; deleted payees stay."""
    latest = latest_by_key(bronze, ["_budget_id", "id"])
    return latest.select(
        F.col("id").alias("payee_id"),
        F.col("_budget_id").alias("budget_id"),
        F.col("name").alias("payee_name"),
        F.col("transfer_account_id"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
    )


def category_groups(bronze: DataFrame) -> DataFrame:
    """Category groups per budget; hidden and deleted groups stay."""
    latest = latest_by_key(bronze, ["_budget_id", "id"])
    return latest.select(
        F.col("id").alias("category_group_id"),
        F.col("_budget_id").alias("budget_id"),
        F.col("name").alias("category_group_name"),
        F.col("hidden").alias("is_hidden"),
        F.col("internal").alias("is_internal"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
    )


def _group_names(groups: DataFrame) -> DataFrame:
    return groups.select("budget_id", "category_group_id", "category_group_name")


def categories(bronze: DataFrame, groups: DataFrame) -> DataFrame:
    """Categories per budget with their group name; money in currency units."""
    latest = latest_by_key(bronze, ["_budget_id", "id"])
    named = lookup(
        latest,
        _group_names(groups),
        on={"_budget_id": "budget_id", "category_group_id": "category_group_id"},
        cols={"category_group_name": "category_group_name"},
    )
    return named.select(
        F.col("id").alias("category_id"),
        F.col("_budget_id").alias("budget_id"),
        F.col("category_group_id"),
        F.col("category_group_name"),
        F.col("name").alias("category_name"),
        F.col("hidden").alias("is_hidden"),
        F.col("internal").alias("is_internal"),
        F.col("note"),
        from_milliunits("budgeted").alias("budgeted"),
        from_milliunits("activity").alias("activity"),
        from_milliunits("balance").alias("balance"),
        F.col("goal_type"),
        from_milliunits("goal_target").alias("goal_target"),
        round_half_even_int("goal_percentage_complete").alias("goal_percentage_complete"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
    )


def months(bronze: DataFrame) -> DataFrame:
    """Budget months; an open month re-landed several times keeps only its newest figures."""
    latest = latest_by_key(bronze, ["_budget_id", "month"])
    return latest.select(
        try_date_text("month", allow_slashes=False).alias("month"),
        F.col("_budget_id").alias("budget_id"),
        as_text("note").alias("note"),
        from_milliunits("income").alias("income"),
        from_milliunits("budgeted").alias("budgeted"),
        from_milliunits("activity").alias("activity"),
        from_milliunits("to_be_budgeted").alias("to_be_budgeted"),
        F.col("age_of_money").cast("int").alias("age_of_money"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
    )


def category_months(bronze: DataFrame, groups: DataFrame) -> DataFrame:
    """Category state per budget month, with group names."""
    latest = latest_by_key(bronze, ["_budget_id", "_month", "id"])
    return _category_months_named(latest, _group_names(groups), {"_budget_id": "budget_id"})


def category_months_together(bronze: DataFrame, groups: DataFrame) -> DataFrame:
    """:func:`category_months` with the rows moved once for newest versions and group names together.

    This needs ``CO_PARTITION_CONF`` while the rows are computed; without it
    they are the same but move again for the names.
    """
    dealt = _dealt(bronze, "_budget_id", "id", "id", "_month")
    latest = latest_by_key(dealt, ["_budget_id", "_part", "_month", "id"])
    return _category_months_named(latest, _for_each_part(_group_names(groups)), {"_budget_id": "budget_id", "_part": "_part"})


def _category_months_named(latest: DataFrame, names: DataFrame, on: dict[str, str]) -> DataFrame:
    named = lookup(
        latest,
        names,
        on=on | {"category_group_id": "category_group_id"},
        cols={"category_group_name": "category_group_name"},
    )
    return named.select(
        F.col("id").alias("category_id"),
        F.col("_budget_id").alias("budget_id"),
        try_date_text("_month", allow_slashes=False).alias("month"),
        F.col("category_group_id"),
        F.col("category_group_name"),
        F.col("name").alias("category_name"),
        F.col("hidden").alias("is_hidden"),
        F.col("internal").alias("is_internal"),
        from_milliunits("budgeted").alias("budgeted"),
        from_milliunits("activity").alias("activity"),
        from_milliunits("balance").alias("balance"),
        F.col("goal_type"),
        from_milliunits("goal_target").alias("goal_target"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
    )


def transactions_latest(bronze: DataFrame) -> DataFrame:
    """Newest landed version of every transaction, landed columns unchanged."""
    return latest_by_key(bronze, ["_budget_id", "id"])


def transactions_typed(latest: DataFrame) -> DataFrame:
    """Type and rename the newest transaction versions (no name lookups); the part they were dealt to stays."""
    return latest.select(
        F.col("id").alias("transaction_id"),
        F.col("_budget_id").alias("budget_id"),
        try_date_text("date").alias("transaction_date"),
        from_milliunits("amount").alias("amount"),
        F.col("amount").alias("amount_milliunits"),
        as_text("memo").alias("memo"),
        F.col("cleared").alias("cleared_status"),
        F.col("approved").alias("is_approved"),
        F.col("flag_color"),
        null_of("string").alias("flag_name"),
        F.col("account_id"),
        F.col("payee_id"),
        F.col("category_id"),
        as_text("transfer_account_id").alias("transfer_account_id"),
        as_text("transfer_transaction_id").alias("transfer_transaction_id"),
        as_text("matched_transaction_id").alias("matched_transaction_id"),
        as_text("import_id").alias("import_id"),
        as_text("import_payee_name").alias("import_payee_name"),
        as_text("import_payee_name_original").alias("import_payee_name_original"),
        F.col("deleted").alias("is_deleted"),
        _ingested(),
        *[c for c in latest.columns if c == "_part"],
    )


TRANSACTION_COLUMNS = [
    "transaction_id", "budget_id", "transaction_date", "amount", "memo", "cleared_status",
    "is_approved", "flag_color", "flag_name", "account_id", "account_name", "payee_id",
    "payee_name", "category_id", "category_name", "transfer_account_id",
    "transfer_transaction_id", "matched_transaction_id", "import_id", "import_payee_name",
    "import_payee_name_original", "is_deleted", "ingested_at",
]


def attach_transaction_names(typed: DataFrame, accts: DataFrame, pays: DataFrame, cats: DataFrame) -> DataFrame:
    """Left-join account, payee and category names on (budget, id); keeps the milliunit amount."""
    out = lookup(
        typed,
        accts.select("budget_id", "account_id", "account_name"),
        on={"budget_id": "budget_id", "account_id": "account_id"},
        cols={"account_name": "account_name"},
    )
    out = lookup(
        out,
        pays.select("budget_id", "payee_id", "payee_name"),
        on={"budget_id": "budget_id", "payee_id": "payee_id"},
        cols={"payee_name": "payee_name"},
    )
    out = lookup(
        out,
        cats.select("budget_id", "category_id", "category_name"),
        on={"budget_id": "budget_id", "category_id": "category_id"},
        cols={"category_name": "category_name"},
    )
    return out


# Parts into which each budget's rows are dealt while names are attached, so that a large budget is not one task.
BUDGET_PARTS = 8


def _dealt(rows: DataFrame, budget: str, key: str, *order: str) -> DataFrame:
    """The rows with each part of a budget in one place; sent in an order that brings their longest repeated texts together, they compress to less."""
    part = F.pmod(F.xxhash64(key), F.lit(BUDGET_PARTS)).cast("int")
    return rows.withColumn("_part", part).sortWithinPartitions(budget, *order).repartition(budget, "_part")


def _for_each_part(names: DataFrame) -> DataFrame:
    """A budget's names for each of its parts."""
    return names.select("*", F.explode(F.sequence(F.lit(0), F.lit(BUDGET_PARTS - 1))).alias("_part"))


def transactions_latest_dealt(bronze: DataFrame) -> DataFrame:
    """:func:`transactions_latest` with ``_part``, lying as :func:`transactions_named_together` needs them.

    All versions of a transaction are in one part, so they move once for both.
    """
    return latest_by_key(_dealt(bronze, "_budget_id", "id", "account_id", "category_id"), ["_budget_id", "_part", "id"])


def transactions_named_together(typed: DataFrame, accts: DataFrame, pays: DataFrame, cats: DataFrame) -> DataFrame:
    """:func:`attach_transaction_names` with the transactions moved once for all three lookups, or not at all if they are dealt already.

    Each part of a budget meets the budget's accounts, payees and categories in
    one place. This needs ``CO_PARTITION_CONF`` while the rows are computed;
    without it they are the same but move once for each lookup.
    """
    out = typed if "_part" in typed.columns else _dealt(typed, "budget_id", "transaction_id", "account_id", "category_id")
    for dim, key, name in ((accts, "account_id", "account_name"), (pays, "payee_id", "payee_name"), (cats, "category_id", "category_name")):
        names = _for_each_part(dim.select("budget_id", key, name))
        out = lookup(out, names, on={"budget_id": "budget_id", "_part": "_part", key: key}, cols={name: name})
    return out.select(*TRANSACTION_COLUMNS)


def transactions(bronze: DataFrame, accts: DataFrame, pays: DataFrame, cats: DataFrame) -> DataFrame:
    """Every transaction's current state, tombstones kept and flagged, with names attached."""
    typed = transactions_typed(transactions_latest(bronze))
    return attach_transaction_names(typed, accts, pays, cats).select(*TRANSACTION_COLUMNS)


def budget_targets(plan: DataFrame) -> DataFrame:
    """The wide yearly plan as one row per budget, category and month with an amount.

    NULL cells give no row; repeated plan rows stay separate rows.
    """
    long = unpivot_periods(plan, ["budget_id", "category_id"], PLAN_MONTH_COLUMNS, "_period", "_amount")
    return long.select(
        F.col("budget_id"),
        F.col("category_id"),
        F.make_date(
            F.lit(2026), F.substring(F.col("_period"), -2, 2).cast("int"), F.lit(1)
        ).alias("budget_month"),
        F.col("_amount").cast("double").alias("budget_amount"),
    )


def invoices(bronze: DataFrame) -> DataFrame:
    """Accounting invoices; a payment re-landing wins over the original."""
    latest = latest_by_key(bronze, ["Id"])
    return latest.select(
        F.col("Id").alias("invoice_id"),
        F.col("DocNumber").alias("doc_number"),
        json_text("CustomerRef", "$.value").alias("customer_id"),
        json_text("CustomerRef", "$.name").alias("customer_name"),
        try_date_text("TxnDate").alias("txn_date"),
        try_date_text("DueDate").alias("due_date"),
        F.col("TotalAmt").cast("double").alias("total_amount"),
        F.col("Balance").cast("double").alias("balance"),
        F.col("EmailStatus").alias("email_status"),
        F.col("PrintStatus").alias("print_status"),
        json_text("BillEmail", "$.Address").alias("bill_email"),
        F.col("PrivateNote").alias("private_note"),
        try_local_ts(json_text("MetaData", "$.CreateTime")).alias("created_at"),
        try_local_ts(json_text("MetaData", "$.LastUpdatedTime")).alias("updated_at"),
        _ingested(),
    )


def time_entries(bronze: DataFrame) -> DataFrame:
    """Time entries from repeated full snapshots; an entry missing from later snapshots stays."""
    latest = latest_by_key(bronze, ["id"])
    started = try_local_ts(json_text("duration", "$.startedAt"))
    stopped = try_local_ts(json_text("duration", "$.stoppedAt"))
    return latest.select(
        F.col("id").alias("time_entry_id"),
        json_text("activity", "$.id").alias("activity_id"),
        json_text("activity", "$.name").alias("activity_name"),
        started.alias("started_at"),
        stopped.alias("stopped_at"),
        minutes_between(started, stopped).alias("duration_minutes"),
        json_text("note", "$.text").alias("note_text"),
        json_fragment("note", "$.tags").alias("note_tags"),
        _ingested(),
    )


def sensor_states(bronze: DataFrame) -> DataFrame:
    """Sensor reports with re-deliveries removed, keyed by entity and raw report time text."""
    latest = latest_by_key(bronze, ["entity_id", "last_updated"])
    return latest.select(
        F.col("entity_id"),
        domain_of("entity_id").alias("domain"),
        json_text("attributes", "$.friendly_name").alias("friendly_name"),
        F.col("state"),
        numeric_text("state").alias("state_numeric"),
        valid_json("attributes").alias("attributes"),
        try_instant("last_changed").alias("last_changed_at"),
        try_instant("last_updated").alias("last_updated_at"),
        _ingested(),
    )


def ledger_accounts(bronze: DataFrame) -> DataFrame:
    """Accounting ledger accounts: flags and balances leniently cast, times from metadata."""
    latest = latest_by_key(bronze, ["Id"])
    return latest.select(
        F.col("Id").alias("account_id"),
        F.col("Name").alias("account_name"),
        F.col("FullyQualifiedName").alias("fully_qualified_name"),
        F.col("AccountType").alias("account_type"),
        F.col("AccountSubType").alias("account_sub_type"),
        F.col("Classification").alias("classification"),
        F.col("AcctNum").alias("account_number"),
        F.col("Description").alias("description"),
        try_bool("Active").alias("is_active"),
        try_double("CurrentBalance").alias("current_balance"),
        try_double("CurrentBalanceWithSubAccounts").alias("current_balance_with_sub_accounts"),
        try_local_ts(json_text("MetaData", "$.CreateTime")).alias("created_at"),
        try_local_ts(json_text("MetaData", "$.LastUpdatedTime")).alias("updated_at"),
        _ingested(),
    )


def customers(bronze: DataFrame) -> DataFrame:
    """Accounting customers with e-mail and billing address fields from nested JSON."""
    latest = latest_by_key(bronze, ["Id"])
    return latest.select(
        F.col("Id").alias("customer_id"),
        F.col("DisplayName").alias("display_name"),
        F.col("CompanyName").alias("company_name"),
        F.col("GivenName").alias("given_name"),
        F.col("FamilyName").alias("family_name"),
        try_bool("Active").alias("is_active"),
        try_double("Balance").alias("balance"),
        json_text("PrimaryEmailAddr", "$.Address").alias("email"),
        json_text("BillAddr", "$.City").alias("billing_city"),
        json_text("BillAddr", "$.CountrySubDivisionCode").alias("billing_state"),
        json_text("BillAddr", "$.PostalCode").alias("billing_postal_code"),
        try_local_ts(json_text("MetaData", "$.CreateTime")).alias("created_at"),
        try_local_ts(json_text("MetaData", "$.LastUpdatedTime")).alias("updated_at"),
        _ingested(),
    )


def payments(bronze: DataFrame) -> DataFrame:
    """Accounting payments with customer, method and deposit account names from nested JSON."""
    latest = latest_by_key(bronze, ["Id"])
    return latest.select(
        F.col("Id").alias("payment_id"),
        json_text("CustomerRef", "$.value").alias("customer_id"),
        json_text("CustomerRef", "$.name").alias("customer_name"),
        try_date_text("TxnDate").alias("txn_date"),
        try_double("TotalAmt").alias("total_amount"),
        try_double("UnappliedAmt").alias("unapplied_amount"),
        json_text("PaymentMethodRef", "$.name").alias("payment_method"),
        json_text("DepositToAccountRef", "$.name").alias("deposit_to_account"),
        F.col("PrivateNote").alias("private_note"),
        try_local_ts(json_text("MetaData", "$.CreateTime")).alias("created_at"),
        try_local_ts(json_text("MetaData", "$.LastUpdatedTime")).alias("updated_at"),
        _ingested(),
    )


def activities(bronze: DataFrame) -> DataFrame:
    """Time-tracking activities with their active, inactive or archived status."""
    latest = latest_by_key(bronze, ["id"])
    status = F.create_map(*[F.lit(x) for pair in ACTIVITY_LISTS.items() for x in pair])
    return latest.select(
        F.col("id").alias("activity_id"),
        F.col("name").alias("activity_name"),
        F.col("color"),
        F.col("folderId").alias("folder_id"),
        F.try_element_at(status, F.col("_list")).alias("status"),
        _ingested(),
    )
