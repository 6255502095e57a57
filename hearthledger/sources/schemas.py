"""Declared schemas of the landed (bronze) tables.

Landed files get their column types inferred per batch by the extractors, so
every read applies one of these declared schemas instead of trusting the file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, B, L, D, I = StringType(), BooleanType(), LongType(), DoubleType(), IntegerType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_STAMP = (("_budget_id", S), ("_ingested_at", S))

FIN_BUDGETS = _schema(
    ("id", S), ("name", S), ("first_month", S), ("last_month", S), ("last_modified_on", S), *_STAMP
)

FIN_ACCOUNTS = _schema(
    ("id", S), ("name", S), ("type", S), ("on_budget", B), ("closed", B), ("note", S),
    ("balance", L), ("cleared_balance", L), ("uncleared_balance", L), ("transfer_payee_id", S),
    ("direct_import_linked", B), ("direct_import_in_error", B), ("last_reconciled_at", S),
    ("deleted", B), *_STAMP,
)

FIN_PAYEES = _schema(("id", S), ("name", S), ("transfer_account_id", S), ("deleted", B), *_STAMP)

FIN_CATEGORY_GROUPS = _schema(
    ("id", S), ("name", S), ("hidden", B), ("internal", B), ("deleted", B), *_STAMP
)

FIN_CATEGORIES = _schema(
    ("id", S), ("category_group_id", S), ("name", S), ("hidden", B), ("internal", B), ("note", S),
    ("budgeted", L), ("activity", L), ("balance", L), ("goal_type", S), ("goal_target", L),
    ("goal_percentage_complete", D), ("deleted", B), *_STAMP,
)

FIN_MONTHS = _schema(
    ("month", S), ("note", S), ("income", L), ("budgeted", L), ("activity", L),
    ("to_be_budgeted", L), ("age_of_money", I), ("deleted", B), *_STAMP,
)

FIN_CATEGORY_MONTHS = _schema(
    ("id", S), ("_month", S), ("category_group_id", S), ("name", S), ("hidden", B),
    ("internal", B), ("budgeted", L), ("activity", L), ("balance", L), ("goal_type", S),
    ("goal_target", L), ("deleted", B), *_STAMP,
)

FIN_TRANSACTIONS = _schema(
    ("id", S), ("date", S), ("amount", L), ("memo", S), ("cleared", S), ("approved", B),
    ("flag_color", S), ("account_id", S), ("payee_id", S), ("category_id", S),
    ("transfer_account_id", S), ("transfer_transaction_id", S), ("matched_transaction_id", S),
    ("import_id", S), ("import_payee_name", S), ("import_payee_name_original", S),
    ("deleted", B), *_STAMP,
)

PLAN_MONTH_COLUMNS = [f"month_2026_{m:02d}" for m in range(1, 13)]

PLAN_TARGETS = _schema(("budget_id", S), ("category_id", S), *[(c, L) for c in PLAN_MONTH_COLUMNS])

SENSOR_STATES = _schema(
    ("entity_id", S), ("state", S), ("attributes", S), ("last_changed", S), ("last_updated", S),
    ("_ingested_at", S),
)

TIME_ENTRIES = _schema(("id", S), ("activity", S), ("duration", S), ("note", S), ("_ingested_at", S))

QB_INVOICES = _schema(
    ("Id", S), ("DocNumber", S), ("CustomerRef", S), ("TxnDate", S), ("DueDate", S),
    ("TotalAmt", D), ("Balance", D), ("EmailStatus", S), ("PrintStatus", S), ("BillEmail", S),
    ("PrivateNote", S), ("MetaData", S), ("_ingested_at", S),
)

QB_ACCOUNTS = _schema(
    ("Id", S), ("Name", S), ("FullyQualifiedName", S), ("AccountType", S), ("AccountSubType", S),
    ("Classification", S), ("AcctNum", S), ("Description", S), ("Active", B),
    ("CurrentBalance", D), ("CurrentBalanceWithSubAccounts", D), ("MetaData", S), ("_ingested_at", S),
)

QB_CUSTOMERS = _schema(
    ("Id", S), ("DisplayName", S), ("CompanyName", S), ("GivenName", S), ("FamilyName", S),
    ("Active", B), ("Balance", D), ("PrimaryEmailAddr", S), ("BillAddr", S), ("MetaData", S),
    ("_ingested_at", S),
)

QB_PAYMENTS = _schema(
    ("Id", S), ("CustomerRef", S), ("TxnDate", S), ("TotalAmt", D), ("UnappliedAmt", D),
    ("PaymentMethodRef", S), ("DepositToAccountRef", S), ("PrivateNote", S), ("MetaData", S),
    ("_ingested_at", S),
)

ACTIVITIES = _schema(
    ("id", S), ("name", S), ("color", S), ("folderId", S), ("_list", S), ("_ingested_at", S)
)

# Lists of an activities response and the status that each stands for.
ACTIVITY_LISTS = {"activities": "active", "inactiveActivities": "inactive", "archivedActivities": "archived"}

# Landed tables by name, as stored under a landing root as ``<name>.parquet``.
LANDED: dict[str, StructType] = {
    "fin_budgets": FIN_BUDGETS,
    "fin_accounts": FIN_ACCOUNTS,
    "fin_payees": FIN_PAYEES,
    "fin_category_groups": FIN_CATEGORY_GROUPS,
    "fin_categories": FIN_CATEGORIES,
    "fin_months": FIN_MONTHS,
    "fin_category_months": FIN_CATEGORY_MONTHS,
    "fin_transactions": FIN_TRANSACTIONS,
    "plan_targets": PLAN_TARGETS,
    "sensor_states": SENSOR_STATES,
    "time_entries": TIME_ENTRIES,
    "qb_invoices": QB_INVOICES,
    "qb_accounts": QB_ACCOUNTS,
    "qb_customers": QB_CUSTOMERS,
    "qb_payments": QB_PAYMENTS,
    "activities": ACTIVITIES,
}

# Tables that carry a landing run id, i.e. the version logs.
VERSION_LOGS = [n for n, s in LANDED.items() if "_ingested_at" in s.fieldNames()]


_PRIMITIVES = {
    "string": StringType, "boolean": BooleanType, "long": LongType, "bigint": LongType,
    "int": IntegerType, "double": DoubleType,
}


def flat_schema(spec: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text without needing a session.

    Types: string, boolean, int, long/bigint, double, date, timestamp, timestamp_ntz.
    """
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    types = {**_PRIMITIVES, "date": DateType, "timestamp": TimestampType, "timestamp_ntz": TimestampNTZType}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind](), True))
    return StructType(fields)
