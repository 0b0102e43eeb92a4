"""The banking feature views as DataFrame transformations.

`user_transaction_features` and `account_transaction_features` aggregate
transactions per key and per feature date; the window assignment (one
window, calendar months, days) is a column expression, so any number of
disjoint windows costs one scan and one aggregation.  Customer and account
views read current-state tables.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.definitions import COMPUTED_AT, FEATURE_DATE
from featuremill.functions import aggregates as A
from featuremill.functions.features import age_days, mean_gap_days, p2p_ratio, recency_days
from featuremill.functions.predicates import DEFAULT_RULES, TransactionRules
from featuremill.functions.time import as_date, as_utc_datetime, utc_date
from featuremill.operators.windows import RunWindow, filter_dates
from featuremill.sources.tables import canonical_transactions

# Output columns of the views, in declared order.
USER_FEATURE_COLUMNS = [
    "total_transaction_amount", "transaction_count", "avg_transaction_amount",
    "max_transaction_amount", "min_transaction_amount", "p2p_transaction_count",
    "zelle_transaction_count", "p2p_transaction_ratio", "unique_counterparties",
    "unique_countries", "unique_channels", "days_since_last_transaction",
    "transaction_frequency_days", "high_amount_transaction_count",
    "international_transaction_count",
]
ACCOUNT_FEATURE_COLUMNS = [
    "account_total_transaction_amount", "account_transaction_count",
    "account_avg_transaction_amount", "account_p2p_transaction_count",
    "account_zelle_transaction_count", "account_debit_transaction_count",
    "account_credit_transaction_count", "account_high_amount_transaction_count",
    "account_international_transaction_count",
]
CUSTOMER_FEATURE_COLUMNS = [
    "customer_risk_score", "customer_risk_rating", "customer_segment",
    "total_accounts", "active_accounts", "customer_age_days", "total_balance",
    "avg_account_balance", "max_account_balance",
]
ACCOUNT_BALANCE_COLUMNS = [
    "account_balance", "account_currency", "account_type", "account_status",
    "is_joint_account", "is_zelle_enabled", "account_holder_name", "branch_id",
    "product_identifier",
]
# The account balance view names the balance column `account_balance`.
ACCOUNT_SOURCE_ALIASES = {"account_balance": "balance"}


def with_txn_day(txns: DataFrame) -> DataFrame:
    """Canonical transaction columns plus the UTC day of each transaction."""
    t = canonical_transactions(txns)
    return t.withColumn("txn_day", utc_date(F.col("transaction_date"), t.schema["transaction_date"].dataType))


# -- window assignments -----------------------------------------------------
# Each returns (rows restricted to the covered days, feature_date column,
# as_of column).  Restricting first keeps the filter next to the scan.

def single_window(txns: DataFrame, run: RunWindow) -> tuple[DataFrame, Column, Column]:
    rows = with_txn_day(filter_dates(canonical_transactions(txns), "transaction_date", run.start, run.end))
    return rows, F.lit(run.feature_date), F.lit(run.as_of)


def next_month_date(d: date) -> date:
    return (d.replace(day=28) + timedelta(days=4)).replace(day=1)


# -- transaction views -----------------------------------------------------

def user_features_from_rows(
    rows: DataFrame,
    feature_date: Column,
    as_of: Column,
    computed_at: datetime,
    rules: TransactionRules = DEFAULT_RULES,
    more: dict[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Fifteen per-user features for every (user_id, feature_date) with rows.

    One aggregation: sums, counts, extremes, flag counts and exact distinct
    counts.  The NULL user forms a group of its own.  `more` adds features:
    names and their aggregates.  `small_groups` is for windows so short that
    most users have few rows in one; a group's rows then meet in one task,
    and each task holds a range of dates and users.
    """
    stamped = rows.withColumns({FEATURE_DATE: feature_date, "_as_of": as_of})
    if small_groups:
        stamped = A.mark_new_values(stamped, [FEATURE_DATE, "user_id"])
    grouped = (
        stamped.groupBy("user_id", FEATURE_DATE, "_as_of")
        .agg(
            *A.user_volume(),
            *A.user_payment_types(rules),
            *(A.marked_diversity() if small_groups else A.user_diversity()),
            *A.user_risk_counts(rules),
            *A.user_activity_span("txn_day"),
            *[column.alias(name) for name, column in (more or {}).items()],
        )
    )
    n = F.col("transaction_count")
    derived = grouped.withColumns({
        "p2p_transaction_ratio": p2p_ratio(F.col("p2p_transaction_count"), n),
        "days_since_last_transaction": recency_days(F.col("last_transaction_date"), F.col("_as_of")),
        "transaction_frequency_days": mean_gap_days(F.col("first_transaction_date"), F.col("last_transaction_date"), n),
        COMPUTED_AT: F.lit(as_utc_datetime(computed_at)),
    })
    return derived.select("user_id", FEATURE_DATE, *USER_FEATURE_COLUMNS, *(more or {}), COMPUTED_AT)


def account_features_from_rows(
    rows: DataFrame,
    feature_date: Column,
    computed_at: datetime,
    rules: TransactionRules = DEFAULT_RULES,
) -> DataFrame:
    """Nine per-account features for every (account_id, feature_date) with rows."""
    grouped = (
        rows.withColumn(FEATURE_DATE, feature_date)
        .groupBy("account_id", FEATURE_DATE)
        .agg(*A.account_volume(), *A.account_patterns(rules), *A.account_risk_counts(rules))
    )
    return grouped.withColumn(COMPUTED_AT, F.lit(as_utc_datetime(computed_at))).select(
        "account_id", FEATURE_DATE, *ACCOUNT_FEATURE_COLUMNS, COMPUTED_AT
    )


def user_transaction_features(txns: DataFrame, run: RunWindow, rules: TransactionRules = DEFAULT_RULES) -> DataFrame:
    """Per-user features of one window: every row in it counts, repeats included."""
    rows, fd, as_of = single_window(txns, run)
    return user_features_from_rows(rows, fd, as_of, run.computed_at, rules)


def account_transaction_features(txns: DataFrame, run: RunWindow, rules: TransactionRules = DEFAULT_RULES) -> DataFrame:
    """Per-account features of one window."""
    rows, fd, _ = single_window(txns, run)
    return account_features_from_rows(rows, fd, run.computed_at, rules)


# -- current-state views ----------------------------------------------------

def customer_features_of_snapshots(customers: DataFrame, accounts: DataFrame, entities: DataFrame,
                                   computed_at: datetime) -> DataFrame:
    """Nine per-customer features for every `snapshot_date`, each from that date's rows alone.

    A date's features are those of `customer_features` with that date as stamp
    and reference day.
    """
    date_and_customer = ["snapshot_date", "customer_id"]
    holdings = accounts.groupBy(*date_and_customer).agg(*A.customer_holdings())
    risk = entities.select(
        "snapshot_date", F.col("customer_entity_id").alias("customer_id"), F.col("risk_score").alias("customer_risk_score"),
        F.col("risk_rating").cast("long").alias("customer_risk_rating"), "customer_segment")
    joined = customers.select(*date_and_customer, "created_date").join(holdings, date_and_customer, "left").join(
        risk, date_and_customer, "left")
    return joined.select(
        F.col("customer_id").cast("long").alias("customer_id"), F.col("snapshot_date").alias(FEATURE_DATE),
        "customer_risk_score", "customer_risk_rating", "customer_segment", "total_accounts", "active_accounts",
        age_days(F.col("created_date"), F.col("snapshot_date")).alias("customer_age_days"),
        "total_balance", "avg_account_balance", "max_account_balance",
        F.lit(as_utc_datetime(computed_at)).alias(COMPUTED_AT),
    )


def customer_features(
    customers: DataFrame,
    accounts: DataFrame,
    entities: DataFrame,
    feature_date: date,
    as_of: date,
    computed_at: datetime,
) -> DataFrame:
    """Nine per-customer features from customers, their accounts and risk records.

    Holdings are aggregated per owner before joining, so the joins see one
    row per customer on the accounts side.  Every customer row is kept;
    one without accounts gets NULL holdings (not 0); accounts of unknown
    owners vanish; each matching risk record gives its own output row.
    No row is filtered by date: the window only supplies the stamp.
    """
    holdings = accounts.groupBy("customer_id").agg(*A.customer_holdings())
    risk = entities.select(
        F.col("customer_entity_id").alias("customer_id"),
        F.col("risk_score").alias("customer_risk_score"),
        F.col("risk_rating").cast("long").alias("customer_risk_rating"),
        F.col("customer_segment"),
    )
    joined = (
        customers.select("customer_id", "created_date")
        .join(holdings, "customer_id", "left")
        .join(risk, "customer_id", "left")
    )
    return joined.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.lit(as_date(feature_date)).alias(FEATURE_DATE),
        "customer_risk_score", "customer_risk_rating", "customer_segment",
        "total_accounts", "active_accounts",
        age_days(F.col("created_date"), F.lit(as_date(as_of))).alias("customer_age_days"),
        "total_balance", "avg_account_balance", "max_account_balance",
        F.lit(as_utc_datetime(computed_at)).alias(COMPUTED_AT),
    )


def account_balance_features(accounts: DataFrame, as_of: date, computed_at: datetime) -> DataFrame:
    """The declared balance features of every account row, dated as_of; values copied unchanged."""
    return accounts.select(
        F.col("account_id").cast("long").alias("account_id"),
        F.lit(as_date(as_of)).alias(FEATURE_DATE),
        F.col("balance").cast("double").alias("account_balance"),
        *[F.col(c).cast("string").alias(c) for c in ACCOUNT_BALANCE_COLUMNS[1:]],
        F.lit(as_utc_datetime(computed_at)).alias(COMPUTED_AT),
    )


def account_risk_features(accounts: DataFrame, as_of: date, computed_at: datetime) -> DataFrame:
    """The declared risk features of every account row, with account age in days, dated as_of."""
    age = age_days(F.col("open_date"), F.lit(as_date(as_of)))
    return accounts.select(
        F.col("account_id").cast("long").alias("account_id"),
        F.lit(as_date(as_of)).alias(FEATURE_DATE),
        F.col("account_risk_score").cast("double").alias("account_risk_score"),
        F.col("risk_rating").cast("long").alias("risk_rating"),
        age.alias("account_age_days"),
        age.alias("days_since_account_opened"),
        F.col("entity_id").cast("long").alias("entity_id"),
        F.col("customer_account_id").cast("string").alias("customer_account_id"),
        F.lit(as_utc_datetime(computed_at)).alias(COMPUTED_AT),
    )
