"""Aggregate expressions of the transaction and holdings features.

Each group contributes expressions to a single `agg`, so all features of a
view come out of one aggregation (one shuffle, with map-side partial
aggregation).  Input columns use the canonical transaction names of
`featuremill.sources.tables`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuremill.functions.predicates import DEFAULT_RULES, TransactionRules


def user_volume() -> list[Column]:
    return [
        F.sum("amount").alias("total_transaction_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        F.min("amount").alias("min_transaction_amount"),
    ]


def user_payment_types(rules: TransactionRules = DEFAULT_RULES) -> list[Column]:
    return [
        F.count_if(rules.is_p2p()).alias("p2p_transaction_count"),
        F.count_if(rules.is_zelle()).alias("zelle_transaction_count"),
    ]


def user_diversity() -> list[Column]:
    """Exact distinct counts; NULL values are not counted.

    Countries and channels are few, so they are collected as sets: with one
    distinct count left, rows are not copied for each of them.
    """
    return [
        F.count_distinct("counterparty_name").alias("unique_counterparties"),
        F.size(F.collect_set("transaction_origin_country")).cast("long").alias("unique_countries"),
        F.size(F.collect_set("channel")).cast("long").alias("unique_channels"),
    ]


# Features that count distinct values, and the columns that hold these.
USER_DIVERSITY = {"unique_counterparties": "counterparty_name", "unique_countries": "transaction_origin_country",
                  "unique_channels": "channel"}


def mark_new_values(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows brought together by group, in which one row of each distinct value is marked, for `marked_diversity`.

    Each task gets a range of groups, in the order of the columns of `group`.
    """
    first = {f"_new_{name}": F.col(value).isNotNull() & (F.row_number().over(
        Window.partitionBy(*group, value).orderBy(F.lit(1))) == 1) for name, value in USER_DIVERSITY.items()}
    return rows.repartitionByRange(*group).withColumns(first)


def marked_diversity() -> list[Column]:
    """The counts of `user_diversity`, from marked rows.

    Sorting is much faster than a set for each group where groups are many and small.
    """
    return [F.count_if(f"_new_{name}").alias(name) for name in USER_DIVERSITY]


def user_risk_counts(rules: TransactionRules = DEFAULT_RULES) -> list[Column]:
    return [
        F.count_if(rules.is_high_amount()).alias("high_amount_transaction_count"),
        F.count_if(rules.is_international()).alias("international_transaction_count"),
    ]


def user_activity_span(day_col: str = "txn_day") -> list[Column]:
    return [
        F.min(day_col).alias("first_transaction_date"),
        F.max(day_col).alias("last_transaction_date"),
    ]


def account_volume() -> list[Column]:
    return [
        F.sum("amount").alias("account_total_transaction_amount"),
        F.count(F.lit(1)).alias("account_transaction_count"),
        F.avg("amount").alias("account_avg_transaction_amount"),
    ]


def account_patterns(rules: TransactionRules = DEFAULT_RULES) -> list[Column]:
    return [
        F.count_if(rules.is_p2p()).alias("account_p2p_transaction_count"),
        F.count_if(rules.is_zelle()).alias("account_zelle_transaction_count"),
        F.count_if(rules.is_debit()).alias("account_debit_transaction_count"),
        F.count_if(rules.is_credit()).alias("account_credit_transaction_count"),
    ]


def account_risk_counts(rules: TransactionRules = DEFAULT_RULES) -> list[Column]:
    return [
        F.count_if(rules.is_high_amount()).alias("account_high_amount_transaction_count"),
        F.count_if(rules.is_international()).alias("account_international_transaction_count"),
    ]


# Account status counted as active by the holdings features.
ACTIVE_STATUS = "ACTIVE"


def customer_holdings() -> list[Column]:
    """Per-owner account counts and balances over accounts of every status."""
    return [
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(F.col("account_status") == F.lit(ACTIVE_STATUS)).alias("active_accounts"),
        F.sum("balance").alias("total_balance"),
        F.avg("balance").alias("avg_account_balance"),
        F.max("balance").alias("max_account_balance"),
    ]
