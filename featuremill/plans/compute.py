"""Feature computation jobs: one window, every family, one run.

Each job reads its inputs from a folder of tables, computes a view with
`featuremill.plans.banking`, stores it through a `FeatureStore` and
returns the computed rows (the NULL-key group included, although the
store refuses it).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS, load_views
from featuremill.operators.windows import RunWindow
from featuremill.plans import banking
from featuremill.sources.catalog import FeatureStore, WriteReport
from featuremill.sources.tables import (
    ACCOUNTS, CUSTOMERS, FEATURE_SPECS, RISK_ENTITIES, read_input, read_transaction_feed,
)

# The standard run: March 2024, as of 1 April 2024.
RUN_START = date(2024, 3, 1)
RUN_END = date(2024, 3, 31)
RUN_AS_OF = date(2024, 4, 1)
RUN_COMPUTED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)

FAMILIES = ("transaction", "account", "customer")


def _store(spark: SparkSession, store: FeatureStore | None) -> FeatureStore:
    return store if store is not None else FeatureStore.fresh(spark)


def compute_user_transaction_features(
    spark: SparkSession, data_dir: str, start: date = RUN_START, end: date = RUN_END,
    as_of: date = RUN_AS_OF, computed_at: datetime = RUN_COMPUTED_AT, store: FeatureStore | None = None,
) -> DataFrame:
    """Fifteen per-user features of one window, stored as that window's partition."""
    run = RunWindow(start, end, as_of, computed_at)
    df = banking.user_transaction_features(read_transaction_feed(spark, data_dir), run)
    return _store(spark, store).write(DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES], df, dates=[run.feature_date]).rows


def compute_account_transaction_features(
    spark: SparkSession, data_dir: str, start: date = RUN_START, end: date = RUN_END,
    as_of: date = RUN_AS_OF, computed_at: datetime = RUN_COMPUTED_AT, store: FeatureStore | None = None,
) -> DataFrame:
    """Nine per-account features of one window, stored as that window's partition."""
    run = RunWindow(start, end, as_of, computed_at)
    df = banking.account_transaction_features(read_transaction_feed(spark, data_dir), run)
    return _store(spark, store).write(DECLARED_VIEWS[D.ACCOUNT_TRANSACTION_FEATURES], df, dates=[run.feature_date]).rows


def compute_customer_features(
    spark: SparkSession, data_dir: str, start: date = RUN_START, as_of: date = RUN_AS_OF,
    computed_at: datetime = RUN_COMPUTED_AT, store: FeatureStore | None = None,
) -> DataFrame:
    """Nine per-customer features, stamped with the window start."""
    df = customer_features_frame(spark, data_dir, start, as_of, computed_at)
    return _store(spark, store).write(DECLARED_VIEWS[D.CUSTOMER_FEATURES], df, dates=[start]).rows


def customer_features_frame(spark, data_dir, start=RUN_START, as_of=RUN_AS_OF, computed_at=RUN_COMPUTED_AT) -> DataFrame:
    return banking.customer_features(
        read_input(spark, data_dir, CUSTOMERS), read_input(spark, data_dir, ACCOUNTS),
        read_input(spark, data_dir, RISK_ENTITIES), start, as_of, computed_at,
    )


def compute_account_balance_features(
    spark: SparkSession, data_dir: str, as_of: date = RUN_AS_OF,
    computed_at: datetime = RUN_COMPUTED_AT, store: FeatureStore | None = None,
) -> DataFrame:
    """Snapshot of every account's declared balance features, dated as_of."""
    df = banking.account_balance_features(read_input(spark, data_dir, ACCOUNTS), as_of, computed_at)
    return _store(spark, store).write(DECLARED_VIEWS[D.ACCOUNT_BALANCE_FEATURES], df, dates=[as_of]).rows


def compute_account_risk_features(
    spark: SparkSession, data_dir: str, as_of: date = RUN_AS_OF,
    computed_at: datetime = RUN_COMPUTED_AT, store: FeatureStore | None = None,
) -> DataFrame:
    """Snapshot of every account's declared risk features and age, dated as_of."""
    df = banking.account_risk_features(read_input(spark, data_dir, ACCOUNTS), as_of, computed_at)
    return _store(spark, store).write(DECLARED_VIEWS[D.ACCOUNT_RISK_FEATURES], df, dates=[as_of]).rows


# -- table creation ---------------------------------------------------------

TABLE_LAYOUT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("is_partition_column", T.BooleanType()),
])


def create_feature_tables(spark: SparkSession, data_dir: str, store: FeatureStore | None = None,
                          views: tuple[str, ...] = D.DATED_FEATURE_TABLES) -> DataFrame:
    """Create the dated feature tables from the declared views, if absent.

    Returns one row per column of each table's declared schema.  Existing
    tables and their rows are left as they are; all tables must exist
    afterwards.
    """
    store = _store(spark, store)
    declared = load_views(read_input(spark, data_dir, FEATURE_SPECS))
    rows = []
    for name in views:
        view = declared[name]
        store.create_feature_table(view)
        if not store.exists(name):
            raise RuntimeError(f"feature table {name} was not created")
        for pos, f in enumerate(view.table_schema().fields, start=1):
            rows.append((name, pos, f.name, f.dataType.simpleString().upper(), f.nullable, f.name == D.FEATURE_DATE))
    return spark.createDataFrame(rows, TABLE_LAYOUT_SCHEMA)


# -- every family in one run ------------------------------------------------

WRITE_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("feature_date", T.DateType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("null_key_rows", T.LongType()),
])


@dataclass
class FamilyFailure(RuntimeError):
    family: str
    cause: Exception

    def __str__(self):
        return f"feature family {self.family} failed: {self.cause}"


def compute_all_features(
    spark: SparkSession, data_dir: str, start: date = RUN_START, end: date = RUN_END,
    as_of: date = RUN_AS_OF, computed_at: datetime = RUN_COMPUTED_AT,
    families: tuple[str, ...] | None = None, store: FeatureStore | None = None,
) -> DataFrame:
    """Compute and store every chosen family for one window; report rows per table.

    The window and family names are checked before anything is written.
    `transaction` writes the user and account transaction views, `account`
    the balance and risk snapshots, `customer` the customer view.  A failing
    family raises `FamilyFailure` after the others have run.
    """
    chosen = tuple(families) if families else FAMILIES
    unknown = [f for f in chosen if f not in FAMILIES]
    if unknown:
        raise ValueError(f"unknown feature families: {unknown}")
    run = RunWindow(start, end, as_of, computed_at)
    store = _store(spark, store)
    for name in D.DATED_FEATURE_TABLES + (D.ACCOUNT_BALANCE_FEATURES, D.ACCOUNT_RISK_FEATURES):
        store.create_feature_table(DECLARED_VIEWS[name])

    reports: list[tuple[date, WriteReport]] = []
    failures: list[FamilyFailure] = []
    for family in chosen:
        try:
            for view_name, df in family_frames(spark, data_dir, family, run):
                stamp = run.as_of if family == "account" else run.feature_date
                reports.append((stamp, store.write(DECLARED_VIEWS[view_name], df, dates=[stamp])))
        except Exception as exc:
            failures.append(FamilyFailure(family, exc))
    if failures:
        raise failures[0]
    rows = [(r.table_name, stamp, r.rows_written, r.null_key_rows) for stamp, r in reports]
    return spark.createDataFrame(rows, WRITE_REPORT_SCHEMA)


def family_frames(spark: SparkSession, data_dir: str, family: str, run: RunWindow):
    """(view name, rows) pairs a family computes for one window."""
    if family == "transaction":
        txns = read_transaction_feed(spark, data_dir)
        yield D.USER_TRANSACTION_FEATURES, banking.user_transaction_features(txns, run)
        yield D.ACCOUNT_TRANSACTION_FEATURES, banking.account_transaction_features(txns, run)
    elif family == "account":
        accounts = read_input(spark, data_dir, ACCOUNTS)
        yield D.ACCOUNT_BALANCE_FEATURES, banking.account_balance_features(accounts, run.as_of, run.computed_at)
        yield D.ACCOUNT_RISK_FEATURES, banking.account_risk_features(accounts, run.as_of, run.computed_at)
    elif family == "customer":
        yield D.CUSTOMER_FEATURES, customer_features_frame(spark, data_dir, run.start, run.as_of, run.computed_at)
    else:
        raise ValueError(f"unknown feature family {family!r}")
