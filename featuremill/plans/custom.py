"""User-supplied feature views run through the built-in write path.

A custom view declares its features; its computation is any function from
window-filtered, canonical transactions to one row per key.  The
framework applies the window filter, stamps the rows, casts them to the
declared types and stores them like the built-in families.

`add_feature_view` and `add_feature_to_view` show how a team's own features
enter training sets, snapshots and lookups through a `FeatureViews` registry.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill import definitions as D
from featuremill.definitions import Feature, FeatureView
from featuremill.operators.rolling import TrailingFeatures
from featuremill.operators.windows import RunWindow, filter_dates, stamp
from featuremill.plans import backfill, banking, compute, retrieval, serving
from featuremill.plans.views import TrailingSource, stored_source, table_reader, training_views
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import TRAINING_SPINE, canonical_transactions, read_transaction_feed


def conform(df: DataFrame, view: FeatureView) -> DataFrame:
    """Declared columns in order, cast to the declared types; helpers dropped."""
    schema = view.table_schema()
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"computation for {view.name} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def custom_features(view: FeatureView, fn: Callable[[DataFrame], DataFrame], txns: DataFrame,
                    run: RunWindow) -> DataFrame:
    """Run `fn` over the window's transactions, then stamp and type its rows."""
    rows = banking.with_txn_day(filter_dates(canonical_transactions(txns), "transaction_date", run.start, run.end))
    return conform(stamp(fn(rows), run.feature_date, run.computed_at), view)


# A custom view of refunds per user: how many, how much, and the largest.
REFUND_VIEW = FeatureView(
    name="user_refund_features", entity="user", join_key="user_id", source_table="bank_transactions",
    timestamp_field="feature_date", ttl_days=30, domain="payments",
    features=(Feature("refund_count", "INT64"), Feature("refund_amount", "DOUBLE"),
              Feature("largest_refund", "DOUBLE")),
)


def refund_features(rows: DataFrame) -> DataFrame:
    refund = F.col("amount") < 0
    return rows.groupBy("user_id").agg(
        F.count_if(refund).alias("refund_count"),
        F.sum(F.when(refund, -F.col("amount"))).alias("refund_amount"),
        F.max(F.when(refund, -F.col("amount"))).alias("largest_refund"),
    )


def run_custom_feature_view(spark: SparkSession, data_dir: str, view: FeatureView = REFUND_VIEW,
                            fn: Callable[[DataFrame], DataFrame] = refund_features,
                            start: date = compute.RUN_START, end: date = compute.RUN_END,
                            as_of: date = compute.RUN_AS_OF, computed_at: datetime = compute.RUN_COMPUTED_AT,
                            store: FeatureStore | None = None) -> DataFrame:
    """Compute and store a custom view for one window; returns its rows."""
    store = store or FeatureStore.fresh(spark)
    run = RunWindow(start, end, as_of, computed_at)
    df = custom_features(view, fn, read_transaction_feed(spark, data_dir), run)
    return store.write(view, df, dates=[run.feature_date]).rows


# -- a view with a history of its own -------------------------------------------

TRAILING_REFUND_VIEW = FeatureView(
    name="user_refund_features", entity="user", join_key="user_id", source_table="user_refund_features",
    timestamp_field="feature_date", ttl_days=30, domain="payments",
    features=(Feature("refund_transaction_count", "INT64"), Feature("total_refund_amount", "DOUBLE")),
)


def trailing_refunds() -> TrailingFeatures:
    """Refunds of the last days: how many, and their sum, NULL without any."""
    refund = F.col("amount") < 0
    return TrailingFeatures(
        "user_id", daily={"_refunds": F.count_if(refund), "_refunded": F.sum(F.when(refund, F.col("amount")))},
        merged={"refund_transaction_count": F.sum("_refunds"), "total_refund_amount": F.sum("_refunded")})


def add_feature_view(spark: SparkSession, data_dir: str, view: FeatureView = TRAILING_REFUND_VIEW,
                     features: Callable[[], TrailingFeatures] = trailing_refunds,
                     beside: tuple[str, ...] = ("user_transaction_features:transaction_count",),
                     first: date = backfill.ROLLING_FIRST_END, last: date = backfill.ROLLING_LAST_END,
                     store: FeatureStore | None = None) -> DataFrame:
    """Bring a new view into use: store its daily history, load its snapshot, and build a training set with it.

    The history has a window ending on each day from `first` to `last`.  The
    training set has the new view's features and those that `beside` names.
    """
    store = store or FeatureStore.fresh(spark)
    views = training_views().with_view(view, TrailingSource(features))
    history = backfill.trailing_history(read_transaction_feed(spark, data_dir), view, features(), first, last)
    store.write(view, history, dates=backfill.rolling_feature_dates(first, last))
    views = views.with_source(view.name, stored_source(store, view, unique=True))
    serving.materialize_view(store, view, store.read(view))
    refs = (*[f"{view.name}:{f}" for f in view.feature_names], *beside)
    spine = table_reader(spark, data_dir)(TRAINING_SPINE).select("row_id", "user_id", "event_timestamp", "label")
    return retrieval.build_training_set(spark, data_dir, refs, store, spine, views=views, table=f"{view.name}_training_set")


# -- a feature more in a view with stored history -----------------------------------

REFUND_COUNT = Feature("refund_transaction_count", "INT64")


def add_feature_to_view(spark: SparkSession, data_dir: str, first_month: date = date(2024, 7, 1),
                        last_month: date = backfill.BACKFILL_LAST_MONTH, store: FeatureStore | None = None) -> DataFrame:
    """Give the user view a count of refunds and fill it for the months from `first_month` on.

    The stored table gains a column; months before keep their rows, with NULL
    there.  A store without user history gets that of 2024 first.  Returns the
    whole table.
    """
    store = store or FeatureStore.fresh(spark)
    name = D.USER_TRANSACTION_FEATURES
    if not store.exists(name):
        backfill.backfill_user_transaction_features(spark, data_dir, store=store)
    view = training_views().with_feature(name, REFUND_COUNT)[name]
    dates = backfill.monthly_feature_dates(first_month, last_month)
    history = backfill.monthly_user_history(read_transaction_feed(spark, data_dir), dates,
                                            more={REFUND_COUNT.name: F.count_if(F.col("amount") < 0)})
    store.write(view, history, dates=dates)
    return store.read(view)
