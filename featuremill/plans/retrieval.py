"""Training-set retrieval: feature references, view sources and
point-in-time joins of several views onto a labelled spine."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS, FeatureView, load_views
from featuremill.operators.asof import point_in_time_join
from featuremill.plans import backfill, banking, ingest
from featuremill.plans.views import (
    DAILY_ACCOUNTS, Events, FeatureViews, ReadTable, TrailingSource, account_view_history, table_reader, training_views,
)
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import (
    ACCOUNTS, FEATURE_SPECS, LOOKUP_REQUESTS, TRAINING_SPINE, TRANSACTIONS, read_input, read_transaction_feed, read_view_source,
)


class UnknownReference(KeyError):
    pass


@dataclass(frozen=True)
class ResolvedRef:
    position: int
    view: FeatureView
    feature: str
    output_name: str

    @property
    def value_type(self) -> str:
        return self.view.feature(self.feature).value_type


def resolve_references(refs: list[str], views: Mapping[str, FeatureView], prefix: bool = False) -> list[ResolvedRef]:
    """Resolve `view:feature` strings exactly (case-sensitive, untrimmed).

    An undeclared view or feature, or two references with the same output
    name, is an error.  With `prefix`, outputs are named `view__feature`.
    """
    out, names = [], set()
    for pos, ref in enumerate(refs, start=1):
        view_name, sep, feature = ref.partition(":")
        if not sep or view_name not in views:
            raise UnknownReference(f"unknown feature view in reference {ref!r}")
        view = views[view_name]
        if feature not in view.feature_names:
            raise UnknownReference(f"view {view_name} declares no feature {feature!r}")
        name = f"{view_name}__{feature}" if prefix else feature
        if name in names:
            raise ValueError(f"two references give the output column {name!r}")
        names.add(name)
        out.append(ResolvedRef(pos, view, feature, name))
    return out


def reject_clashes(table: DataFrame, refs: list[ResolvedRef]) -> None:
    """Fail if a table that features are attached to has a column of the same name already."""
    clashes = {r.output_name for r in refs} & set(table.columns)
    if clashes:
        raise ValueError(f"the table already has columns {sorted(clashes)}")


REFERENCE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("join_key", T.StringType()),
    T.StructField("ttl_days", T.IntegerType()),
    T.StructField("output_name", T.StringType()),
])

# References resolved by the standard selection job.
STANDARD_REFERENCES = (
    "user_transaction_features:total_transaction_amount",
    "user_transaction_features:transaction_count",
    "account_risk_features:account_risk_score",
    "customer_features:customer_risk_score",
)


def select_feature_references(spark: SparkSession, data_dir: str, refs: tuple[str, ...] = STANDARD_REFERENCES,
                              prefix: bool = False) -> DataFrame:
    """Resolve references against the declared views; fails on any unknown one."""
    views = load_views(read_input(spark, data_dir, FEATURE_SPECS))
    resolved = resolve_references(list(refs), views, prefix)
    rows = [(r.position, r.view.name, r.feature, r.value_type, r.view.join_key, r.view.ttl_days, r.output_name)
            for r in resolved]
    return spark.createDataFrame(rows, REFERENCE_SCHEMA)


def read_feature_view_source(spark: SparkSession, data_dir: str,
                             view_name: str = D.ACCOUNT_BALANCE_FEATURES) -> DataFrame:
    """A declared view's source as key, event time and typed declared features."""
    views = load_views(read_input(spark, data_dir, FEATURE_SPECS))
    view = views[view_name]
    source = read_input(spark, data_dir, view.source_table)
    return read_view_source(source, view, banking.ACCOUNT_SOURCE_ALIASES)


# -- attaching features -------------------------------------------------------

def join_view(spine: DataFrame, spine_key: str, spine_time: str, history: DataFrame, view: FeatureView,
              features: list[str], output_names: dict[str, str] | None = None,
              event_time: str = D.FEATURE_DATE, matched_time_name: str | None = None,
              unique_history: bool = False) -> DataFrame:
    return point_in_time_join(
        spine, spine_key, spine_time, history, view.join_key, event_time, features, view.ttl,
        order_features=view.feature_names, output_names=output_names, matched_time_name=matched_time_name,
        unique_history=unique_history,
    )


def attach_features(spine: DataFrame, spine_time: str, refs: list[ResolvedRef], views: FeatureViews, read: ReadTable,
                    keys: dict[str, str] | None = None) -> DataFrame:
    """Attach the features that `refs` name to every spine row, as of its own time.

    References of one view are attached together.  `keys` maps a view's join key
    to the spine column that holds it, where the names differ.  Features come
    after the spine's columns in the order of `refs`; a spine column of the same
    name is an error.  The period that histories cover follows from the spine.
    """
    reject_clashes(spine, refs)
    by_view: dict[str, dict[str, str]] = {}
    for ref in refs:
        by_view.setdefault(ref.view.name, {})[ref.feature] = ref.output_name
    events = Events.of(spine, spine_time)
    for name, names in by_view.items():
        view = views[name]
        key = (keys or {}).get(view.join_key, view.join_key)
        events = replace(events, rows=views.source(name).attach(events, key, view, names, read))
    return events.rows.select(*spine.columns, *[r.output_name for r in refs])


# -- jobs ---------------------------------------------------------------------

SPINE_COLUMNS = ["row_id", "user_id", "account_id", "event_timestamp", "label"]

# Features the standard training set requests.
TRAINING_REFERENCES = (
    "user_transaction_features:total_transaction_amount",
    "user_transaction_features:transaction_count",
    "user_transaction_features:p2p_transaction_count",
    "user_transaction_features:high_amount_transaction_count",
    "user_transaction_features:international_transaction_count",
    "account_transaction_features:account_transaction_count",
    "account_risk_features:account_risk_score",
)


def build_training_set(spark: SparkSession, data_dir: str, refs: tuple[str, ...] = TRAINING_REFERENCES,
                       store: FeatureStore | None = None, spine: DataFrame | None = None,
                       spine_time: str = "event_timestamp", keys: dict[str, str] | None = None,
                       views: FeatureViews | None = None, read: ReadTable | None = None,
                       table: str = "training_set") -> DataFrame:
    """Point-in-time features of any views for every spine event, whatever period the events cover.

    By default the labelled events of `training_spine` get user, account and
    account-risk features.  `spine` takes the caller's own events, with the
    name of their time column and, in `keys`, of key columns named otherwise
    than the views' join keys.  `views` takes a registry with views of the
    caller's own, and `read` another way to read the input tables.  Stores the
    result as `table`.
    """
    views = views or training_views()
    resolved = resolve_references(list(refs), views)
    store = store or FeatureStore.fresh(spark)
    if spine is None:
        spine = read_input(spark, data_dir, TRAINING_SPINE).select(SPINE_COLUMNS)
    return store.save(table, attach_features(spine, spine_time, resolved, views, read or table_reader(spark, data_dir), keys))


def build_scoring_set(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Every declared feature of all views for every lookup request, as of the time it was made."""
    refs = tuple(f"{v.name}:{f}" for v in DECLARED_VIEWS.values() for f in v.feature_names)
    requests = read_input(spark, data_dir, LOOKUP_REQUESTS).select(
        "request_id", "user_id", "account_id", "customer_id", "requested_at")
    return build_training_set(spark, data_dir, refs, store, requests, "requested_at", views=training_views(DAILY_ACCOUNTS),
                              table="scoring_set")


def rolling_account_training_set(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """The training set with trailing 30-day account features, at most a day old at each event."""
    return build_training_set(spark, data_dir, store=store, views=training_views(DAILY_ACCOUNTS))


def build_clean_training_set(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Labelled events with every computed user, account and customer feature, from clean transactions.

    The landed feed is cleaned first: invalid rows are set aside with their reason
    and one version of each transaction stays.  User and account features cover
    the 30 days before each event, in any period, so transactions of an event's
    own day or later never affect it.
    """
    store = store or FeatureStore.fresh(spark)
    current = ingest.clean_transactions(store, read_transaction_feed(spark, data_dir))
    inputs = table_reader(spark, data_dir)
    views = training_views(replace(DAILY_ACCOUNTS, ends_with_data=False)).with_source(
        D.USER_TRANSACTION_FEATURES, TrailingSource(backfill.user_trailing_features, ends_with_data=False))
    refs = tuple(f"{name}:{f}" for name in D.DATED_FEATURE_TABLES for f in views[name].feature_names)
    spine = inputs(TRAINING_SPINE).select("row_id", "user_id", "customer_id", "account_id", "event_timestamp", "label")
    return build_training_set(spark, data_dir, refs, store, spine, views=views, table="clean_training_set",
                              read=lambda name: current if name == TRANSACTIONS else inputs(name))


def point_in_time_join_user_features(spark: SparkSession, data_dir: str,
                                     store: FeatureStore | None = None) -> DataFrame:
    """Newest trailing-window user features at or before each spine event, within the TTL."""
    store = store or FeatureStore.fresh(spark)
    history = backfill.backfill_rolling_user_features(spark, data_dir, store=store)
    spine = read_input(spark, data_dir, TRAINING_SPINE).select("row_id", "user_id", "event_timestamp", "label")
    view = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]
    feats = ["total_transaction_amount", "transaction_count", "p2p_transaction_ratio", "unique_counterparties",
             "days_since_last_transaction"]
    return join_view(spine, "user_id", "event_timestamp", history, view, feats,
                     matched_time_name="matched_feature_date", unique_history=True)


def point_in_time_join_account_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both account views, timed by opening date, joined with their 7- and 90-day TTLs."""
    accounts = read_input(spark, data_dir, ACCOUNTS)
    spine = read_input(spark, data_dir, TRAINING_SPINE).select("row_id", "account_id", "event_timestamp")
    balance = DECLARED_VIEWS[D.ACCOUNT_BALANCE_FEATURES]
    risk = DECLARED_VIEWS[D.ACCOUNT_RISK_FEATURES]
    out = join_view(spine, "account_id", "event_timestamp", account_view_history(accounts, balance), balance,
                    ["account_balance", "account_status"], event_time="open_date")
    return join_view(out, "account_id", "event_timestamp", account_view_history(accounts, risk), risk,
                     ["account_risk_score", "risk_rating"], event_time="open_date")


# Customer features carried by the training set with a customer snapshot.
CUSTOMER_SNAPSHOT_FEATURES = ("customer_risk_score", "customer_risk_rating", "customer_segment", "total_accounts",
                              "active_accounts", "total_balance")


def training_set_with_customer_snapshot(spark: SparkSession, data_dir: str,
                                        store: FeatureStore | None = None) -> DataFrame:
    """The point-in-time training set plus customer risk and holdings features.

    Customer features are those of the newest dated snapshot at or before each
    event, within the view's TTL, so no event sees a later state.
    """
    spine = read_input(spark, data_dir, TRAINING_SPINE).select(
        "row_id", "user_id", "customer_id", "account_id", "event_timestamp", "label")
    refs = TRAINING_REFERENCES + tuple(f"{D.CUSTOMER_FEATURES}:{f}" for f in CUSTOMER_SNAPSHOT_FEATURES)
    return build_training_set(spark, data_dir, refs, store, spine, table="training_set_with_customers")
