"""Feature views and the jobs that give them rows.

A `FeatureViews` registry ties each view to a source of its history.  Training sets,
snapshots and lookups take a registry, so a view that a team adds works wherever a
declared one does:

    views = training_views().with_view(refund_view, TrailingSource(refund_features))
    build_training_set(spark, data, ("user_refund_features:refund_transaction_count",), views=views)

Sources read their input tables through a function from table name to DataFrame, so a job
can put other rows, clean ones say, in the place of a landed table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS, Feature, FeatureView
from featuremill.functions.time import epoch_micros, utc_date
from featuremill.operators.asof import point_in_time_join
from featuremill.operators.rolling import TrailingFeatures, trailing_windows_at
from featuremill.operators.windows import filter_dates, month_starts
from featuremill.plans import backfill, banking, compute
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import (
    ACCOUNTS, CUSTOMER_SNAPSHOTS, CUSTOMERS, RISK_ENTITIES, TRANSACTIONS, read_input, read_transaction_feed, read_view_source,
)

ReadTable = Callable[[str], DataFrame]


def table_reader(spark: SparkSession, source: str) -> ReadTable:
    """Read input tables by name from a folder or a catalog database; the feed is checked against its schema."""
    return lambda name: read_transaction_feed(spark, source) if name == TRANSACTIONS else read_input(spark, source, name)


@dataclass(frozen=True)
class Events:
    """Rows that features are attached to, their time column and the UTC days they span."""

    rows: DataFrame
    time: str
    first: date
    last: date

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> Events:
        day = utc_date(F.col(time), rows.schema[time].dataType)
        first, last = rows.agg(F.min(day), F.max(day)).first()
        today = datetime.now(timezone.utc).date()
        return cls(rows, time, first or today, last or today)


@dataclass(frozen=True)
class HistorySource:
    """A view whose rows over time are a table: `history(read, first, last)` gives those dated within the range.

    A side given as None is open.  `unique` says that the rows hold one for each key and date.
    """

    history: Callable[[ReadTable, date | None, date | None], DataFrame]
    event_time: str = D.FEATURE_DATE
    unique: bool = False

    def attach(self, events: Events, key: str, view: FeatureView, names: dict[str, str], read: ReadTable) -> DataFrame:
        """Events with the features that `names` maps to output columns, as of each event's time."""
        first = None if view.ttl_days is None else events.first - timedelta(days=view.ttl_days)
        return attach_rows(events.rows, events.time, key, self.history(read, first, events.last), view, names,
                           self.event_time, self.unique)


# Features that count the days from an account's opening to the event that reads them.
ACCOUNT_AGES = ("account_age_days", "days_since_account_opened")


def attach_rows(events: DataFrame, time: str, key: str, history: DataFrame, view: FeatureView, names: dict[str, str],
                event_time: str = D.FEATURE_DATE, unique: bool = False) -> DataFrame:
    """Join a view's history to events point-in-time; account ages are counted up to the event's UTC day."""
    aged = [f for f in names if f in ACCOUNT_AGES]
    out = point_in_time_join(events, key, time, history, view.join_key, event_time, list(names), view.ttl,
                             order_features=view.feature_names, output_names=names,
                             matched_time_name="_matched" if aged else None, unique_history=unique)
    if not aged:
        return out
    day = utc_date(F.col(time), events.schema[time].dataType)
    opened = utc_date(F.col("_matched"), out.schema["_matched"].dataType)
    return out.withColumns({names[f]: F.datediff(day, opened).cast("long") for f in aged}).drop("_matched")


@dataclass(frozen=True)
class TrailingSource:
    """A view of a key's transactions over the last `length_days` days, refreshed daily.

    `features` says how they are computed.  For events, only the days that events see are
    computed, from one partial row for each active key and day; no daily history is stored.
    With `ends_with_data`, no refresh follows the day after the newest transaction: later
    events see that one.
    """

    features: Callable[[], TrailingFeatures]
    length_days: int = backfill.ROLLING_DAYS
    ends_with_data: bool = True

    def history(self, view: FeatureView, read: ReadTable, first: date, last: date, **kwargs) -> DataFrame:
        """The view's whole daily history, dated from `first` to `last`."""
        one = timedelta(days=1)
        return backfill.trailing_history(read(TRANSACTIONS), view, self.features(), first - one, last - one, self.length_days, **kwargs)

    def attach(self, events: Events, key: str, view: FeatureView, names: dict[str, str], read: ReadTable) -> DataFrame:
        """Events with the features that `names` maps to output columns, as of each event's time."""
        spec, txns, last = self.features(), banking.with_txn_day(read(TRANSACTIONS)), events.last
        if self.ends_with_data:
            newest = txns.agg(F.max("txn_day")).first()[0]
            last = min(last, newest + timedelta(days=1)) if newest else last
        # A window may be as old as the TTL allows, and holds rows older still.
        newest_row = last - timedelta(days=1)
        oldest = None if view.ttl_days is None else min(
            newest_row, events.first - timedelta(days=view.ttl_days + self.length_days))
        rows = filter_dates(txns, "transaction_date", oldest, newest_row)
        time_type = events.rows.schema[events.time].dataType
        seen = events.rows.withColumn("_seen", F.least(utc_date(F.col(events.time), time_type), F.lit(last)))
        asked = seen.select(F.col(key).alias(spec.key), "_seen").where(
            F.col(spec.key).isNotNull() & F.col("_seen").isNotNull()).distinct()
        found = trailing_windows_at(rows, spec, asked, "_seen", self.length_days, list(names))
        found = found.select(F.col(spec.key).alias("_key"), F.col("_seen").alias("_day"), D.FEATURE_DATE, F.struct(
            *[F.col(f).cast(view.feature(f).spark_type).alias(f) for f in names]).alias("_row"))
        valid = F.lit(True)
        if view.ttl is not None:
            age = epoch_micros(F.col(events.time), time_type) - epoch_micros(F.col("_date"), T.DateType())
            valid = age <= F.lit(int(view.ttl.total_seconds() * 1_000_000))
        joined = seen.join(found.withColumnRenamed(D.FEATURE_DATE, "_date"),
                           (F.col(key) == F.col("_key")) & (F.col("_seen") == F.col("_day")), "left")
        return joined.select(*events.rows.columns, *[F.when(valid, F.col(f"_row.{f}")).alias(n) for f, n in names.items()])


class FeatureViews(Mapping):
    """Views by name, each with its source.  A registry never changes; adding gives a new one."""

    def __init__(self, entries: dict[str, tuple[FeatureView, HistorySource | TrailingSource]]):
        self._entries = dict(entries)

    def __getitem__(self, name: str) -> FeatureView:
        return self._entries[name][0]

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def source(self, name: str) -> HistorySource | TrailingSource:
        return self._entries[name][1]

    def with_view(self, view: FeatureView, source: HistorySource | TrailingSource) -> FeatureViews:
        """This registry and one more view; a name that is taken is refused."""
        if view.name in self:
            raise ValueError(f"a view named {view.name!r} is declared already")
        return FeatureViews(self._entries | {view.name: (view, source)})

    def with_feature(self, name: str, feature: Feature) -> FeatureViews:
        """This registry with a feature more in one view, whose source must know it."""
        view = self[name]
        if feature.name in view.feature_names:
            raise ValueError(f"view {name} has a feature {feature.name!r} already")
        return FeatureViews(self._entries | {name: (replace(view, features=(*view.features, feature)), self.source(name))})

    def with_source(self, name: str, source: HistorySource | TrailingSource) -> FeatureViews:
        """This registry with another source for one view."""
        return FeatureViews(self._entries | {name: (self[name], source)})


def stored_source(store: FeatureStore, view: FeatureView, unique: bool = False) -> HistorySource:
    """The history of a view as its dated table in a store holds it; `unique` if with one row for each key and date."""
    return HistorySource(lambda read, first, last: filter_dates(store.read(view), D.FEATURE_DATE, first, last), unique=unique)


# -- the declared views -------------------------------------------------------

def monthly_stamps(first: date | None, last: date | None) -> list[date] | None:
    """First days of months within a range, or None if it is open."""
    if first is None or last is None:
        return None
    return [d for d in month_starts(first, last) if d >= first] if first <= last else []


def _monthly(build) -> HistorySource:
    def history(read: ReadTable, first: date | None, last: date | None) -> DataFrame:
        rows = build(read(TRANSACTIONS), monthly_stamps(first, last))
        return filter_dates(rows, D.FEATURE_DATE, first, last)
    return HistorySource(history, unique=True)


def account_view_history(accounts: DataFrame, view: FeatureView, as_of: date | None = None) -> DataFrame:
    """Rows of an account view read from the accounts table, timed by open_date.

    The age features are days from open_date to `as_of` (today by default).
    """
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    age = F.datediff(ref, F.col("open_date")).cast("long")
    derived = accounts.withColumns({"account_age_days": age, "days_since_account_opened": age})
    src = read_view_source(derived, view, banking.ACCOUNT_SOURCE_ALIASES)
    return src.withColumn("open_date", F.col("event_timestamp")).drop("event_timestamp")


def _accounts(name: str) -> HistorySource:
    view = DECLARED_VIEWS[name]
    return HistorySource(lambda read, first, last: filter_dates(account_view_history(read(ACCOUNTS), view), "open_date", first, last), "open_date")


def _customer_history(read: ReadTable, first: date | None, last: date | None) -> DataFrame:
    dated = [filter_dates(read(name), "snapshot_date", first, last) for name in CUSTOMER_SNAPSHOTS]
    return banking.customer_features_of_snapshots(*dated, backfill.BACKFILL_COMPUTED_AT)


MONTHLY_ACCOUNTS = _monthly(backfill.monthly_account_history)
DAILY_ACCOUNTS = TrailingSource(backfill.account_trailing_features)


def training_views(accounts: HistorySource | TrailingSource = MONTHLY_ACCOUNTS) -> FeatureViews:
    """The declared views as training sets read them.

    User features cover the last 30 days, account features the last full month (or what
    `accounts` says), customer features come from dated snapshots, and both account
    views from the accounts table by opening date.
    """
    sources = {D.USER_TRANSACTION_FEATURES: TrailingSource(backfill.user_trailing_features),
               D.ACCOUNT_TRANSACTION_FEATURES: accounts, D.CUSTOMER_FEATURES: HistorySource(_customer_history),
               D.ACCOUNT_BALANCE_FEATURES: _accounts(D.ACCOUNT_BALANCE_FEATURES),
               D.ACCOUNT_RISK_FEATURES: _accounts(D.ACCOUNT_RISK_FEATURES)}
    return FeatureViews({name: (DECLARED_VIEWS[name], source) for name, source in sources.items()})


def serving_views(customer_date: date = compute.RUN_START, accounts_as_of: date | None = None) -> FeatureViews:
    """The declared views as snapshots load them.

    User and account features are those of calendar months, customer features those of the
    current tables dated `customer_date`, and both account views are dated by opening day.
    Account rows carry no stamp: they describe the current state.
    """
    def customers(read: ReadTable, first: date | None, last: date | None) -> DataFrame:
        rows = banking.customer_features(read(CUSTOMERS), read(ACCOUNTS), read(RISK_ENTITIES), customer_date, compute.RUN_AS_OF,
                                         compute.RUN_COMPUTED_AT)
        return filter_dates(rows, D.FEATURE_DATE, first, last)

    def accounts(name: str) -> HistorySource:
        def history(read: ReadTable, first: date | None, last: date | None) -> DataFrame:
            rows = account_view_history(read(ACCOUNTS), DECLARED_VIEWS[name], accounts_as_of or last).withColumns({
                D.FEATURE_DATE: utc_date(F.col("open_date"), T.TimestampType()), D.COMPUTED_AT: F.lit(None).cast("timestamp")})
            return filter_dates(rows, D.FEATURE_DATE, first, last)
        return HistorySource(history)

    sources = {D.USER_TRANSACTION_FEATURES: _monthly(backfill.monthly_user_history),
               D.ACCOUNT_TRANSACTION_FEATURES: MONTHLY_ACCOUNTS, D.CUSTOMER_FEATURES: HistorySource(customers),
               D.ACCOUNT_BALANCE_FEATURES: accounts(D.ACCOUNT_BALANCE_FEATURES),
               D.ACCOUNT_RISK_FEATURES: accounts(D.ACCOUNT_RISK_FEATURES)}
    return FeatureViews({name: (DECLARED_VIEWS[name], source) for name, source in sources.items()})
