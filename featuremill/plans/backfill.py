"""Feature history: monthly and trailing-window backfills, resumable runs
and recomputation of windows touched by late rows.

A backfill computes many windows in one job: the transactions are read
once, every row is assigned to its window(s) by a column expression, and
the stored table's dates are replaced as a set.  A run that is given a name
records each stored window under it, so the same run, started again after a
stop, goes on with the windows it had not finished.  Any other run computes
all its windows anew.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS, FeatureView
from featuremill.functions.features import mean_gap_days, p2p_ratio, recency_days
from featuremill.functions.predicates import DEFAULT_RULES, TransactionRules
from featuremill.functions.time import as_date, as_utc_datetime, day_start
from featuremill.operators.rolling import TrailingFeatures, trailing_windows
from featuremill.operators.windows import filter_dates, month_starts, next_month
from featuremill.plans import banking
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import CUSTOMER_SNAPSHOTS, canonical_transactions, read_input, read_transaction_feed

# Backfill defaults: the months of 2024, stamped when complete, computed 2025-01-01.
BACKFILL_FIRST_MONTH = date(2024, 1, 1)
BACKFILL_LAST_MONTH = date(2024, 12, 1)
BACKFILL_COMPUTED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Trailing windows of 30 days ending on each day from 2024-01-30 to 2024-12-31.
ROLLING_FIRST_END = date(2024, 1, 30)
ROLLING_LAST_END = date(2024, 12, 31)
ROLLING_DAYS = 30

PROGRESS_LOG = "backfill_progress"
PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("feature_date", T.DateType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
])


def monthly_feature_dates(first_month: date, last_month: date) -> list[date]:
    return [banking.next_month_date(m) for m in month_starts(first_month, last_month)]


def _month_rows(txns: DataFrame, feature_dates: list[date] | None) -> DataFrame:
    """Transactions of the months whose stamps are `feature_dates`, or of all months.

    Each run of months is a range of its own in the filter, so the scan skips
    what lies between them.
    """
    t = canonical_transactions(txns)
    if feature_dates is None:
        return banking.with_txn_day(t.where(F.col("transaction_date").isNotNull()))
    runs: list[list[date]] = []
    for stamp in sorted(set(feature_dates)):
        start = (stamp - timedelta(days=1)).replace(day=1)
        if runs and runs[-1][1] == start:
            runs[-1][1] = stamp
        else:
            runs.append([start, stamp])
    ts = F.col("transaction_date")
    ranges = [(ts >= F.lit(day_start(a))) & (ts < F.lit(day_start(b))) for a, b in runs]
    return banking.with_txn_day(t.where(reduce(Column.__or__, ranges, F.lit(False)) if ranges else F.lit(False)))


def monthly_user_history(txns: DataFrame, feature_dates: list[date] | None, computed_at: datetime = BACKFILL_COMPUTED_AT,
                         rules: TransactionRules = DEFAULT_RULES, more: dict[str, Column] | None = None) -> DataFrame:
    """Per-user features of calendar months, each stamped and as of the next month's first day.

    `feature_dates` are the stamps wanted, None all months that have rows.
    `more` maps further features to their aggregates.
    """
    rows = _month_rows(txns, feature_dates)
    fd = next_month(F.col("txn_day"))
    return banking.user_features_from_rows(rows, fd, fd, computed_at, rules, more)


def monthly_account_history(txns: DataFrame, feature_dates: list[date] | None, computed_at: datetime = BACKFILL_COMPUTED_AT,
                            rules: TransactionRules = DEFAULT_RULES) -> DataFrame:
    """Per-account features of calendar months, each stamped on the next month's first day."""
    rows = _month_rows(txns, feature_dates)
    return banking.account_features_from_rows(rows, next_month(F.col("txn_day")), computed_at, rules)


def _trailing_rows(txns: DataFrame, first_end_day: date, last_end_day: date, length_days: int) -> DataFrame:
    """Transactions of the days any trailing window covers, filtered at the scan."""
    first = as_date(first_end_day) - timedelta(days=length_days - 1)
    return banking.with_txn_day(filter_dates(canonical_transactions(txns), "transaction_date", first, last_end_day))


def _average(total: str) -> Column:
    return F.when(F.col("_amount_count") > 0, F.col(total) / F.col("_amount_count").cast("double"))


def user_trailing_features(rules: TransactionRules = DEFAULT_RULES) -> TrailingFeatures:
    """The fifteen user features over any number of days."""
    n, stamp = F.col("_n"), F.col(D.FEATURE_DATE)
    return TrailingFeatures(
        "user_id",
        daily={"_sum": F.sum("amount"), "_cnt": F.count("amount"), "_max": F.max("amount"), "_min": F.min("amount"),
               "_p2p": F.count_if(rules.is_p2p()), "_zelle": F.count_if(rules.is_zelle()),
               "_high": F.count_if(rules.is_high_amount()), "_intl": F.count_if(rules.is_international())},
        merged={"total_transaction_amount": F.sum("_sum"), "_amount_count": F.sum("_cnt"),
                "max_transaction_amount": F.max("_max"), "min_transaction_amount": F.min("_min"),
                "p2p_transaction_count": F.sum("_p2p"), "zelle_transaction_count": F.sum("_zelle"),
                "high_amount_transaction_count": F.sum("_high"), "international_transaction_count": F.sum("_intl")},
        distinct={"unique_counterparties": "counterparty_name", "unique_countries": "transaction_origin_country",
                  "unique_channels": "channel"},
        derived=lambda: {
            "transaction_count": n, "avg_transaction_amount": _average("total_transaction_amount"),
            "p2p_transaction_ratio": p2p_ratio(F.col("p2p_transaction_count"), n),
            "days_since_last_transaction": recency_days(F.col("_last_day"), stamp),
            "transaction_frequency_days": mean_gap_days(F.col("_first_day"), F.col("_last_day"), n)})


def account_trailing_features(rules: TransactionRules = DEFAULT_RULES) -> TrailingFeatures:
    """The nine account features over any number of days."""
    flags = {"p2p": rules.is_p2p(), "zelle": rules.is_zelle(), "debit": rules.is_debit(), "credit": rules.is_credit(),
             "high_amount": rules.is_high_amount(), "international": rules.is_international()}
    return TrailingFeatures(
        "account_id",
        daily={"_sum": F.sum("amount"), "_cnt": F.count("amount"), **{f"_{n}": F.count_if(c) for n, c in flags.items()}},
        merged={"account_total_transaction_amount": F.sum("_sum"), "_amount_count": F.sum("_cnt"),
                **{f"account_{n}_transaction_count": F.sum(f"_{n}") for n in flags}},
        derived=lambda: {"account_transaction_count": F.col("_n"),
                         "account_avg_transaction_amount": _average("account_total_transaction_amount")})


def trailing_history(txns: DataFrame, view: FeatureView, spec: TrailingFeatures, first_end_day: date, last_end_day: date,
                     length_days: int = ROLLING_DAYS, computed_at: datetime = BACKFILL_COMPUTED_AT) -> DataFrame:
    """A view's features over the trailing `length_days` days ending on each day D, stamped D + 1 and as of D + 1."""
    rows = _trailing_rows(txns, first_end_day, last_end_day, length_days)
    out = trailing_windows(rows, spec, first_end_day, last_end_day, length_days)
    return out.select(view.join_key, D.FEATURE_DATE, *[F.col(f.name).cast(f.spark_type) for f in view.features],
                      F.lit(as_utc_datetime(computed_at)).alias(D.COMPUTED_AT))


def rolling_user_history(txns: DataFrame, first_end_day: date = ROLLING_FIRST_END, last_end_day: date = ROLLING_LAST_END,
                         length_days: int = ROLLING_DAYS, computed_at: datetime = BACKFILL_COMPUTED_AT,
                         rules: TransactionRules = DEFAULT_RULES) -> DataFrame:
    """Per-user features over trailing windows."""
    return trailing_history(txns, DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES], user_trailing_features(rules),
                            first_end_day, last_end_day, length_days, computed_at)


def rolling_account_history(txns: DataFrame, first_end_day: date = ROLLING_FIRST_END, last_end_day: date = ROLLING_LAST_END,
                            length_days: int = ROLLING_DAYS, computed_at: datetime = BACKFILL_COMPUTED_AT,
                            rules: TransactionRules = DEFAULT_RULES) -> DataFrame:
    """Per-account features over trailing windows."""
    return trailing_history(txns, DECLARED_VIEWS[D.ACCOUNT_TRANSACTION_FEATURES], account_trailing_features(rules),
                            first_end_day, last_end_day, length_days, computed_at)


def rolling_feature_dates(first_end_day: date, last_end_day: date) -> list[date]:
    first, last = as_date(first_end_day), as_date(last_end_day)
    return [first + timedelta(days=i + 1) for i in range((last - first).days + 1)]


def monthly_user_rows(spark: SparkSession, data_dir: str, first_month: date = BACKFILL_FIRST_MONTH,
                      last_month: date = BACKFILL_LAST_MONTH) -> DataFrame:
    """The monthly user history, computed and checkpointed but not stored."""
    dates = monthly_feature_dates(first_month, last_month)
    return monthly_user_history(read_transaction_feed(spark, data_dir), dates).checkpoint()


def monthly_account_rows(spark: SparkSession, data_dir: str, first_month: date = BACKFILL_FIRST_MONTH,
                         last_month: date = BACKFILL_LAST_MONTH) -> DataFrame:
    """The monthly account history, computed and checkpointed but not stored."""
    dates = monthly_feature_dates(first_month, last_month)
    return monthly_account_history(read_transaction_feed(spark, data_dir), dates).checkpoint()


# -- storing history with progress -----------------------------------------

def rolling_view(view: FeatureView) -> FeatureView:
    """The view under the name of its trailing-window table, apart from the monthly one."""
    return replace(view, name=f"{view.name}_rolling")


def completed_dates(store: FeatureStore, table: str, run: str) -> set[date]:
    """Feature dates of a table that the named run has stored."""
    log = store.read_log(PROGRESS_LOG)
    if log is None:
        return set()
    return {r[0] for r in log.where((F.col("table_name") == table) & (F.col("run_name") == run)).select("feature_date").distinct().collect()}


def store_history(store: FeatureStore, view: FeatureView, history: DataFrame, dates: list[date],
                  run: str | None = None) -> DataFrame:
    """Replace exactly `dates` of a view's table with `history`; a named run records them as done.

    Returns the computed rows.
    """
    report = store.write(view, history, mode="replace_dates", dates=dates)
    if run is not None:
        finished = datetime.now(timezone.utc)
        # Counting stored rows by partition reads no column.
        stored = dict(store.read(view).where(F.col(D.FEATURE_DATE).isin(list(dates))).groupBy(D.FEATURE_DATE).count().collect())
        store.log_rows(PROGRESS_LOG, store.spark.createDataFrame(
            [(run, view.name, d, stored.get(d, 0), finished) for d in sorted(dates)], PROGRESS_SCHEMA))
    return report.rows


def backfill(store: FeatureStore, view: FeatureView, txns: DataFrame, dates: list[date], builder,
             run: str | None = None) -> DataFrame:
    """Compute and store the windows stamped `dates`, except those that a run
    of the same name has stored already.  Returns the computed rows of the
    windows it ran (the NULL-key group included)."""
    todo = sorted(set(dates) - (completed_dates(store, view.name, run) if run is not None else set()))
    if not todo:
        return store.spark.createDataFrame([], view.table_schema())
    return store_history(store, view, builder(txns, todo), todo, run)


# -- jobs -------------------------------------------------------------------

def backfill_user_transaction_features(spark: SparkSession, data_dir: str, first_month: date = BACKFILL_FIRST_MONTH,
                                       last_month: date = BACKFILL_LAST_MONTH,
                                       computed_at: datetime = BACKFILL_COMPUTED_AT,
                                       store: FeatureStore | None = None) -> DataFrame:
    """User feature history for every calendar month in one job; returns the computed rows."""
    store = store or FeatureStore.fresh(spark)
    dates = monthly_feature_dates(first_month, last_month)
    return backfill(store, DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES], read_transaction_feed(spark, data_dir), dates,
                    lambda t, ds: monthly_user_history(t, ds, computed_at))


def backfill_account_transaction_features(spark: SparkSession, data_dir: str, first_month: date = BACKFILL_FIRST_MONTH,
                                          last_month: date = BACKFILL_LAST_MONTH,
                                          computed_at: datetime = BACKFILL_COMPUTED_AT,
                                          store: FeatureStore | None = None) -> DataFrame:
    """Account feature history for every calendar month in one job; returns the computed rows."""
    store = store or FeatureStore.fresh(spark)
    dates = monthly_feature_dates(first_month, last_month)
    return backfill(store, DECLARED_VIEWS[D.ACCOUNT_TRANSACTION_FEATURES], read_transaction_feed(spark, data_dir),
                    dates, lambda t, ds: monthly_account_history(t, ds, computed_at))


def backfill_rolling_user_features(spark: SparkSession, data_dir: str, first_end_day: date = ROLLING_FIRST_END,
                                   last_end_day: date = ROLLING_LAST_END, length_days: int = ROLLING_DAYS,
                                   computed_at: datetime = BACKFILL_COMPUTED_AT,
                                   store: FeatureStore | None = None) -> DataFrame:
    """Daily-refreshed trailing-window user history, the input of point-in-time joins."""
    store = store or FeatureStore.fresh(spark)
    history = rolling_user_history(read_transaction_feed(spark, data_dir), first_end_day, last_end_day, length_days,
                                   computed_at)
    return store_history(store, rolling_view(DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]), history,
                         rolling_feature_dates(first_end_day, last_end_day))


def customer_features_history(spark: SparkSession, data_dir: str, computed_at: datetime = BACKFILL_COMPUTED_AT,
                              store: FeatureStore | None = None) -> DataFrame:
    """Customer features of every dated snapshot, stored as one partition per date.

    With a history, customer features join events as they stood, not as they are now.
    """
    store = store or FeatureStore.fresh(spark)
    customers, accounts, entities = (read_input(spark, data_dir, name) for name in CUSTOMER_SNAPSHOTS)
    history = banking.customer_features_of_snapshots(customers, accounts, entities, computed_at)
    view = DECLARED_VIEWS[D.CUSTOMER_FEATURES]
    return store.write(replace(view, name=f"{view.name}_history"), history).rows


def backfill_rolling_account_features(spark: SparkSession, data_dir: str, first_end_day: date = ROLLING_FIRST_END,
                                      last_end_day: date = ROLLING_LAST_END, length_days: int = ROLLING_DAYS,
                                      computed_at: datetime = BACKFILL_COMPUTED_AT,
                                      store: FeatureStore | None = None) -> DataFrame:
    """Daily-refreshed trailing-window account history for joins on account keys."""
    store = store or FeatureStore.fresh(spark)
    history = rolling_account_history(read_transaction_feed(spark, data_dir), first_end_day, last_end_day,
                                      length_days, computed_at)
    return store_history(store, rolling_view(DECLARED_VIEWS[D.ACCOUNT_TRANSACTION_FEATURES]), history,
                         rolling_feature_dates(first_end_day, last_end_day))
