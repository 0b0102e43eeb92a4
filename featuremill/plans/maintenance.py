"""Table maintenance: replace, append, idempotent reruns, recomputing
windows touched by late rows, and the scheduled daily refresh."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS
from featuremill.operators.windows import RunWindow, next_month
from featuremill.plans import backfill, banking, compute, reports, serving
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import read_transaction_feed

USER_VIEW = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]
HIGH_WATER_LOG = "ingest_high_water_mark"


def _with_history(spark: SparkSession, data_dir: str, store: FeatureStore | None) -> FeatureStore:
    store = store or FeatureStore.fresh(spark)
    backfill.backfill_user_transaction_features(spark, data_dir, store=store)
    return store


def _march(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunWindow(compute.RUN_START, compute.RUN_END, compute.RUN_AS_OF, compute.RUN_COMPUTED_AT)
    return banking.user_transaction_features(read_transaction_feed(spark, data_dir), run)


def overwrite_feature_table(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Replace the whole user table (holding the monthly history) with one window's rows."""
    store = _with_history(spark, data_dir, store)
    store.write(USER_VIEW, _march(spark, data_dir), mode="overwrite")
    return store.read(USER_VIEW)


def append_feature_rows(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Append one window's rows to the user table, leaving the stored rows alone."""
    store = _with_history(spark, data_dir, store)
    store.write(USER_VIEW, _march(spark, data_dir), mode="append")
    return store.read(USER_VIEW)


def recompute_months(store: FeatureStore, txns: DataFrame, feature_dates: list[date]) -> None:
    """Recompute the monthly user windows stamped `feature_dates`, replacing exactly those dates."""
    history = backfill.monthly_user_history(txns, feature_dates)
    store.write(USER_VIEW, history, mode="replace_dates", dates=list(feature_dates))


def rerun_window_idempotent(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Rerun March 2024 twice and an empty June 2023 once; the table ends as it started."""
    store = _with_history(spark, data_dir, store)
    txns = read_transaction_feed(spark, data_dir)
    for dates in ([date(2024, 4, 1)], [date(2024, 4, 1)], [date(2023, 7, 1)]):
        recompute_months(store, txns, dates)
    return store.read(USER_VIEW)


RECOMPUTE_SCHEMA = T.StructType([
    T.StructField("feature_date", T.DateType()),
    T.StructField("arrived_rows", T.LongType()),
    T.StructField("user_rows", T.LongType()),
])


def recompute_late_windows(store: FeatureStore, txns: DataFrame, since: datetime | None = None) -> DataFrame:
    """Recompute the monthly user windows that rows arriving at or after `since` touch.

    Without `since`, a run goes on from the newest arrival that the last run saw.
    Touched months are found from arrival time; each is recomputed from all
    rows and only those dates are replaced.  The new arrival high-water mark
    is recorded for the next run.  Returns, per recomputed month, the rows
    that arrived and the rows stored afterwards.
    """
    since = since or last_high_water_mark(store)
    if since is None:
        raise ValueError("no earlier run is recorded; say since when rows count as late")
    since = since if since.tzinfo else since.astimezone(timezone.utc)
    arrived = banking.with_txn_day(txns.where(F.col("ingested_at") >= F.lit(since)))
    touched_counts = (arrived.where(F.col("txn_day").isNotNull())
                      .groupBy(next_month(F.col("txn_day")).alias(D.FEATURE_DATE)).count().collect())
    touched = {r[0]: r[1] for r in touched_counts}
    if touched:
        recompute_months(store, txns, sorted(touched))
    mark = arrived.agg(F.max("ingested_at")).first()[0] or since
    store.log_rows(HIGH_WATER_LOG, store.spark.createDataFrame(
        [(mark, datetime.now(timezone.utc))], "high_water_mark timestamp, recorded_at timestamp"))
    stored = (store.read(USER_VIEW).where(F.col(D.FEATURE_DATE).isin(list(touched) or [date(1, 1, 1)]))
              .groupBy(D.FEATURE_DATE).count().collect())
    stored_counts = {r[0]: r[1] for r in stored}
    rows = [(d, int(n), int(stored_counts.get(d, 0))) for d, n in sorted(touched.items())]
    return store.spark.createDataFrame(rows, RECOMPUTE_SCHEMA)


def last_high_water_mark(store: FeatureStore) -> datetime | None:
    log = store.read_log(HIGH_WATER_LOG)
    return None if log is None else log.agg(F.max("high_water_mark")).first()[0]


# -- scheduled daily run ------------------------------------------------------

REFRESH_DAY = date(2024, 12, 31)
FRESHNESS_TABLE = "feature_freshness"


def daily_feature_refresh(spark: SparkSession, data_dir: str, day: date = REFRESH_DAY,
                          as_of: date | None = None, computed_at: datetime | None = None,
                          store: FeatureStore | None = None) -> DataFrame:
    """Compute all families for one day, merge the day's rows into every
    view's snapshot, then store the feature freshness report as of `as_of`.

    Rerunning the same day changes nothing: partitions are replaced, and a
    snapshot row gives way only to a newer one or to itself computed again.
    """
    store = store or FeatureStore.fresh(spark)
    as_of = as_of or day + timedelta(days=1)
    as_of_time = datetime.combine(as_of, datetime.min.time(), tzinfo=timezone.utc)
    report = compute.compute_all_features(spark, data_dir, day, day, as_of, computed_at or as_of_time, store=store)
    for row in report.collect():
        view, stamp = DECLARED_VIEWS[row["table_name"]], row["feature_date"]
        serving.materialize_view(store, view, store.read(view), stamp, stamp)
    fresh = reports.feature_freshness_report(spark, data_dir, as_of_time)
    store.replace_partitions(FRESHNESS_TABLE, fresh.withColumn("as_of_date", F.lit(as_of)), ["as_of_date"])
    return report
