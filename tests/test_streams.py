"""A stream of landed files against the batch features of the same rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from featuremill.plans import banking
from featuremill.session import run_dir
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import TRANSACTION_FEED_SCHEMA, canonical_transactions, read_transaction_feed
from featuremill.streaming import daily, routing


def test_daily_account_stream_equals_batch_with_the_group_without_a_key(spark, tiny):
    feed = read_transaction_feed(spark, tiny)
    landing = run_dir(spark, "landing")
    feed.repartition(6).write.parquet(landing)
    store = FeatureStore.fresh(spark)
    daily.run_daily_stream(spark, daily.transaction_stream(spark, landing, files_per_batch=3),
                           daily.DailyFeatureStream(store, kind="account"), run_dir(spark, "stream-checkpoint"))
    found = daily.daily_result(store, "account")
    rows = banking.with_txn_day(canonical_transactions(feed)).where("txn_day is not null")
    expected = banking.account_features_from_rows(rows, F.date_add("txn_day", 1), daily.STREAM_COMPUTED_AT)
    counted = ["account_id", "feature_date", "account_transaction_count", "account_debit_transaction_count"]
    found, expected = found.select(counted).checkpoint(), expected.select(counted).checkpoint()
    assert found.where("account_id is null").count() > 0
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_training_events_never_see_a_later_customer_state(spark, tiny):
    from featuremill.plans import backfill, retrieval
    found = retrieval.training_set_with_customer_snapshot(spark, tiny)
    events = found.where("total_balance is not null").select("customer_id", "event_timestamp", "total_balance").distinct()
    history = backfill.customer_features_history(spark, tiny).select(
        F.col("customer_id").alias("c"), "feature_date", F.col("total_balance").alias("then"))
    known = events.join(history, (F.col("c") == F.col("customer_id")) & F.col("then").eqNullSafe(F.col("total_balance"))
                        & (F.col("feature_date") <= F.to_date("event_timestamp")), "left_semi")
    assert known.count() == events.count() > 0


def test_late_rows_update_their_day_and_keep_the_rest(spark, monkeypatch):
    def batch(*rows):  # payments made up for the test
        made = [(i, user, 1, datetime(2024, 3, day, 12, tzinfo=timezone.utc), amount) for i, (user, day, amount) in enumerate(rows)]
        slim = spark.createDataFrame(made, "transaction_id long, customer_number long, account_id long, transaction_date timestamp, amount double")
        return slim.select([F.col(f.name) if f.name in slim.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in TRANSACTION_FEED_SCHEMA.fields])

    store = FeatureStore.fresh(spark)
    handler = daily.DailyFeatureStream(store)
    first, late = batch((1, 1, 5.0), (2, 1, 7.0), (None, 1, 9.0), (1, 3, 2.0)), batch((1, 1, 4.0))
    # Landed rows are stored once, in their table.
    monkeypatch.setattr(type(first), "checkpoint", lambda self, *a: pytest.fail("rows are stored twice"))
    handler(first, 0)
    handler(late, 1)
    handler(late, 1)  # a batch that is replayed counts once
    rows = store.read(handler.view).select("user_id", F.day("feature_date"), "total_transaction_amount").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 9.0), (1, 4, 2.0), (2, 2, 7.0)]


def _payments(spark, *rows):
    """Landed payments of (user, day of March, amount, counterparty, country), made up for the test."""
    made = [(i, user, 1, datetime(2024, 3, day, 12, tzinfo=timezone.utc), *rest) for i, (user, day, *rest) in enumerate(rows)]
    slim = spark.createDataFrame(made, "transaction_id long, customer_number long, account_id long, transaction_date timestamp, "
                                       "amount double, merchant_name string, location_country string")
    return slim.select([F.col(f.name) if f.name in slim.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in TRANSACTION_FEED_SCHEMA.fields])


def test_distinct_values_of_a_day_are_counted_without_sets(spark):
    rows = banking.with_txn_day(_payments(spark, (1, 1, 5.0, "a", "US"), (1, 1, 5.0, "a", None), (1, 1, 7.0, "b", "US"),
                                          (None, 1, 2.0, None, "US"), (1, 2, 1.0, "a", "FR")))
    stamp = F.date_add("txn_day", 1)
    slow, fast = (banking.user_features_from_rows(rows, stamp, stamp, daily.STREAM_COMPUTED_AT, small_groups=small) for small in (False, True))
    counts = fast.select("user_id", F.day("feature_date"), "unique_counterparties", "unique_countries", "unique_channels")
    assert {tuple(r) for r in counts.collect()} == {(1, 2, 2, 1, 0), (1, 3, 1, 1, 0), (None, 2, 0, 1, 0)}
    assert fast.exceptAll(slow).count() == slow.exceptAll(fast).count() == 0
    assert "ObjectHashAggregate" not in fast._jdf.queryExecution().executedPlan().toString()


def test_streamed_events_read_only_the_dates_they_can_see(spark, monkeypatch):
    store = FeatureStore.fresh(spark)
    daily.DailyFeatureStream(store)(_payments(spark, (1, 1, 5.0, "a", "US"), (1, 9, 7.0, "a", "US"), (2, 9, 9.0, "a", "US")), 0)
    read = []
    monkeypatch.setattr(store, "replace_partitions", lambda table, df, by: read.append(df))
    made = [(1, 1, 1, 1, datetime(2024, 3, 5, tzinfo=timezone.utc), 0), (2, 2, 2, 2, datetime(2024, 3, 5, tzinfo=timezone.utc), 0)]
    routing.PointInTimeStream(store, ["total_transaction_amount"])(spark.createDataFrame(made, routing.SPINE_STREAM_SCHEMA), 0)
    assert {(r.row_id, r.total_transaction_amount) for r in read[0].collect()} == {(1, 5.0), (2, None)}
    assert not [f for f in read[0].inputFiles() if "feature_date=2024-03-10" in f]


def test_snapshot_takes_rows_from_the_daily_table(spark, monkeypatch):
    store = FeatureStore.fresh(spark)
    handler = daily.DailyFeatureStream(store, snapshot=True)
    frame = type(spark.range(0))
    stored, keep = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: stored.append(1) or keep(self, *a))
    handler(_payments(spark, (1, 1, 5.0, "a", "US"), (1, 3, 7.0, "a", "US"), (2, 1, 9.0, "a", "US")), 0)
    assert not stored  # a day's features are computed and written once
    handler(_payments(spark, (1, 1, 4.0, "a", "US"), (2, 1, 1.0, "a", "US")), 1)
    found = daily.snapshot_result(store).select("user_id", F.day("feature_date"), "total_transaction_amount").collect()
    assert sorted(map(tuple, found)) == [(1, 4, 7.0), (2, 2, 10.0)]


def test_landed_rows_are_gathered_by_day(spark):
    store = FeatureStore.fresh(spark)
    handler = daily.DailyFeatureStream(store)
    made = [(user, day, 1.0, "a", "US") for user in range(40) for day in (1, 2, 3)]
    handler(_payments(spark, *made).repartition(6), 0)
    landed = store.table(handler.raw_table)
    assert landed.count() == len(made)
    assert len(landed.inputFiles()) == 3  # one for each day, not one for each day and task
    assert store.read(handler.view).where("transaction_count = 1").count() == len(made)
