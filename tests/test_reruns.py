"""Jobs run twice on one store."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS
from featuremill.operators.windows import RunWindow
from featuremill.plans import backfill, banking, compute, maintenance, retrieval
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import read_transaction_feed

USER = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]


def test_backfills_and_training_sets_repeat_in_full(spark, tiny):
    store = FeatureStore.fresh(spark)
    first = backfill.backfill_account_transaction_features(spark, tiny, store=store).count()
    filled = [retrieval.build_training_set(spark, tiny, store=store).where("account_transaction_count is not null").count()
              for _ in range(2)]
    assert filled[0] == filled[1] > 0
    assert backfill.backfill_account_transaction_features(spark, tiny, store=store).count() == first > 0


def test_a_named_run_resumes_and_others_do_not(spark, tiny):
    store, txns = FeatureStore.fresh(spark), read_transaction_feed(spark, tiny)
    dates = backfill.monthly_feature_dates(date(2024, 1, 1), date(2024, 3, 1))
    backfill.backfill(store, USER, txns, dates[:2], backfill.monthly_user_history, run="a")
    again = backfill.backfill(store, USER, txns, dates, backfill.monthly_user_history, run="a")
    assert {r[0] for r in again.select("feature_date").distinct().collect()} == {dates[2]}
    other = backfill.backfill(store, USER, txns, dates, backfill.monthly_user_history, run="b")
    assert {r[0] for r in other.select("feature_date").distinct().collect()} == set(dates)


def test_a_window_that_comes_out_empty_is_cleared_and_reported(spark, tiny):
    store = FeatureStore.fresh(spark)
    run = RunWindow(date(2023, 3, 1), date(2023, 3, 31), date(2023, 4, 1), datetime(2023, 4, 1, tzinfo=timezone.utc))
    old = banking.user_transaction_features(read_transaction_feed(spark, tiny), RunWindow(
        compute.RUN_START, compute.RUN_END, compute.RUN_AS_OF, compute.RUN_COMPUTED_AT))
    store.write(USER, old.withColumn("feature_date", F.lit(run.feature_date)))
    assert store.partitions(USER) == [run.feature_date]
    report = compute.compute_all_features(spark, tiny, run.start, run.end, run.as_of, run.computed_at,
                                          families=("transaction",), store=store)
    assert {(r.feature_date, r.rows_written) for r in report.collect()} == {(run.feature_date, 0)}
    assert store.partitions(USER) == []


def test_late_rows_go_on_from_the_last_arrival_seen(spark, tiny):
    store, txns = FeatureStore.fresh(spark), read_transaction_feed(spark, tiny)
    maintenance.recompute_late_windows(store, txns, datetime(2024, 12, 1, tzinfo=timezone.utc))
    newest = txns.agg(F.max("ingested_at")).first()[0]
    assert maintenance.last_high_water_mark(store) == newest
    assert maintenance.recompute_late_windows(store, txns).agg(F.sum("arrived_rows")).first()[0] <= txns.where(
        F.col("ingested_at") >= F.lit(newest)).count()


def test_user_features_do_not_copy_rows_for_distinct_counts(spark, tiny):
    txns = read_transaction_feed(spark, tiny)
    run = RunWindow(compute.RUN_START, compute.RUN_END, compute.RUN_AS_OF, compute.RUN_COMPUTED_AT)
    plan = banking.user_transaction_features(txns, run)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_trailing_windows_do_not_move_rows_after_the_fan_out(spark, tiny):
    history = backfill.rolling_user_history(read_transaction_feed(spark, tiny))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("explode(sequence(")]
