"""Views, periods and tables that change: new views and features, other years, snapshots merged by bucket."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS, Feature, FeatureView
from featuremill.plans import backfill, payments
from featuremill.plans.views import Events, stored_source
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import SchemaMismatch

USER = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]
SCORES = FeatureView("scores", "user", "user_id", "scores", "feature_date", 30, (Feature("score", "DOUBLE"),))
AT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def scores(spark, rows):
    """Made-up rows of the view `scores`: (user_id, day of January 2024, score)."""
    return spark.createDataFrame([(k, d and date(2024, 1, d), v, AT) for k, d, v in rows],
                                 "user_id long, feature_date date, score double, computed_at timestamp")


def test_writes_count_what_they_store_and_refuse(spark):
    store = FeatureStore.fresh(spark)
    report = store.write(SCORES, scores(spark, [(1, 5, 1.0), (2, 5, None), (None, 6, 3.0), (4, 7, 4.0)]))
    assert (report.rows_written, report.null_key_rows, report.feature_dates) == (3, 1, (date(2024, 1, 5), date(2024, 1, 7)))
    assert {r.user_id for r in report.rows.collect()} == {1, 2, 4, None}
    nothing = store.write(SCORES, scores(spark, []), dates=[date(2024, 1, 7)])
    assert (nothing.rows_written, nothing.feature_dates, store.partitions(SCORES)) == (0, (), [date(2024, 1, 5)])


def test_a_new_feature_becomes_a_column(spark):
    store = FeatureStore.fresh(spark)
    store.write(SCORES, scores(spark, [(1, 5, 1.0)]))
    wider = replace(SCORES, features=(Feature("rank", "INT64"), *SCORES.features))
    assert store.read(wider).first()["rank"] is None  # before any write with it
    store.write(wider, scores(spark, [(1, 6, 2.0)]).withColumn("rank", F.lit(7).cast("long")))
    assert {(r.feature_date.day, r.score, r["rank"]) for r in store.read(wider).collect()} == {(5, 1.0, None), (6, 2.0, 7)}
    store.write(SCORES, scores(spark, [(1, 7, 3.0)]))  # a job that does not know the feature yet
    assert store.read(wider).where("feature_date = '2024-01-07'").first()["rank"] is None
    with pytest.raises(SchemaMismatch, match="score"):
        store.write(replace(SCORES, features=(Feature("score", "STRING"),)), scores(spark, [(1, 8, 3.0)]))


def test_windows_before_a_transaction_include_their_far_end(spark):
    # Made-up transactions of one user: (id, time, amount, counterparty).
    noon = datetime(2024, 3, 31, 12, tzinfo=timezone.utc)
    day, tick = timedelta(days=1), timedelta(microseconds=1)
    rows = [(1, noon - 30 * day - tick, 100.0, "a"), (2, noon - 30 * day, 50.0, "b"), (3, noon - day - tick, None, "a"),
            (4, noon - day, 1.005, "c"), (5, noon - tick, 2.0, None), (6, noon, 3.0, "c"), (7, noon, 4.0, "d")]
    txns = spark.createDataFrame([(i, 9, t, a, c) for i, t, a, c in rows],
                                 "transaction_id long, user_id long, transaction_date timestamp, amount double, counterparty_name string")
    found = {r.transaction_id: r for r in payments.transaction_features(txns).collect()}
    for i in (6, 7):  # equal times do not see each other
        r = found[i]
        assert (r.user_transaction_count_24h, r.user_transaction_count_30d, r.user_max_amount_30d) == (2, 4, 50.0)
        assert r.user_total_amount_24h == pytest.approx(3.0, abs=0.011)
    assert [found[i].is_new_counterparty for i in range(1, 8)] == [True, True, False, True, None, False, True]
    assert (found[1].user_transaction_count_30d, found[1].user_total_amount_24h, found[1].previous_transaction_date) == (0, None, None)


def test_months_apart_are_separate_ranges_of_the_scan(spark, tiny):
    txns = spark.read.parquet(f"{tiny}/bank_transactions.parquet")
    plan = backfill.monthly_user_history(txns, [date(2024, 2, 1), date(2025, 1, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(" in plan


def test_transactions_are_copied_without_their_names(spark, capsys):
    rows = spark.createDataFrame([(1, 1, datetime(2024, 3, 1, tzinfo=timezone.utc), 2.0, "shop")],
                                 "transaction_id long, user_id long, transaction_date timestamp, amount double, counterparty_name string")
    payments.transaction_features(rows).explain()
    copies = [line for line in capsys.readouterr().out.splitlines() if "Generate explode" in line]
    assert copies and not any("counterparty_name" in line for line in copies)


def test_a_stored_history_with_one_row_per_date_is_not_aggregated(spark, capsys):
    store = FeatureStore.fresh(spark)
    store.write(SCORES, scores(spark, [(1, 2, 5.0)]))
    source = stored_source(store, SCORES, unique=True)
    events = spark.createDataFrame([(1, datetime(2024, 1, 3, tzinfo=timezone.utc))], "user_id long, at timestamp")
    found = source.attach(Events.of(events, "at"), "user_id", SCORES, {"score": "score"}, None)
    assert found.first().score == 5.0
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out
