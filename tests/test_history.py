"""Backfills against DuckDB statements and against per-window runs."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from featuremill.operators import rolling
from featuremill.operators.rolling import TrailingFeatures, trailing_windows
from featuremill.operators.windows import RunWindow
from featuremill.plans import backfill, banking
from featuremill.sources.tables import TRANSACTION_FEED_SCHEMA, read_transaction_feed
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import plan_sql


def test_monthly_account_history_matches_sql(spark, odd):
    assert_matches_sql(backfill.backfill_account_transaction_features(spark, odd),
                       plan_sql("monthly_account_history.sql"), odd)


def test_rolling_user_history_matches_brute_force(spark, sf001):
    assert_matches_sql(backfill.backfill_rolling_user_features(spark, sf001),
                       plan_sql("rolling_user_history.sql"), sf001)


def test_backfill_equals_single_window_runs(spark, tiny):
    txns = read_transaction_feed(spark, tiny)
    dates = [date(2024, 4, 1), date(2024, 8, 1)]
    history = backfill.monthly_user_history(txns, dates)
    for fd in dates:
        start = date(fd.year, fd.month - 1, 1)
        end = date(fd.year, fd.month, 1).fromordinal(fd.toordinal() - 1)
        run = RunWindow(start, end, fd, backfill.BACKFILL_COMPUTED_AT, stamp="available")
        single = banking.user_transaction_features(txns, run)
        part = history.where(F.col("feature_date") == F.lit(fd))
        assert_rows_equal(part.columns, [tuple(r) for r in part.collect()],
                          single.columns, [tuple(r) for r in single.collect()])


def test_rolling_account_counts_add_up(spark, tiny):
    txns = read_transaction_feed(spark, tiny)
    rolling = backfill.rolling_account_history(txns, date(2024, 3, 30), date(2024, 3, 30))
    total = rolling.agg(F.sum("account_transaction_count")).first()[0]
    window = txns.where((F.col("transaction_date") >= F.lit(datetime(2024, 3, 1, tzinfo=timezone.utc)))
                        & (F.col("transaction_date") < F.lit(datetime(2024, 3, 31, tzinfo=timezone.utc)))).count()
    assert total == window


def _payments(spark, days_by_user):
    rows = [(user, datetime(2024, 3, day, 12, tzinfo=timezone.utc), date(2024, 3, day), float(day), "shop")
            for user, days in days_by_user.items() for day in days]
    return spark.createDataFrame(rows, "user_id long, transaction_date timestamp, txn_day date, amount double, name string")


def _totals():
    return TrailingFeatures("user_id", daily={"_sum": F.sum("amount")}, merged={"total": F.sum("_sum")}, distinct={"names": "name"},
                            derived=lambda: {"n": F.col("_n"), "age": F.datediff("feature_date", "_last_day")})


def test_trailing_windows_follow_days_that_enter_and_leave(spark):
    rows = _payments(spark, {1: [1, 3, 3, 9], None: [5]})
    found = trailing_windows(rows, _totals(), date(2024, 3, 2), date(2024, 3, 12), 3)
    assert sorted((r.user_id or 0, r.feature_date.day, r.total, r.names, r.n, r.age) for r in found.collect()) == [
        (0, 6, 5.0, 1, 1, 1), (0, 7, 5.0, 1, 1, 2), (0, 8, 5.0, 1, 1, 3),
        (1, 3, 1.0, 1, 1, 2), (1, 4, 7.0, 1, 3, 1), (1, 5, 6.0, 1, 2, 2), (1, 6, 6.0, 1, 2, 3),
        (1, 10, 9.0, 1, 1, 1), (1, 11, 9.0, 1, 1, 2), (1, 12, 9.0, 1, 1, 3)]


def test_trailing_windows_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 10)
    rows = _payments(spark, {user: [1, 2, 3, 4] for user in range(10)})
    assert trailing_windows(rows, _totals(), date(2024, 3, 2), date(2024, 3, 12), 3).rdd.getNumPartitions() == 4


def _landed(spark, count):
    """Payments of as many users, made up for the test, as landed rows."""
    rows = spark.range(count).select(F.col("id").alias("customer_number"), F.col("id").alias("account_id"), F.lit(1.0).alias("amount"),
                                     F.lit(datetime(2024, 3, 1, tzinfo=timezone.utc)).alias("transaction_date"))
    return rows.select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in TRANSACTION_FEED_SCHEMA.fields])


def test_account_history_uses_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 10)
    history = backfill.rolling_account_history(_landed(spark, 30), date(2024, 3, 1), date(2024, 3, 2))
    assert history.rdd.getNumPartitions() == 3 and history.count() == 60
