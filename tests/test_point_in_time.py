"""Point-in-time join: hand-worked edges, a DuckDB statement and properties."""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from featuremill.operators.asof import point_in_time_join
from featuremill.plans import retrieval
from tests.compare import assert_matches_sql
from tests.helpers import plan_sql


def utc(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


# Feature history and spine rows made up for the test.
HISTORY = [
    (1, date(2025, 1, 1), utc("2025-01-01 01:00:00"), 10.0),
    (1, date(2025, 1, 1), utc("2025-01-01 02:00:00"), 11.0),
    (1, date(2025, 3, 1), utc("2025-03-01 01:00:00"), 20.0),
    (1, date(2025, 3, 5), utc("2025-03-05 01:00:00"), None),
    (None, date(2025, 3, 1), utc("2025-03-01 01:00:00"), 99.0),
]
SPINE = [
    (1, 1, utc("2024-12-31 23:59:59"), None),   # only future rows exist
    (2, 1, utc("2025-01-01 00:00:00"), 11.0),   # equal time matches; later computed_at wins
    (3, 1, utc("2025-01-31 00:00:00"), 11.0),   # age equals the TTL
    (4, 1, utc("2025-01-31 00:00:01"), None),   # one second past the TTL
    (5, 1, utc("2025-03-02 00:00:00"), 20.0),   # newest earlier row
    (6, 1, utc("2025-03-02 00:00:00"), 20.0),   # repeated key and time is kept
    (7, 1, utc("2025-03-06 00:00:00"), None),   # newest row holds NULL; no fallback
    (8, 2, utc("2025-03-02 00:00:00"), None),   # unknown key
    (9, None, utc("2025-03-02 00:00:00"), None),  # NULL key never matches
]


def test_hand_worked_edges(spark):
    history = spark.createDataFrame(HISTORY, "user_id long, feature_date date, computed_at timestamp, v double")
    spine = spark.createDataFrame(SPINE, "row_id long, user_id long, event_timestamp timestamp, expected double")
    spine = spine.unionByName(spine.where("row_id = 6"))
    for width in (1, 3, 30):
        out = point_in_time_join(spine, "user_id", "event_timestamp", history, "user_id", "feature_date", ["v"],
                                 timedelta(days=30), bucket_days=width).collect()
        assert len(out) == len(SPINE) + 1
        for r in out:
            assert r["v"] == r["expected"], (width, r)


def test_without_ttl_the_newest_earlier_row_wins(spark):
    history = spark.createDataFrame(HISTORY, "user_id long, feature_date date, computed_at timestamp, v double")
    spine = spark.createDataFrame([(1, 1, utc("2025-02-20 00:00:00"))], "row_id long, user_id long, event_timestamp timestamp")
    out = point_in_time_join(spine, "user_id", "event_timestamp", history, "user_id", "feature_date", ["v"], None).first()
    assert out["v"] == 11.0


def test_user_features_match_sql(spark, sf001):
    df = retrieval.point_in_time_join_user_features(spark, sf001)
    assert_matches_sql(df, plan_sql("point_in_time_user_features.sql"), sf001)


def test_later_history_does_not_change_the_result(spark, tiny):
    from featuremill.definitions import DECLARED_VIEWS
    from featuremill.plans import backfill
    from featuremill.sources.tables import read_input

    history = backfill.rolling_user_history(backfill.read_transaction_feed(spark, tiny))
    spine = read_input(spark, tiny, "training_spine").select("row_id", "user_id", "event_timestamp")
    view = DECLARED_VIEWS["user_transaction_features"]
    last = spine.agg(F.max("event_timestamp")).first()[0]
    full = retrieval.join_view(spine, "user_id", "event_timestamp", history, view, ["transaction_count"])
    cut = retrieval.join_view(spine, "user_id", "event_timestamp",
                              history.where(F.col("feature_date") <= F.lit(last.date())), view, ["transaction_count"])
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, cut.collect()), key=repr)
    assert full.count() == spine.count()


def test_unknown_reference_fails(spark, tiny):
    import pytest

    with pytest.raises(KeyError):
        retrieval.select_feature_references(spark, tiny, refs=("account_features:account_balance",))
    with pytest.raises(ValueError):
        retrieval.select_feature_references(spark, tiny, refs=("user_transaction_features:transaction_count",
                                                               "user_transaction_features:transaction_count"))


def test_copied_intervals_are_not_broadcast(spark, capsys):
    history = spark.createDataFrame(HISTORY, "user_id long, feature_date date, computed_at timestamp, v double")
    spine = spark.createDataFrame(SPINE, "row_id long, user_id long, event_timestamp timestamp, expected double")
    point_in_time_join(spine, "user_id", "event_timestamp", history, "user_id", "feature_date", ["v"], timedelta(days=30)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_history_moves_once_and_rows_are_seen_from_later_buckets(spark):
    def day(d):
        return datetime(2024, 3, d, tzinfo=timezone.utc)

    history = spark.createDataFrame([(1, date(2024, 3, d), d) for d in (1, 2, 20)] + [(2, date(2024, 3, 1), 1)],
                                    "user_id long, feature_date date, n int")
    spine = spark.createDataFrame([(1, day(12)), (1, day(12)), (1, day(13)), (1, day(21)), (2, day(12)), (None, day(2))],
                                  "user_id long, at timestamp")
    found = point_in_time_join(spine, "user_id", "at", history, "user_id", "feature_date", ["n"], timedelta(days=10), unique_history=True)
    assert sorted((r.user_id or 0, r["at"].day, r.n or 0) for r in found.collect()) == [
        (0, 2, 0), (1, 12, 2), (1, 12, 2), (1, 13, 0), (1, 21, 20), (2, 12, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert len(re.findall(r"Exchange hashpartitioning\(_hk", plan)) == 1
