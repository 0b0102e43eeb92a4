"""Features of any declared view: the caller's own events, stored snapshots, catalog tables, other formats."""

from datetime import date, datetime, timezone

import pytest

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS
from featuremill.operators.ranks import cumulative_counts
from featuremill.plans.monitoring import label_strength
from featuremill.plans.retrieval import attach_features, resolve_references
from featuremill.plans.views import FeatureViews, HistorySource


def test_events_with_their_own_column_names_see_no_later_customer_row(spark):
    refs = resolve_references(["customer_features:customer_risk_score", "account_risk_features:account_age_days"],
                              DECLARED_VIEWS)
    # Customers, accounts and events made up for the test.
    customer = DECLARED_VIEWS[D.CUSTOMER_FEATURES]
    blank = {f.name: None for f in customer.table_schema().fields}
    customers = spark.createDataFrame(
        [blank | {"customer_id": 1, "feature_date": date(2024, m, 1), "customer_risk_score": float(m)} for m in (3, 4)],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in customer.table_schema().fields))
    account = DECLARED_VIEWS[D.ACCOUNT_RISK_FEATURES]
    accounts = spark.createDataFrame(
        [(7, date(2024, 3, 1), *[None] * len(account.features))],
        "account_id long, open_date date, " + ", ".join(f"{f.name} {f.spark_type.simpleString()}" for f in account.features))
    events = spark.createDataFrame(
        [("a", 1, 7, datetime(2024, 3, 30, 12, tzinfo=timezone.utc)), ("b", 1, None, datetime(2024, 4, 2, tzinfo=timezone.utc)),
         ("c", None, 8, datetime(2024, 2, 1, tzinfo=timezone.utc))], "event string, owner long, acct long, seen timestamp")
    views = FeatureViews({customer.name: (customer, HistorySource(lambda read, first, last: customers)),
                          account.name: (account, HistorySource(lambda read, first, last: accounts, "open_date"))})
    out = attach_features(events, "seen", refs, views, None, {"customer_id": "owner", "account_id": "acct"})
    assert {r.event: (r.customer_risk_score, r.account_age_days) for r in out.collect()} == {
        "a": (3.0, 29), "b": (4.0, None), "c": (None, None)}
    with pytest.raises(ValueError):
        attach_features(events.withColumnRenamed("event", "customer_risk_score"), "seen", refs, views, None)


def test_cumulative_counts_are_exact_for_any_number_of_ranges(spark):
    values = [float("-inf"), -2.0, 0.0, 0.5, 3.0, 8.0, float("inf"), float("nan")]
    rows = spark.createDataFrame([("g", v, i + 1) for i, v in enumerate(values)] + [("g", None, 99), ("h", None, 1)],
                                 "g string, v double, n long")
    for ranges in (2, 3, 100):
        out = {r.n: (r.below_n, r.total_n) for r in cumulative_counts(rows, ["g"], "v", ["n"], ranges).collect()}
        assert out == {i + 1: (i * (i + 1) // 2, 36) for i in range(8)}


def test_label_strength_of_full_no_and_missing_separation(spark):
    events = spark.createDataFrame([(1, 5.0, 1.0, None), (1, 4.0, 1.0, None), (0, 1.0, 1.0, None), (0, 2.0, 1.0, 3.0)],
                                   "label int, full double, none double, rare double")
    out = {r.feature_name: (r.event_count, r.fraud_count, r.auc) for r in label_strength(events, ["full", "none", "rare"]).collect()}
    assert out == {"full": (4, 2, 1.0), "none": (4, 2, 0.5), "rare": (1, 0, None)}
