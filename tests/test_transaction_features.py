"""User and account transaction features: hand-worked rows and DuckDB statements."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import types as T

from featuremill.operators.windows import RunWindow
from featuremill.plans import banking, compute

FEED = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("customer_number", T.LongType()),
    T.StructField("account_id", T.LongType()), T.StructField("transaction_date", T.TimestampType()),
    T.StructField("amount", T.DoubleType()), T.StructField("is_p2p_transaction", T.IntegerType()),
    T.StructField("is_zelle_transaction", T.StringType()), T.StructField("debit_credit_indicator", T.StringType()),
    T.StructField("merchant_name", T.StringType()), T.StructField("location_country", T.StringType()),
    T.StructField("channel", T.StringType()),
])


def ts(d):
    return None if d is None else datetime.fromisoformat(d).replace(tzinfo=timezone.utc)


# Invented transactions covering both window ends, the exact threshold, case-sensitive
# flags, NULL amount, country, key and date, a negative amount and one-row groups.
ROWS = [
    (1, 1, 10, ts("2025-01-01"), 99.5, 1, "Y", "D", "A", "US", "web"),
    (2, 1, 10, ts("2025-01-04"), 10000.0, 0, "N", "C", "B", "GB", "web"),
    (3, 1, 11, ts("2025-01-10T23:59:59"), 10000.5, 1, "y", "D", "A", None, "app"),
    (4, 1, 11, ts("2025-01-10"), None, None, None, "X", None, "us", None),
    (5, 1, 10, ts("2025-01-11"), 999.0, 1, "Y", "D", "C", "FR", "atm"),
    (6, 2, 20, ts("2025-01-05"), -50.0, 0, "N", "C", "A", "US", "web"),
    (7, 3, 30, ts("2025-01-02"), None, 0, "N", None, None, None, None),
    (8, None, None, ts("2025-01-03"), 5.0, 0, "N", "D", "A", "US", "web"),
    (9, 4, 40, None, 7.0, 0, "N", "D", "A", "US", "web"),
    (10, 5, 50, ts("2024-12-31T23:59:59"), 7.0, 0, "N", "D", "A", "US", "web"),
]
RUN = RunWindow(date(2025, 1, 1), date(2025, 1, 10), date(2025, 1, 15), datetime(2025, 1, 15, tzinfo=timezone.utc))


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(ROWS, FEED)


def test_user_features_hand_worked(feed):
    out = {r["user_id"]: r for r in banking.user_transaction_features(feed, RUN).collect()}
    assert set(out) == {1, 2, 3, None}
    u1 = out[1]
    assert (u1.total_transaction_amount, u1.transaction_count, u1.avg_transaction_amount) == (20100.0, 4, 6700.0)
    assert (u1.max_transaction_amount, u1.min_transaction_amount) == (10000.5, 99.5)
    assert (u1.p2p_transaction_count, u1.zelle_transaction_count, u1.p2p_transaction_ratio) == (2, 1, 0.5)
    assert (u1.unique_counterparties, u1.unique_countries, u1.unique_channels) == (2, 3, 2)
    assert (u1.days_since_last_transaction, u1.transaction_frequency_days) == (5, 3.0)
    assert (u1.high_amount_transaction_count, u1.international_transaction_count) == (1, 2)
    u3 = out[3]
    assert u3.total_transaction_amount is None and u3.avg_transaction_amount is None and u3.transaction_count == 1
    assert (u3.unique_counterparties, u3.days_since_last_transaction, u3.transaction_frequency_days) == (0, 13, 0.0)
    assert out[None].total_transaction_amount == 5.0
    assert out[2].days_since_last_transaction == 10


def test_account_features_hand_worked(feed):
    out = {r["account_id"]: r for r in banking.account_transaction_features(feed, RUN).collect()}
    assert out[10].account_total_transaction_amount == 10099.5
    assert (out[10].account_debit_transaction_count, out[10].account_credit_transaction_count) == (1, 1)
    assert (out[11].account_debit_transaction_count, out[11].account_credit_transaction_count) == (1, 0)
    assert out[11].account_high_amount_transaction_count == 1
    assert out[30].account_avg_transaction_amount is None
    assert out[None].account_debit_transaction_count == 1


def test_reversed_window_is_rejected():
    with pytest.raises(ValueError):
        RunWindow(date(2025, 1, 2), date(2025, 1, 1), date(2025, 1, 3), datetime(2025, 1, 3))


def test_null_key_group_is_returned_but_not_stored(spark, tiny):
    from featuremill.definitions import DECLARED_VIEWS
    from featuremill.sources.catalog import FeatureStore

    store = FeatureStore.fresh(spark)
    df = compute.compute_user_transaction_features(spark, tiny, store=store)
    stored = store.read(DECLARED_VIEWS["user_transaction_features"])
    assert stored.where("user_id IS NULL").count() == 0
    assert stored.count() == df.where("user_id IS NOT NULL").count()
    assert stored.schema == DECLARED_VIEWS["user_transaction_features"].table_schema() or \
        [f.dataType for f in stored.schema.fields] == \
        [f.dataType for f in DECLARED_VIEWS["user_transaction_features"].table_schema().fields]
