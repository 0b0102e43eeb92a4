"""Customer features by hand, and the store's write modes and snapshots."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from featuremill.definitions import DECLARED_VIEWS
from featuremill.plans import backfill, banking, maintenance
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import read_transaction_feed


def test_customer_features_hand_worked(spark):
    # Customers, accounts and risk records made up for the test.
    customers = spark.createDataFrame([(1, date(2024, 1, 15)), (2, date(2025, 1, 15)), (3, None)],
                                      "customer_id long, created_date date")
    accounts = spark.createDataFrame([
        (10, 1, "ACTIVE", 100.0), (11, 1, "active", None), (12, 1, "CLOSED", -40.0),
        (30, 3, "ACTIVE", None), (90, 9, "ACTIVE", 1.0)],
        "account_id long, customer_id long, account_status string, balance double")
    entities = spark.createDataFrame([(1, 0.25, 2, "retail"), (3, 0.5, 3, "retail"), (3, 0.75, 4, "business")],
                                     "customer_entity_id long, risk_score double, risk_rating long, customer_segment string")
    out = banking.customer_features(customers, accounts, entities, date(2025, 1, 1), date(2025, 1, 15),
                                    datetime(2025, 1, 15, tzinfo=timezone.utc)).collect()
    got = sorted((r.customer_id, r.customer_risk_score, r.total_accounts, r.active_accounts, r.customer_age_days,
                  r.total_balance, r.avg_account_balance, r.max_account_balance) for r in out)
    assert got == [(1, 0.25, 3, 1, 366, 60.0, 30.0, 100.0), (2, None, None, None, 0, None, None, None),
                   (3, 0.5, 1, 1, None, None, None, None), (3, 0.75, 1, 1, None, None, None, None)]


def test_rerun_is_idempotent_and_clears_empty_dates(spark, tiny):
    store = FeatureStore.fresh(spark)
    view = DECLARED_VIEWS["user_transaction_features"]
    backfill.backfill_user_transaction_features(spark, tiny, store=store)
    before = sorted(map(tuple, store.read(view).collect()), key=repr)
    txns = read_transaction_feed(spark, tiny)
    maintenance.recompute_months(store, txns, [date(2024, 4, 1)])
    maintenance.recompute_months(store, txns, [date(2024, 4, 1)])
    after = sorted(map(tuple, store.read(view).collect()), key=repr)
    assert before == after
    # A stored date whose recomputation comes out empty is removed.
    store.write(view, store.read(view).where(F.col("feature_date") == F.lit(date(2024, 4, 1)))
                .withColumn("feature_date", F.lit(date(2023, 7, 1))), mode="append")
    assert date(2023, 7, 1) in store.partitions(view)
    maintenance.recompute_months(store, txns, [date(2023, 7, 1)])
    assert date(2023, 7, 1) not in store.partitions(view)


def test_overwrite_and_append(spark, tiny):
    view = DECLARED_VIEWS["user_transaction_features"]
    replaced = maintenance.overwrite_feature_table(spark, tiny)
    assert [r[0] for r in replaced.select("feature_date").distinct().collect()] == [date(2024, 3, 1)]
    appended = maintenance.append_feature_rows(spark, tiny)
    history = backfill.backfill_user_transaction_features(spark, tiny).where("user_id IS NOT NULL")
    # The appended table holds the whole stored history plus every row of the window.
    assert appended.count() == history.count() + replaced.count()
    assert [f.dataType for f in appended.schema.fields] == [f.dataType for f in view.table_schema().fields]


def test_snapshot_versions_switch_whole(spark, tiny):
    store = FeatureStore.fresh(spark)
    df = spark.range(5).withColumnRenamed("id", "user_id")
    assert store.publish_snapshot("s", df, key="user_id") == 1
    assert store.publish_snapshot("s", df.where("user_id < 2"), key="user_id") == 2
    assert store.table("s").count() == 2


def test_daily_refresh_rerun_changes_nothing(spark, tiny):
    store = FeatureStore.fresh(spark)

    def state():
        out = {}
        for name in sorted(store.tables()):
            if name.endswith("_log") or name == "backfill_progress":
                continue
            out[name] = sorted(map(repr, store.table(name).collect()))
        return out

    maintenance.daily_feature_refresh(spark, tiny, store=store)
    first = state()
    maintenance.daily_feature_refresh(spark, tiny, store=store)
    assert state() == first
    assert "feature_freshness" in first and len(first["feature_freshness"]) > 0
