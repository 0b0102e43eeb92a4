"""Features of single transactions: what their user did just before.

A user's earlier transactions are counted back from the transaction's own
time, to the microsecond.  A window over a user's whole history would put a
busy user into one task, so rows are brought together by user and day:

* a window of N days before time t on day D holds D's rows before t, the whole
  days between, and the rows of day D - N from t's time of day on;
* for the last part, each row is also sent N days ahead as an echo;
* whole days are summed from one row for each user and day.

Every row is thus copied twice at most, whatever the window's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.functions.time import MICROS_PER_DAY
from featuremill.plans import ingest
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import canonical_transactions, read_transaction_feed

TRANSACTION_FEATURES = "transaction_features"
MONTH_DAYS = 30


def transaction_features(txns: DataFrame) -> DataFrame:
    """For each transaction, the user's activity strictly before it.

    `txns` holds one row per transaction, none without user or time.  Windows
    reach back 24 hours and 30 days, both inclusive.  Sums and greatest amounts
    skip NULL amounts and are NULL without any; counts are of rows.
    `is_new_counterparty` compares names exactly with all earlier ones.
    """
    t = canonical_transactions(txns).select("transaction_id", "user_id", "transaction_date", "amount", "counterparty_name")
    time = F.unix_micros("transaction_date")
    day = F.floor(time / F.lit(MICROS_PER_DAY)).cast("int")
    # The first time of each counterparty; a name that is common is pre-aggregated.
    first = t.where(F.col("counterparty_name").isNotNull()).groupBy("user_id", "counterparty_name").agg(
        F.min("transaction_date").alias("first_seen"))
    # Names end here, so that the copies below are a few numbers each.
    slim = t.join(first, ["user_id", "counterparty_name"], "left").select(
        "transaction_id", "user_id", "amount", time.alias("time"), (F.col("transaction_date") == F.col("first_seen")).alias("is_new"))
    # Own rows (echo 0), and echoes 1 and 30 days ahead, where the two windows end.
    moved = slim.withColumn("echo", F.explode(F.array(F.lit(0), F.lit(1), F.lit(MONTH_DAYS)))).select(
        "user_id", "amount", "echo", (F.col("time") + F.col("echo") * F.lit(MICROS_PER_DAY)).alias("time"),
        *[F.when(F.col("echo") == 0, F.col(c)).alias(c) for c in ("transaction_id", "is_new")]).withColumn(
        "day", F.floor(F.col("time") / F.lit(MICROS_PER_DAY)).cast("int"))
    own, echo = F.col("echo") == 0, F.col("echo")
    amount = F.col("amount")

    # Whole days, one row for each user and day.
    calendar = t.groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("amount").alias("greatest"), F.max("transaction_date").alias("latest"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    between = by_day.rangeBetween(1 - MONTH_DAYS, -1)
    days = calendar.select(
        "user_id", "day", F.sum("n").over(between).alias("days_n"), F.max("greatest").over(between).alias("days_max"),
        F.max("latest").over(by_day.rangeBetween(Window.unboundedPreceding, -1)).alias("days_latest"))

    # Within a day: own rows before a time, and echoes from that time on.
    in_day = Window.partitionBy("user_id", "day")
    before = in_day.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    since = in_day.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = moved.select(
        "*",
        F.count_if(own).over(before).alias("own_n"), F.sum(F.when(own, amount)).over(before).alias("own_sum"),
        F.max(F.when(own, amount)).over(before).alias("own_max"),
        F.timestamp_micros(F.max(F.when(own, F.col("time"))).over(before)).alias("own_latest"),
        F.count_if(echo == 1).over(since).alias("day_n"), F.sum(F.when(echo == 1, amount)).over(since).alias("day_sum"),
        F.count_if(echo == MONTH_DAYS).over(since).alias("month_n"),
        F.max(F.when(echo == MONTH_DAYS, amount)).over(since).alias("month_max"),
    ).where(own)

    joined = parts.join(days, ["user_id", "day"], "left")
    zero = F.lit(0.0)
    some = F.col("own_sum").isNotNull() | F.col("day_sum").isNotNull()
    return joined.select(
        "transaction_id", "user_id", F.timestamp_micros("time").alias("transaction_date"),
        F.coalesce("own_latest", "days_latest").alias("previous_transaction_date"),
        (F.col("own_n") + F.col("day_n")).alias("user_transaction_count_24h"),
        F.when(some, F.round(F.coalesce("own_sum", zero) + F.coalesce("day_sum", zero), 2)).alias("user_total_amount_24h"),
        (F.col("own_n") + F.coalesce("days_n", F.lit(0)) + F.col("month_n")).alias("user_transaction_count_30d"),
        F.greatest("own_max", "days_max", "month_max").alias("user_max_amount_30d"),
        F.col("is_new").alias("is_new_counterparty"))


def compute_transaction_features(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Features of every current, valid transaction, stored as a table bucketed by transaction_id."""
    store = store or FeatureStore.fresh(spark)
    current = ingest.clean_transactions(store, read_transaction_feed(spark, data_dir))
    features = transaction_features(current)
    store.publish_snapshot(TRANSACTION_FEATURES, features, "transaction_id")
    return store.table(TRANSACTION_FEATURES).select(features.columns)
