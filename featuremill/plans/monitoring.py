"""Watching features between computation and training: drift from month to
month, values that late data has changed since they were served, and how
well each feature separates fraud from other events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS
from featuremill.functions.time import epoch_micros
from featuremill.operators.ranks import cumulative_counts
from featuremill.operators.windows import next_month
from featuremill.plans import backfill, banking
from featuremill.plans.retrieval import attach_features, resolve_references
from featuremill.plans.views import DAILY_ACCOUNTS, table_reader, training_views
from featuremill.sources.tables import TRAINING_SPINE, read_input, read_transaction_feed

USER_VIEW = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]
VALUE_DECIMALS = 6
SMALLEST_SHARE = 0.0001


def feature_values(table: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """One row per table row and feature, its value rounded so that summation order does not show."""
    pairs = [F.struct(F.lit(f).alias("feature_name"), F.round(F.col(f).cast("double"), VALUE_DECIMALS).alias("value"))
             for f in features]
    return table.select(*ids, F.inline(F.array(*pairs)))


# -- drift ----------------------------------------------------------------------

def feature_drift(history: DataFrame, features: list[str]) -> DataFrame:
    """Population stability index of every feature between consecutive feature dates.

    A date is compared with the latest earlier one.  Bins end at the deciles of
    the earlier date's values, NULLs have a bin of their own, and a share below
    0.0001 counts as that.  0 means that all shares agree.
    """
    groups = [D.FEATURE_DATE, "feature_name"]
    counted = feature_values(history, [D.FEATURE_DATE], features).groupBy(*groups, "value").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    ranked = cumulative_counts(counted, groups, "value", ["n"])
    # A value is an edge if the share of values up to it reaches a tenth that smaller ones do not.
    tenth = F.floor(10 * F.col("below_n") / F.col("total_n")) + 1
    edges = ranked.where((tenth <= 9) & (tenth * F.col("total_n") <= 10 * (F.col("below_n") + F.col("n")))).groupBy(
        F.col(D.FEATURE_DATE).alias("baseline_date"), "feature_name").agg(F.collect_list("value").alias("edges"))
    # One row per date: the calendar bounds what this window holds.
    dates = counted.select(D.FEATURE_DATE).distinct().withColumn(
        "baseline_date", F.lag(D.FEATURE_DATE).over(Window.orderBy(D.FEATURE_DATE))).where("baseline_date is not null")
    now = counted.join(F.broadcast(dates), D.FEATURE_DATE).withColumns({"was": F.lit(0), "is": F.col("n")})
    then = counted.withColumnRenamed(D.FEATURE_DATE, "baseline_date").join(F.broadcast(dates), "baseline_date").withColumns(
        {"was": F.col("n"), "is": F.lit(0)})
    periods = [D.FEATURE_DATE, "baseline_date", "feature_name"]
    edges_below = F.size(F.filter("edges", lambda e: e < F.col("value")))
    binned = now.unionByName(then).join(F.broadcast(edges), ["baseline_date", "feature_name"], "left").groupBy(
        *periods, F.when(F.col("value").isNotNull(), F.when(F.col("edges").isNull(), 0).otherwise(edges_below)).alias("bin")
    ).agg(F.sum("was").alias("was"), F.sum("is").alias("is"))
    period = Window.partitionBy(*periods)

    def share(count: str) -> Column:
        return F.greatest(F.col(count) / F.sum(count).over(period), F.lit(SMALLEST_SHARE))

    shares = binned.select(*periods, share("was").alias("p"), share("is").alias("q"))
    return shares.groupBy(*periods).agg(F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi")).select(
        D.FEATURE_DATE, "baseline_date", "feature_name", "psi")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the monthly user features, to catch upstream changes before they reach training sets."""
    return feature_drift(backfill.monthly_user_rows(spark, data_dir).where("user_id is not null"), USER_VIEW.feature_names)


# -- served values ----------------------------------------------------------------

def landed_in_time(txns: DataFrame) -> DataFrame:
    """Transactions that had arrived when the features of their month were first computed."""
    rows = banking.with_txn_day(txns)
    arrived = epoch_micros(F.col("ingested_at"), rows.schema["ingested_at"].dataType)
    return rows.where(arrived < epoch_micros(next_month(F.col("txn_day")), T.DateType()))


def _same_value(a: Column, b: Column) -> Column:
    """Equal, or two finite numbers apart by at most a billionth of the larger."""
    infinite = F.lit(float("inf"))
    near = (F.abs(a) < infinite) & (F.abs(b) < infinite) & (F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9)
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def served_feature_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and user feature, the users served no value or one that late rows have since changed."""
    txns = read_transaction_feed(spark, data_dir)
    dates = backfill.monthly_feature_dates(backfill.BACKFILL_FIRST_MONTH, backfill.BACKFILL_LAST_MONTH)
    features = USER_VIEW.feature_names
    final = backfill.monthly_user_history(txns, dates).where("user_id is not null")
    served = backfill.monthly_user_history(landed_in_time(txns), dates).where("user_id is not null").select(
        "user_id", D.FEATURE_DATE, F.lit(True).alias("served"), *[F.col(f).alias(f"served_{f}") for f in features])
    both = final.join(served, ["user_id", D.FEATURE_DATE], "left")
    changed = [F.count_if(F.col("served") & ~_same_value(F.col(f).cast("double"), F.col(f"served_{f}").cast("double")))
               .alias(f) for f in features]
    per_date = both.groupBy(D.FEATURE_DATE).agg(
        F.count(F.lit(1)).alias("user_count"), F.count_if(F.col("served").isNull()).alias("missing_count"), *changed)
    pairs = [F.struct(F.lit(f).alias("feature_name"), F.col(f).alias("changed_count")) for f in features]
    return per_date.select(D.FEATURE_DATE, "user_count", "missing_count", F.inline(F.array(*pairs))).select(
        D.FEATURE_DATE, "feature_name", "user_count", "missing_count", "changed_count")


# -- label strength ---------------------------------------------------------------

def label_strength(events: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Per feature, how often an event labelled 1 has a greater value than one labelled otherwise.

    `auc` is the share of such pairs, ties counting half: 0.5 says nothing,
    0 and 1 separate fully, and it is NULL without a pair.  NULL values are
    left out.
    """
    counted = feature_values(events, [label], features).groupBy("feature_name", "value").agg(
        F.count_if(F.col(label) == 1).alias("fraud"), F.count_if(F.col(label) != 1).alias("other")).checkpoint()
    ranked = cumulative_counts(counted, ["feature_name"], "value", ["fraud", "other"])
    won = F.sum(F.col("fraud") * (F.col("below_other") + F.col("other") / 2))
    scores = ranked.groupBy("feature_name").agg((won / F.nullif(F.sum("fraud") * F.sum("other"), F.lit(0))).alias("auc"))
    known = F.col("value").isNotNull()
    totals = counted.groupBy("feature_name").agg(
        F.coalesce(F.sum(F.when(known, F.col("fraud") + F.col("other"))), F.lit(0)).alias("event_count"),
        F.coalesce(F.sum(F.when(known, F.col("fraud"))), F.lit(0)).alias("fraud_count"))
    return totals.join(scores, "feature_name", "left")


def feature_label_strength_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each trailing 30-day user and account feature alone separates fraud from other events."""
    views = [USER_VIEW, DECLARED_VIEWS[D.ACCOUNT_TRANSACTION_FEATURES]]
    refs = resolve_references([f"{v.name}:{f}" for v in views for f in v.feature_names], DECLARED_VIEWS)
    spine = read_input(spark, data_dir, TRAINING_SPINE).select("user_id", "account_id", "event_timestamp", "label")
    events = attach_features(spine, "event_timestamp", refs, training_views(DAILY_ACCOUNTS), table_reader(spark, data_dir))
    owner = F.when(F.col("feature_name").isin(USER_VIEW.feature_names), USER_VIEW.name).otherwise(views[1].name)
    return label_strength(events, [r.feature for r in refs]).select(
        owner.alias("view_name"), "feature_name", "event_count", "fraud_count", "auc")
